"""Rating publishing domains by what the model makes of their articles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.labels import BINARY_LABELS, FAKE, collapse_label
from credence.functions.text import normalise_domain
from credence.plans.model import scored
from credence.plans.profile import PARSED_TIME, latest_article_versions


def rate_domains(corpus: DataFrame, model: PipelineModel) -> DataFrame:
    """Per domain, how much of its output is labelled fake and how much the model calls fake.

    Counts the newest version of every article with content, whatever its label. Hosts are compared in
    lower case without a leading ``www.``; articles without one form a group of their own (NULL).
    ``n_labelled`` articles are labelled fake or reliable, ``labelled_fake_share`` is the share of fake among
    them (NULL without any). ``predicted_fake_share`` and ``mean_probability`` cover all ``n_articles``.
    """
    newest = latest_article_versions(corpus, [normalise_domain(F.col("domain")).alias("domain")])
    label = collapse_label(F.col("type"))
    articles = newest.where(F.col("content").isNotNull()).select(
        "domain", "content", F.when(label.isin(*BINARY_LABELS), (label == FAKE).cast("int")).alias("labelled_fake"))
    return scored(model, articles).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count("labelled_fake").alias("n_labelled"),
        F.avg("labelled_fake").alias("labelled_fake_share"), F.avg("prediction").alias("predicted_fake_share"),
        F.avg("probability").alias("mean_probability"))


# Articles and labels of each domain, without the model's part, stated in SQL for DuckDB over ``articles``.
DOMAIN_LABELS_SQL = f"""
WITH times AS (SELECT *, {PARSED_TIME} AS parsed_time, regexp_replace(lower(domain), '^www\\.', '') AS host FROM articles),
newest AS (SELECT host, content, CASE
        WHEN type IN ('bias', 'clickbait', 'conspiracy', 'fake', 'hate', 'junksci', 'rumor', 'satire') THEN 1
        WHEN type = 'reliable' THEN 0 END AS fake FROM times
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY parsed_time DESC NULLS LAST, type NULLS FIRST, title NULLS FIRST,
                               content NULLS FIRST, host NULLS FIRST) = 1)
SELECT host AS domain, count(*) AS n_articles, count(fake) AS n_labelled, avg(fake) AS labelled_fake_share
FROM newest WHERE content IS NOT NULL GROUP BY host"""
