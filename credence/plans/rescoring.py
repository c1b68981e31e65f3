"""Keeping stored scores complete: labelled articles that have none, or whose text changed since.

Changes are found by SHA-256 digests of the content, so no stored text is shuffled. New scores are
appended as one batch of a score table, which readers see whole or not at all; a run that failed, or one
that ran beside another, leaves no rows twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.labels import BINARY_LABELS, collapse_label, label_value
from credence.plans.model import scored
from credence.plans.profile import LATEST_ARTICLE_VERSIONS_SQL, latest_article_versions
from credence.sources import batches
from credence.sources.prediction_store import as_prediction_rows
from credence.sources.tables import PREDICTION_COLUMNS, PREDICTIONS_SCHEMA

NEW, CHANGED = "new", "changed"
_SCORES_SCHEMA = T.StructType([*PREDICTIONS_SCHEMA, T.StructField("reason", T.StringType()),
                               T.StructField("exact_probability", T.DoubleType())])


def articles_to_score(corpus: DataFrame, stored: DataFrame) -> DataFrame:
    """Newest versions of labelled articles without a stored score of their content, with the ``reason``.

    ``new`` articles have no stored score at all, ``changed`` ones only scores of other content. Articles
    need a title, content and a label of fake or reliable; stored rows without a prediction do not count.
    """
    newest = latest_article_versions(corpus).withColumn("type", collapse_label(F.col("type")))
    newest = newest.where(F.col("title").isNotNull() & F.col("content").isNotNull() & F.col("type").isin(*BINARY_LABELS))
    known = stored.where("prediction IS NOT NULL").groupBy(F.col("article_id").alias("id")).agg(
        F.collect_set(F.sha2("content", 256)).alias("digests"))
    missing = newest.join(known, "id", "left").where(
        F.col("digests").isNull() | ~F.array_contains("digests", F.sha2("content", 256)))
    return missing.select("id", "title", "type", "content",
                          F.when(F.col("digests").isNull(), NEW).otherwise(CHANGED).alias("reason"))


def added_scores(spark: SparkSession, store: str) -> DataFrame:
    """All scores appended to ``store``, in the layout of the predictions table."""
    return batches.read_committed(spark, store, PREDICTIONS_SCHEMA)


def score_changed_articles(corpus: DataFrame, predictions: DataFrame, model: PipelineModel, store: str) -> DataFrame:
    """Score the articles of ``articles_to_score`` with a fitted model and append them to ``store``.

    ``predictions`` and the scores that ``store`` holds already count as stored. Returns the appended rows:
    id, reason, probability of fake and prediction. The run gets the number after the largest stored one.
    """
    spark = corpus.sparkSession
    stored = predictions.select(*PREDICTION_COLUMNS).unionByName(added_scores(spark, store))
    run_id = (stored.agg(F.max("run_id")).first()[0] or 0) + 1
    rows = scored(model, articles_to_score(corpus, stored)).withColumn("label", label_value(F.col("type")))
    layout = as_prediction_rows(rows, run_id, extra=["reason", F.col("probability").alias("exact_probability")])
    done = batches.committed(spark, store)
    batch = f"{0 if done is None else done.count():08d}"
    batches.write_batch(layout, store, batch)
    return batches.latest_committed(spark, store, _SCORES_SCHEMA).select(
        F.col("article_id").alias("id"), "reason", F.col("exact_probability").alias("probability"), "prediction")


# The ids and reasons of ``articles_to_score``, stated in SQL for DuckDB over ``articles`` and ``predictions``.
ARTICLES_TO_SCORE_SQL = f"""
WITH newest AS ({LATEST_ARTICLE_VERSIONS_SQL}),
stored AS (SELECT DISTINCT article_id, content FROM predictions WHERE prediction IS NOT NULL)
SELECT id, CASE WHEN id IN (SELECT article_id FROM stored) THEN 'changed' ELSE 'new' END AS reason
FROM newest n
WHERE title IS NOT NULL AND content IS NOT NULL
  AND type IN ('bias', 'clickbait', 'conspiracy', 'fake', 'hate', 'junksci', 'rumor', 'satire', 'reliable')
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.article_id = n.id AND s.content = n.content)"""
