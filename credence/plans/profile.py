"""Corpus profiles: label values, class balance, domains, duplicates, missing values, versions.

Each profile is one scan and one aggregate. Aggregates combine map-side before the shuffle, so
a label, domain or article held by a third of the corpus costs one partial row per map task.
Totals over the whole table are scalar subqueries, computed once and inlined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions import labels as L
from credence.functions.text import WHITESPACE_CLASS, is_blank, normalise_domain, numeric_id_order
from credence.functions.timestamps import parse_corpus_time, utc_month
from credence.operators.keyed import keep_first, nulls_first, nulls_last
from credence.plans import prepare
from credence.sources.tables import CORPUS_COLUMNS


def raw_label_profile(corpus: DataFrame) -> DataFrame:
    """Rows per exact raw label value (NULL included) and what preparation does with it."""
    return (corpus.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("outcome", L.label_outcome(F.col("type"))))


def labelled_article_counts(corpus: DataFrame) -> DataFrame:
    """Fake and reliable rows before balancing, with each class's share of the two."""
    articles = prepare.collapse_fake_labels(prepare.exclude_uncertain_labels(corpus))
    counts = (prepare.keep_binary_labels(articles).groupBy("type")
              .agg(F.count(F.lit(1)).alias("n")))
    # The aggregate has at most two rows, so a window over all of it is bounded.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def domain_label_counts(corpus: DataFrame) -> DataFrame:
    """Rows per normalised domain and collapsed label, and each domain's share of the corpus."""
    total = corpus.select(F.count(F.lit(1))).scalar()
    counts = (corpus.select(normalise_domain(F.col("domain")).alias("domain"),
                            L.collapse_label(F.col("type")).alias("label"))
              .groupBy("domain", "label").agg(F.count(F.lit(1)).alias("n")))
    domain_rows = F.sum("n").over(Window.partitionBy("domain"))
    return counts.withColumn("domain_share", domain_rows / total)


def duplicate_label_conflicts(corpus: DataFrame) -> DataFrame:
    """(title, content) pairs held by two or more rows that disagree on the collapsed label."""
    articles = prepare.collapse_fake_labels(prepare.select_articles(corpus))
    order = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(
        [*numeric_id_order(F.col("id")), *nulls_first(F.col("type"))])], F.col("type").alias("t"))
    # The key hash leads the grouping so the aggregation sorts on a fixed-width prefix.
    return (articles.groupBy(F.xxhash64("title", "content").alias("__h"), "title", "content")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.size(F.collect_set("type")) + F.max(F.col("type").isNull().cast("long")))
                 .alias("n_labels"),
                 F.min(order)["t"].alias("kept_type"))
            .filter((F.col("n_rows") >= 2) & (F.col("n_labels") >= 2)).drop("__h"))


def corpus_null_profile(corpus: DataFrame) -> DataFrame:
    """Per corpus column: NULL, empty and white-space-only values, and all rows. One scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in CORPUS_COLUMNS:
        col = F.col(c)
        aggs += [F.sum(col.isNull().cast("long")).alias(f"{c}__null"),
                 F.sum((col == "").cast("long")).alias(f"{c}__empty"),
                 F.sum(is_blank(col).cast("long")).alias(f"{c}__blank")]
    totals = corpus.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.coalesce(F.col(f"{c}__null"), F.lit(0)).alias("n_null"),
                              F.coalesce(F.col(f"{c}__empty"), F.lit(0)).alias("n_empty"),
                              F.coalesce(F.col(f"{c}__blank"), F.lit(0)).alias("n_blank"),
                              F.col("n_rows").alias("n_rows"))
                     for c in CORPUS_COLUMNS])
    return totals.select(F.inline(rows))


def approx_distinct_articles(corpus: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per collapsed label: exact rows and a HyperLogLog estimate of distinct (title, content).

    The sketch merges map-side, so the shuffle carries one sketch per label per map task
    instead of the article texts. The estimate is capped at the row count.
    """
    articles = prepare.collapse_fake_labels(prepare.select_articles(corpus))
    pair = F.struct(F.col("title"), F.col("content"))
    return (articles.groupBy("type")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct(pair, rsd=relative_error).alias("distinct_estimate"))
            .withColumn("distinct_estimate", F.least("distinct_estimate", "n_rows")))


def latest_article_versions(corpus: DataFrame, also: Sequence[Column] = ()) -> DataFrame:
    """One row per id: the newest version by parsed ``updated_at`` and the number of versions.

    Unparsable or missing times rank lowest; ties go to the smallest (type, title, content), then to the
    smallest of the named columns ``also``, NULL first, which are kept as well.
    """
    versions = corpus.select("id", parse_corpus_time(F.col("updated_at")).alias("updated_at"),
                             "type", "title", "content", *also)
    order = [*nulls_last(-F.unix_micros(F.col("updated_at"))), *nulls_first(F.col("type")),
             *nulls_first(F.col("title")), *nulls_first(F.col("content"))]
    latest = keep_first(versions, ["id"], order,
                        extra_aggs=[F.count(F.lit(1)).alias("n_versions")])
    return latest.select("id", "updated_at", "n_versions", "type", "title", "content", *versions.columns[5:])


def label_share_by_month(corpus: DataFrame) -> DataFrame:
    """Per month of ``scraped_at`` (UTC, ``YYYY-MM``; NULL when missing or unparsable): rows,
    fake and reliable rows after relabelling, and the fake share of the two. A drifting share
    means a random split mixes periods with different class balance."""
    month = utc_month(parse_corpus_time(F.col("scraped_at")))
    label = L.collapse_label(F.col("type"))
    counts = (corpus.select(month.alias("month"), label.alias("label"))
              .groupBy("month")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.sum((F.col("label") == L.FAKE).cast("long")).alias("n_fake"),
                   F.sum((F.col("label") == L.RELIABLE).cast("long")).alias("n_reliable")))
    labelled = F.col("n_fake") + F.col("n_reliable")
    return counts.select(
        "month", "n_rows", F.coalesce("n_fake", F.lit(0)).alias("n_fake"),
        F.coalesce("n_reliable", F.lit(0)).alias("n_reliable"),
        F.when(labelled > 0, F.col("n_fake") / labelled).alias("fake_share"))


# --- The same profiles stated in SQL for DuckDB, over the table ``articles``. ---

_FAKE_LIST = ", ".join(f"'{x}'" for x in L.FAKE_SOURCE_LABELS)
_COLLAPSE = f"CASE WHEN type IN ({_FAKE_LIST}) THEN 'fake' ELSE type END"

RAW_LABEL_PROFILE_SQL = f"""
SELECT type, count(*) AS n,
       CASE WHEN type IS NULL OR type IN ('political', 'unreliable') THEN 'dropped'
            WHEN type IN ({_FAKE_LIST}) THEN 'fake'
            WHEN type = 'reliable' THEN 'reliable'
            WHEN type = 'unknown' THEN 'dropped_late'
            ELSE 'other' END AS outcome
FROM articles GROUP BY type"""

LABELLED_ARTICLE_COUNTS_SQL = f"""
SELECT type, n, n / sum(n) OVER () AS share FROM (
    SELECT {_COLLAPSE} AS type, count(*) AS n FROM articles
    WHERE type IS NOT NULL AND type NOT IN ('political', 'unreliable')
      AND {_COLLAPSE} IN ('fake', 'reliable')
    GROUP BY 1)"""

DOMAIN_LABEL_COUNTS_SQL = f"""
SELECT domain, label, n,
       sum(n) OVER (PARTITION BY domain) / (SELECT count(*) FROM articles) AS domain_share
FROM (SELECT regexp_replace(lower(domain), '^www\\.', '') AS domain, {_COLLAPSE} AS label,
             count(*) AS n
      FROM articles GROUP BY 1, 2)"""

DUPLICATE_LABEL_CONFLICTS_SQL = f"""
WITH c AS (SELECT id, title, content, {_COLLAPSE} AS type FROM articles),
g AS (SELECT title, content, count(*) AS n_rows,
             count(DISTINCT type) + max(CASE WHEN type IS NULL THEN 1 ELSE 0 END) AS n_labels
      FROM c GROUP BY title, content),
k AS (SELECT title, content, type AS kept_type FROM (
          SELECT *, row_number() OVER (PARTITION BY title, content
                                       ORDER BY CAST(id AS HUGEINT), type NULLS FIRST) AS rn
          FROM c) WHERE rn = 1)
SELECT g.title, g.content, n_rows, n_labels, kept_type
FROM g JOIN k ON g.title IS NOT DISTINCT FROM k.title AND g.content IS NOT DISTINCT FROM k.content
WHERE n_rows >= 2 AND n_labels >= 2"""

_BLANK_RE = WHITESPACE_CLASS.replace("\\x0B", "\\v")
CORPUS_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} = '') AS n_empty, "
    f"count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '{_BLANK_RE}+')) AS n_blank, "
    f"count(*) AS n_rows FROM articles"
    for c in CORPUS_COLUMNS)

PARSED_TIME = """CASE
    WHEN regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
      OR regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
      THEN TRY_CAST(replace(replace(updated_at, 'T', ' '), 'Z', '') AS TIMESTAMP)
    WHEN regexp_full_match(updated_at, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}')
      THEN try_strptime(updated_at, '%Y/%m/%d %H:%M') END"""

LATEST_ARTICLE_VERSIONS_SQL = f"""
SELECT id, updated_at, n_versions, type, title, content FROM (
    SELECT id, {PARSED_TIME} AS updated_at, type, title, content,
           count(*) OVER (PARTITION BY id) AS n_versions,
           row_number() OVER (PARTITION BY id ORDER BY {PARSED_TIME} DESC NULLS LAST,
                              type NULLS FIRST, title NULLS FIRST, content NULLS FIRST) AS rn
    FROM articles)
WHERE rn = 1"""

_SCRAPED_TIME = PARSED_TIME.replace("updated_at", "scraped_at")

LABEL_SHARE_BY_MONTH_SQL = f"""
SELECT month, count(*) AS n_rows,
       coalesce(sum(CASE WHEN label = 'fake' THEN 1 ELSE 0 END), 0) AS n_fake,
       coalesce(sum(CASE WHEN label = 'reliable' THEN 1 ELSE 0 END), 0) AS n_reliable,
       CASE WHEN sum(CASE WHEN label IN ('fake', 'reliable') THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN label = 'fake' THEN 1 ELSE 0 END)
                 / sum(CASE WHEN label IN ('fake', 'reliable') THEN 1 ELSE 0 END) END
           AS fake_share
FROM (SELECT strftime({_SCRAPED_TIME}, '%Y-%m') AS month, {_COLLAPSE} AS label FROM articles)
GROUP BY month"""
