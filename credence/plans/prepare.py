"""Preparation: raw corpus -> balanced, deduplicated, complete fake/reliable articles in splits.

The steps follow the corpus-cleaning recipe in order: keep ``id, title, type, content``; drop
uncertain labels; collapse the eight unreliable-source labels to ``fake``; halve the fake class
by a seeded Bernoulli sample; keep one row per exact ``(title, content)``; drop incomplete rows
and ``unknown``; keep the two binary labels; assign train/validation/test splits.

Every random decision is a pure function of the row id (``credence.functions.random``), so the
job gives the same rows on any partitioning and after any recomputation. The whole job is one
lazy plan: a single scan, narrow filters and projections, and one shuffle (the deduplication
aggregate, which combines copies map-side).

The ``*_SQL`` constants restate each job for DuckDB over the same tables; the tests compare them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions import labels as L
from credence.functions.random import (BALANCE, DEFAULT_SEED, SAMPLE, SHUFFLE, SPLIT, uniform,
                                       uniform_sql)
from credence.functions.text import numeric_id_order
from credence.operators.keyed import keep_first, nulls_first
from credence.operators.ordering import with_positions

ARTICLE_COLUMNS = ("id", "title", "type", "content")
DEDUP_KEYS = ("title", "content")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SPLIT_NAMES = ("train", "val", "test")


def select_articles(corpus: DataFrame) -> DataFrame:
    """Keep the columns preparation needs; the scan then reads only these."""
    return corpus.select(*ARTICLE_COLUMNS)


def exclude_uncertain_labels(df: DataFrame, labels: Sequence[str] = L.UNCERTAIN_LABELS) -> DataFrame:
    """Drop rows labelled political, unreliable or NULL (exact match)."""
    label = F.col("type")
    return df.filter(label.isNotNull() & ~label.isin(*labels))


def collapse_fake_labels(df: DataFrame) -> DataFrame:
    """Rename the eight unreliable-source labels to ``fake``; pass other labels through."""
    return df.withColumn("type", L.collapse_label(F.col("type")))


def split_by_fake_label(df: DataFrame, label: str = L.FAKE) -> DataFrame:
    """Tag each labelled row ``fake`` or ``other``; NULL labels belong to neither side."""
    return (df.filter(F.col("type").isNotNull())
            .withColumn("side", F.when(F.col("type") == label, F.lit(label))
                        .otherwise(F.lit("other"))))


def balance_classes(df: DataFrame, label: str = L.FAKE, fraction: float = 0.5,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every row not labelled ``label`` and a seeded Bernoulli ``fraction`` of the rest.

    One filter over one scan: the sampled side and the rest never need a union.
    """
    return df.filter((F.col("type") != label) | (uniform(BALANCE, seed=seed) < fraction))


def union_articles(*frames: DataFrame) -> DataFrame:
    """All rows of the given article frames, duplicates kept, matched by column name."""
    result = frames[0]
    for more in frames[1:]:
        result = result.unionByName(more)
    return result


def deduplicate_articles(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """One row per exact ``keys``: the smallest id as a number, then the smallest type."""
    return keep_first(df, keys, [*numeric_id_order(F.col("id")), *nulls_first(F.col("type"))])


def drop_incomplete_articles(df: DataFrame) -> DataFrame:
    """Keep rows with title, type and content present and type not exactly ``unknown``."""
    return df.filter(F.col("title").isNotNull() & F.col("type").isNotNull()
                     & F.col("content").isNotNull() & (F.col("type") != L.UNKNOWN_LABEL))


def keep_binary_labels(df: DataFrame, labels: Sequence[str] = L.BINARY_LABELS) -> DataFrame:
    """Keep only the classifier's two labels."""
    return df.filter(F.col("type").isin(*labels))


def split_of(weights: Sequence[float] = SPLIT_WEIGHTS, names: Sequence[str] = SPLIT_NAMES,
             seed: int = DEFAULT_SEED) -> Column:
    """Split name from the row's ``u('split')`` and the cumulative weights."""
    u = uniform(SPLIT, seed=seed)
    total = float(sum(weights))
    bound = 0.0
    expr = None
    for weight, name in zip(weights[:-1], names[:-1]):
        bound += weight / total
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    return expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])


def assign_splits(df: DataFrame, weights: Sequence[float] = SPLIT_WEIGHTS,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: train, val or test, by the row's id alone (rows sharing an id agree)."""
    return df.withColumn("split", split_of(weights, seed=seed))


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded Bernoulli sample; a larger fraction keeps a superset of the rows."""
    return df.filter(uniform(SAMPLE, seed=seed) < fraction)


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Positions 1..n in seeded random order (ties by numeric id, then title; NULL first).

    Rows that share id and title look the same in the result, so their text is not carried along.
    """
    keyed = df.select("id", "title", uniform(SHUFFLE, seed=seed).alias("__u"))
    order = [F.col("__u"), *numeric_id_order(F.col("id")), F.col("title").asc_nulls_first()]
    return with_positions(keyed, order).select("position", "id", "title")


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest numeric id (ties: updated_at, title, content)."""
    order = [*numeric_id_order(F.col("id")), F.col("updated_at").asc_nulls_first(),
             F.col("title").asc_nulls_first(), F.col("content").asc_nulls_first()]
    # A top-k: each task keeps its n best rows and at most n are merged, so numbering them in
    # one window is bounded by n.
    top = df.select("id", "title", "type", "updated_at", "content").orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    return top.select(position, "id", "title", "type")


def prepare_splits(corpus: DataFrame, fake_fraction: float = 0.5,
                   weights: Sequence[float] = SPLIT_WEIGHTS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole preparation: one row per surviving article with its split."""
    articles = select_articles(corpus)
    articles = collapse_fake_labels(exclude_uncertain_labels(articles))
    articles = balance_classes(articles, fraction=fake_fraction, seed=seed)
    articles = deduplicate_articles(articles)
    articles = keep_binary_labels(drop_incomplete_articles(articles))
    return assign_splits(articles, weights, seed=seed).select(*ARTICLE_COLUMNS, "split")


def split_class_counts(prepared: DataFrame) -> DataFrame:
    """Fake and reliable articles per split: at most six rows."""
    return (keep_binary_labels(prepared).groupBy("split", "type")
            .agg(F.count(F.lit(1)).alias("n")))


# --- The same jobs stated in SQL for DuckDB, over the table ``articles``. ---

_FAKE_LIST = ", ".join(f"'{x}'" for x in L.FAKE_SOURCE_LABELS)
_COLLAPSED_SQL = f"""
    SELECT id, title, content,
           CASE WHEN type IN ({_FAKE_LIST}) THEN 'fake' ELSE type END AS type
    FROM articles"""
_DEDUP_SQL = f"""
    SELECT id, title, type, content FROM (
        SELECT *, row_number() OVER (
            PARTITION BY title, content
            ORDER BY CAST(id AS HUGEINT), type NULLS FIRST) AS rn
        FROM {{src}}) WHERE rn = 1"""
_SPLIT_SQL = (f"CASE WHEN {uniform_sql(SPLIT)} < 0.8 THEN 'train' "
              f"WHEN {uniform_sql(SPLIT)} < 0.9 THEN 'val' ELSE 'test' END")

EXCLUDE_UNCERTAIN_LABELS_SQL = """
SELECT id, title, type, content FROM articles
WHERE type IS NOT NULL AND type NOT IN ('political', 'unreliable')"""

COLLAPSE_FAKE_LABELS_SQL = f"SELECT id, title, type, content FROM ({_COLLAPSED_SQL})"

SPLIT_BY_FAKE_LABEL_SQL = f"""
SELECT id, title, type, content, CASE WHEN type = 'fake' THEN 'fake' ELSE 'other' END AS side
FROM ({_COLLAPSED_SQL}) WHERE type IS NOT NULL"""

BALANCE_CLASSES_SQL = f"""
SELECT id, title, type, content FROM (
    SELECT id, title, content,
           CASE WHEN type IN ({_FAKE_LIST}) THEN 'fake' ELSE type END AS type
    FROM articles WHERE type IS NOT NULL AND type NOT IN ('political', 'unreliable'))
WHERE type <> 'fake' OR {uniform_sql(BALANCE)} < 0.5"""

DEDUPLICATE_ARTICLES_SQL = _DEDUP_SQL.format(src="articles")

DROP_INCOMPLETE_ARTICLES_SQL = """
SELECT id, title, type, content FROM articles
WHERE title IS NOT NULL AND type IS NOT NULL AND content IS NOT NULL AND type <> 'unknown'"""

KEEP_BINARY_LABELS_SQL = f"""
SELECT id, title, type, content FROM ({_COLLAPSED_SQL}) WHERE type IN ('fake', 'reliable')"""

ASSIGN_SPLITS_SQL = f"""
SELECT id, title, content, {_SPLIT_SQL} AS split FROM ({DEDUPLICATE_ARTICLES_SQL})"""

SAMPLE_ROWS_SQL = f"""
SELECT id, title, type, content FROM ({DEDUPLICATE_ARTICLES_SQL})
WHERE {uniform_sql(SAMPLE)} < 0.05"""

SHUFFLE_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {uniform_sql(SHUFFLE)}, CAST(id AS HUGEINT),
       title NULLS FIRST, content NULLS FIRST) AS position, id, title
FROM ({DEDUPLICATE_ARTICLES_SQL})"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CAST(id AS HUGEINT), updated_at NULLS FIRST,
       title NULLS FIRST, content NULLS FIRST) AS INTEGER) AS position, id, title, type
FROM articles
ORDER BY position LIMIT 20"""

PREPARE_SPLITS_SQL = f"""
WITH balanced AS (
    SELECT id, title, type, content FROM (
        SELECT id, title, content,
               CASE WHEN type IN ({_FAKE_LIST}) THEN 'fake' ELSE type END AS type
        FROM articles WHERE type IS NOT NULL AND type NOT IN ('political', 'unreliable'))
    WHERE type <> 'fake' OR {uniform_sql(BALANCE)} < 0.5),
deduplicated AS ({_DEDUP_SQL.format(src="balanced")})
SELECT id, title, type, content, {_SPLIT_SQL} AS split FROM deduplicated
WHERE title IS NOT NULL AND type IS NOT NULL AND content IS NOT NULL AND type <> 'unknown'
  AND type IN ('fake', 'reliable')"""

SPLIT_CLASS_COUNTS_SQL = f"""
SELECT split, type, count(*) AS n FROM ({PREPARE_SPLITS_SQL}) GROUP BY split, type"""
