"""A stored, deduplicated set of articles that grows with every feed.

``deduplicate_articles`` compares all articles with each other. Here, each (title, content) pair is stored
under its SHA-256 digest with the article that stands for it. A feed is compared with the digests, ids and
types of the store, never with its text, and adds only rows with new text or a smaller id than the
stored one. Rows are only appended, so a replaced article stays until readers choose the smaller one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.text import numeric_id_order, pair_digest
from credence.operators.keyed import keep_first, nulls_first
from credence.plans.prepare import ARTICLE_COLUMNS, deduplicate_articles
from credence.sources import batches

_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("digest", *ARTICLE_COLUMNS)])


def _order() -> list[Column]:
    """The order of ``deduplicate_articles``, down to the last difference between two rows."""
    return [*numeric_id_order(F.col("id")), *nulls_first(F.col("type")), F.col("id")]


def add_articles(articles: DataFrame, root: str) -> None:
    """Add the articles that the store at ``root`` lacks or that take the place of a stored one.

    Adding articles again, or after a run that failed, changes nothing.
    """
    spark = articles.sparkSession
    new = deduplicate_articles(articles.select(*ARTICLE_COLUMNS)).withColumn("digest", pair_digest(F.col("title"), F.col("content")))
    stored = batches.read_committed(spark, root, _SCHEMA).groupBy("digest").agg(F.min(F.struct(*_order())).alias("__stored"))
    better = F.col("__stored").isNull() | (F.struct(*_order()) < F.col("__stored"))
    batches.write_batch(new.join(stored, "digest", "left").where(better).select(*_SCHEMA.names), root, uuid.uuid4().hex)


def distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    """One article for each title and content added so far: what ``deduplicate_articles`` gives for all of them."""
    return keep_first(batches.read_committed(spark, root, _SCHEMA), ["digest"], _order()).select(*ARTICLE_COLUMNS)
