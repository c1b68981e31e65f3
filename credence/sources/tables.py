"""Reading the project's tables by name from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table (a file or a folder of part files). Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw corpus columns, all nullable text, in the order the scraped CSV corpus delivers them.
CORPUS_COLUMNS = ("id", "domain", "type", "url", "content", "scraped_at", "inserted_at",
                  "updated_at", "title", "authors", "keywords", "meta_keywords",
                  "meta_description", "tags", "summary", "source")

CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CORPUS_COLUMNS])

# Columns of the stored predictions table.
PREDICTION_COLUMNS = ("pred_id", "run_id", "article_id", "title", "type", "content", "label",
                      "prediction", "probability", "scored_at")

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

NEW_ARTICLES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("domain", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
])

FACT_CHECKS_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("verdict", T.StringType()),
])

SAVED_SEARCHES_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("sort_key", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "articles": CORPUS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "new_articles": NEW_ARTICLES_SCHEMA,
    "fact_checks": FACT_CHECKS_SCHEMA,
    "saved_searches": SAVED_SEARCHES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
