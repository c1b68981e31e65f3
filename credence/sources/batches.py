"""Append-only outputs written in batches, each batch taken exactly once.

An output folder holds ``data/batch=<b>/attempt=<a>/`` (the rows of one attempt at batch
``b``) and ``commits/batch=<b>/attempt=<a>/`` (written only after the data). Readers take, for
each committed batch, its smallest committed attempt and nothing else. A batch that failed
part-way leaves an uncommitted attempt that readers ignore; running the batch again writes a
new attempt; a batch already committed is not written again. Nothing is deleted.

Several outputs can share one commit record (as feed ingestion does for its corpus rows and
its quarantine): write every output's attempt first, then commit once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.session import path_exists

COMMITS = "commits"
# Batch and attempt folder names are read as text (never inferred as numbers).
_LOCATION = [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())]
_COMMIT_SCHEMA = T.StructType([T.StructField("attempt_id", T.StringType()), *_LOCATION])


def _with_location(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *_LOCATION])


def new_attempt() -> str:
    return uuid.uuid4().hex


def data_path(root: str, batch: str, attempt: str, table: str = "data") -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch}/attempt={attempt}"


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """(batch, attempt) of the attempt that counts for each committed batch."""
    path = f"{root.rstrip('/')}/{COMMITS}"
    if not path_exists(spark, path):
        return None
    commits = spark.read.schema(_COMMIT_SCHEMA).parquet(path)
    return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def is_committed(spark: SparkSession, root: str, batch: str) -> bool:
    return path_exists(spark, f"{root.rstrip('/')}/{COMMITS}/batch={batch}")


def write_attempt(df: DataFrame, root: str, batch: str, attempt: str,
                  table: str = "data") -> None:
    df.write.mode("errorifexists").parquet(data_path(root, batch, attempt, table))


def commit(spark: SparkSession, root: str, batch: str, attempt: str) -> None:
    """Record ``attempt`` as the rows of ``batch``; call after every output is written."""
    (spark.createDataFrame([(attempt,)], "attempt_id string")
     .write.mode("errorifexists")
     .parquet(f"{root.rstrip('/')}/{COMMITS}/batch={batch}/attempt={attempt}"))


def write_batch(df: DataFrame, root: str, batch: str) -> bool:
    """Write ``df`` as batch ``batch`` unless it is committed already; True when written."""
    spark = df.sparkSession
    if is_committed(spark, root, batch):
        return False
    attempt = new_attempt()
    write_attempt(df, root, batch, attempt)
    commit(spark, root, batch, attempt)
    return True


def read_committed(spark: SparkSession, root: str, schema: T.StructType,
                   table: str = "data") -> DataFrame:
    """Rows of every committed batch (an empty frame before the first commit)."""
    chosen = committed(spark, root)
    path = f"{root.rstrip('/')}/{table}"
    if chosen is None or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_location(schema)).parquet(path)
    return rows.join(chosen, ["batch", "attempt"], "left_semi").select(*schema.fieldNames())


def latest_committed(spark: SparkSession, root: str, schema: T.StructType,
                     table: str = "data") -> DataFrame:
    """Rows of the highest committed batch only (for outputs that rewrite a whole table each
    batch). Batch names must sort in batch order."""
    chosen = committed(spark, root)
    if chosen is None:
        return spark.createDataFrame([], schema)
    last = chosen.orderBy(F.col("batch").desc()).limit(1)
    rows = spark.read.schema(_with_location(schema)).parquet(f"{root.rstrip('/')}/{table}")
    return rows.join(last, ["batch", "attempt"], "left_semi").select(*schema.fieldNames())
