"""The stored predictions table: append, read back, and keyed upserts.

The store is any ``DataFrameWriter`` format; Parquet is the default. Appends add files and
never rewrite earlier ones. A keyed upsert writes a new table version in which each key keeps
only its newest row, and readers switch to it only once it is complete
(``credence.sources.versioned``). The keyed store is divided by a hash of the key, so an upsert or
a lookup of a few rows touches few files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from credence.operators.keyed import keep_first, nulls_last
from credence.session import path_exists
from credence.sources import versioned
from credence.sources.tables import PREDICTION_COLUMNS, PREDICTIONS_SCHEMA

N_BUCKETS = 64


def as_prediction_rows(scored: DataFrame, run_id: int, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Scored article rows (id, title, type, content, label, probability, prediction) in the
    stored layout, followed by ``extra`` columns. ``pred_id`` is a 63-bit hash of the run and the
    article's identity."""
    pred_id = F.xxhash64(F.lit(run_id), F.col("id"), F.col("title"), F.col("content"))
    return scored.select(
        pred_id.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("pred_id"),
        F.lit(run_id).cast("long").alias("run_id"), F.col("id").alias("article_id"),
        "title", "type", "content", F.col("label").cast("double"),
        F.col("prediction").cast("double"), F.round(F.col("probability"), 4).alias("probability"),
        F.current_timestamp().alias("scored_at"), *extra)


def create_predictions_table(spark: SparkSession, path: str, fmt: str = "parquet",
                             **options) -> None:
    """Create an empty predictions table at ``path`` if nothing is there yet."""
    if not path_exists(spark, path):
        (spark.createDataFrame([], PREDICTIONS_SCHEMA).write.format(fmt).options(**options)
         .mode("ignore").save(path))


def append_predictions(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append rows to the predictions table, keeping every earlier row."""
    df.select(*PREDICTION_COLUMNS).write.format(fmt).options(**options).mode("append").save(path)


def read_predictions(spark: SparkSession, path: str, fmt: str = "parquet",
                     **options) -> DataFrame:
    """The whole predictions table, with no filter or order."""
    reader = spark.read.format(fmt).options(**options)
    if fmt == "parquet":
        reader = reader.schema(PREDICTIONS_SCHEMA)
    return reader.load(path).select(*PREDICTION_COLUMNS)


def _bucket(key: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(n_buckets)).cast("int")


def _read_buckets(spark: SparkSession, places: Iterable[Row]) -> DataFrame:
    paths = [f"{place.folder}/bucket={place.bucket}" for place in places]
    reader = spark.read.schema(PREDICTIONS_SCHEMA)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], PREDICTIONS_SCHEMA)


def _places(spark: SparkSession, root: str) -> list[Row]:
    """The folder, number and number of all buckets, for each bucket that has rows."""
    places = versioned.read_current(spark, f"{root.rstrip('/')}/places")
    return [] if places is None else places.collect()  # a row for each bucket


def upsert_predictions(spark: SparkSession, updates: DataFrame, root: str,
                       key: tuple[str, ...] = ("pred_id",), n_buckets: int = N_BUCKETS) -> DataFrame:
    """Write ``updates`` into the keyed store at ``root``: a row replaces any stored row with
    the same key. Within ``updates`` the latest ``scored_at`` wins per key.

    The store is divided into buckets by a hash of the key. Only the buckets of the updated keys are
    written anew; the new version refers to the others where they are. The previous version stays
    readable until the new one is complete. Returns the new version. ``n_buckets`` counts when the store
    is created; choose it so that a task can write a bucket.
    """
    current = _places(spark, root)
    n_buckets = current[0].n_buckets if current else n_buckets
    fresh = updates.select(*PREDICTION_COLUMNS)
    touched = {row[0] for row in fresh.select(_bucket(key, n_buckets)).distinct().collect()}
    latest = keep_first(fresh, list(key), nulls_last(-F.unix_micros(F.col("scored_at"))))
    stored = _read_buckets(spark, (place for place in current if place.bucket in touched))
    merged = stored.join(latest.select(*key), list(key), "left_anti").select(*PREDICTION_COLUMNS).unionByName(latest)
    folder = f"{root.rstrip('/')}/buckets/{uuid.uuid4().hex}"
    merged.withColumn("bucket", _bucket(key, n_buckets)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
    places = [tuple(place) for place in current if place.bucket not in touched]
    places += [(folder, bucket, n_buckets) for bucket in sorted(touched)]
    versioned.write_version(spark.createDataFrame(places, "folder string, bucket int, n_buckets int").coalesce(1),
                            f"{root.rstrip('/')}/places")
    return read_keyed_predictions(spark, root)


def read_keyed_predictions(spark: SparkSession, root: str, pred_ids: Sequence[int] | None = None) -> DataFrame:
    """The rows of a keyed store, all or those with the given ids; then only the ids' buckets are read.
    Ids can be looked up in stores that are keyed by pred_id."""
    places = _places(spark, root)
    if pred_ids is None or not places:
        return _read_buckets(spark, places)
    ids = spark.createDataFrame([(int(i),) for i in pred_ids], "pred_id bigint")
    wanted = {row[0] for row in ids.select(_bucket(["pred_id"], places[0].n_buckets)).distinct().collect()}
    return _read_buckets(spark, (place for place in places if place.bucket in wanted)).where(
        F.col("pred_id").isin([int(i) for i in pred_ids]))


# --- The stores' contents after the publishing jobs, stated in SQL for DuckDB. ---

_COLUMNS = ", ".join(PREDICTION_COLUMNS)

# Two appends of every stored prediction.
PUBLISH_PREDICTIONS_SQL = (f"SELECT {_COLUMNS} FROM predictions "
                           f"UNION ALL SELECT {_COLUMNS} FROM predictions")

# A keyed store of the predictions: rows equal in pred_id are copies, so one of each.
UPSERT_PREDICTIONS_SQL = f"SELECT DISTINCT {_COLUMNS} FROM predictions"
