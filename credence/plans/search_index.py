"""An index for substring search: which files of a predictions store can hold a term.

The store keeps predictions in files of similar titles, so the repeated scores of one article share a
file. For every three-byte piece of text (``functions.trigrams``) the index lists the files that have it.
A search reads only files that have all pieces of its term, then compares the text itself. Terms under
three bytes have no such piece and read every file.

New predictions are added as a further batch with files and index entries of their own; searches see a
batch once it is complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credence.functions.trigrams import N_TRIGRAMS, text_slices, trigrams, trigrams_by_row
from credence.plans.explore import matches, searched_text
from credence.sources import batches
from credence.sources.tables import PREDICTION_COLUMNS, PREDICTIONS_SCHEMA

ROWS, ENTRIES = "rows", "trigrams"
ROWS_PER_FILE = 50_000
# A term that more files can hold is looked for in all of them.
MAX_NAMED_FILES = 10_000

_FILE = T.StructField("file", T.StringType())
_ENTRIES_SCHEMA = T.StructType([T.StructField("trigram", T.IntegerType()), _FILE])


def _entries(rows: DataFrame) -> DataFrame:
    """Each trigram of the searched text with each file that has it."""
    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            files = part.column(0).dictionary_encode()
            numbers = files.indices.to_numpy()
            for number in np.unique(numbers).tolist():
                has = np.zeros(N_TRIGRAMS, bool)
                for _, texts in text_slices(part.column(1).filter(pa.array(numbers == number))):
                    has[trigrams_by_row(texts)[1]] = True
                found = np.flatnonzero(has).astype(np.int32)
                yield pa.record_batch([pa.array(found), pa.repeat(files.dictionary[number], len(found))], ["trigram", "file"])

    return rows.select("file", searched_text("all")).mapInArrow(find, _ENTRIES_SCHEMA).distinct()


def add_to_index(predictions: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store ``predictions`` under ``root`` as a new batch and index them."""
    spark = predictions.sparkSession
    done = batches.committed(spark, root)
    batch, attempt = f"{0 if done is None else done.count():08d}", batches.new_attempt()
    n_files = max(1, math.ceil(predictions.count() / rows_per_file))
    spread = predictions.select(*PREDICTION_COLUMNS).repartitionByRange(n_files, "title", "article_id", "pred_id")
    name = F.concat(F.lit(f"{batch}-{attempt[:8]}-"), F.spark_partition_id())
    path = batches.data_path(root, batch, attempt, ROWS)
    spread.withColumn("file", name).write.partitionBy("file").parquet(path)
    stored = spark.read.schema(T.StructType([*PREDICTIONS_SCHEMA, _FILE])).parquet(path)
    entries = _entries(stored).repartitionByRange("trigram", "file").sortWithinPartitions("trigram", "file")
    batches.write_attempt(entries, root, batch, attempt, ENTRIES)
    batches.commit(spark, root, batch, attempt)


def files_with(spark: SparkSession, root: str, term: str | None) -> list[str] | None:
    """The files that can hold a term; None if that may be any, or more than ``MAX_NAMED_FILES``."""
    lowered = spark.range(1).select(F.lower(F.lit(term or "")).alias("term"))
    pieces = lowered.select(trigrams(F.col("term"))).first()[0]
    if not pieces:
        return None
    entries = batches.read_committed(spark, root, _ENTRIES_SCHEMA, ENTRIES)
    found = entries.where(F.col("trigram").isin(pieces)).groupBy("file").count().where(F.col("count") == len(pieces))
    names = [row.file for row in found.limit(MAX_NAMED_FILES + 1).collect()]
    return names if len(names) <= MAX_NAMED_FILES else None


def search(spark: SparkSession, root: str, term: str | None, scope: str = "all") -> DataFrame:
    """The stored predictions that contain ``term``, ignoring case, in their text or (``scope`` title) title."""
    names = files_with(spark, root, term)
    rows = batches.read_committed(spark, root, T.StructType([*PREDICTIONS_SCHEMA, _FILE]), ROWS)
    if names is not None:
        rows = rows.where(F.col("file").isin(names))
    return rows.where(matches(term, scope)).select(*PREDICTION_COLUMNS)
