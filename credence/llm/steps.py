"""Small helpers shared by the operators: written intermediate tables and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.session import fresh_folder

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read back from a new Parquet table in the shared workspace.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, packed: DataFrame | None = None) -> DataFrame:
    """Mark a written, narrow table for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    A larger one is returned as it is, and Spark joins it by a shuffle. Where ``df`` packs the rows of
    another table into arrays, give that table as ``packed``: its rows are then counted.
    """
    counted = df if packed is None else packed
    return F.broadcast(df) if counted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``. NULL counts as ''."""
    ident = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(ident.cast("string"), F.lit(""))) % folds
