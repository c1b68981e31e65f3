"""Keep one row per key, chosen by an ordering, as one partial-and-final aggregate.

``keep_first`` is ``dropDuplicates`` with a defined winner. It is a single ``min`` over a struct
of the ordering keys followed by the row, so map tasks combine rows before the shuffle: a key
held by a third of the table sends one row per map task, not a third of the table, to one
reducer. NULL keys group together.

The struct buffer makes Spark aggregate by sorting on the keys. A 64-bit hash of the keys is
added as the leading grouping key: the groups are unchanged (the hash is a function of the
keys), but the sort then compares fixed-width prefixes instead of long texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "__best"
_ROW = "__row"
_HASH = "__key_hash"


def nulls_first(col: Column) -> list[Column]:
    """Sort keys for ascending order with NULL first, usable inside a struct minimum."""
    return [col.isNotNull(), col]


def nulls_last(col: Column) -> list[Column]:
    """Sort keys for ascending order with NULL last, usable inside a struct minimum."""
    return [col.isNull(), col]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per distinct ``keys``: the row smallest in ``order`` (ascending, field by field).

    Rows equal in every ordering key are broken by the rest of the row, so the result is
    deterministic. ``extra_aggs`` are further aggregates over each key's rows.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"__k{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordering, F.struct(*payload).alias(_ROW))).alias(_BEST)
    hashed = df.withColumn(_HASH, F.xxhash64(*[F.col(k) for k in keys]))
    grouped = hashed.groupBy(_HASH, *keys).agg(best, *extra_aggs).drop(_HASH)
    extra_names = [c for c in grouped.columns if c not in (*keys, _BEST)]
    columns = [F.col(c) if c in keys else F.col(f"{_BEST}.{_ROW}.{c}").alias(c)
               for c in df.columns]
    return grouped.select(*columns, *extra_names)
