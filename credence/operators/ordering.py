"""Global positions and running sums without gathering a table into one task.

A window with no ``PARTITION BY`` (``row_number() OVER (ORDER BY ...)``) sends every row to a
single task. ``running_sums`` computes the same values in two levels instead:

1. range-partition the rows on the ordering keys (Spark samples the keys to balance the
   ranges) and tag each row with its range partition;
2. checkpoint that table, so the partition tags stay fixed if a stage is recomputed;
3. take running sums inside each range partition (a window whose groups are one range each),
   and the totals of each range partition (one row per partition);
4. offset each range by the sum of the ranges before it, from the small totals table.

Every step is bounded by a range partition's size or by the number of partitions. Requires
``spark.checkpoint.dir`` (see ``credence.session.ensure_checkpoint_dir``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.session import ensure_checkpoint_dir

_PART = "__range_part"
_TAG = "__row_tag"
_VALUE = "__running_value"
_LOCAL = "__running_local"
_TOTAL = "__running_total"
_OFFSET = "__running_offset"
# Spark's increasing ids hold the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def running_sums(df: DataFrame, values: Mapping[str, Column], order: Sequence[Column],
                 partition: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """Add a column for each of ``values``: its sum over rows before (and, if ``inclusive``, at)
    each row in ``order``, restarting for each combination of ``partition`` columns.

    ``order`` should be a total order within each group; rows tied on it are summed in an
    arbitrary but fixed order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    part_cols = [F.col(c) for c in partition]
    # A unique tag ends the order, so rows tied on ``order`` (such as repeated copies of one
    # row) can still be spread over several ranges instead of landing in one.
    full_order = [*order, F.col(_TAG)]
    ordered = (df.withColumns({_VALUE + name: value for name, value in values.items()})
               .withColumn(_TAG, F.monotonically_increasing_id())
               .repartitionByRange(*part_cols, *full_order)
               .withColumn(_PART, F.spark_partition_id())
               .checkpoint(eager=True))
    last = Window.currentRow if inclusive else -1
    local_frame = (Window.partitionBy(_PART, *partition).orderBy(*full_order)
                   .rowsBetween(Window.unboundedPreceding, last))
    with_local = ordered.withColumns({
        _LOCAL + name: F.coalesce(F.sum(_VALUE + name).over(local_frame), F.lit(0)) for name in values})
    totals = ordered.groupBy(_PART, *partition).agg(*(F.sum(_VALUE + name).alias(_TOTAL + name) for name in values))
    prior_frame = (Window.partitionBy(*partition).orderBy(_PART)
                   .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_PART, *partition, *(
        F.coalesce(F.sum(_TOTAL + name).over(prior_frame), F.lit(0)).alias(_OFFSET + name) for name in values))
    if not partition:
        # One row per range partition: a size bounded by the partition count.
        offsets = F.broadcast(offsets)
    joined = with_local.join(offsets, on=[_PART, *partition], how="inner")
    return joined.select(*df.columns, *((F.col(_OFFSET + name) + F.col(_LOCAL + name)).alias(name) for name in values))


def with_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows 1..n in ``order``, as a BIGINT column. Rows tied on ``order`` are numbered in an arbitrary
    but fixed order.

    The rows are shuffled once: sorted range partitions already hold their rows in place, so each row's
    number is its place in its partition plus the rows of the partitions before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    full_order = [*order, F.col(_TAG)]
    placed = (df.withColumn(_TAG, F.monotonically_increasing_id())
              .repartitionByRange(*full_order).sortWithinPartitions(*full_order)
              .withColumn(_TAG, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part, place = F.shiftright(_TAG, _PLACE_BITS), F.col(_TAG).bitwiseAND((1 << _PLACE_BITS) - 1)
    sizes = placed.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_TOTAL))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum(_TOTAL).over(before), F.lit(0)).alias(_OFFSET))
    return (placed.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
            .withColumn(out, F.col(_OFFSET) + place + 1).drop(_PART, _TAG, _OFFSET))
