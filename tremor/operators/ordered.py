"""Running aggregates over an order that a hot group cannot stall.

A window partitioned by a key sends every row of that key to one task; if one
event id holds a third of the topic, that task does a third of the work.
`running_aggregate` instead range-partitions the rows by (group, order), so
Spark's sampled range bounds cut a hot group into many slices of equal
size.  Each task aggregates its own slice, and a small table of per-slice
totals (one row per slice and group) carries the running value across slice
boundaries.  For a global order with no group, that table has one row per
partition, which is a proven bound, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.session import partition_count

_PART = "_range_part"
_LOCAL = "_local_agg"
_TOTAL = "_part_total"
_CARRY = "_carry_in"

_AGGS = {"max": F.max, "sum": F.sum}


def _combine(how: str, local: Column, carry: Column) -> Column:
    if how == "max":
        return F.greatest(local, carry)
    return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))


def running_aggregate(
    df: DataFrame,
    order_by: list[str],
    value: str,
    how: str,
    out: str,
    group_by: list[str] | tuple[str, ...] = (),
    exclusive: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column `out`: the `how` ("max" or "sum") of `value` over the rows of
    the same group that come before each row in `order_by` (and the row
    itself unless `exclusive`).  `order_by` must order rows of a group totally.

    The range-partitioned rows are written to the session's checkpoint
    folder once, so both branches see the same slice numbers even if a task
    is retried on another machine.
    """
    if how not in _AGGS:
        raise ValueError(f"how must be one of {sorted(_AGGS)}")
    group_by = list(group_by)
    agg = _AGGS[how]
    n = num_partitions or partition_count(df)
    keys = group_by + list(order_by)
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    frame_end = -1 if exclusive else Window.currentRow
    local_window = (
        Window.partitionBy(_PART, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local = ranged.withColumn(_LOCAL, agg(value).over(local_window))

    totals = ranged.groupBy(_PART, *group_by).agg(agg(value).alias(_TOTAL))
    # At most one row per range slice for each group, so no group here is large.
    carry_window = (
        Window.partitionBy(*group_by)
        .orderBy(_PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = totals.withColumn(_CARRY, agg(_TOTAL).over(carry_window)).drop(_TOTAL)
    if not group_by:
        carry = F.broadcast(carry)
    joined = local.join(carry, [_PART, *group_by], "left")
    return joined.withColumn(out, _combine(how, F.col(_LOCAL), F.col(_CARRY))).drop(
        _PART, _LOCAL, _CARRY
    )
