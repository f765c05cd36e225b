"""Ordered per-group computations that stay parallel when one group is huge.

A window partitioned by member alone sends all of a member's rows to one
task. One member may hold a large share of all transactions, so these
operators split each group into ordered chunks (``bucket``, e.g. the hour of
the timestamp, which never decreases along the order):

1. the ordered computation runs inside each (group, chunk) partition;
2. each chunk is summarised by one row (its total, its maximum or its last
   row) with a partially aggregated group-by;
3. a window over the small chunk summaries carries the state of all earlier
   chunks of the group;
4. that carried state is joined back on (group, chunk) and combined.

The result equals the plain window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_chunk"


def hour_chunk(ts: str) -> Column:
    """Chunk ordered rows by the hour of their timestamp."""
    return F.date_trunc("hour", F.col(ts))


def _carry(df: DataFrame, by: Sequence[str], summary: Column, name: str, combine: str) -> DataFrame:
    totals = df.groupBy(*by, _BUCKET).agg(summary.alias(name))
    earlier = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    if combine == "sum":
        carried = F.sum(name).over(earlier)
    elif combine == "max":
        carried = F.max(name).over(earlier)
    elif combine == "last":
        carried = F.lag(name).over(Window.partitionBy(*by).orderBy(_BUCKET))
    else:
        raise ValueError(combine)
    return totals.select(*by, _BUCKET, carried.alias(f"{name}_before"))


def running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, out: str, bucket: Column
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to and including this row."""
    d = df.withColumn("_v", value).withColumn(_BUCKET, bucket)
    inside = Window.partitionBy(*by, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = d.withColumn("_within", F.sum("_v").over(inside))
    carried = _carry(d, by, F.sum("_v"), "_tot", "sum")
    joined = within.join(carried, [*by, _BUCKET], "left")
    total = F.col("_within") + F.coalesce(F.col("_tot_before"), F.lit(0))
    return joined.withColumn(out, total).drop("_v", _BUCKET, "_within", "_tot_before")


def running_max(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, out: str, bucket: Column
) -> DataFrame:
    """Add ``out`` = maximum of ``value`` over the group's rows up to and including this row."""
    d = df.withColumn("_v", value).withColumn(_BUCKET, bucket)
    inside = Window.partitionBy(*by, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = d.withColumn("_within", F.max("_v").over(inside))
    carried = _carry(d, by, F.max("_v"), "_mx", "max")
    joined = within.join(carried, [*by, _BUCKET], "left")
    best = F.greatest(F.col("_within"), F.col("_mx_before"))
    return joined.withColumn(out, best).drop("_v", _BUCKET, "_within", "_mx_before")


def previous_value(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column
) -> DataFrame:
    """Add ``out`` = ``value`` of the group's previous row in ``order`` (NULL for the first row)."""
    d = df.withColumn(_BUCKET, bucket)
    inside = Window.partitionBy(*by, _BUCKET).orderBy(*order)
    within = d.withColumn("_prev", F.lag(value).over(inside)).withColumn("_first", F.row_number().over(inside) == 1)
    last_row = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_value")))
    carried = _carry(d, by, last_row, "_last", "last")
    joined = within.join(carried, [*by, _BUCKET], "left")
    prev = F.when(F.col("_first"), F.col("_last_before._value")).otherwise(F.col("_prev"))
    return joined.withColumn(out, prev).drop(_BUCKET, "_prev", "_first", "_last_before")
