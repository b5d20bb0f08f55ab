"""Running totals within groups that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 10


def total_before(df: DataFrame, keys: Sequence[str], order: str, amount: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows of the same group that
    stand before the row in ``order``, a column of evenly spread 64-bit hashes.

    Each group is cut into ranges of the hash. The sums of the ranges, a small
    table, give every range its start, and rows are ordered within their range
    only, so that a large group spreads over many tasks. Keys must not be null.
    """
    cut = df.withColumn("_range", F.shiftright(order, 64 - _BUCKET_BITS)).withColumn("_amount", amount)
    sums = cut.groupBy(*keys, "_range").agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return cut.join(starts, [*keys, "_range"]).withColumn(
        name, F.col("_start") + F.coalesce(F.sum("_amount").over(before), F.lit(0))).drop("_range", "_amount", "_start")
