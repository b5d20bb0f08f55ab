"""Ordered numbering within groups, built to survive very large groups.

A group such as one team's season can hold a large share of all rows (a
touring team plays in every league). A plain ``row_number`` window over such a
group sorts it in a single task. The operators here avoid that:

* ``first_n`` filters on a rank, which Spark plans as a map-side partial
  top-n (``WindowGroupLimit``) before the shuffle, so at most n rows per map
  partition and group are shuffled.
* ``number_within`` and ``running_totals`` split each group into ordered
  buckets of the order key, number rows inside each bucket only, and turn the
  small table of the buckets' row counts into offsets.
* ``assign_ids`` gives gap-free ids over a global order the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distinct_by_key(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """Keeps one row per key value.

    For tables whose rows with equal keys are exact copies this removes the
    copies. It runs as a hash aggregate with a map-side partial step.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def first_n(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], n: int,
            unique: Sequence[str] | None = None, position: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (all rows of a shorter group),
    with their 1-based place in a column ``position`` if that is given.

    ``unique`` names columns that identify a row, such that copies of a row
    share them and the order: copies then count once and only one is kept.
    The rank filter is planned as a partial top-n on the map side, so a huge
    group is cut to n rows per map partition before it is shuffled.
    """
    if unique:
        named = [c for c in order if isinstance(c, str)]
        ranked = ranked_once(df, keys, [*order, *[c for c in unique if c not in named]], "_rank")
    else:
        ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*_cols(order))))
    ranked = ranked.where(F.col("_rank") <= F.lit(n))
    return ranked.withColumnRenamed("_rank", position) if position else ranked.drop("_rank")


def ranked_once(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], name: str) -> DataFrame:
    """Adds the 1-based place ``name`` of each row within its group and keeps one of
    the rows that are equal in ``order``, in the sort that ranks them."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumns({name: F.dense_rank().over(w), "_before": F.rank().over(w), "_row": F.row_number().over(w)})
            .where(F.col("_before") == F.col("_row")).drop("_before", "_row"))


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                  bucket: Column, name: str = "pos", copies: bool = False) -> DataFrame:
    """Adds the 1-based position ``name`` of each row within its group; with
    ``copies``, keeps one of the rows that are equal in ``order``.

    ``bucket`` must not decrease along ``order`` within a group (for example
    ``game_id div 4096`` when ordering by game id); it only affects how the
    work is split, never the result.
    """
    return running_totals(df, keys, order, bucket, (), name, copies=copies)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                   bucket: Column, sums: Sequence[str], position: str = "pos",
                   prefix: str = "cum_", copies: bool = False) -> DataFrame:
    """Adds the position of each row within its group and, for each column of
    ``sums``, its running total up to and including the row (NULL adds 0).

    With ``copies``, one of the rows that are equal in ``order`` is kept. They are
    found in the sort that numbers the rows, so that no task has to hold a table
    of all the rows it reads.
    """
    bucketed = [*keys, "_bucket"]
    rows = df.withColumn("_bucket", bucket).repartition(*bucketed)
    w = Window.partitionBy(*bucketed).orderBy(*_cols(order))
    rows = ranked_once(rows, bucketed, order, "_at") if copies else rows.withColumn("_at", F.row_number().over(w))
    counts = rows.groupBy(*bucketed).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.coalesce(F.col(s), F.lit(0))).alias(f"_s_{s}") for s in sums])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucketed, *[F.coalesce(F.sum(total).over(before), F.lit(0)).alias(name) for total, name in (
        ("_n", "_off"), *[(f"_s_{s}", f"_off_{s}") for s in sums])])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumns({f"{prefix}{s}": F.sum(F.coalesce(F.col(s), F.lit(0))).over(upto) for s in sums}) if sums else rows
    return within.join(offsets, bucketed).withColumns({
        position: (F.col("_off") + F.col("_at")).cast("int"),
        **{f"{prefix}{s}": F.col(f"_off_{s}") + F.col(f"{prefix}{s}") for s in sums},
    }).drop("_bucket", "_at", "_off", *[f"_off_{s}" for s in sums])


def assign_ids(df: DataFrame, bucket_cols: Sequence[str], order: Sequence[ColumnLike],
               name: str = "id", start: int = 1) -> DataFrame:
    """Gap-free ids ``start..start+n-1`` over the order (bucket_cols, *order).

    Rows are counted per bucket; a running sum over the small count table
    gives each bucket its offset, and rows are numbered inside their bucket.
    The ids do not depend on how the input is partitioned.
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_cols,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*bucket_cols).orderBy(*_cols(order))
    return (df.join(offsets, list(bucket_cols))
            .withColumn(name, (F.col("_off") + F.row_number().over(w) + F.lit(start - 1))
                        .cast("bigint"))
            .drop("_off"))


def ids_from_offsets(df: DataFrame, bucket_cols: Sequence[str], size_col: str,
                     name: str = "_off", start: int = 1) -> DataFrame:
    """For a table with one row per bucket and its row count ``size_col``,
    adds the id of the bucket's first row under a global order of the buckets."""
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(
        name, (F.coalesce(F.sum(size_col).over(before), F.lit(0)) + F.lit(start)).cast("bigint"))
