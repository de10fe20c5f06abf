"""Exact order statistics per group that stay parallel when one group is huge.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task,
and an exact ``percentile`` holds a group's values in one map. When one
dataset or tenant holds a third of all rows, that task becomes the job. The
helpers here range-partition by (group, order) instead, so a large group is
cut into many partitions; each partition computes its own running sums, and a
small table of per-partition totals turns them into group-wide values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quay.session import shared_root


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating nulls as equal; keeps the left copy of the key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], value: Column,
                out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows of the same group up to this one, in order.

    Rows are range-partitioned on (group, order); a window per (partition,
    group) gives local sums, and the totals of earlier partitions of the same
    group are added from a table with one row per (partition, group).

    The partitioned rows are checkpointed with their partition id before both
    uses: range bounds come from sampling and adaptive execution may coalesce
    partitions, so two evaluations could otherwise disagree on which rows share
    a partition.
    """
    shared_root(df.sparkSession)
    ranged = (df.withColumn("_val", value)
              .repartitionByRange(*group_cols, *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    w = (Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("_val").over(w))
    totals = ranged.groupBy("_pid", *group_cols).agg(F.sum("_val").alias("_total"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group_cols,
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    out = null_safe_join(local, offsets, ["_pid", *group_cols])
    return out.withColumn(out_col, F.col("_local") + F.col("_offset")).drop("_val", "_pid", "_local", "_offset")


def group_rank(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], out_col: str = "rank") -> DataFrame:
    """Row number (from 1) within each group in the given order, without a one-task-per-group window."""
    return running_sum(df, group_cols, order_cols, F.lit(1).cast("bigint"), out_col)


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Exact median of non-null ``value_col`` per group: the mean of the middle two for even counts."""
    v = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = v.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    ranked = group_rank(v, group_cols, ["_v"], "_rank")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = null_safe_join(ranked, counts, group_cols).filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(*group_cols).agg(F.avg("_v").alias(out_col))


def consecutive_gaps(df: DataFrame, group_cols: list[str], ts_col: str) -> DataFrame:
    """Gaps (``gap_micros``) between consecutive rows of each group, ordered by ``ts_col``.

    The rows should already be distinct on (group, ts) when gaps between
    distinct values are wanted.
    """
    ranked = group_rank(df.select(*group_cols, ts_col), group_cols, [ts_col], "_rank")
    prev = ranked.select(*group_cols, (F.col("_rank") + 1).alias("_rank"), F.col(ts_col).alias("_prev"))
    j = null_safe_join(ranked, prev, [*group_cols, "_rank"])
    return j.select(*group_cols, ts_col,
                    (F.unix_micros(F.col(ts_col)) - F.unix_micros(F.col("_prev"))).alias("gap_micros"))
