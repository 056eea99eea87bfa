"""Ordering operators: positions, running totals and per-group top-n.

A window with no partition key moves every row into one task, and one keyed by
a large group moves that group there.  :func:`sequence` therefore deals rows
into ranges of the order, saves them, numbers each range by itself and adds the
counts and sums of the ranges before it.  It works the same way at every size;
the number of ranges follows ``spark.sql.shuffle.partitions`` and adaptive
execution, which joins small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.operators.joins import join_null_safe
from civitas.sources.sinks import checkpoint_table


def sequence(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    running: Column | None = None,
    position_col: str = "position",
    running_col: str = "running",
    total_col: str = "total",
) -> DataFrame:
    """Number rows 1.. in ``order_by`` order within ``partition_by`` groups.

    With ``running``, ``running_col`` gets the running sum through each row and
    ``total_col`` the group's sum; both are exact for decimals.  NULL group keys
    form a group.  Rows that are equal in ``order_by`` share a range, so give an
    order that tells rows apart.
    """
    groups = list(partition_by)
    saved = checkpoint_table(df.repartitionByRange(*groups, *order_by).withColumn("_range", F.spark_partition_id()))
    keys = [*groups, "_range"]
    local = Window.partitionBy(*keys).orderBy(*order_by)
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)

    # One row for each range and each group in it.
    value = F.lit(None).cast("double") if running is None else running
    ranges = saved.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    ranges = ranges.select(
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_sum").over(before).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy(*groups)).alias("_sum_all"),
    )
    out = saved.withColumn(position_col, F.row_number().over(local))
    if running is not None:
        out = out.withColumn(running_col, F.sum(running).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Without groups there are only as many rows as ranges.
    out = join_null_safe(out, ranges if groups else F.broadcast(ranges), keys)
    out = out.withColumn(position_col, F.col(position_col) + F.col("_n_before"))
    if running is not None:
        both = F.col(running_col) + F.col("_sum_before")
        out = out.withColumns({
            running_col: F.coalesce(both, running_col, "_sum_before"),
            total_col: F.col("_sum_all"),
        })
    return out.drop("_range", "_n_before", "_sum_before", "_sum_all")


def number_rows(df: DataFrame, order_by: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1.. in ``order_by`` order."""
    return sequence(df, order_by, position_col=position_col)


def top_n_with_ties(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + number of larger ``value`` in the group) is <= n.

    Ties are kept, so a group can return more than ``n`` rows.  Rows with a
    NULL ``value`` are never kept and do not count as larger.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn(rank_col, F.rank().over(w).cast("long"))
        .where(F.col(rank_col) <= n)
    )


def order_positions(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    position_col: str = "position",
) -> DataFrame:
    """Row number per group for groups of bounded size (a few hundred rows)."""
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(position_col, F.row_number().over(w).cast("long"))


def group_medians(df: DataFrame, by: Sequence[str], value: str, key: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group, with the group's rows as ``n``; the mean of the middle two for an even number.

    Rows are numbered by :func:`sequence`, so a group of any size is spread over
    many tasks, where ``median`` would hold its values in one.  ``key`` tells
    rows apart, and ``value`` has no NULLs.
    """
    numbered = sequence(df.select(*by, key, value), [F.col(value), F.col(key)], by)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    middle = join_null_safe(numbered, sizes, by).where(F.col("position").isin(F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2)))
    return middle.groupBy(*by).agg(F.avg(value).alias(out), F.first("n").alias("n"))
