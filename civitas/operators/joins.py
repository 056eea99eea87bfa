"""Join helpers with the semantics the analyses rely on.

Lookup tables (crosswalks, outlines) are joined with plain equi-joins: Spark
broadcasts them when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise, and adaptive execution revises that choice at run time.  One-row
tables are broadcast by hint, since their size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on shared ``keys`` where NULL keys match each other.

    The left key columns are kept under their names.
    """
    keys = list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def attach_single_row(df: DataFrame, one_row: DataFrame, what: str = "lookup") -> DataFrame:
    """Attach the columns of a table that must have exactly one row.

    The row count is checked inside the plan: the job fails at run time with a
    clear message unless exactly one row matched, without collecting anything
    to the driver.
    """
    checked = one_row.agg(
        F.count(F.lit(1)).alias("_single_rows"),
        *[F.first(c).alias(c) for c in one_row.columns],
    )
    # A filter is never pruned, so the check runs even if no column is used.
    exactly_one = F.when(F.col("_single_rows") == 1, F.lit(True)).otherwise(
        F.raise_error(
            F.concat(F.lit(f"{what}: expected exactly one row, found "), F.col("_single_rows").cast("string"))
        )
    )
    return df.crossJoin(F.broadcast(checked)).where(exactly_one).drop("_single_rows")
