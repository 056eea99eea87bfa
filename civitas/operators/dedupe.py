"""De-duplication of re-sent export rows.

Every operator here is an aggregate, so Spark combines map-side before the
shuffle: a key that holds a large share of the rows is reduced to one row per
partition before it moves, and no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once."""
    return df.distinct()


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are copies of each other."""
    return df.dropDuplicates(list(keys))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
) -> DataFrame:
    """The row with the greatest ``newest_first`` values for each key.

    Implemented as ``max`` over a struct led by the ordering values, so ties
    are broken deterministically by the remaining columns and the aggregate is
    computed partially before the shuffle.  NULL ordering values lose.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_fields = [c.alias(f"_order_{i}") for i, c in enumerate(newest_first)]
    packed = F.struct(*order_fields, *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in others]).select(*df.columns)
