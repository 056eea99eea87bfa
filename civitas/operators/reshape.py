"""Wide and long reshaping without extra jobs.

Unpivoting is a narrow ``Expand``-style projection.  Pivoting names its
values up front, so Spark never runs a separate job to discover them, and it
refuses duplicate cells instead of silently aggregating them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_long(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """Wide to long: one row per id and value column; NULL values stay as rows."""
    return df.unpivot(list(ids), list(values), key_col, value_col)


def unpivot_pairs(
    df: DataFrame,
    ids: Sequence[str],
    cells: dict[str, dict[str, Column]],
    key_col: str = "key",
) -> DataFrame:
    """Wide to long with several measures per key.

    ``cells`` maps each key text to a dict of output column -> expression; all
    dicts must have the same output columns.  Built as ``inline`` over an array
    of structs, so it is one narrow projection.
    """
    structs = [
        F.struct(F.lit(key).alias(key_col), *[expr.alias(name) for name, expr in measures.items()])
        for key, measures in cells.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def pivot_wide(
    df: DataFrame,
    ids: Sequence[str],
    key_col: str,
    value_col: str,
    keys: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Long to wide over the named ``keys``; a repeated cell raises an error.

    Missing cells are NULL.  Output columns are ``names`` (default: the keys).
    """
    names = list(names or keys)
    aggs = []
    for key, name in zip(keys, names):
        hit = F.col(key_col) == F.lit(key)
        cell_count = F.count(F.when(hit, F.lit(1)))
        aggs.append(
            F.when(
                cell_count <= 1, F.max(F.when(hit, F.col(value_col)))
            ).otherwise(F.raise_error(F.lit(f"pivot_wide: repeated cell for {key!r}"))).alias(name)
        )
    return df.where(F.col(key_col).isin(list(keys))).groupBy(*ids).agg(*aggs)
