"""Column verbs: choose, drop, rename and rewrite columns by name or position.

Exports are often handled by column position (a headerless sheet, "the
first three columns and the total").  These helpers resolve positions
against ``df.columns`` on the driver, which only touches the schema, and then
issue one ``select``, so Spark still prunes unused columns at the scan and
the projection stays inside generated code.  Positions are 1-based and
ranges ``(first, last)`` include both ends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.functions import ratio
from civitas.functions.names import resolve_positions
from civitas.operators.ranking import sequence


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, *spec) -> DataFrame:
    """Columns by 1-based position, inclusive ``(first, last)`` range or name, in the order given."""
    return df.select(*[_quoted(c) for c in resolve_positions(df.columns, spec)])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop named columns; a name that is not a column is an error, not a silent no-op."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {', '.join(missing)}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: dict[str, int | str]) -> DataFrame:
    """Rename columns given as ``{new_name: position or old_name}``; other columns keep their names."""
    renames = {}
    for new, old in mapping.items():
        (resolved,) = resolve_positions(df.columns, [old])
        renames[resolved] = new
    return df.withColumnsRenamed(renames)


def map_columns(df: DataFrame, spec: Sequence | None, f: Callable[[Column], Column]) -> DataFrame:
    """Replace each column in ``spec`` (positions, ranges or names) by ``f`` of it.

    ``spec=None`` applies ``f`` to every column.
    """
    names = df.columns if spec is None else resolve_positions(df.columns, spec)
    return df.withColumns({c: f(_quoted(c)) for c in names})


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or in ``subset``); NaN counts as missing."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` values appear in ``keys`` (a semi join).

    Each row of ``df`` appears at most once, however often its key repeats
    in ``keys``; nothing of ``keys`` is collected to the driver.
    """
    return df.join(keys.select(*on), list(on), "left_semi")


def index_to_first_overall(df: DataFrame, value: str, order: str, out: str) -> DataFrame:
    """``value`` divided by the value of the row with the smallest ``order`` across the whole table.

    Rows with a missing ``order`` sort last and are never first; a missing
    first value makes every index missing.  Should several rows share the
    smallest ``order``, the smallest of their values (missing first) is the
    first value, so reruns agree.  The first value is one aggregate row,
    attached by a broadcast cross join, so no window moves the table into
    one task.
    """
    candidate = F.when(F.col(order).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    first = df.agg(F.min(candidate)["v"].alias("_first_value"))
    return df.crossJoin(F.broadcast(first)).withColumn(out, ratio(F.col(value), F.col("_first_value"))).drop(
        "_first_value"
    )


def order_categories(df: DataFrame, label: str, key: str, out: str = "category_order") -> DataFrame:
    """Order labels by the mean of ``key`` per label, smallest first (1, 2, ...).

    One row per label; labels with equal means are ordered by the label and
    a label whose mean is missing comes last.  The numbering runs over the
    per-label aggregate with :func:`civitas.operators.sequence`.
    """
    means = df.groupBy(label).agg(F.avg(key).alias("_mean"))
    numbered = sequence(
        means,
        order_by=[F.col("_mean").asc_nulls_last(), F.col(label).asc_nulls_last()],
        position_col=out,
    )
    return numbered.drop("_mean")
