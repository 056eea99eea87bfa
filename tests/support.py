"""Comparison helpers: Spark results against the same results stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

PROJECT_TABLES = (
    "spend_lines",
    "revenue_wide",
    "population_counts",
    "price_index",
    "county_flows",
    "market_crosswalk",
    "county_shapes",
    "postal_codes",
    "permit_jobs",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``) or of the small odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if type(v).__name__ == "date":
            return v.isoformat()
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, sql: str, root: str, columns=None, skip=()):
    """The Spark result equals the DuckDB result of the SQL, ignoring row order."""
    cols = columns or df.columns
    cols = [c for c in cols if c not in skip]
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    ref_cols, ref_rows = duckdb_rows(sql, root)
    idx = [ref_cols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in ref_rows]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"row count {len(got)} != SQL result {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
