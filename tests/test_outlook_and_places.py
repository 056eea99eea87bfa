"""Profiles, forecasts, audits and place analyses on a few made-up rows worked out by hand."""

from __future__ import annotations

import math
import os
import random
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from civitas.operators import group_medians, linked_groups
from civitas.plans import audit, jobs, outlook, places
from civitas.sources import write_table
from civitas.sources.schemas import PRICE_INDEX, REVENUE_SOURCES, REVENUE_WIDE, SPEND_LINES

LONG = "jurisdiction_id long, year int, tax_source string, label string, total_value double"


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def long_rows(spark, values):
    """``values`` maps a jurisdiction and year to the value of every source, or to a list of 13."""
    rows = []
    for (jurisdiction, year), value in values.items():
        for i, label in enumerate(outlook.LABELS):
            rows.append((jurisdiction, year, label.lower(), label, value[i] if isinstance(value, list) else value))
    return spark.createDataFrame(rows, LONG)


def test_fiscal_profile(spark):
    shares = {(1, 2020): [0.4, 0.4] + [0.2 / 11] * 11, (2, 2020): [None] + [0.1] * 12, (3, 2020): [math.inf] + [0.0] * 12, (4, 2019): 1 / 13}
    mixes = long_rows(spark, shares).select("jurisdiction_id", "year", F.col("label").alias("tax_source"), F.col("total_value").alias("pct_of_total"))
    dollars = {(1, 2018): [None] + [1.0] * 12, (1, 2019): 1.0, (1, 2020): 3.0, (2, 2020): 2.0, (3, 2019): 0.0, (3, 2020): 1.0}
    real = long_rows(spark, dollars).select("jurisdiction_id", "year", F.col("label").alias("tax_source"), F.col("total_value").alias("adjusted_dollars"))
    people = spark.createDataFrame([(1, 2020, 13.0), (2, 2020, 0.0), (3, 2019, 5.0)], "jurisdiction_id long, year int, population double")
    got = by_key(outlook.fiscal_profile(mixes, real, people), "jurisdiction_id")
    assert tuple(got[(1,)])[1:] == (outlook.LABELS[0], 0.4, pytest.approx(0.32 + 0.04 / 11), 39.0, 2019, 2.0, 3.0, 1)
    assert tuple(got[(2,)])[1:] == (None, None, None, 26.0, 2020, 0.0, None, 2)
    assert tuple(got[(3,)])[1:] == (None, None, None, 13.0, 2019, None, None, 3) and len(got) == 3


def test_outlook_follows_the_trend_only_where_it_has_predicted(spark):
    # The first source doubles every year; the second was flat after a fall, so its last value predicts better.
    years = range(2000, 2021)
    values = {(1, y): [2.0 ** (y - 2000), 5.0 if y > 2008 else 50.0 - y + 2000, None, -3.0] + [0.0] * 9 for y in years}
    people = spark.createDataFrame([(1, "2021", "10"), (1, "2023", "30"), (1, "2040", "x")], "jurisdiction_id long, year string, population string")
    rows = long_rows(spark, {**values, (2, 2019): 1.0, (1, 2021): 9e9})
    got = by_key(outlook.revenue_outlook(rows, people, horizon=2024), "jurisdiction_id", "year")
    assert set(got) == {(1, y) for y in range(2021, 2025)}
    assert got[1, 2022]["revenue"] == pytest.approx(2.0**22 + 5) and got[1, 2022]["trend_sources"] == 1
    assert [got[1, y]["residents"] for y in range(2021, 2025)] == [10.0, 20.0, 30.0, None]
    assert got[1, 2024]["per_resident"] is None


def test_stated_totals_against_sources(spark):
    def report(jurisdiction, stated, *values):
        return (jurisdiction, "2001", stated, *[str(v) if v is not None else None for v in values], *["1"] * (13 - len(values)))

    rows = [report(1, "(1,007)", -1000, -11), report(2, "31", 11, None), report(3, "n/a", 5), report(4, "20", 0), report(4, "99", 9)]
    wide = spark.createDataFrame(rows, "jurisdiction_id long, year string, total_taxes string, " + ", ".join(f"{c} string" for c in REVENUE_SOURCES))
    got = {k[0]: tuple(r)[2:] for k, r in by_key(outlook.totals_check(wide), "jurisdiction_id").items()}
    assert got == {
        1: (-1007.0, -1000.0, 0, -7.0, True), 2: (31.0, 22.0, 1, 9.0, False), 3: (None, 17.0, 0, None, None), 4: (99.0, 21.0, 0, 78.0, False),
    }


def test_source_correlation_shuffles_reports_only_while_wide(spark, tables):
    plan = outlook.revenue_source_correlation(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    # Copies are folded, jurisdictions are brought together, and the pairs' sums are added up.
    assert plan.count("Exchange hashpartitioning") == 3


def test_source_correlation_of_copies_gaps_and_odd_values(spark):
    folder = tempfile.mkdtemp(prefix="civitas-reports-")
    # Both sources grow in 2002 and fall in 2003; later a value is missing or negative, a year is skipped or unknown.
    values = {"2001": ("1", "1"), "2002": ("2", "3"), "2003": ("1", "2"), "2004": ("1", "(8)"), "2005": (None, "8"), "2007": ("9", "9"), None: ("5", "5")}
    rows = [(i, year, *pair) for i in (1, 2) for year, pair in values.items()] * 2
    empty = {c: F.lit(None).cast("string") for c in REVENUE_WIDE.fieldNames() if c not in ("jurisdiction_id", "year", "property", "sales")}
    wide = spark.createDataFrame(rows, "jurisdiction_id long, year string, property string, sales string").withColumns(empty)
    write_table(wide, os.path.join(folder, "revenue_wide.parquet"))
    write_table(spark.createDataFrame([(i, str(1912 + i), 10.0, None) for i in range(1, 100)], PRICE_INDEX), os.path.join(folder, "price_index.parquet"))
    pairs = by_key(outlook.revenue_source_correlation(spark, folder), "source_a", "source_b")
    assert len(pairs) == 78 and {k: r["n"] for k, r in pairs.items() if r["n"]} == {("Property", "Sales"): 4}
    assert tuple(pairs[("Property", "Sales")])[3:] == (pytest.approx(1), 1.0)


def test_fiscal_periods_in_utc(spark):
    times = {"2020-06-30 23:59:59": 0, "2020-07-01 00:00:00": 1, "2020-12-31 23:00:00": 6, "2021-01-01 00:00:00": 7, "2021-06-30 23:59:59": 12, "2021-07-01 00:00:00": 13}
    rows = spark.createDataFrame([(t, 2021) for t in times], "t string, y int")
    got = rows.select("t", audit.fiscal_period(F.to_timestamp("t"), "y").alias("p"))
    assert dict(map(tuple, got.collect())) == times


def test_medians_of_large_and_small_groups(spark):
    rng = random.Random(12)
    groups = {"a": [rng.random() for _ in range(500)], None: [3.0, 1.0], "c": [7.0], "d": [1.0] * 9 + [2.0] * 9}
    rows = [(k, i, v) for k, values in groups.items() for i, v in enumerate(values)]
    got = group_medians(spark.createDataFrame(rows, "g string, i int, v double"), ["g"], "v", "i")
    middle = lambda v: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2
    assert {r["g"]: (r["median"], r["n"]) for r in got.collect()} == {k: (pytest.approx(middle(v)), len(v)) for k, v in groups.items()}


def test_refresh_lists_changes_once(spark):
    folder = tempfile.mkdtemp(prefix="civitas-refresh-")
    at = datetime(2021, 1, 1)
    line = lambda i, agency, amount: (i, 2021, agency, "PS", amount, None, "x", "b", None, at)
    frame = lambda *rows: spark.createDataFrame(rows, SPEND_LINES)
    table = write_table(frame(line(1, "A", "1"), line(2, " b ", "2"), line(3, "C", "0"), line(4, None, None)), os.path.join(folder, "lines"))
    newer = frame(line(1, "A", "1"), line(3, "C", "0.00"), line(3, "C", "0.00"), line(4, None, None), line(5, "E", "n/a"))
    listed = jobs.refresh_spend_lines(spark, table, newer, os.path.join(folder, "changes"))
    assert sorted(map(tuple, listed.collect())) == [(2, "removed", 2021, "B", 2.0, None), (3, "changed", 2021, "C", 0.0, 0.0), (5, "added", 2021, "E", None, None)]
    assert jobs.refresh_spend_lines(spark, table, newer, os.path.join(folder, "again")).count() == 0
    assert spark.read.parquet(table).count() == 4


def test_linked_groups_match_merging_by_hand(spark):
    rng = random.Random(13)
    links = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(40)]
    group = {i: i for i in range(150)}
    for _ in links:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = linked_groups(spark.range(150).toDF("node"), spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, got.collect())) == group


def test_clusters_span_cells_and_count_jobs_at_one_point(spark):
    # One thousandth of a degree of latitude is 111 m; at 60 degrees north, one of longitude is half that.
    spots = {"a": (60.0, 10.0), "b": (60.0, 10.0), "c": (60.0015, 10.0), "d": (60.0030, 10.0), "e": (60.0030, 10.0035), "f": (60.0030, 10.0072), "g": (-0.0001, 0.0001), "h": (0.0001, -0.0001)}
    start = date(2020, 1, 1)
    sites = [(job, 2, start, None, *at) for job, at in spots.items()] + [("y", 1, start, date(2022, 6, 30), 60.0, 10.0), ("z", 1, start, None, None, 10.0)]
    frame = spark.createDataFrame(sites, "job_number string, units long, date_permit date, date_complt date, latitude double, longitude double")
    got = {k[0]: tuple(r)[1:] for k, r in by_key(places.construction_clusters(frame), "job_number").items()}
    assert got == {
        "a": (2, "a", 5, 10), "b": (2, "a", 5, 10), "c": (3, "a", 5, 10), "d": (2, "a", 5, 10), "e": (1, "a", 5, 10), "f": (0, "f", 1, 2), "g": (1, "g", 2, 4), "h": (1, "g", 2, 4),
    }


def test_expected_movers_recover_the_law_that_made_them(spark):
    counties = {f"010{i:02}": (float(i * i % 17), float(3 * i % 11), 1000 * (i % 5 + 1)) for i in range(1, 9)}
    shapes = spark.createDataFrame([(x, y, code, "S", code) for code, (x, y, _) in counties.items()], "long double, lat double, county_fips string, state_abbv string, county_name string")
    codes = spark.createDataFrame([("S", code, n // 2) for code, (_, _, n) in counties.items()] * 2, "state string, county string, population long")
    km = lambda a, b: 2 * 6371 * math.asin(math.sqrt(
        math.sin(math.radians(b[1] - a[1]) / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2))
    law = lambda a, b: 5 * a[2] ** 0.9 * b[2] ** 0.7 / km(a, b) ** 1.5
    edges = [("001", f"0{a[3:]}", "001", f"0{b[3:]}", None, law(x, y)) for a, x in counties.items() for b, y in counties.items() if a != b] + [("001", "099", "001", "001", None, 4.0)]
    frame = spark.createDataFrame(edges, "state_code_geo_a string, fips_county_code_geo_a string, state_code_geo_b string, fips_county_code_geo_b string, b_to_a_flow double, a_to_b_counterflow double")
    got = by_key(places.expected_movers(frame, shapes, codes), "from_fips", "to_fips")
    assert got["01099", "01001"]["expected"] is None and got["01099", "01001"]["movers"] == 4.0
    assert all(r["ratio"] == pytest.approx(1) for k, r in got.items() if k[0] != "01099") and len(got) == 57
    # Two counties can't tell what residents and distance do.
    few = places.expected_movers(frame.where("a_to_b_counterflow > 0 AND fips_county_code_geo_a IN ('001', '002') AND fips_county_code_geo_b IN ('001', '002')"), shapes, codes)
    assert {r["expected"] for r in few.collect()} == {None}
