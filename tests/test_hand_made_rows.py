"""Analyses on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from pyspark.sql import functions as F

from civitas.functions import distance_km
from civitas.operators import chain_groups, containing_outlines
from civitas.plans import flows, housing, revenue, spending

LINES = "line_id long, agency_key string, object_class string, amount double, posted_at timestamp"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_duplicate_payments_chain_over_gaps(spark):
    start = datetime(2020, 1, 31, 12)
    at = lambda days: start + timedelta(days=days)
    lines = [
        # Five lines, each 30 days after the one before; the next is a second too late.
        *[(10 - i, "A", "x", 5.0, at(30 * i)) for i in range(5)], (11, "A", "x", 5.0, at(150) + timedelta(seconds=1)),
        (20, "A", "y", 5.0, at(0)), (21, "B", "x", 5.0, at(0)), (22, "A", "x", 6.0, at(0)),
        (30, "C", "x", -5.0, at(0)), (31, "C", "x", -5.0, at(0)), (32, None, "x", 5.0, at(0)), (33, None, "x", 5.0, at(0)),
        (40, "D", "x", 0.5, at(1)), (41, "D", "x", 0.5, at(1)), (42, "D", "x", 0.5, at(40)), (43, "D", "x", 0.5, at(41)),
    ]
    found = spending.duplicate_payments(spark.createDataFrame(lines, LINES))
    assert rows(found, "first_line_id", "last_posted", "lines", "excess") == [(40, at(1), 2, 0.5), (42, at(41), 2, 0.5), (6, at(120), 5, 20.0)]


SITES = "boro int, units long, date_permit date, date_complt date"


def test_open_buildings_at_month_ends(spark):
    day = date.fromisoformat
    sites = [
        (1, 10, day("2001-05-05"), None), (1, 3, day("2001-05-05"), day("2010-02-28")), (1, 4, day("2010-02-28"), day("2010-03-31")),
        (1, 99, day("2001-01-01"), day("2009-12-31")), (1, 99, day("2010-03-01"), day("2010-02-01")), (2, 7, day("2011-01-01"), None), (None, 1, day("2010-03-31"), None),
    ]
    got = housing.open_by_month(spark.createDataFrame(sites, SITES), "2010-01-01", "2010-04-01")
    ends = [day("2010-01-31"), day("2010-02-28"), day("2010-03-31")]
    expected = {1: [(2, 13), (2, 14), (1, 10)], 2: [(0, 0)] * 3, None: [(0, 0), (0, 0), (1, 1)]}
    assert rows(got) == sorted(((end, boro, *n) for boro, counts in expected.items() for end, n in zip(ends, counts)), key=str)


def test_completion_curve_and_forecast(spark):
    day = lambda ago: date(2020, 1, 1) - timedelta(days=ago)
    done = [(1, 1, day(500), day(500 - d)) for d in (10, 20, 20, 40)]
    still = [(1, 6, day(15), None), (2, 2, day(30), None), (2, 5, day(60), None)]
    # Left out: permitted later, completed before the permit, completed on the day itself.
    odd = [(3, 1, day(-1), None), (3, 1, day(5), day(6)), (3, 1, day(5), day(0))]
    # At risk: 7 at day 10, 5 at day 20 (one left at 15), 2 at day 40 (one left at 30).
    curve = [(10, 6 / 7), (20, 6 / 7 * 3 / 5), (40, 6 / 7 * 3 / 5 / 2)]
    after = lambda t: ([1.0] + [s for d, s in curve if d <= t])[-1]
    got = housing.completion_forecast(spark.createDataFrame(done + still + odd, SITES), "2020-01-01", within=10)
    chance = {age: 1 - after(age + 10) / after(age) for age in (15, 30, 60)}
    assert {r[0]: r[1:] for r in rows(got)} == {
        1: (1, 6, pytest.approx(chance[15]), pytest.approx(6 * chance[15])),
        2: (2, 7, pytest.approx(chance[30] + chance[60]), pytest.approx(2 * chance[30] + 5 * chance[60])),
    }
    assert chance == {15: pytest.approx(0.4), 30: pytest.approx(0.5), 60: 0}


def test_outlines_with_holes_pieces_and_overlaps(spark):
    def square(outline, ring, x, y, size):
        return [(x + dx * size, y + dy * size, outline, ring) for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1))]

    corners = square("a", "a.1", 0, 0, 10) + square("a", "a.2", 4, 4, 2) + square("a", "a.3", 20, 0, 1) + square("b", "b.1", 8, 8, 10) + square("c", "c.1", -5, -5, 1)
    vertices = spark.createDataFrame([(float(x), float(y), o, r, i) for i, (x, y, o, r) in enumerate(corners)], "long double, lat double, outline string, ring string, at int")
    places = {"plain": (1.0, 1.0), "hole": (5.0, 5.0), "island": (20.5, 0.5), "both": (9.0, 9.0), "far": (15.0, 1.0), "south": (-4.5, -4.5), "nowhere": (None, 1.0)}
    points = spark.createDataFrame([(name, *xy) for name, xy in places.items()], "name string, lng double, lat double")
    assert rows(containing_outlines(points, vertices, "name", "outline", "ring", "at")) == [("both", "a"), ("both", "b"), ("island", "a"), ("plain", "a"), ("south", "c")]


def test_population_gaps_are_filled_from_years_outside(spark):
    counts = [
        (1, " 1998 ", "100"), (1, "2003", "200"),
        (2, "2000", "10"), (2, "2001", ""), (2, "2001", None), (2, "2002", "30"), (2, "2001.5", "99"),
        # Neither can be filled: nothing before 2001, nothing after 2001.
        (3, "2001", "5"), (3, "2009", "5"), (4, "1990", "5"), (4, "2001", "5"),
    ]
    filled = revenue.filled_population(spark.createDataFrame(counts, "jurisdiction_id long, year string, population string"), 2000, 2002)
    got = rows(revenue.combined_population(filled))
    assert got == [(2000, 150.0, 2, 1, 1.0), (2001, 180.0, 2, 2, pytest.approx(1.2)), (2002, 210.0, 2, 1, pytest.approx(1.4))]
    zero = filled.selectExpr("jurisdiction_id", "year", "population * (year - 2000D) AS population", "filled")
    assert {r[4] for r in rows(revenue.combined_population(zero))} == {None}


def test_combined_growth_counts_matched_jurisdictions(spark):
    # The second skips a year, the third comes late, and nobody reports both 2003 and 2004.
    values = {1: {2000: 100.0, 2001: 110.0, 2002: 121.0}, 2: {2000: 50.0, 2002: 500.0, 2003: 250.0}, 3: {2001: 1000.0, 2002: 1000.0, 2004: 1.0, 2005: 2.0}, 4: {2000: None}}
    real = [(j, "Sales", year, dollars) for j, years in values.items() for year, dollars in years.items()]
    got = rows(revenue.combined_growth(spark.createDataFrame(real, "jurisdiction_id long, tax_source string, year int, adjusted_dollars double")))
    chain = [1.0, 1.1, 1.1 * 1121 / 1110, 1.1 * 1121 / 1110 / 2]
    assert [r[1:] for r in got] == [
        (2000, 150.0, 0, None, 1.0), (2001, 1110.0, 1, pytest.approx(0.1), pytest.approx(chain[1])), (2002, 1621.0, 2, pytest.approx(1121 / 1110 - 1), pytest.approx(chain[2])),
        (2003, 250.0, 1, -0.5, pytest.approx(chain[3])), (2004, 1.0, 0, None, None), (2005, 2.0, 1, 1.0, None),
    ]


FLOWS = "state_code_geo_a string, fips_county_code_geo_a string, state_code_geo_b string, fips_county_code_geo_b string, b_to_a_flow double, a_to_b_counterflow double"


def test_distance_moved_with_a_tie_at_half(spark):
    # County 001 lies on the equator; one degree along it is 111.19 km.
    shapes = [(f"0100{i}", float(x), y) for i, x in ((1, 0), (2, 1), (3, 2), (4, 10)) for y in (-0.5, 0.5)]
    edges = [("001", "001", "001", b, None, n) for b, n in (("002", 30.0), ("003", 20.0), ("004", 50.0), ("009", 5.0), ("002", 30.0), ("003", 0.0))]
    edges += [("001", "009", "001", "001", None, 4.0), ("001", "002", "EUR", None, 9.0, None)]
    got = flows.distance_moved(spark.createDataFrame(edges, FLOWS), spark.createDataFrame(shapes, "county_fips string, long double, lat double"))
    km = 6371 * 3.141592653589793 / 180
    assert rows(got) == [
        ("001", "001", 105.0, 5.0, pytest.approx(km * (30 + 40 + 500) / 100), pytest.approx(2 * km), 0.5), ("001", "009", 4.0, 4.0, None, None, None),
    ]
    poles = spark.range(1).select(distance_km(*map(F.lit, (0.0, 90.0, 5.0, -90.0))))
    assert poles.first()[0] == pytest.approx(180 * km)


def test_regions_follow_chains_and_leave_loners(spark):
    # Each county's strongest exchange is with the next one: 30 - 29 - ... - 1, all one region.
    edges = [("001", f"{i:03}", "001", f"{i - 1:03}", 10.0 * (40 - i), 1.0) for i in range(30, 1, -1)]
    # Both report this pair, and the larger report wins; 003 exchanges nobody, 004 is abroad.
    edges += [("002", "001", "002", "002", 5.0, None), ("002", "002", "002", "001", 1.0, 6.0), ("002", "003", "002", "001", 0.0, None), ("002", "004", "EUR", None, 9.0, None)]
    got = {r[0]: r[1:] for r in rows(flows.regions_of(flows.strongest_partners(spark.createDataFrame(edges, FLOWS))))}
    assert {got[f"001{i:03}"][2:] for i in range(1, 31)} == {("001001", 30)} and got["001030"][:2] == ("001029", 101.0)
    assert {k: v for k, v in got.items() if k > "002"} == {
        "002001": ("002002", 7.0, "002001", 2), "002002": ("002001", 7.0, "002001", 2), "002003": (None, None, "002003", 1)}


def test_chain_groups_with_ends_and_circles(spark):
    links = {9: 8, 8: 7, 7: 9, 1: 9, 5: 6, 6: None, 4: 6, 3: None, **{i: i + 1 for i in range(100, 180)}, 180: None}
    got = chain_groups(spark.createDataFrame(list(links.items()), "n long, to long"), "n", "to")
    assert dict(map(tuple, got.collect())) == {9: 1, 8: 1, 7: 1, 1: 1, 5: 4, 6: 4, 4: 4, 3: 3, **dict.fromkeys(range(100, 181), 100)}


def test_amounts_of_any_size_count(spark):
    # Made up: amounts beyond what a decimal holds, at both ends.
    amounts = {"LARGE": ["1e40", "2.5e40"], "small": ["4e-7", "4e-7"], "Plain": ["0.1"] * 10, "none": [None, "N/A"]}
    lines = [(i, 2021, agency, "PS", text) for i, (agency, text) in enumerate((a, t) for a, texts in amounts.items() for t in texts)]
    spend = spark.createDataFrame(lines, "line_id long, fiscal_year int, agency_name string, ps_or_otps string, expenditures_fy21_000_000 string")
    spend = spend.selectExpr("*", "'1e-7' AS modified_budget_for_fy21", "'x' AS object_class", "current_timestamp() AS posted_at")
    typed = spending.typed_lines(spend)
    ranking = spending.rank_agencies(spending.agency_category_totals(typed))
    got = {r["agency_name"]: (r["rank"], r["total_expenditures"]) for r in ranking.collect()}
    assert got == {"LARGE": (1, 3.5e40), "PLAIN": (2, 1.0), "SMALL": (3, pytest.approx(8e-7)), "NONE": (4, 0.0)}
    without = ranking.where("agency_name = 'LARGE'").first()
    assert (without["pct_of_total"], without["cumulative_pct"]) == (1.0, 1.0)
    tiny = spending.rank_agencies(spending.agency_category_totals(typed.where("agency_key = 'SMALL'"))).first()
    assert (tiny["total_expenditures"], tiny["pct_of_total"]) == (pytest.approx(8e-7), 1.0)
    budget = {r["agency_name"]: r["modified_budget"] for r in spending.budget_execution(typed).collect()}
    assert budget["LARGE"] == pytest.approx(2e-7)
