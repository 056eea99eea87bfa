"""Small hand-worked cases for the rules the analyses depend on."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from civitas.functions import albers_xy, in_date_range
from civitas.plans import flows, housing, revenue, spending
from civitas.sources.schemas import REVENUE_WIDE


def totals_frame(spark, rows):
    frame = spark.createDataFrame(rows, "agency_key string, category string, amount long, line_count long")
    sums = F.col("amount").cast("decimal(38,6)").alias("fixed"), F.lit(None).cast("double").alias("floating")
    return frame.select("agency_key", "category", *sums, "line_count")


def test_running_share_cut(spark):
    totals = totals_frame(spark, [("A", "PS", 40, 1), ("B", "PS", 40, 1), ("C", "PS", 19, 1), ("D", "PS", 1, 1)])
    ranking = spending.rank_agencies(totals)
    got = [(r["agency_name"], r["cumulative_pct"]) for r in ranking.orderBy("rank").collect()]
    assert got == [("A", 0.4), ("B", 0.8), ("C", 0.99), ("D", 1.0)]
    assert spending.head_agencies(ranking, 0.99).count() == 3
    assert spending.head_agencies(ranking, 0.3).count() == 0


def test_cost_mix_drops_incomplete_agencies(spark):
    totals = totals_frame(spark, [
        ("A", "PS", 30, 1), ("A", "OTPS", 10, 1),
        ("B", "OTPS", 10, 1),
        ("C", "PS", None, 1), ("C", "OTPS", 10, 1),
        ("D", "PS", 0, 1), ("D", "OTPS", 0, 1),
    ])
    head = spark.createDataFrame([(k, k.title()) for k in "ABCD"], "agency_name string, label string")
    got = {r["agency_name"]: r["pct_personal_services"] for r in spending.category_mix(totals, head).collect()}
    assert got == {"A": 0.75, "C": 0.0}


def long_frame(spark, rows):
    return spark.createDataFrame(
        [(1, year, src, src, value) for src, year, value in rows],
        "jurisdiction_id long, year int, tax_source string, label string, total_value double",
    )


def test_yearly_change_grouped_and_ungrouped(spark):
    long = long_frame(spark, [("a", 2000, 100.0), ("a", 2001, 110.0), ("b", 2000, 10.0), ("b", 2001, 12.0)])
    def order(df):
        return [r["change_from_previous_year"] for r in df.orderBy("tax_source", "year").collect()]

    grouped = order(revenue.yearly_change(long, drop_source=None))
    assert grouped[0] is None and grouped[2] is None
    assert grouped[1] == pytest.approx(0.1) and grouped[3] == pytest.approx(0.2)
    ungrouped = order(revenue.yearly_change(long, by=[], drop_source=None))
    assert ungrouped[2] == pytest.approx(10 / 110 - 1)


def test_log_trend_skips_non_positive_after_numbering(spark):
    long = long_frame(spark, [("a", 2001, 2.0), ("a", 2002, 4.0), ("a", 2003, 0.0), ("a", 2004, 16.0)])
    fit = revenue.log_trend(long, sources=None).first()
    assert fit["slope"] == pytest.approx(math.log(2)) and fit["intercept"] == pytest.approx(0.0, abs=1e-12)
    assert fit["n"] == 3


def test_index_on_first_value(spark):
    long = long_frame(spark, [("a", 2000, 50.0), ("a", 2001, 100.0), ("b", 2000, None), ("b", 2001, 100.0)])
    got = {(r["tax_source"], r["year"]): r["index_on_first"] for r in revenue.revenue_index_rows(long).collect()}
    assert got == {("a", 2000): 1.0, ("a", 2001): 2.0, ("b", 2000): None, ("b", 2001): None}


def test_real_growth_example(spark):
    index_rows = revenue.revenue_index_rows(long_frame(spark, [("a", 2000, 100.0), ("a", 2001, 300.0)]))
    deflators = spark.createDataFrame([(2000, 1.0), (2001, 2.0)], "year int, adjustment double")
    got = [(r["adjusted_dollars"], r["index_first"]) for r in revenue.real_growth(index_rows, deflators).orderBy("year").collect()]
    assert got == [(100.0, 1.0), (150.0, 1.5)]


def test_signed_share_top_one(spark):
    def top(values):
        rows = [("c", f"s{i}", v) for i, v in enumerate(values)]
        edges = spark.createDataFrame(rows, "county_name_geo_a string, state_name_geo_b string, net_migration_b_to_a double")
        return [r["total_state"] for r in flows.top_states_per_origin(edges, ["county_name_geo_a"], flows.NET, 1).collect()]

    assert top([-8.0, -4.0, 2.0]) == [-8.0]
    assert top([8.0, 4.0, -2.0]) == [8.0]


def test_half_open_date_range(spark):
    days = ["2009-06-30", "2009-07-01", "2022-06-30", "2022-07-01"]
    df = spark.createDataFrame([(datetime.date.fromisoformat(d),) for d in days], "d date")
    kept = [r["d"].isoformat() for r in df.where(in_date_range("d", "2009-07-01", "2022-07-01")).orderBy("d").collect()]
    assert kept == ["2009-07-01", "2022-06-30"]


def test_albers_worked_point(spark):
    df = spark.createDataFrame([(-75.0, 35.0)], "lon double, lat double")
    x, y = albers_xy("lon", "lat", parallels=(29.5, 45.5), origin=(23.0, -96.0))
    row = df.select(x.alias("x"), y.alias("y")).first()
    assert row["x"] == pytest.approx(0.295272, abs=1e-6) and row["y"] == pytest.approx(0.241677, abs=1e-6)


def test_null_keys_join_under_sql_semantics(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert left.join(right, "k").count() == 1
    assert left.join(right, left["k"].eqNullSafe(right["k"])).count() == 2


def edge_frame(spark, rows):
    """Edges ``(state_a, county_a, state_b, county_b, in, out)``; names follow the codes."""
    return spark.createDataFrame(
        [(sa, ca, sb, cb, f"S{sa}", f"C{sa}{ca}", f"S{sb}", None if cb is None else f"C{sb}{cb}", i, o)
         for sa, ca, sb, cb, i, o in rows],
        "state_code_geo_a string, fips_county_code_geo_a string, state_code_geo_b string,"
        " fips_county_code_geo_b string, state_name_geo_a string, county_name_geo_a string,"
        " state_name_geo_b string, county_name_geo_b string, b_to_a_flow double, a_to_b_counterflow double",
    )


def test_county_pair_exchange_prefers_each_destination_report(spark):
    edges = edge_frame(spark, [
        # Both counties report the pair 01001 / 02005, with different estimates.
        ("001", "001", "002", "005", 30.0, 10.0),
        ("002", "005", "001", "001", 12.0, 28.0),
        # Only the higher county reports 01001 / 03007; the row is sent twice.
        ("003", "007", "001", "001", 5.0, 0.0),
        ("003", "007", "001", "001", 5.0, 0.0),
        # One report with a missing inflow: the other direction has no estimate.
        ("001", "001", "004", "009", None, 8.0),
        # A place abroad is not a county pair.
        ("001", "001", "EUR", None, 50.0, 20.0),
    ])
    got = {
        (r["county_fips_low"], r["county_fips_high"]):
            (r["county_name_low"], r["county_name_high"], r["low_to_high"], r["high_to_low"],
             r["net_to_low"], r["exchange_ratio"], r["reports"])
        for r in flows.county_pair_exchange(edges).collect()
    }
    assert got == {
        # 01001 -> 02005 is 02005's own inflow (12), 02005 -> 01001 is 01001's inflow (30).
        ("01001", "02005"): ("C001001", "C002005", 12.0, 30.0, 18.0, 0.4, 2),
        ("01001", "03007"): ("C001001", "C003007", 5.0, 0.0, -5.0, math.inf, 1),
        ("01001", "04009"): ("C001001", "C004009", 8.0, None, None, None, 1),
    }


def test_per_resident_index_starts_at_first_joined_year(spark):
    real = spark.createDataFrame(
        [(1, 2000, "a", 100.0), (1, 2001, "a", 150.0), (1, 2002, "a", 180.0)],
        "jurisdiction_id long, year int, tax_source string, adjusted_dollars double",
    )
    # No population row for 2000: the series starts at 2001.
    pop = spark.createDataFrame([(1, 2001, 10.0), (1, 2002, 12.0)], "jurisdiction_id long, year int, population double")
    got = [
        (r["year"], r["real_per_resident"], r["per_resident_index"])
        for r in revenue.per_resident(real, pop).orderBy("year").collect()
    ]
    assert got == [(2001, 15.0, 1.0), (2002, 15.0, 1.0)]


def test_county_pair_agreement_z_scores(spark):
    edges = spark.createDataFrame(
        [
            # 01001 and 02005 both report the pair.
            ("001", "001", "002", "005", 60.0, 3.0, 10.0, 5.0),
            ("002", "005", "001", "001", 12.0, 8.0, 28.0, 4.0),
            # 01001 and 03007 both report, with estimates that agree exactly and no margins.
            ("001", "001", "003", "007", 7.0, 0.0, 9.0, 0.0),
            ("003", "007", "001", "001", 9.0, 0.0, 7.0, 0.0),
            # Only one report: no comparison.
            ("001", "001", "004", "009", 5.0, 1.0, 5.0, 1.0),
        ],
        "state_code_geo_a string, fips_county_code_geo_a string, state_code_geo_b string,"
        " fips_county_code_geo_b string, b_to_a_flow double, b_to_a_flow_moe double,"
        " a_to_b_counterflow double, a_to_b_counterflow_moe double",
    )
    got = {
        (r["county_fips_high"], r["direction"]): (r["difference"], r["z_score"], r["differs"])
        for r in flows.county_pair_agreement(edges).collect()
    }
    assert set(got) == {("02005", "low_to_high"), ("02005", "high_to_low"), ("03007", "low_to_high"), ("03007", "high_to_low")}
    # 01001 -> 02005: destination says 12 (moe 8), origin says 10 (moe 5).
    diff, z, differs = got[("02005", "low_to_high")]
    assert diff == 2.0 and z == pytest.approx(2.0 / (math.sqrt(8.0**2 + 5.0**2) / 1.645)) and differs is False
    # 02005 -> 01001: destination says 60 (moe 3), origin says 28 (moe 4).
    diff, z, differs = got[("02005", "high_to_low")]
    assert diff == 32.0 and z == pytest.approx(32.0 / (5.0 / 1.645)) and differs is True
    # Equal estimates without margins: 0/0 has no z score.
    assert got[("03007", "low_to_high")] == (0.0, None, None)


def test_budget_execution_counts_unreadable_lines(spark):
    lines = spark.createDataFrame(
        [
            (2021, "A", 30.0, 40.0), (2021, "A", 10.0, None), (2021, "A", None, 20.0),
            (2021, "B", 5.0, 0.0),
            (2021, "C", None, None),
        ],
        "fiscal_year int, agency_key string, amount double, budget double",
    )
    got = {
        r["agency_name"]: (r["total_expenditures"], r["modified_budget"], r["execution_rate"], r["unspent_budget"],
                           r["line_count"], r["lines_without_amount"], r["lines_without_budget"])
        for r in spending.budget_execution(lines).collect()
    }
    assert got == {
        "A": (40.0, 60.0, pytest.approx(2 / 3), 20.0, 3, 1, 1),
        "B": (5.0, 0.0, math.inf, -5.0, 1, 0, 0),
        "C": (0.0, 0.0, None, 0.0, 1, 1, 1),
    }


def test_completion_time_leaves_out_completions_before_permit(spark):
    d = datetime.date
    typed = spark.createDataFrame(
        [
            (1, "New Building", "5. Completed Construction", d(2010, 1, 1), d(2010, 1, 11)),
            (1, "New Building", "5. Completed Construction", d(2010, 6, 1), d(2010, 6, 21)),
            (1, "New Building", "5. Completed Construction", d(2010, 3, 1), d(2010, 4, 30)),
            (1, "New Building", "5. Completed Construction", d(2010, 5, 1), d(2010, 4, 1)),
            (1, "New Building", "5. Completed Construction", d(2010, 5, 1), None),
            (1, "New Building", "3. Permitted", d(2010, 5, 1), d(2010, 5, 2)),
            (1, "Alteration", "5. Completed Construction", d(2010, 5, 1), d(2010, 5, 2)),
            (2, "New Building", "5. Completed Construction", d(2011, 1, 1), d(2010, 12, 1)),
        ],
        "boro int, job_type string, job_status string, date_permit date, date_complt date",
    )
    got = {
        (r["boro"], r["permit_year"]): (r["completed_jobs"], r["mean_days"], r["median_days"], r["completed_before_permit"], r["boro_name"])
        for r in housing.completion_time(typed).collect()
    }
    assert got == {
        (1, 2010): (3, 30.0, 20.0, 1, "Manhattan"),
        (2, 2011): (0, None, None, 1, "Bronx"),
    }


def test_state_total_margin_and_reliability(spark):
    edges = spark.createDataFrame(
        [
            ("A", 100.0, 6.0), ("A", 200.0, 8.0),
            ("B", 10.0, 30.0), ("B", 0.0, None),
            ("C", 0.0, 5.0),
            ("D", 50.0, 20.0),
        ],
        "state_name_geo_b string, a_to_b_counterflow double, a_to_b_counterflow_moe double",
    )
    got = {r["state_name_geo_b"]: r for r in flows.by_state_with_moe(edges).collect()}
    # sqrt(6^2 + 8^2) = 10; cv = 10 / 1.645 / 300.
    assert got["A"]["moe"] == 10.0 and got["A"]["cv"] == pytest.approx(10 / 1.645 / 300)
    assert got["A"]["reliability"] == "high"
    assert got["B"]["moe"] == 30.0 and got["B"]["reliability"] == "low" and got["B"]["edges_without_moe"] == 1
    assert got["C"]["cv"] is None and got["C"]["reliability"] is None
    # 20 / 1.645 / 50 = 0.243: medium.
    assert got["D"]["reliability"] == "medium"


def test_name_variants_counts_lines_once(spark):
    spend = spark.createDataFrame(
        [
            (1, 2021, "Parks"), (1, 2021, "Parks"),  # a re-sent copy
            (2, 2021, " PARKS "), (3, 2021, "parks"),
            (4, 2021, "Police"),
            (5, 2021, None), (6, 2021, None),
        ],
        "line_id long, fiscal_year int, agency_name string",
    )
    got = sorted((r["agency_name"], r["line_count"], r["spellings"]) for r in spending.name_variants(spend).collect())
    assert got == [(" PARKS ", 1, 3), ("Parks", 1, 3), ("parks", 1, 3)]


def test_status_history_orders_spans_by_entry(spark):
    jobs = spark.createDataFrame(
        [
            ("J1", "1. Filed", "01/01/2020 00:00:00"),
            ("J1", "1. Filed", "01/01/2020 00:00:00"),  # a re-sent copy
            ("J1", "3. Permitted", "01/03/2020 12:00:00"),
            ("J1", "1. Filed", "01/05/2020 00:00:00"),  # re-entered: same span as the first
            ("J1", "5. Completed", "not a time"),
            ("J2", "3. Permitted", "02/01/2020 00:00:00"),
        ],
        "job_number string, job_status string, date_lst_upd string",
    )
    got = [
        (r["job_number"], r["job_status"], r["exports"], r["status_order"], r["next_status"], r["days_until_next"])
        for r in housing.status_history(jobs).orderBy("job_number", "status_order").collect()
    ]
    assert got == [
        ("J1", "1. Filed", 2, 1, "3. Permitted", 2.5),
        ("J1", "3. Permitted", 1, 2, None, None),
        ("J2", "3. Permitted", 1, 1, None, None),
    ]


def test_exchange_ratio_margin(spark):
    edges = spark.createDataFrame(
        [
            ("001", "001", 40.0, 3.0, 100.0, 6.0),
            ("001", "003", 10.0, 4.0, 20.0, 8.0),
            ("002", "005", 0.0, 2.0, 30.0, 5.0),
        ],
        "state_code_geo_b string, fips_county_code_geo_b string, b_to_a_flow double, b_to_a_flow_moe double,"
        " a_to_b_counterflow double, a_to_b_counterflow_moe double",
    )
    crosswalk = spark.createDataFrame([("01001", "M1"), ("01003", "M1"), ("02005", "M2")], "county_fips string, media_market string")
    got = {r["media_market"]: r for r in flows.exchange_ratio_with_moe(edges, crosswalk).collect()}
    m1 = got["M1"]
    # Out 120 (moe sqrt(36 + 64) = 10), in 50 (moe 5), ratio 2.4.
    assert (m1["total_flow_from_focus"], m1["moe_from_focus"], m1["total_flow_to_focus"], m1["moe_to_focus"]) == (120.0, 10.0, 50.0, 5.0)
    assert m1["index"] == pytest.approx(2.4)
    assert m1["index_moe"] == pytest.approx(math.sqrt(10.0**2 + 2.4**2 * 5.0**2) / 50.0)
    # Nobody came in from M2: the ratio is infinite and has no margin.
    assert got["M2"]["index"] == math.inf and got["M2"]["index_moe"] is None


def _report(spark, rows):
    """Made-up reports: ``(jurisdiction, year text, property text, other taxes text)``, all else NULL."""
    df = spark.createDataFrame(rows, "jurisdiction_id long, year string, property string, other_taxes string")
    missing = [f for f in REVENUE_WIDE.fields if f.name not in df.columns]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def test_one_whole_report_counts_and_reports_without_year_stay(spark):
    wide = _report(spark, [(1, "2000", "5", "1"), (1, " 2000 ", "4", "9"), (1, None, "7", None), (1, "soon", "7", None), (1, "2001", "10", "(2)")])
    long = revenue.long_values(wide)
    got = {(r["year"], r["tax_source"]): r["total_value"] for r in long.collect()}
    assert len(got) == long.count() == 3 * 13
    # The report with the greater sum counts, with all its values.
    assert (got[2000, "property"], got[2000, "other_taxes"], got[2001, "other_taxes"]) == (4.0, 9.0, -2.0)
    changes = revenue.yearly_change(long).where("tax_source = 'Property'")
    assert {r["year"]: r["change_from_previous_year"] for r in changes.collect()} == {2000: None, 2001: 1.5, None: pytest.approx(-0.3)}


def test_unreadable_revenue_cells_are_reported_once(spark):
    wide = _report(spark, [(1, "2000", "$5", "12d"), (1, "2000", "$5", "12d"), (2, "soon", "-(5)", "(5)"), (3, None, "", "1")])
    got = sorted((r["jurisdiction_id"], r["column_name"], r["raw_text"]) for r in revenue.quarantine(wide).collect())
    assert got == [(1, "other_taxes", "12d"), (1, "property", "$5"), (2, "property", "-(5)"), (2, "year", "soon")]


def test_outflow_to_the_counties_and_markets_of_one_state(spark):
    # Made-up movers: two edges to one county, one to another, one to a state that isn't asked for.
    edges = spark.createDataFrame(
        [("Here", "012", "001", "A", 30.0), ("Here", "012", "001", "A", 30.0), ("Here", "012", "003", "B", 20.0), ("There", "013", "001", "C", 9.0)],
        f"state_name_geo_b string, state_code_geo_b string, fips_county_code_geo_b string, county_name_geo_b string, {flows.OUT} double",
    )
    counties = flows.target_counties(edges, "Here")
    got = [(r["county_name_geo_b"], r["total_flow"], r["pct_of_total_flow"], r["rank"]) for r in counties.orderBy("rank").collect()]
    assert got == [("A", 60.0, 0.75, 1), ("B", 20.0, 0.25, 2)]
    crosswalk = counties.select(F.col("county_fips_full").alias("county_fips"), F.lit("M").alias("media_market"))
    assert [tuple(r) for r in flows.target_markets(edges, crosswalk, "Here").collect()] == [("M", 80.0, 1.0, 1)]
