"""Properties that hold whatever the data: order and partitioning do not matter,
shares add up, indices start at one, and no Python runs inside the analyses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civitas.plans import flows, housing, revenue, spending
from civitas.sources import read_table


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


@pytest.mark.parametrize("parts", [1, 7])
def test_ranking_ignores_input_partitioning(spark, tables, parts):
    root = tables("odd")
    spend = read_table(spark, root, "spend_lines")
    base = spending.rank_agencies(spending.agency_category_totals(spending.typed_lines(spend)))
    moved = spending.rank_agencies(
        spending.agency_category_totals(spending.typed_lines(spend.repartition(parts).orderBy(F.rand(3))))
    )
    assert sorted_rows(moved) == sorted_rows(base)


def test_shares_add_up_to_one(spark, tables):
    root = tables("sf0.01")
    shares = revenue.revenue_shares(spark, root).where(F.col("pct_of_total").isNotNull())
    sums = shares.groupBy("jurisdiction_id", "year").agg(F.sum("pct_of_total").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    state = flows.outflow_by_state(spark, root)
    assert state.agg(F.sum("pct")).first()[0] == pytest.approx(1.0)


def test_index_starts_at_one(spark, tables):
    root = tables("sf0.01")
    index = revenue.revenue_index(spark, root)
    first = index.groupBy("jurisdiction_id", "tax_source").agg(F.min_by("index_on_first", "year").alias("f"))
    assert first.where(F.col("f").isNotNull() & (F.col("f") != 1.0)).count() == 0


def test_running_share_ends_at_one_and_rises(spark, tables):
    ranking = spending.spend_pareto(spark, tables("sf0.01")).orderBy("rank").collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    assert ranking[-1]["cumulative_pct"] == pytest.approx(1.0)
    totals = [r["total_expenditures"] for r in ranking]
    assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize("query", [
    spending.spend_mix_bands, revenue.revenue_vs_population, revenue.revenue_share_shift,
    flows.net_flow_sign_map, flows.market_exchange_leaders, housing.jobs_month_panels,
    flows.flows_county_pair_exchange, flows.flows_county_pair_agreement, flows.outflow_by_state_moe,
    flows.net_flow_by_state_moe, flows.market_exchange_ratio_moe, flows.flows_moe_by_county,
    flows.flows_moe_by_market,
    revenue.revenue_per_capita_growth, spending.spend_budget_execution, spending.spend_agency_name_variants,
    housing.jobs_completion_time, housing.jobs_status_history,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, tables, query):
    plan = query(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def _one_sided_edges(spark, root):
    """Distinct county-to-county edges whose pair is reported by one county only."""
    edges = flows.edges_once(flows.worksheet(spark, root)).where(F.col("fips_county_code_geo_b").isNotNull())
    reverse = edges.select(
        F.col("state_code_geo_b").alias("state_code_geo_a"), F.col("fips_county_code_geo_b").alias("fips_county_code_geo_a"),
        F.col("state_code_geo_a").alias("state_code_geo_b"), F.col("fips_county_code_geo_a").alias("fips_county_code_geo_b"),
    )
    return edges.join(reverse, flows.CODES, "left_anti")


def test_pair_exchange_same_whichever_county_reports(spark, tables):
    root = tables("sf0.01")
    edges = _one_sided_edges(spark, root)
    # The other county's report of the same pair, with the same numbers seen from its side.
    mirror = edges.select(
        F.col("state_code_geo_b").alias("state_code_geo_a"), F.col("fips_county_code_geo_b").alias("fips_county_code_geo_a"),
        F.col("state_code_geo_a").alias("state_code_geo_b"), F.col("fips_county_code_geo_a").alias("fips_county_code_geo_b"),
        F.col("state_name_geo_b").alias("state_name_geo_a"), F.col("county_name_geo_b").alias("county_name_geo_a"),
        F.col("state_name_geo_a").alias("state_name_geo_b"), F.col("county_name_geo_a").alias("county_name_geo_b"),
        F.col("a_to_b_counterflow").alias("b_to_a_flow"), F.col("b_to_a_flow").alias("a_to_b_counterflow"),
    )
    cols = ["county_fips_low", "county_fips_high", "low_to_high", "high_to_low", "net_to_low", "exchange_ratio"]
    one = flows.county_pair_exchange(edges)
    mirrored = flows.county_pair_exchange(mirror)
    both = flows.county_pair_exchange(edges.unionByName(mirror, allowMissingColumns=True))
    assert one.count() > 0
    assert sorted_rows(one.select(cols)) == sorted_rows(mirrored.select(cols)) == sorted_rows(both.select(cols))
    assert both.where(F.col("reports") != 2).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_pair_exchange_ignores_input_partitioning(spark, tables, parts):
    sheet = flows.worksheet(spark, tables("odd"))
    base = flows.county_pair_exchange(sheet)
    moved = flows.county_pair_exchange(sheet.repartition(parts).orderBy(F.rand(5)))
    assert sorted_rows(moved) == sorted_rows(base)
