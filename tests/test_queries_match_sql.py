"""Every analysis against an independent statement of its result in SQL (DuckDB).

Each query runs on Spark over the sf0.01 tables and over the small copy with
NULLs, repeated rows and repeated keys; the SQL runs on DuckDB over the same
files.  Rows are compared as sets with doubles to nine significant digits.
"""

from __future__ import annotations

import pytest

from civitas.plans import audit, flows, housing, jobs, outlook, places, revenue, spending
from support import assert_same_rows

CASES = [
    (spending.spend_pareto, spending.AGENCY_RANKING_SQL),
    (spending.spend_pareto_by_year, spending.AGENCY_RANKING_BY_YEAR_SQL),
    (spending.spend_pareto_head, spending.HEAD_AGENCIES_SQL),
    (spending.spend_category_mix, spending.CATEGORY_MIX_SQL),
    (spending.spend_mix_ranked, spending.MIX_RANKED_SQL),
    (spending.spend_mix_bands, spending.MIX_BANDS_SQL),
    (spending.spend_category_mix_all_agencies, spending.CATEGORY_MIX_ALL_SQL),
    (spending.spend_load_lines, spending.TYPED_LINES_SQL),
    (spending.spend_budget_execution, spending.BUDGET_EXECUTION_SQL),
    (spending.spend_agency_name_variants, spending.NAME_VARIANTS_SQL),
    (spending.spend_duplicate_payments, spending.DUPLICATE_PAYMENTS_SQL),
    (audit.spend_monthly_burn, audit.MONTHLY_BURN_SQL),
    (audit.spend_change_drivers, audit.CHANGE_DRIVERS_SQL),
    (audit.spend_unusual_lines, audit.UNUSUAL_LINES_SQL),
    (jobs.spend_audit_job, audit.AUDIT_SQL),
    (outlook.revenue_summary_sheet, outlook.SUMMARY_SHEET_SQL),
    (outlook.revenue_downturns, outlook.DOWNTURNS_SQL),
    (outlook.revenue_trend_backtest, outlook.TREND_BACKTEST_SQL),
    (outlook.revenue_source_correlation, outlook.SOURCE_CORRELATION_SQL),
    (places.jobs_by_postal_code, places.BY_POSTAL_CODE_SQL),
    (places.jobs_permit_surges, places.PERMIT_SURGES_SQL),
    (places.jobs_construction_clusters, places.CLUSTERS_SQL),
    (places.lookup_coverage_audit, places.COVERAGE_SQL),
    (jobs.borough_profile_job, places.BOROUGH_PROFILE_SQL),
    (revenue.population_combined_index, revenue.POPULATION_COMBINED_SQL),
    (revenue.revenue_combined_index, revenue.COMBINED_INDEX_SQL),
    (flows.flows_distance_moved, flows.DISTANCE_MOVED_SQL),
    (flows.migration_regions, flows.REGIONS_SQL),
    (housing.jobs_under_construction, housing.UNDER_CONSTRUCTION_SQL),
    (housing.jobs_completion_forecast, housing.COMPLETION_FORECAST_SQL),
    (housing.postal_codes_by_outline, housing.BY_OUTLINE_SQL),
    (revenue.revenue_long, revenue.REVENUE_LONG_SQL),
    (revenue.revenue_yearly_change, revenue.YEARLY_CHANGE_SQL),
    (revenue.revenue_growth_summary, revenue.GROWTH_SUMMARY_SQL),
    (revenue.revenue_shares, revenue.SHARES_SQL),
    (revenue.revenue_share_shift, revenue.SHARE_SHIFT_SQL),
    (revenue.revenue_index, revenue.INDEX_SQL),
    (revenue.revenue_index_endpoints, revenue.INDEX_ENDPOINTS_SQL),
    (revenue.revenue_log_trend, revenue.LOG_TREND_SQL),
    (revenue.revenue_trend_panels, revenue.TREND_PANELS_SQL),
    (revenue.price_deflator, revenue.DEFLATOR_SQL),
    (revenue.revenue_real_growth, revenue.REAL_GROWTH_SQL),
    (revenue.revenue_real_snapshot, revenue.REAL_SNAPSHOT_SQL),
    (revenue.population_index, revenue.POPULATION_INDEX_SQL),
    (revenue.revenue_vs_population, revenue.VS_POPULATION_SQL),
    (revenue.revenue_share_bands, revenue.SHARE_BANDS_SQL),
    (revenue.revenue_source_growth_ranking, revenue.SOURCE_GROWTH_RANKING_SQL),
    (revenue.revenue_quarantine, revenue.QUARANTINE_SQL),
    (revenue.revenue_per_capita_growth, revenue.PER_CAPITA_GROWTH_SQL),
    (flows.flows_load_worksheet, flows.LOAD_WORKSHEET_SQL),
    (flows.flows_focus_area, flows.FOCUS_AREA_SQL),
    (flows.outflow_by_state, flows.OUTFLOW_BY_STATE_SQL),
    (flows.outflow_by_state_moe, flows.OUTFLOW_BY_STATE_MOE_SQL),
    (flows.net_flow_by_state_moe, flows.NET_BY_STATE_MOE_SQL),
    (flows.flows_moe_by_county, flows.MOE_BY_COUNTY_SQL),
    (flows.flows_moe_by_market, flows.MOE_BY_MARKET_SQL),
    (flows.outflow_top_by_origin, flows.OUTFLOW_TOP_BY_ORIGIN_SQL),
    (flows.outflow_distant_states, flows.OUTFLOW_DISTANT_STATES_SQL),
    (flows.outflow_distant_top_by_origin, flows.OUTFLOW_DISTANT_TOP_SQL),
    (flows.net_flow_by_state, flows.NET_BY_STATE_SQL),
    (flows.net_flow_distant_states, flows.NET_DISTANT_STATES_SQL),
    (flows.net_flow_distant_top_by_origin, flows.NET_DISTANT_TOP_SQL),
    (flows.outflow_state_counties, flows.STATE_COUNTIES_SQL),
    (flows.outflow_state_markets, flows.STATE_MARKETS_SQL),
    (flows.outflow_state_map, flows.STATE_MAP_SQL),
    (flows.net_flow_by_county, flows.NET_BY_COUNTY_SQL),
    (flows.net_flow_sign_map, flows.SIGN_MAP_SQL),
    (flows.net_flow_by_market, flows.NET_BY_MARKET_SQL),
    (flows.market_exchange_ratio, flows.EXCHANGE_RATIO_SQL),
    (flows.market_exchange_ratio_moe, flows.EXCHANGE_RATIO_MOE_SQL),
    (flows.market_exchange_leaders, flows.EXCHANGE_LEADERS_SQL),
    (flows.flows_top_states_all_counties, flows.TOP_STATES_ALL_COUNTIES_SQL),
    (flows.net_flow_by_state_pair, flows.STATE_PAIRS_SQL),
    (flows.flows_county_pair_exchange, flows.COUNTY_PAIR_EXCHANGE_SQL),
    (flows.flows_county_pair_agreement, flows.COUNTY_PAIR_AGREEMENT_SQL),
    (housing.jobs_quarantine, housing.QUARANTINE_SQL),
    (housing.jobs_new_buildings, housing.NEW_BUILDINGS_SQL),
    (housing.jobs_monthly_counts, housing.MONTHLY_COUNTS_SQL),
    (housing.jobs_status_history, housing.STATUS_HISTORY_SQL),
    (housing.jobs_month_panels, housing.MONTH_PANELS_SQL),
    (housing.postal_codes_in_area, housing.POSTAL_CODES_SQL),
]

# Which of two rows of a job that tie on the latest export time wins is left
# open; the copy with repeated keys has such ties, so these are compared on
# the columns that are fixed either way.
LATEST_CASES = [
    (housing.jobs_latest_state, housing.LATEST_SQL),
    (housing.jobs_completed, housing.COMPLETED_SQL),
    (housing.jobs_typed_dates, housing.TYPED_SQL),
    (housing.jobs_completion_time, housing.COMPLETION_TIME_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, tables, scale, query, sql):
    root = tables(scale)
    assert_same_rows(query(spark, root), sql, root)


@pytest.mark.parametrize("query, sql", LATEST_CASES, ids=[c[0].__name__ for c in LATEST_CASES])
def test_latest_state_matches_sql(spark, tables, query, sql):
    root = tables("sf0.01")
    assert_same_rows(query(spark, root), sql, root)


def test_latest_state_ties_keep_one_row_per_job(spark, tables):
    root = tables("odd")
    latest = housing.jobs_latest_state(spark, root)
    assert latest.count() == latest.select("job_number").distinct().count()
    assert_same_rows(
        latest.select("job_number", "date_lst_upd"),
        f"WITH {housing._LATEST} SELECT DISTINCT job_number, date_lst_upd FROM latest",
        root,
    )
