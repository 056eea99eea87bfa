"""Whole jobs: each analysis run end to end, every intermediate result written.

A job reads the raw exports with declared schemas, writes each step's result
as its own table under one output folder, and reads the written table back
before the next step uses it.  Writing cuts the lineage at every step, so a
lost executor recomputes from the last written table, not from the raw
export.  Every write replaces its table whole (overwrite), so a rerun after a
stop rewrites all outputs and never appends twice.

The output folder defaults to ``<spark.checkpoint.dir>/civitas/<job>/<export>``
in the shared folder the cluster names for such data, so jobs over different
exports keep their tables apart.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civitas.operators import distinct_rows
from civitas.plans import audit, flows, housing, outlook, places, revenue, spending
from civitas.sources import job_folder, read_csv, read_json_pages, read_table, write_and_reload, write_table
from civitas.sources.schemas import FLOW_COLUMNS, PERMIT_JOBS, SPEND_LINES


def _export_folder(spark: SparkSession, root: str, job: str, output_dir: str | None) -> str:
    """``output_dir``, or a folder of the job's own for the export under ``root``."""
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]
    return output_dir or posixpath.join(job_folder(spark, job), digest)


def _saver(spark: SparkSession, root: str, job: str, output_dir: str | None):
    folder = _export_folder(spark, root, job, output_dir)

    def save(name: str, df: DataFrame, partition_by=None) -> DataFrame:
        return write_and_reload(spark, df, posixpath.join(folder, name), partition_by)

    return save


# --------------------------------------------------------------------------
# Loading steps that validate and write
# --------------------------------------------------------------------------

def load_spend_lines(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Typed spending lines written partitioned by fiscal year, with a load report.

    The report table holds the number of lines whose amount text is present
    but not a number; those lines are kept with a NULL amount.
    """
    save = _saver(spark, root, "spend_lines", output_dir)
    spend = read_table(spark, root, "spend_lines")
    save("load_report", spending.unreadable_amounts(spend))
    return save("lines", spending.typed_lines(spend), ["fiscal_year"])


def load_revenue_reports(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned long revenue table and the quarantine; return the quarantine."""
    save = _saver(spark, root, "revenue_reports", output_dir)
    wide = read_table(spark, root, "revenue_wide")
    save("revenue_long", revenue.long_values(wide).select("jurisdiction_id", "year", "tax_source", "total_value"))
    return save("quarantine", revenue.quarantine(wide))


def merge_job_state(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the job export under ``root`` into its latest-state table.

    The table belongs to the export folder, and the export is one load of it,
    so merging the same export again changes nothing; later loads written with
    :func:`civitas.plans.housing.upsert_latest_state` merge by job number,
    newer rows winning.
    """
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]
    table = posixpath.join(job_folder(spark, "job_state", output_dir), digest, "latest_state")
    return housing.upsert_latest_state(spark, read_table(spark, root, "permit_jobs"), table, "export")


def load_job_export(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine of unreadable permit and completion dates."""
    save = _saver(spark, root, "job_export", output_dir)
    return save("quarantine", housing.unreadable_dates(read_table(spark, root, "permit_jobs")))


def load_spend_pages(spark: SparkSession, pages: str, output_dir: str | None = None) -> DataFrame:
    """Load spending lines from the folder ``pages`` of exported JSON pages, one row per line.

    Writes the typed line table and, in ``set_aside``, the pages that aren't
    valid; these don't stop the load.
    """
    save = _saver(spark, pages, "spend_pages", output_dir)
    records, broken = read_json_pages(spark, pages, SPEND_LINES)
    save("set_aside", broken)
    return save("lines", spending.lines_from_text(records))


def load_job_csv(spark: SparkSession, files: str, output_dir: str | None = None) -> DataFrame:
    """Load the job export from the CSV files at ``files`` by their headers; repeated rows count once."""
    save = _saver(spark, files, "job_csv", output_dir)
    return save("jobs", distinct_rows(read_csv(spark, files, PERMIT_JOBS)))


def load_state_sheets(spark: SparkSession, files: str, output_dir: str | None = None) -> DataFrame:
    """Load the migration workbook's printed sheets, saved as text with one file for each state, into one flow table."""
    cells = StructType([StructField(f"cell_{i}", StringType()) for i in range(1, len(FLOW_COLUMNS) + 1)])
    sheets = spark.read.schema(cells).csv(files, escape='"', multiLine=True)
    return _saver(spark, files, "state_sheets", output_dir)("flows", flows.sheet_rows(sheets))


# --------------------------------------------------------------------------
# Whole jobs
# --------------------------------------------------------------------------

def spend_concentration_job(
    spark: SparkSession,
    root: str,
    output_dir: str | None = None,
    fiscal_year: int = spending.DEFAULT_FISCAL_YEAR,
    threshold: float = spending.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Load, rank, cut the head and report the cost mix; returns the chart table."""
    save = _saver(spark, root, "spend_concentration", output_dir)
    lines = load_spend_lines(spark, root, _export_folder(spark, root, "spend_concentration", output_dir))
    year_lines = lines.where(F.col("fiscal_year") == F.lit(fiscal_year))
    totals = save("agency_category_totals", spending.agency_category_totals(year_lines))
    ranking = save("ranking", spending.rank_agencies(totals))
    head = save("head", spending.head_agencies(ranking, threshold))
    mix = save("mix", spending.category_mix(totals, head))
    return save("chart", spending.mix_ranked(mix, head))


def spend_audit_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Check every spending line; writes the findings and their number per kind and fiscal year, and returns the findings."""
    save = _saver(spark, root, "spend_audit", output_dir)
    lines = save("lines", spending.typed_lines(read_table(spark, root, "spend_lines"), [*spending.LINE_COLUMNS, "object_class"]))
    findings = save("findings", audit.audit_findings(lines))
    save("finding_counts", findings.groupBy("finding", "fiscal_year").agg(F.count(F.lit(1)).alias("lines")))
    return findings


def refresh_spend_lines(spark: SparkSession, table: str, newer: DataFrame, changes: str) -> DataFrame:
    """Bring the stored spending table at ``table`` up to date with a newer export, and list what differs.

    The list is written to ``changes`` before the table is replaced, so a run
    that stops in between can be repeated.  Applying the same export again finds
    no differences.
    """
    newer = distinct_rows(newer)
    listed = write_and_reload(spark, audit.line_changes(spark.read.schema(SPEND_LINES).parquet(table), newer), changes)
    write_table(newer, table)
    return listed


def revenue_growth_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Clean, reshape and derive every revenue table; returns the population comparison."""
    save = _saver(spark, root, "revenue_growth", output_dir)
    long = save("revenue_long", revenue.long_values(read_table(spark, root, "revenue_wide")))
    changes = save("yearly_change", revenue.yearly_change(long))
    save("growth_summary", revenue.growth_summary(changes))
    share_rows = save("shares", revenue.shares(long))
    save("share_shift", revenue.share_shift(share_rows))
    index_rows = save("index", revenue.revenue_index_rows(long))
    save("index_endpoints", revenue.index_endpoints(index_rows))
    save("log_trend", revenue.log_trend(long))
    deflators = save("price_deflator", revenue.deflator(read_table(spark, root, "price_index")))
    real = save("real_growth", revenue.real_growth(index_rows, deflators))
    save("real_snapshot", real.where(F.col("year") == F.lit(revenue.SNAPSHOT_YEAR)).drop("adjustment"))
    pop = save("population_index", revenue.population_rows(read_table(spark, root, "population_counts")))
    return save("revenue_vs_population", revenue.versus_population(real, pop))


def fiscal_profile_job(spark: SparkSession, root: str, output_dir: str | None = None, year: int = outlook.LAST_YEAR) -> DataFrame:
    """Write and return one line per jurisdiction with its main source, real revenue per resident and growth."""
    save = _saver(spark, root, "fiscal_profile", output_dir)
    long = save("revenue_long", revenue.long_values(read_table(spark, root, "revenue_wide")))
    real = revenue.real_growth(revenue.revenue_index_rows(long), revenue.deflator(read_table(spark, root, "price_index")))
    residents = revenue.population_rows(read_table(spark, root, "population_counts"))
    return save("profile", outlook.fiscal_profile(revenue.shares(long), real, residents, year))


def revenue_outlook_job(spark: SparkSession, root: str, output_dir: str | None = None, horizon: int = outlook.HORIZON) -> DataFrame:
    """Write and return each jurisdiction's forecast revenue and residents for the coming years."""
    save = _saver(spark, root, "revenue_outlook", output_dir)
    long = save("revenue_long", revenue.long_values(read_table(spark, root, "revenue_wide")))
    return save("outlook", outlook.revenue_outlook(long, read_table(spark, root, "population_counts"), horizon=horizon))


def migration_flows_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Load the worksheet, restrict to the focus area and build every roll-up and map table."""
    save = _saver(spark, root, "migration_flows", output_dir)
    edges = save("edges", flows.code_check(flows.edges_once(flows.worksheet(spark, root), flows.EDGE_COLUMNS)))
    focus = save("focus_edges", flows.focus_edges(edges))
    far = flows.distant(focus)
    crosswalk = read_table(spark, root, "market_crosswalk")
    shapes = read_table(spark, root, "county_shapes")
    origin = ["county_name_geo_a"]
    save("outflow_by_state", flows.by_state(focus, flows.OUT))
    save("outflow_top_by_origin", flows.top_states_per_origin(focus, origin, flows.OUT))
    save("outflow_distant_states", flows.by_state(far, flows.OUT))
    save("outflow_distant_top_by_origin", flows.top_states_per_origin(far, origin, flows.OUT))
    save("net_flow_by_state", flows.by_state(focus, flows.NET, descending=False))
    save("net_flow_distant_states", flows.by_state(far, flows.NET, descending=False))
    save("net_flow_distant_top_by_origin", flows.top_states_per_origin(far, origin, flows.NET))
    counties = save("outflow_state_counties", flows.target_counties(focus))
    save("outflow_state_markets", flows.target_markets(focus, crosswalk))
    save("outflow_state_map", flows.target_map(shapes, counties))
    net = save("net_flow_by_county", flows.net_by_county(focus))
    save("net_flow_sign_map", flows.sign_map(shapes, net))
    save("net_flow_by_market", flows.net_by_market(focus, crosswalk))
    ratios = save("market_exchange_ratio", flows.exchange_ratio(focus, crosswalk))
    return save("market_exchange_leaders", flows.exchange_leaders(ratios))


def borough_profile_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Write and return one line per borough: movers, new housing and both per 1,000 residents."""
    permits = places.located_permits(read_table(spark, root, "permit_jobs"), *places.FLOW_YEARS)
    profile = places.borough_profile(flows.flows_focus_area(spark, root), permits, housing.postal_codes_in_area(spark, root))
    return _saver(spark, root, "borough_profile", output_dir)("profile", profile)


def housing_permits_job(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine bad dates, keep each job's latest state and count new-building permits."""
    save = _saver(spark, root, "housing_permits", output_dir)
    jobs = read_table(spark, root, "permit_jobs")
    save("date_quarantine", housing.unreadable_dates(jobs))
    latest = save("latest_state", housing.latest_state(jobs))
    typed = save("typed_dates", housing.typed_dates(latest))
    save("new_buildings", housing.new_buildings(typed))
    buildings = typed.where(F.col("job_type") == F.lit(housing.NEW_BUILDING))
    return save("monthly_counts", housing.monthly_counts(buildings))
