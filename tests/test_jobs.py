"""Whole jobs: the returned table matches its SQL, and a rerun rewrites the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from civitas.plans import flows, housing, jobs, revenue, spending
from civitas.sources import read_table
from support import assert_same_rows

JOBS = [
    (jobs.spend_concentration_job, spending.MIX_RANKED_SQL, "ranking"),
    (jobs.revenue_growth_job, revenue.VS_POPULATION_SQL, "shares"),
    (jobs.migration_flows_job, flows.EXCHANGE_LEADERS_SQL, "outflow_by_state"),
    (jobs.housing_permits_job, housing.MONTHLY_COUNTS_SQL, "latest_state"),
]


@pytest.mark.parametrize("job, sql, table", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_result_and_rerun(spark, tables, job, sql, table):
    root = tables("sf0.01")
    out = tempfile.mkdtemp(prefix="civitas-job-")
    first = job(spark, root, out)
    assert_same_rows(first, sql, root)
    written = spark.read.parquet(os.path.join(out, table)).count()
    second = job(spark, root, out)
    assert_same_rows(second, sql, root)
    assert spark.read.parquet(os.path.join(out, table)).count() == written


def test_spend_lines_written_by_year_with_report(spark, tables):
    root = tables("odd")
    out = tempfile.mkdtemp(prefix="civitas-lines-")
    lines = jobs.load_spend_lines(spark, root, out)
    assert any(name.startswith("fiscal_year=") for name in os.listdir(os.path.join(out, "lines")))
    assert lines.count() == read_table(spark, root, "spend_lines").select("line_id").distinct().count()
    report = spark.read.parquet(os.path.join(out, "load_report")).first()["unreadable_amounts"]
    assert report == spending.unreadable_amounts(read_table(spark, root, "spend_lines")).first()[0]


def test_amounts_that_fail_to_parse_are_counted(spark):
    texts = ["1.5", "", "N/A", None, " 7 ", "$5", "  "]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id long, expenditures_fy21_000_000 string")
    assert spending.unreadable_amounts(lines).first()[0] == 4


def test_two_exports_keep_their_own_tables(spark, tables):
    first = jobs.load_job_export(spark, tables("odd"))
    before = first.count()
    jobs.load_job_export(spark, tables("sf0.01"))
    assert first.count() == before


def test_deflator_needs_exactly_one_base_row(spark, tables):
    price = read_table(spark, tables("odd"), "price_index")
    doubled = price.unionByName(price.where("trim(year) = '1980'"))
    with pytest.raises(Exception, match="exactly one row"):
        revenue.deflator(doubled).collect()
    assert revenue.deflator(price).count() == price.count()
