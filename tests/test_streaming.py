"""Stream jobs: results equal a batch run, also across a stop and a restart.

The export is split into several files; the stream first sees some of them,
stops, and is restarted from its saved progress after the rest arrive.  Files
are shuffled so that older rows of a job can arrive after newer ones.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civitas.plans import housing, spending
from civitas.sources import read_table
from civitas.streaming import agency_totals, job_state, log_table


def split_table(spark, root, name, parts, folder):
    """Write table ``name`` as ``parts`` Parquet files in a random row order."""
    df = read_table(spark, root, name).withColumn("_r", F.rand(11)).orderBy("_r").drop("_r")
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def staged_source(src_folder, files, dst_folder, count):
    os.makedirs(dst_folder, exist_ok=True)
    for f in files[:count]:
        target = os.path.join(dst_folder, f)
        if not os.path.exists(target):
            os.link(os.path.join(src_folder, f), target)


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    """Snapshots before every second batch, so that the few batches here go through several."""
    monkeypatch.setattr(log_table, "FOLD_EVERY", 2)


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="civitas-stream-test-")


def test_agency_totals_across_restart(spark, tables, work):
    root = tables("odd")
    parts = os.path.join(work, "spend_parts")
    files = split_table(spark, root, "spend_lines", 6, parts)
    source = os.path.join(work, "spend_source")
    folder = os.path.join(work, "spend_stream")
    staged_source(parts, files, source, 2)
    agency_totals.run_agency_totals(spark, source, folder, max_files_per_trigger=1)
    staged_source(parts, files, source, len(files))
    table = agency_totals.run_agency_totals(spark, source, folder, max_files_per_trigger=1)
    again = agency_totals.run_agency_totals(spark, source, folder, max_files_per_trigger=1)
    assert again == table
    got = agency_totals.read_agency_totals(spark, table)
    lines = spending.typed_lines(read_table(spark, root, "spend_lines"))
    want = lines.groupBy("fiscal_year", F.col("agency_key").alias("agency_name")).agg(
        F.coalesce(F.sum(F.col("amount").cast("decimal(38,6)")), F.lit(0)).cast("double").alias("total_expenditures"),
        F.count(F.lit(1)).alias("line_count"),
    )
    cols = ["fiscal_year", "agency_name", "total_expenditures", "line_count"]
    assert rows(got, cols) == rows(want, cols)


def test_job_state_and_counts_across_restart(spark, tables, work):
    root = tables("odd")
    parts = os.path.join(work, "job_parts")
    files = split_table(spark, root, "permit_jobs", 5, parts)
    source = os.path.join(work, "job_source")
    staged_source(parts, files, source, 2)
    state_folder = os.path.join(work, "job_state")
    count_folder = os.path.join(work, "job_counts")
    job_state.run_latest_state(spark, source, state_folder, max_files_per_trigger=1)
    job_state.run_monthly_counts(spark, source, count_folder, max_files_per_trigger=1)
    staged_source(parts, files, source, len(files))
    state_table = job_state.run_latest_state(spark, source, state_folder, max_files_per_trigger=1)
    count_table = job_state.run_monthly_counts(spark, source, count_folder, max_files_per_trigger=1)

    latest = job_state.read_latest_state(spark, state_table)
    batch_latest = housing.jobs_latest_state(spark, root)
    assert latest.count() == batch_latest.count() == latest.select("job_number").distinct().count()
    keys = ["job_number", "date_lst_upd"]
    assert rows(latest, keys) == rows(batch_latest, keys)

    counts = job_state.read_monthly_counts(spark, count_table)
    batch_counts = housing.jobs_monthly_counts(spark, root)
    cols = ["permit_month", "boro", "total_permits", "boro_name"]
    assert rows(counts, cols) == rows(batch_counts, cols)


def test_reads_start_from_the_last_snapshot(spark, work):
    table = log_table.LogTable(os.path.join(work, "table"), ["k"])
    frame = lambda *rows: spark.createDataFrame(rows, "k string, v int")
    for batch_id, rows in enumerate([[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4)], [("c", 5)]]):
        table.append(frame(*rows), batch_id)
    # A batch that is repeated after a stop replaces its own rows.
    table.append(frame(("c", 6)), 4)
    current = table.current(spark)
    assert {r["k"]: r["v"] for r in current.collect()} == {"a": 3, "b": 2, "c": 6, None: 4}
    assert {r["k"]: r["v"] for r in table.current(spark, before=3).collect()} == {"a": 3, "b": 2, None: 1}
    assert [r["v"] for r in table.current(spark, among=frame((None, 0))).collect()] == [4]
    scanned = {os.path.basename(os.path.dirname(f)) for f in current.inputFiles()}
    assert "before-4" in scanned and "before-2" not in scanned
