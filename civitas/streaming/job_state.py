"""Latest job state and monthly permit counts, kept up to date from a stream.

Job export rows arrive in any order, repeats included.

* :func:`run_latest_state` keeps, per ``job_number``, the row with the latest
  export time as a streaming ``max`` over a struct led by that time.  An
  older row arriving late loses the comparison and changes nothing; a repeat
  ties with itself.  Changed jobs go to a log table per micro-batch.
* :func:`run_monthly_counts` must move a job's count when a newer row
  changes its type, permit date or borough.  The stream keeps each job's
  newest row together with the (month, borough) bucket it counts in, as the
  same kind of streaming ``max``.  Each micro-batch then looks up the
  previous version of its changed jobs, takes one from the bucket a job leaves,
  adds one to the bucket it enters, and writes the new counts of the buckets
  that changed.  No row is discarded by time, so no watermark is used.

All work is native Spark: dates are parsed and buckets computed with column
expressions, and state lives in the state store.  Progress and state are saved
in the checkpoint folder, and a replayed batch rewrites only its own rows.
Results are kept by :class:`civitas.streaming.log_table.LogTable`, whose
snapshots bound what a batch or a reader goes through.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import in_date_range, month_start, parse_mdy, parse_update_time, recode
from civitas.plans.housing import BOROUGHS, LATEST_COLUMNS, NEW_BUILDING, RANGE_END, RANGE_START
from civitas.sources.schemas import PERMIT_JOBS
from civitas.streaming.log_table import LogTable, stream_folder, stream_path

STATE_COLUMNS = ["job_type", "job_status", "date_permit", "date_complt", "date_lst_upd", "boro"]
# Values that decide which row of a job is newest: the export time, then the
# row's other values, in the order the batch upsert compares them.
RANK_COLUMNS = [c for c in LATEST_COLUMNS if c != "job_number"]


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(PERMIT_JOBS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _run(frame: DataFrame, folder: str, apply) -> None:
    query = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", posixpath.join(folder, "checkpoint"))
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------
# Latest state per job
# --------------------------------------------------------------------------

def latest_state_plan(rows: DataFrame) -> DataFrame:
    newest = F.struct(parse_update_time("date_lst_upd").alias("_time"), *[F.col(c) for c in STATE_COLUMNS])
    return rows.groupBy("job_number").agg(F.max(newest).alias("_latest"))


def _latest_table(path: str) -> LogTable:
    return LogTable(path, ["job_number"], newest="_latest")


def run_latest_state(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Fold every row available under ``source`` into the latest-state table; returns its path."""
    table = posixpath.join(folder, "latest_state")
    plan = latest_state_plan(_reader(spark, max_files_per_trigger).parquet(source))
    _run(plan, folder, _latest_table(table).append)
    return table


def read_latest_state(spark: SparkSession, table: str) -> DataFrame:
    return _latest_table(table).current(spark).select("job_number", *[F.col("_latest")[c].alias(c) for c in STATE_COLUMNS])


def jobs_latest_state_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stream the job export under ``root`` into each job's latest state."""
    source = stream_path(root, "permit_jobs")
    folder = stream_folder(spark, "jobs_latest_state_stream", source, output_dir)
    return read_latest_state(spark, run_latest_state(spark, source, folder))


# --------------------------------------------------------------------------
# Monthly counts that follow each job's latest state
# --------------------------------------------------------------------------

def counted_state_plan(rows: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Streaming plan: each job's newest row with the (month, borough) bucket it counts in.

    The struct is led by the export time and the row's values in the same
    order as the batch upsert, so both pick the same row on ties.
    """
    permit = parse_mdy("date_permit")
    newest = F.struct(
        parse_update_time("date_lst_upd").alias("_time"),
        *[F.col(c) for c in RANK_COLUMNS],
        ((F.col("job_type") == F.lit(NEW_BUILDING)) & F.coalesce(in_date_range(permit, start, end), F.lit(False))).alias(
            "counted"
        ),
        F.unix_date(month_start(permit)).alias("month_day"),
    )
    return rows.groupBy("job_number").agg(F.max(newest).alias("_latest"))


def count_buckets(jobs: LogTable, counts: LogTable):
    """Micro-batch step: move changed jobs between buckets and write the new counts of those buckets.

    Previous versions and counts are those before the batch, so a replay finds
    the same ones.
    """

    def bucket(rows: DataFrame, change: int) -> DataFrame:
        state = F.col("_latest")
        return rows.where(state["counted"]).select(state["month_day"].alias("month_day"), state["boro"].alias("boro"), F.lit(change).cast("long").alias("permits"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written first, so that the steps below read saved rows instead of recomputing the batch.
        jobs.append(batch, batch_id)
        changed = jobs.batch(spark, batch_id)
        moves = bucket(changed, 1).union(bucket(jobs.current(spark, batch_id, among=changed), -1))
        if batch_id:
            moves = moves.union(counts.current(spark, batch_id, among=moves).select("month_day", "boro", "permits"))
        counts.append(moves.groupBy("month_day", "boro").agg(F.sum("permits").alias("permits")), batch_id)

    return apply


def _counts_table(path: str) -> LogTable:
    return LogTable(path, ["month_day", "boro"])


def run_monthly_counts(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Fold every row available under ``source`` into the table of monthly counts; returns its path."""
    plan = counted_state_plan(_reader(spark, max_files_per_trigger).parquet(source))
    table = posixpath.join(folder, "monthly_counts")
    _run(plan, folder, count_buckets(_latest_table(posixpath.join(folder, "jobs")), _counts_table(table)))
    return table


def read_monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Counts per (month, borough); buckets that all jobs have left are absent."""
    return _counts_table(table).current(spark).where("permits > 0").select(
        F.date_from_unix_date("month_day").alias("permit_month"), "boro", F.col("permits").alias("total_permits"), recode("boro", BOROUGHS).alias("boro_name")
    )


def jobs_monthly_counts_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stream the job export under ``root`` into monthly new-building permit counts."""
    source = stream_path(root, "permit_jobs")
    folder = stream_folder(spark, "jobs_monthly_counts_stream", source, output_dir)
    return read_monthly_counts(spark, run_monthly_counts(spark, source, folder))


LATEST_STATE_STREAM_SQL = f"""WITH once AS (SELECT DISTINCT {', '.join(['job_number'] + STATE_COLUMNS)} FROM permit_jobs)
SELECT o.* FROM once o
JOIN (SELECT job_number, max(try_strptime(date_lst_upd, '%m/%d/%Y %H:%M:%S')) AS t FROM once GROUP BY 1) m
  ON m.job_number = o.job_number AND m.t = try_strptime(o.date_lst_upd, '%m/%d/%Y %H:%M:%S')"""
