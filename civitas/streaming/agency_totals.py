"""Running agency spending totals over an append-only stream of export lines.

Lines are de-duplicated by ``line_id`` in the stream's state (a re-sent copy
changes nothing whenever it arrives, so no watermark can expire that state),
then summed per fiscal year and agency key with sums that are exact for amounts of up to six decimals.  Late
lines count in their own fiscal year: grouping is by fiscal year, not by
arrival or posting time.  The update-mode output goes into a log table
(:mod:`civitas.streaming.log_table`), so the result survives a stop and a
restart from the checkpoint.  For large inputs, run with the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``), which keeps the
line-id state on disk.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions import fixed_part, floating_part, joined_parts, normalize_key, parse_number
from civitas.plans import sql as q
from civitas.sources.schemas import SPEND_LINES
from civitas.streaming.log_table import LogTable, stream_folder, stream_path

KEYS = ["fiscal_year", "agency_name"]


def running_totals(lines: DataFrame) -> DataFrame:
    """Streaming plan: each line once, then exact totals and line counts per agency."""
    typed = lines.select(
        "line_id",
        "fiscal_year",
        normalize_key("agency_name").alias("agency_name"),
        parse_number("expenditures_fy21_000_000").alias("amount"),
    )
    once = typed.dropDuplicates(["line_id"])
    return once.groupBy(*KEYS).agg(
        F.sum(fixed_part("amount")).alias("fixed"),
        F.sum(floating_part("amount")).alias("floating"),
        F.count(F.lit(1)).alias("line_count"),
    )


def run_agency_totals(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Process every line available under ``source`` and stop; returns the result table path.

    Progress is saved under ``folder``; a later call resumes after the last
    committed batch.
    """
    table = posixpath.join(folder, "totals")
    reader = spark.readStream.schema(SPEND_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = running_totals(reader.parquet(source))
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", posixpath.join(folder, "checkpoint"))
        .foreachBatch(LogTable(table, KEYS).append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def read_agency_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current totals: the latest version of each (fiscal year, agency) row."""
    return LogTable(table, KEYS).current(spark).select(
        "fiscal_year",
        "agency_name",
        joined_parts(F.col("fixed"), F.col("floating")).alias("total_expenditures"),
        F.col("line_count").cast("long").alias("line_count"),
    )


def spend_agency_totals_stream(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Stream the spending export under ``root`` to running agency totals."""
    source = stream_path(root, "spend_lines")
    folder = stream_folder(spark, "spend_agency_totals_stream", source, output_dir)
    return read_agency_totals(spark, run_agency_totals(spark, source, folder))


# The same totals as a batch query (DuckDB), over a view named spend_lines.
AGENCY_TOTALS_SQL = f"""
SELECT fiscal_year, agency_name,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS total_expenditures,
       COUNT(*) AS line_count
FROM (SELECT line_id, any_value(fiscal_year) AS fiscal_year, any_value({q.key('agency_name')}) AS agency_name,
             any_value({q.number('expenditures_fy21_000_000')}) AS amount
      FROM spend_lines GROUP BY line_id)
GROUP BY fiscal_year, agency_name"""
