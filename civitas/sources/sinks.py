"""Writing result tables.

Each job writes every intermediate result as its own table with overwrite
semantics, so a rerun after a stop replaces the output whole and never
appends twice.  Output folders live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) unless the caller names one.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a fresh scratch folder is
    created and set, so tests and laptops work; on a cluster the setting is
    required, since a machine-local folder would not be visible to executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    folder = tempfile.mkdtemp(prefix="civitas-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Output folder of a job: ``output_dir`` or ``<shared folder>/civitas/<job>``."""
    if output_dir:
        return output_dir.rstrip("/")
    return posixpath.join(shared_folder(spark), "civitas", job)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to ``path``, replacing whatever a previous run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a table and read it back, cutting the lineage there.

    Later steps then read the written table, so a lost executor recomputes
    from that table instead of from the raw export.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used after the large shuffle of an analysis, where the result is small
    and several later steps read it: they then scan the saved rows instead of
    re-planning and recomputing the whole lineage, and a lost executor does
    not send them back to the raw export.  The rows are cached while the
    checkpoint is written, so the lineage is computed once, not twice.
    """
    shared_folder(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def replace_partition(df: DataFrame, path: str, column: str, value) -> str:
    """Write ``df`` as partition ``column=value`` of the table at ``path``.

    Other partitions stay as they are; an earlier write of the same
    partition is replaced whole, so repeating a write changes nothing.
    """
    (
        df.withColumn(column, F.lit(value))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    return path
