"""An updatable result table kept as a log of micro-batch outputs.

Each micro-batch writes its changed rows into its own ``batch_id=<n>``
partition with dynamic partition overwrite.  A batch that is replayed after a
restart therefore rewrites exactly its own partition and never appends twice;
readers resolve the current row of each key.  From time to time the current
rows are saved as a snapshot, so that neither a batch nor a reader goes through
the whole log.  The stream's checkpoint (progress and state) and the table live
together under one folder in the cluster's shared storage.
"""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators import join_null_safe
from civitas.sources import job_folder

BATCH = "batch_id"
# A snapshot is written before every so many batches.
FOLD_EVERY = 10
# Raised when saved states or tables change their form, as a stream can't go on from others; it then starts anew.
LAYOUT = 2


def stream_path(root: str, name: str) -> str:
    """Path pattern a file stream reads table ``name`` under ``root`` from.

    The pattern matches the table whether it is one Parquet file or a folder
    of part files; new files that arrive are picked up by later batches.
    """
    return posixpath.join(root.rstrip("/"), f"{name}.parq[u]et")


def stream_folder(spark: SparkSession, job: str, source: str, output_dir: str | None = None) -> str:
    """Folder of one stream job over one source: checkpoint and result table.

    Keyed by the source path, so a restart over the same source resumes from
    its saved progress while another source starts its own.
    """
    if output_dir:
        return output_dir.rstrip("/")
    digest = hashlib.sha1(f"{LAYOUT}:{source}".encode("utf-8")).hexdigest()[:16]
    return posixpath.join(job_folder(spark, job), digest)


class LogTable:
    """The table at ``path`` with one current row for each of its ``keys``.

    ``newest`` names the column whose greatest value makes a row the current
    one; by default the latest batch wins.
    """

    def __init__(self, path: str, keys: list[str], newest: str = BATCH):
        self.path, self.keys, self.newest = path, keys, newest

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows, replacing an earlier attempt at the same batch.

        Every ``FOLD_EVERY`` batches, the current rows before it are first saved
        as a snapshot, which later reads start from.
        """
        if batch_id and batch_id % FOLD_EVERY == 0:
            self.current(batch.sparkSession, batch_id).write.mode("overwrite").parquet(self._snapshot(batch_id))
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self._log())
        )

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return spark.read.parquet(self._log()).where(F.col(BATCH) == batch_id)

    def current(self, spark: SparkSession, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The current row of each key, as of all batches or those ``before`` one, for all keys or those ``among`` some rows.

        Reads the last snapshot and at most ``FOLD_EVERY`` batches after it.  A
        ``max`` over a struct reduces them per partition before the shuffle.
        """
        log = spark.read.parquet(self._log())
        if before is None:
            before = max((int(re.search(f"{BATCH}=([0-9]+)", file)[1]) for file in log.inputFiles()), default=0) + 1
        # A snapshot is complete before its own batch is written.
        start = max(before - 1, 0) // FOLD_EVERY * FOLD_EVERY
        rows = log.where((F.col(BATCH) >= start) & (F.col(BATCH) < before))
        if start:
            rows = rows.unionByName(spark.read.parquet(self._snapshot(start)))
        if among is not None:
            rows = join_null_safe(rows, among.select(*self.keys).distinct(), self.keys, "left_semi")
        others = [c for c in rows.columns if c not in self.keys]
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(F.col(self.newest).alias("_newest"), *others)).alias("_best"))
        return best.select(*self.keys, *[F.col("_best")[c].alias(c) for c in others])

    def _log(self) -> str:
        return posixpath.join(self.path, "log")

    def _snapshot(self, batch_id: int) -> str:
        return posixpath.join(self.path, "snapshots", f"before-{batch_id}")
