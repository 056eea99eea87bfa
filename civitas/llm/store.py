"""Tables that an operator keeps in the cluster's shared folder while its result is in use."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.sources.sinks import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    Later steps read the written rows, so a lost executor costs no more than
    its own tasks.  Each call takes a new folder; nothing is overwritten.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_folder(spark), "civitas-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_of(df: DataFrame) -> int:
    """How many parts to deal work into: as many as the input has, so that each keeps its size as data grows."""
    return max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def broadcast_within(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it is counted to have at most ``most_rows`` rows, else as it is.

    Beyond the limit Spark joins it by shuffling both sides, with the same rows.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
