"""From raw documents to a training mix, in five filtering stages.

Each stage works on all rows that the one before it kept and is written as
Parquet before the next begins, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.decontamination import decontaminate
from civitas.llm.lines import drop_repeated_lines
from civitas.llm.mixing import mix_sources
from civitas.llm.quality import learn_quality, score_quality
from civitas.llm.simhash import without_near_copies
from civitas.llm.store import stored
from civitas.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours are mostly good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return score_quality(docs, learn_quality(docs, labels), least=0.5)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others repeat; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return without_near_copies(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give benchmark items away."""
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", fresh_lines),
    ("near copies", one_of_each),
    ("benchmarks", unseen_benchmarks),
    ("mix", balanced_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
