"""Judging text quality by the labels of its nearest neighbours.

Texts become latent-semantic vectors: counts of byte trigrams and the shape of
the text, projected onto the main directions of a labelled sample.  The sample's
vectors are broadcast, the cosine of every document with every one of them is
taken exactly, block by block, and the nearest ones vote with their labels,
each with its similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from civitas.llm.text import pack, unpack
from civitas.sources.tables import table_path

# The model learns from at most so many documents of each label.
SAMPLE_PER_LABEL = 2048
TRIGRAM_BITS = 11
REPEAT_LEVELS = 8
LENGTH_LEVELS = 16
SHAPE_WEIGHTS = np.repeat([0.5, 0.1], [REPEAT_LEVELS, LENGTH_LEVELS])
DIRECTIONS = 64
NEIGHBOURS = 5
BLOCK_ROWS = 1024


def features(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams, then one mark each for how much the text repeats itself and how long it is."""
    own = np.frombuffer(b"\x02" + text + b"\x03", np.uint8).astype(np.uint32)
    hashed = ((own[:-2] * np.uint32(65599) + own[1:-1]) * np.uint32(65599) + own[2:]) * np.uint32(2654435761)
    out = np.bincount(hashed >> np.uint32(32 - TRIGRAM_BITS), minlength=(1 << TRIGRAM_BITS) + REPEAT_LEVELS + LENGTH_LEVELS)
    padded = np.frombuffer(text + bytes(8), np.uint8)
    passages = np.sort(np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()[: max(len(text) - 7, 1)])
    distinct = 1 + np.count_nonzero(passages[1:] != passages[:-1])
    out[(1 << TRIGRAM_BITS) + min(REPEAT_LEVELS * distinct // len(passages), REPEAT_LEVELS - 1)] += 1
    out[(1 << TRIGRAM_BITS) + REPEAT_LEVELS + min(len(text).bit_length(), LENGTH_LEVELS - 1)] += 1
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """A labelled sample as latent-semantic vectors, and how to bring a text among them."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        trigrams = 1 << TRIGRAM_BITS
        return np.hstack([unit(np.log1p(counts[:, :trigrams]) * rarity), counts[:, trigrams:] * SHAPE_WEIGHTS]).astype(np.float32)

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        held = (counts[:, : 1 << TRIGRAM_BITS] > 0).sum(axis=0)
        rarity = 0.1 + np.log((1 + len(counts)) / (1 + held))
        rows = cls.weighted(counts, rarity)
        directions = np.linalg.eigh(rows.T @ rows)[1][:, -DIRECTIONS:]
        return cls(rarity, directions, unit(rows @ directions), labels.astype(np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours' votes; one half without a sample."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = unit(self.weighted(counts, self.rarity) @ self.directions) @ self.vectors.T
        n = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
        votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64)
        return np.clip((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1), 0.0, 1.0)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> NeighbourVote:
    """Learn from the whole texts of at most ``sample_per_label`` documents of each label.

    ``labels(doc_id, quality)`` holds 0 and 1; ids with both, with NULL or
    without a document teach nothing.  The sample is the same in every run.
    """
    sure = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
    sure = sure.agg(F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
    picked = [sure.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label) for y in (0, 1)]
    sample = picked[0].union(picked[1]).select(F.col("doc_id").alias("labelled_id"), "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [pack(features(t.as_py() or b"")) for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("label").cast(pa.int32()), pa.array(counts, pa.binary())], ["label", "counts"])

    rows = texts.mapInArrow(run, "label int, counts binary").toArrow()
    width = len(features(b""))
    counts = np.array([unpack(c.as_py()) for c in rows["counts"]], np.float32).reshape(-1, width)
    return NeighbourVote.fit(counts, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote, score: str = "score", least: float | None = None) -> DataFrame:
    """``docs`` with the score of each whole ``text`` (0 to 1; NULL counts as empty) in a new column.

    With ``least``, only rows that reach that score are returned, without it.
    An existing column of that name is replaced.  Of neighbours that are equally
    near, any may vote; repeated rows are scored each.
    """
    docs = docs.drop(score) if least is None else docs
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                texts = part.column(columns.index("text")).cast(pa.binary())
                found = shared.value.scores(np.array([features(t.as_py() or b"") for t in texts], np.float32))
                if least is None:
                    yield pa.record_batch([*part.columns, pa.array(found)], [*columns, score])
                else:
                    yield part.filter(pa.array(found >= least))

    added = [StructField(score, DoubleType())] if least is None else []
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def remainder(doc_id: str, divisor: int) -> Column:
    """An even split of documents by a checksum of their ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt without the third that is held out to test it."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = score_quality(docs, learn_quality(docs, labels.where(remainder("doc_id", 3) != 1)))
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
