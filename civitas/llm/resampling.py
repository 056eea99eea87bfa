"""Drawing the documents that look most like a target corpus.

Words and word pairs are hashed into buckets.  A bucket's gain is the log ratio
of its frequencies in the target and in the corpus, and a document's weight is
the mean gain of its features.  Seeded Gumbel noise on top of the weights turns
"the highest scores" into a weighted draw without repetition.

The last score that is still drawn is found without sorting the corpus: random
keys are taken as pivots, the rows between them are counted, and the part that
holds the wanted place is divided again.  Only the drawn rows are then sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.store import stored
from civitas.llm.text import byte_slices, cut, text_bytes
from civitas.operators.ranking import number_rows
from civitas.sources.tables import table_path

BUCKETS = 10_000
LONGEST = 2
SHARE = 25
LEAST_WORDS = 20
SEED = 7
PIVOTS = 31
SLICE_BYTES = 1 << 22
BYTES = np.arange(256)
# Digits, small letters and every byte of a character beyond ASCII.
IS_WORD = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of letters and digits, A-Z in lower case, and the row each word is from."""
    data, offsets = text_bytes(pc.ascii_lower(pc.fill_null(texts, "")))
    word = IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = word[1:] != word[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1])
    inside = word[starts]
    return cut(data, starts).filter(pa.array(inside)), np.searchsorted(offsets, starts[inside], side="right") - 1


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, the row it is from, and each row's number of words."""
    words, rows = words_of(texts)
    coded = words.dictionary_encode()
    ids, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    hashes = np.fromiter(map(crc32, names), np.int64, len(names))[ids]
    following = np.array([b" " + name for name in names], object)
    found, of, last = [hashes], [rows], np.arange(len(rows))
    for _ in range(longest - 1):
        # A run grows by the word after it, and its checksum goes on from where it was.
        grows = last + 1 < len(rows)
        grows[grows] = rows[last[grows] + 1] == rows[last[grows]]
        last = last[grows] + 1
        hashes = np.fromiter(map(crc32, following[ids[last]], hashes[grows].tolist()), np.int64, len(last))
        found.append(hashes)
        of.append(rows[last])
    return np.concatenate(found) % buckets, np.concatenate(of), np.bincount(rows, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> list[int]:
    """How many features of all texts fall into each bucket; a task sends on one sum for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                sums += np.bincount(features(part.column("text"), longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's frequencies, each count raised by one."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel value that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row of ``docs(doc_id, text)``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", SLICE_BYTES):
                found, rows, n_words = features(part.column("text"), longest, len(gains))
                n = np.bincount(rows, minlength=part.num_rows)
                # Floats hold these sums exactly.
                total = np.bincount(rows, weights=gains[found], minlength=part.num_rows).astype(np.int64)
                values = [n_words, n, total // np.maximum(n, 1)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, values)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def as_key(values: tuple, rows: DataFrame) -> Column:
    """Values as a literal of the type of ``rows.key``."""
    return F.struct(*map(F.lit, values)).cast(rows.schema["key"].dataType)


def key_at(rows: DataFrame, place: int, pivots: int = PIVOTS) -> tuple | None:
    """The value of the struct ``key`` at ``place`` (from 1) in ascending order, or None if there are fewer rows.

    No part of a key may be NULL.  Each pass draws ``pivots`` random keys and counts the
    rows below, at and between them, so only counts and pivots reach the driver.
    """
    rest, before = rows.select("key"), 0
    drawn = F.xxhash64("key")
    while True:
        sample = sorted({tuple(row["key"]) for row in rest.orderBy(drawn).limit(pivots).collect()})
        if not sample:
            return None
        edges = [as_key(values, rest) for values in sample]
        # Odd parts hold the rows at a pivot, even ones those between two.
        part = sum((F.col("key") >= edge).cast("int") + (F.col("key") > edge).cast("int") for edge in edges)
        for at, n in sorted(rest.groupBy(part.alias("part")).count().collect()):
            if before + n >= place:
                break
            before += n
        else:
            return None
        if at % 2:
            return sample[at // 2]
        low, high = at // 2 - 1, at // 2
        if low >= 0:
            rest = rest.where(F.col("key") > edges[low])
        if high < len(edges):
            rest = rest.where(F.col("key") < edges[high])
        drawn = F.xxhash64("key", F.lit(before + at))


def resample(
    docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Score ``docs(doc_id, text)`` by their likeness to ``target(text)`` and draw ``share`` percent of them.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row; ``rank`` counts from 1 by descending score, ties by ``doc_id`` (a
    NULL last), and is NULL for rows that aren't drawn.  Texts of fewer than
    ``least_words`` words are never drawn and don't count towards the share.
    NULL and empty texts have weight 0.  Rows that share an id get the same
    noise, and each can be drawn.  An empty ``target`` is allowed.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(score_documents(docs, gains, longest, seed), "resampling-scores")
    able = F.col("n_words") >= least_words
    order = {"down": -F.col("score"), "unnamed": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0)), "weight": F.col("weight"), "n_features": F.col("n_features")}
    keyed = scored.withColumn("key", F.struct(*[c.alias(name) for name, c in order.items()]))
    asked = keyed.where(able).count() * share // 100
    last = key_at(keyed.where(able), asked) if asked else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = able & (F.col("key") <= as_key(last, keyed))
    ranked = number_rows(keyed.where(drawn).select(*columns), list(order.values()), "rank")
    # Rows that equal the last one in every column can go beyond the share.
    rank = F.when(F.col("rank") <= asked, F.col("rank")).cast("long").alias("rank")
    return ranked.select(*columns, rank).union(keyed.where(~drawn).select(*columns, F.lit(None).cast("long")))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents, drawn by their likeness to the benchmark's texts."""
    return resample(*(spark.read.parquet(table_path(folder, name)) for name in ("documents", "benchmark")))
