"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints that differ in at most ``distance`` bits differ in at most
half as many on one of their two 32-bit halves.  There the search meets in the
middle: each fingerprint emits every variant of each half within half of that
smaller radius, so both fingerprints of such a pair emit a common variant.
Variants are shuffled, and fingerprints that meet are compared on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.components import components
from civitas.llm.store import free_name, stored
from civitas.sources.tables import table_path

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
HALF_BITS = 32


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs(doc_id, text)``; NULL texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            marks = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def flips(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of a half's bits."""
    return [sum(1 << i for i in chosen) for r in range(radius + 1) for chosen in combinations(range(HALF_BITS), r)]


def variants(marks: DataFrame, distance: int) -> DataFrame:
    """``(variant, fingerprint)``: for each half, the half's values within half of the radius left to it."""
    masks = F.array(*[F.lit(m) for m in flips((distance // 2 + 1) // 2)])
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF_BITS).bitwiseOR(F.lit(1 << HALF_BITS))
    halves = marks.select("fingerprint", F.explode(F.array(low, high)).alias("half"))
    flipped = halves.select("fingerprint", "half", F.explode(masks).alias("mask"))
    return flipped.select(F.col("half").bitwiseXOR(F.col("mask").cast("long")).alias("variant"), "fingerprint")


def link_meeting(keys: np.ndarray, marks: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by key, the least row that each is linked to within its key, through others or straight."""
    root = np.arange(len(keys))
    step = 1
    near = np.arange(len(keys))
    while True:
        near = near[near + step < len(keys)]
        near = near[keys[near] == keys[near + step]]
        if not len(near):
            return root
        close = near[np.bitwise_count(marks[near] ^ marks[near + step]) <= distance]
        a, b = root[close], root[close + step]
        while (apart := a != b).any():
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root != root[root]).any():
                root = root[root]
            a, b = root[close], root[close + step]
        step += 1


def links(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join the distinct fingerprints of ``marks`` just as all pairs in reach would.

    Fingerprints that share a variant are compared pair by pair, but a variant
    gives at most one link for each of them, whatever its number of pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.empty(0, np.int64), np.empty(0, np.uint64)

        def close(n: int) -> pa.RecordBatch:
            root = link_meeting(keys[:n], found[:n], distance)
            rows = np.flatnonzero(root != np.arange(n))
            return pa.record_batch([pa.array(found[rows].view(np.int64)), pa.array(found[root[rows]].view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys) and (whole := int(np.searchsorted(keys, keys[-1]))):
                yield close(whole)  # the last variant may go on in the next batch
                keys, found = keys[whole:], found[whole:]
        yield close(len(keys))

    dealt = variants(marks, distance).repartition("variant").sortWithinPartitions("variant")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose fingerprints link, straight or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    group's least ``doc_id``.  NULL and empty texts have fingerprint 0 and
    link like any other; rows without an id belong to their group but never
    name it.  Only distinct fingerprints are searched, so exact copies cost
    one row however many there are.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("fingerprint"), distance))
    named = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(least, "root").select("fingerprint", "component_id")
    return marks.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that with the least id; columns stay as they are.

    Rows without an id come last.  Rows are told apart by a number of their
    own, so ids may repeat or be missing.  The numbered rows are saved, as a
    second reading of ``docs`` could number them otherwise.
    """
    number = free_name(docs, "row_number")
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(number).alias("number"))
    groups = near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle, distance)
    kept = groups.where("doc_id.number = component_id.number").select(F.col("doc_id.number").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)
