"""Scoring texts with a language model of bytes, learnt from the corpus itself.

A text is coded as its words in lower case, each followed by a space, and a line
break that ends it.  Tasks reduce their documents to blocks: the block's
distinct words, and its distinct grams of a byte with the bytes before it.
Equal grams of neighbouring blocks are added up.  Those that share their last
context bytes then meet in one task, which builds their context trees, and each
block is answered with the probabilities of its grams; words are counted and
answered alike.  Blocks then sum the answers over their texts.
Vocabulary and trees grow with the corpus and stay spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.context_tree import DEPTH, SPLIT, Level, log10_probabilities, long_contexts, merged, short_contexts, shorter
from civitas.llm.quality import remainder
from civitas.llm.store import parts_of, stored
from civitas.llm.terms import BLOCKS_BITS, HEAD, ROW_BITS, read_terms
from civitas.llm.text import byte_slices, lower_words, pack, pack_table, text_bytes, unpack, unpack_table
from civitas.sources.tables import table_path

BLOCK_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20
GRAM_BYTES = DEPTH + 1
GROUP_PARTS = 16
BLOCK_SCHEMA = "block long, shard long, items binary, lens binary, learnt binary"
MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words in lower case, each text's followed by an empty one for its end, and their rows."""
    words, rows = lower_words(texts)
    tokens = pa.concat_arrays([words, pa.array([b""] * len(texts), pa.binary())])
    rows = np.concatenate([rows, np.arange(len(texts))])
    order = np.argsort(rows, kind="stable")
    return tokens.take(pa.array(order)), rows[order]


def coded_bytes(tokens: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that stand for the texts, and where each text begins (with the end added)."""
    data, at = text_bytes(tokens)
    lens = np.diff(at)
    ends = np.cumsum(lens + 1)
    stream = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    inner = np.ones(len(stream), bool)
    inner[ends - 1] = False
    stream[inner] = data
    stream[ends - 1] = np.where(lens == 0, 0x0A, 0x20)
    return stream, np.append(0, ends[np.flatnonzero(np.diff(rows, append=-1))]) if len(rows) else np.zeros(1, np.int64)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and each value's number among them, by a table of slots instead of a sort."""
    bits = max(int(len(values)).bit_length(), 8)
    slot = ((values * MIX) >> np.uint64(64 - bits)).astype(np.int64)
    empty = np.uint64((1 << 64) - 1)
    table = np.full(1 << bits, empty)
    table[slot] = values
    other = np.flatnonzero(table[slot] != values)
    used = np.flatnonzero(table != empty)
    rest, rest_at = np.unique(values[other], return_inverse=True)
    found = np.concatenate([table[used], rest])
    order = np.argsort(found)
    number = np.empty(len(found), np.int32)
    number[order] = np.arange(len(found), dtype=np.int32)
    numbers = np.empty(1 << bits, np.int32)
    numbers[used] = number[: len(used)]
    out = numbers[slot]
    out[other] = number[len(used) :][rest_at]
    return found[order], out


def chunks(stream: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct grams of a part of the stream, the gram at each of its bytes, and the text of each."""
    padded = np.concatenate([np.zeros(8, np.uint8), stream])
    for at in range(0, len(stream), CHUNK_BYTES):
        part = padded[at + 1 : at + CHUNK_BYTES + 8]
        grams = np.lib.stride_tricks.sliding_window_view(part, 8).copy().view(">u8").ravel().astype(np.uint64)
        grams &= np.uint64((1 << (8 * GRAM_BYTES)) - 1)
        for known in range(DEPTH):
            early = starts[:-1] + known - at  # a text knows nothing of the one before it
            early = early[(early >= 0) & (early < len(grams)) & (starts[:-1] + known < starts[1:])]
            grams[early] &= np.uint64((1 << (8 * known + 8)) - 1)
        rows = np.searchsorted(starts, [at, at + len(grams) - 1], side="right") - 1
        bounds = np.clip(starts[rows[0] : rows[1] + 2], at, at + len(grams))
        yield *numbered(grams), np.repeat(np.arange(rows[0], rows[1] + 1), np.diff(bounds)).astype(np.uint16)


def by_bucket(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of grams by bucket, where those with the same last context bytes are together, and the buckets in it."""
    ending = (grams >> np.uint64(8)) & np.uint64((1 << (8 * SPLIT)) - 1)
    bucket = ((ending * MIX) >> np.uint64(32)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def pack_grams(grams: np.ndarray) -> bytes:
    """Grams with all their first bytes together, then all second bytes and so on, which compresses well."""
    return grams.view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].T.tobytes()


def unpack_grams(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // GRAM_BYTES, 8), np.uint8)
    out[:, :GRAM_BYTES] = np.frombuffer(data, np.uint8).reshape(GRAM_BYTES, -1).T
    return out.view(np.uint64).ravel()


def runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    cuts = np.flatnonzero(np.diff(values, prepend=-1, append=-1)) if len(values) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(values[a]), int(a), int(b)


def word_order(words: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    shard = np.fromiter((crc32(w) % shards for w in words.to_pylist()), np.int64, len(words))
    order = np.argsort(shard, kind="stable")
    return order, shard[order]


def _block(part: pa.RecordBatch, shards: int) -> Iterator[dict]:
    """The texts themselves, then words by shard (0 up) and grams by bucket (below ``HEAD``)."""
    yield {"shard": HEAD, "items": pack_table(part)}
    learns = part.column("learns").to_numpy(zero_copy_only=False)
    tokens, rows = tokens_of(part.column("text"))
    coded = tokens.dictionary_encode()
    learnt = np.bincount(coded.indices.to_numpy(), weights=learns[rows]).astype(np.int64)
    order, shard = word_order(coded.dictionary, shards)
    data, at = text_bytes(coded.dictionary.take(pa.array(order)))
    for own, a, b in runs(shard):
        yield {"shard": own, "items": data[at[a] : at[b]].tobytes(), "lens": pack(np.diff(at[a : b + 1])), "learnt": pack(learnt[order[a:b]])}
    stream, starts = coded_bytes(tokens, rows)
    del tokens, coded
    found = [(distinct, np.bincount(at, weights=learns[text], minlength=len(distinct))) for distinct, at, text in chunks(stream, starts)]
    grams, (counts,) = merged(*map(np.concatenate, zip(*found)))
    order, bucket = by_bucket(grams, shards)
    for own, a, b in runs(bucket):
        yield {"shard": HEAD - 1 - own, "items": pack_grams(grams[order[a:b]]), "learnt": pack(counts[order[a:b]].astype(np.int64))}


def text_blocks(docs: DataFrame, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << BLOCKS_BITS
        for batch in batches:
            for part in byte_slices(batch, "text", BLOCK_BYTES, 1 << ROW_BITS):
                block += 1
                for row in _block(part, shards):
                    yield pa.RecordBatch.from_pylist([{"block": block} | row], schema)

    names = [c.split() for c in BLOCK_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in names])
    return stored(docs.mapInArrow(run, BLOCK_SCHEMA), "text-blocks")


def split_answers(asked: pa.Table, values: np.ndarray, sizes: list[int], total: int = 0, distinct: int = 0) -> pa.Table:
    """One answer for each block that asked; the first also tells the shard's totals."""
    parts = np.split(values, np.cumsum(sizes)[:-1])
    first = [1] + [0] * (len(parts) - 1)
    return pa.table({
        "block": asked["block"], "shard": asked["shard"], "answer": pa.array([pack(x) for x in parts], pa.binary()),
        "tokens": [total * x for x in first], "words": [distinct * x for x in first],
    })


ANSWER_SCHEMA = "block long, shard long, answer binary, tokens long, words long"


def count_words(shard: pa.Table) -> pa.Table:
    """How often the training texts of all blocks hold each word that a block asks for."""
    rows = shard.to_pylist()
    own = [read_terms(r["items"], r["lens"]) for r in rows]
    at = pa.concat_arrays(own).dictionary_encode().indices.to_numpy()
    counts = np.bincount(at, weights=np.concatenate([unpack(r["learnt"]) for r in rows])).astype(np.int64)
    return split_answers(shard, counts[at], [len(x) for x in own], int(counts.sum()), int((counts > 0).sum()))


def group_of(block: str) -> Column:
    """Blocks of ``GROUP_PARTS`` neighbouring partitions are one group, so groups keep their size as the corpus grows."""
    return F.floor(F.shiftright(block, BLOCKS_BITS) / GROUP_PARTS)


def merge_grams(asked: pa.Table) -> pa.Table:
    """The distinct grams of a bucket in one group of blocks, with their training counts."""
    rows = asked.to_pylist()
    distinct, at = np.unique(np.concatenate([unpack_grams(r["items"]) for r in rows]), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate([unpack(r["learnt"]) for r in rows])).astype(np.int64)
    return pa.table({"shard": asked["shard"][:1], "group": asked["group"][:1], "items": [pack_grams(distinct)], "learnt": [pack(counts)]})


def bucket_grams(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """A bucket's distinct grams, their training counts, and where each group's are among them."""
    own = [unpack_grams(r["items"]) for r in rows]
    distinct, at = np.unique(np.concatenate(own), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate([unpack(r["learnt"]) for r in rows]))
    return distinct, counts, at, [len(x) for x in own]


def root_sums(bucket: pa.Table) -> pa.Table:
    """What a bucket's trees add to the nodes of the next shorter contexts."""
    distinct, counts, _, _ = bucket_grams(bucket.to_pylist())
    levels, weighted = long_contexts(distinct, counts)
    top = levels[-1]
    keys, (zeros, ones, below) = merged(shorter(top.keys, SPLIT - 1), top.zeros, top.ones, weighted)
    return pa.table({"node": keys.astype(np.int64), "zeros": zeros, "ones": ones, "below": below})


def learn_roots(grams: DataFrame) -> list[Level]:
    """The shortest contexts' levels, which all trees share: at most 256 contexts of 255 nodes come to the driver."""
    sums = grams.groupBy("shard").applyInArrow(root_sums, "node long, zeros double, ones double, below double")
    sums = sums.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()
    return short_contexts(sums["node"].to_numpy().astype(np.uint64), *[sums[c].to_numpy() for c in ("zeros", "ones", "below")])


def score_grams(roots: list[Level]):
    """Log probabilities of a bucket's grams, for each group in the order of its own."""

    def run(bucket: pa.Table) -> pa.Table:
        distinct, counts, at, sizes = bucket_grams(bucket.to_pylist())
        values = log10_probabilities(distinct, long_contexts(distinct, counts)[0] + roots).astype(np.float32)[at]
        parts = np.split(values, np.cumsum(sizes)[:-1])
        return pa.table({"shard": bucket["shard"], "group": bucket["group"], "items": bucket["items"], "values": pa.array([pack(x) for x in parts], pa.binary())})

    return run


def answer_blocks(asked: pa.Table, scored: pa.Table) -> pa.Table:
    """Each block's grams with the values that its group's have."""
    grams, values = unpack_grams(scored["items"][0].as_py()), unpack(scored["values"][0].as_py())
    answers = [pack(values[np.searchsorted(grams, unpack_grams(items))]) for items in asked["items"].to_pylist()]
    none = pa.array([0] * asked.num_rows, pa.int64())
    return pa.table({"block": asked["block"], "shard": asked["shard"], "answer": pa.array(answers, pa.binary()), "tokens": none, "words": none})


def sum_block(shards: int):
    """Sums over the texts of a block, from the answers for its words and grams."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = {r["shard"]: unpack(r["answer"]) for r in answers.select(["shard", "answer"]).to_pylist()}
        docs = unpack_table(block["items"][0].as_py())
        texts, n = docs["text"].combine_chunks(), docs.num_rows
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        tokens, rows = tokens_of(texts)
        coded = tokens.dictionary_encode()
        order, shard = word_order(coded.dictionary, shards)
        seen = np.empty(len(order), np.int64)
        seen[order] = np.concatenate([found[s] for s, _, _ in runs(shard)])
        at = coded.indices.to_numpy()
        known = np.bincount(rows, weights=(seen > 0)[at], minlength=n)
        logs = np.bincount(rows, weights=np.log10(seen + 1.0)[at], minlength=n)
        stream, starts = coded_bytes(tokens, rows)
        total = np.bincount(rows, minlength=n)
        del tokens, coded, at, rows
        parts = list(chunks(stream, starts))
        grams = np.unique(np.concatenate([distinct for distinct, _, _ in parts]))
        order, bucket = by_bucket(grams, shards)
        values = np.empty(len(grams))
        values[order] = np.concatenate([found[HEAD - 1 - b] for b, _, _ in runs(bucket)])
        score = np.zeros(n)
        for distinct, at, text in parts:
            score += np.bincount(text, weights=values[np.searchsorted(grams, distinct)][at], minlength=n)
        sums = {"n_tokens": total, "n_known": known.astype(np.int64), "log_counts": logs, "score": score, "n_bytes": np.diff(starts)}
        return pa.table({"doc_id": docs["doc_id"], "learns": docs["learns"]} | sums)

    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text, learns)`` by the texts of the rows where ``learns`` is true.

    Returns ``doc_id``, ``learns``, ``n_tokens`` (words and the text's end),
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies), ``score``
    (that by context trees) and ``bits_per_byte`` (the code length that
    ``score`` stands for, by coded byte).  A NULL text is an empty one, which has
    its end as only token.  Without training texts every bit has one half.
    """
    shards = parts_of(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = text_blocks(docs.select("doc_id", "text", F.coalesce("learns", F.lit(False)).alias("learns")), shards)
    words = blocks.where(f"shard > {HEAD}").groupBy("shard").applyInArrow(count_words, ANSWER_SCHEMA)
    grams = blocks.where(f"shard < {HEAD}").select("block", "shard", group_of("block").alias("group"), "items", "learnt")
    # Grams are first added up within groups of blocks, so a frequent context brings each distinct gram once for a group.
    summed = stored(grams.groupBy("shard", "group").applyInArrow(merge_grams, "shard long, group long, items binary, learnt binary"), "grams")
    values = summed.groupBy("shard").applyInArrow(score_grams(learn_roots(summed)), "shard long, group long, items binary, values binary")
    asked = grams.select("block", "shard", "group", "items").groupBy("shard", "group")
    scores = asked.cogroup(values.groupBy("shard", "group")).applyInArrow(answer_blocks, ANSWER_SCHEMA)
    answers = stored(words.union(scores), "answers")
    total, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    texts = blocks.where(f"shard = {HEAD}").select("block", "items")
    sums = texts.groupBy("block").cogroup(answers.select("block", "shard", "answer").groupBy("block")).applyInArrow(
        sum_block(shards), f"doc_id {kind}, learns boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long"
    )
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return sums.select(
        "doc_id", "learns", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        (-F.col("score") / F.lit(log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model learnt without the seventh that is held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scored = score_texts(docs.select("doc_id", "text", (remainder("doc_id", 7) != 2).alias("learns")))
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
