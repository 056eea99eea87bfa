"""Sums over the terms of documents, where each distinct term is looked up once.

Each task reduces its documents to blocks: the block's distinct terms, and how
often each of its documents holds them.  Terms are dealt into shards by their
bytes, so a shard sees every block's copy of a term and answers all of them;
the answers go back to the blocks, which sum them for their documents.  A term
of every document costs one entry for each block, and neither documents nor
their term counts are ever joined to a vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civitas.llm.store import stored
from civitas.llm.text import byte_slices, cut, pack, pack_table, text_bytes, unpack, unpack_table

BLOCK_BYTES = 24 << 20
# A block holds fewer documents, and a task makes fewer blocks, than two to these powers.
ROW_BITS, BLOCKS_BITS = 16, 32
HEAD = -1
BLOCK_SCHEMA = "block long, shard long, terms binary, lens binary, learnt binary, spread binary, rows binary, counts binary"

ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}

Split = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def _block(part: pa.RecordBatch, split: Split, shards: int) -> Iterator[dict]:
    terms, rows = split(part.column("text"))
    coded = terms.dictionary_encode()
    n = len(coded.dictionary)
    shard = np.fromiter((crc32(t) % shards for t in coded.dictionary.to_pylist()), np.int64, n)
    order = np.argsort(shard, kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    key = np.sort(place[coded.indices.to_numpy()] << ROW_BITS | rows)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    count = np.diff(first, append=len(key))
    term, row = key[first] >> ROW_BITS, key[first] & ((1 << ROW_BITS) - 1)
    spread = np.bincount(term, minlength=n)
    learns = part.column("learns").to_numpy(zero_copy_only=False)
    learnt = np.bincount(term, weights=count * learns[row], minlength=n).astype(np.int64)
    data, at = text_bytes(coded.dictionary.take(pa.array(order)))
    ends = np.append(0, np.cumsum(spread))
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1)) if n else []
    yield {"shard": HEAD, "terms": pack_table(part.drop_columns(["text"]))}
    for a, b in zip(cuts[:-1], cuts[1:]):
        own = slice(ends[a], ends[b])
        yield {
            "shard": int(shard[order[a]]), "terms": data[at[a] : at[b]].tobytes(), "lens": pack(np.diff(at[a : b + 1])),
            "learnt": pack(learnt[a:b]), "spread": pack(spread[a:b]), "rows": pack(row[own]), "counts": pack(count[own]),
        }


def term_blocks(docs: DataFrame, split: Split, shards: int) -> DataFrame:
    """Save the blocks of ``docs(text, learns, ...)``; ``split`` cuts a text column into terms and their rows.

    ``learnt`` counts a term in rows where ``learns`` is true.  The columns of
    ``docs`` besides ``text`` stay with their block, in a row of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << BLOCKS_BITS
        for batch in batches:
            for part in byte_slices(batch, "text", BLOCK_BYTES, 1 << ROW_BITS):
                block += 1
                for row in _block(part, split, shards):
                    yield pa.RecordBatch.from_pylist([{"block": block} | row], schema)

    names = [c.split() for c in BLOCK_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.binary()) for name, kind in names])
    return stored(docs.mapInArrow(run, BLOCK_SCHEMA), "term-blocks")


def read_terms(terms: bytes, lens: bytes) -> pa.Array:
    sizes = unpack(lens).astype(np.int64)
    return cut(np.frombuffer(terms, np.uint8), np.cumsum(sizes) - sizes)


def answer_terms(blocks: DataFrame, value: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``(block, shard, values)``: the value of each of a block's terms, worked out once for each distinct term."""

    def run(shard: pa.Table) -> pa.Table:
        own = [read_terms(row["terms"], row["lens"]) for row in shard.to_pylist()]
        coded = pa.concat_arrays(own).dictionary_encode()
        values = value(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        parts = np.split(values, np.cumsum([len(x) for x in own])[:-1])
        return pa.table({"block": shard["block"], "shard": shard["shard"], "values": pa.array([pack(x) for x in parts], pa.binary())})

    asked = blocks.where(f"shard <> {HEAD}").select("block", "shard", "terms", "lens")
    return asked.groupBy("shard").applyInArrow(run, "block long, shard long, values binary")


def sum_answers(blocks: DataFrame, answers: DataFrame, measures: Callable[[dict], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """One row for each document: its columns, and for each measure the sum over its terms, repeats included.

    ``measures`` turns a row of ``answers`` into named values of the terms that
    were asked for.  ``schema`` gives the result's columns; a document without
    terms has sums of zero.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(block: pa.Table, answered: pa.Table) -> pa.Table:
        found = {row["shard"]: row for row in answered.to_pylist()}
        rows = block.to_pylist()
        docs = next(unpack_table(row["terms"]) for row in rows if row["shard"] == HEAD)
        sums: dict[str, np.ndarray] = {}
        for row in rows:
            if row["shard"] != HEAD:
                at, spread, counts = unpack(row["rows"]), unpack(row["spread"]), unpack(row["counts"])
                for name, values in measures(found[row["shard"]]).items():
                    part = np.bincount(at, weights=np.repeat(values, spread) * counts.astype(np.float64), minlength=docs.num_rows)
                    sums[name] = sums.get(name, 0) + part
        return pa.table({c: docs[c] if c in docs.column_names else pa.array(sums.get(c, np.zeros(docs.num_rows))) for c in names}).cast(target)

    target = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    held = blocks.selectExpr("block", "shard", f"IF(shard = {HEAD}, terms, NULL) AS terms", "spread", "rows", "counts")
    return held.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

