"""Dropping lines that many documents share.

Each task reduces its documents to blocks of distinct line hashes, dealt into
shards.  A shard's hashes from all blocks go into a minimal perfect hash that
indexes three arrays: the hash itself, the number of documents that hold the
line, and the greatest of their ids.  Every block then probes the arrays of its
shards, so lines are never joined, and a line of every document costs one row
for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civitas.llm.perfect_hash import PerfectHash
from civitas.llm.store import free_name, parts_of, stored
from civitas.llm.text import SPACE_BYTES, byte_slices, pack, unpack
from civitas.sources.tables import table_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BLOCK_BYTES = 32 << 20
# A task makes fewer blocks than two to this power.
BLOCKS_BITS = 32
NO_ID = -(1 << 63)


def line_hash(line: bytes, min_chars: int) -> int | None:
    """Hash of a line's key (outer white space off, A-Z in lower case), or None for a key that is too short."""
    key = line.strip(SPACE_BYTES).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key)


def line_blocks(docs: DataFrame, min_chars: int, shards: int) -> DataFrame:
    """Distinct line hashes by block and shard, with the ids of the documents that hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << BLOCKS_BITS
        for batch in batches:
            for part in byte_slices(batch, "text", BLOCK_BYTES):
                block += 1
                hashes, owners = [], []
                for row, text in enumerate(part.column("text").cast(pa.binary())):
                    found = {line_hash(x, min_chars) for x in (text.as_py() or b"").split(b"\n")} - {None}
                    hashes += found
                    owners += [row] * len(found)
                hashes = np.array(hashes, np.uint64)
                ids = part.column("doc_id").to_numpy()[np.array(owners, np.int64)]
                shard = (hashes % np.uint64(shards)).astype(np.int64)
                order = np.lexsort((ids, hashes, shard))
                hashes, ids, shard = hashes[order], ids[order], shard[order]
                cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    lines, first, n = np.unique(hashes[a:b], return_index=True, return_counts=True)
                    row = {"block": block, "shard": int(shard[a]), "lines": lines.tobytes(), "n": pack(n), "ids": ids[a:b].tobytes()}
                    row["last"] = ids[a:b][np.append(first[1:], b - a) - 1].tobytes()
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("block", pa.int64()), ("shard", pa.int64()), *[(c, pa.binary()) for c in ("lines", "n", "last", "ids")]])
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return keyed.mapInArrow(run, "block long, shard long, lines binary, n binary, last binary, ids binary")


def probe_shard(min_documents: int):
    """Index one shard's lines and look up every block's: per line, the id that keeps it, or none if it is rare."""

    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        lines = [np.frombuffer(x, np.uint64) for x in blocks["lines"]]
        distinct = np.unique(np.concatenate(lines))
        index = PerfectHash(distinct)
        marks = np.zeros(len(distinct), np.uint64)
        marks[index(distinct)] = distinct
        count = np.zeros(len(distinct), np.int64)
        last = np.full(len(distinct), NO_ID)
        for own, n, ids in zip(lines, blocks["n"], blocks["last"]):
            at = index(own)
            count[at] += unpack(n)
            last[at] = np.maximum(last[at], np.frombuffer(ids, np.int64))
        common, keeper = [], []
        for own in lines:
            at = index(own)
            hit = (marks[at] == own) & (count[at] >= min_documents)
            common.append(np.packbits(hit).tobytes())
            keeper.append(last[at[hit]].tobytes())
        return pd.DataFrame({"block": blocks["block"], "shard": blocks["shard"], "common": common, "keeper": keeper})

    return run


def dropped_lines(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """For each document of a block, the hashes of the lines it loses."""
    ids, lines = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for row in blocks.merge(answers, on=["block", "shard"]).itertuples():
        own = np.frombuffer(row.lines, np.uint64)
        hit = np.unpackbits(np.frombuffer(row.common, np.uint8), count=len(own)).astype(bool)
        keeper = np.zeros(len(own), np.int64)
        keeper[hit] = np.frombuffer(row.keeper, np.int64)
        at = np.repeat(np.arange(len(own)), unpack(row.n))
        holders = np.frombuffer(row.ids, np.int64)
        gone = hit[at] & (holders != keeper[at])
        ids.append(holders[gone])
        lines.append(own[at[gone]])
    ids, lines = np.concatenate(ids), np.concatenate(lines)
    order = np.argsort(ids, kind="stable")
    owners, first = np.unique(ids[order], return_index=True)
    return pd.DataFrame({"doc_id": owners, "lines": [x.tobytes() for x in np.split(lines[order], first[1:])] if len(owners) else []})


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, counts: bool = False
) -> DataFrame:
    """``docs`` with lines that ``min_documents`` or more share left only in the document of the greatest ``doc_id``.

    A line's key is the line without white space at its ends, A-Z in lower
    case; shorter keys than ``min_chars`` code points always stay.  With
    ``counts``, columns ``n_lines`` and ``n_dropped`` are added and replace any
    of these names.  All other columns of ``docs`` stay, and each row does, with an
    empty text if no line is left; NULL texts stay NULL.  Rows without an id
    come before all others; rows that share an id keep or lose a line alike.
    """
    docs = docs.drop("n_lines", "n_dropped") if counts else docs
    blocks = stored(line_blocks(docs, min_chars, parts_of(docs)), "line-blocks")
    answers = blocks.select("block", "shard", "lines", "n", "last").groupBy("shard").applyInPandas(
        probe_shard(min_documents), "block long, shard long, common binary, keeper binary"
    )
    gone = (
        blocks.select("block", "shard", "lines", "n", "ids").groupBy("block").cogroup(answers.groupBy("block"))
        .applyInPandas(dropped_lines, "doc_id long, lines binary")
        .groupBy("doc_id").agg(F.collect_list("lines").alias("gone"))
    )
    columns, mark, key = docs.columns, free_name(docs, "gone"), free_name(docs, "gone_id")
    gone = gone.select(F.col("doc_id").alias(key), F.col("gone").alias(mark))
    joined = docs.join(gone, F.coalesce(docs["doc_id"], F.lit(NO_ID)) == gone[key], "left").drop(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, losses = [], [], []
            for text, lost in zip(batch.column("text").cast(pa.binary()), batch.column(mark)):
                lines = (text.as_py() or b"").split(b"\n")
                lost = {h for x in lost.as_py() or () for h in np.frombuffer(x, np.uint64).tolist()}
                kept = [x for x in lines if line_hash(x, min_chars) not in lost] if lost else lines
                texts.append(b"\n".join(kept) if text.is_valid else None)
                totals.append(len(lines))
                losses.append(len(lines) - len(kept))
            out = {c: batch.column(c) for c in columns} | {"text": pa.array(texts, pa.binary()).cast(pa.string())}
            yield pa.record_batch(out | ({"n_lines": pa.array(totals, pa.int64()), "n_dropped": pa.array(losses, pa.int64())} if counts else {}))

    added = [StructField(c, LongType()) for c in ("n_lines", "n_dropped") if counts]
    return joined.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines, how many it loses as repeats, and a digest of the text that stays."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    kept = drop_repeated_lines(docs, counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
