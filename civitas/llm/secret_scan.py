"""Finding passwords, access keys and other random strings in texts.

Known forms are found by their patterns.  Other strings are judged by how well
a tokeniser knows them: ordinary words and names take few tokens for their
length, random strings take many.  Digests and identifiers, which are random or
rare without being secret, are left out of that test.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import table_path

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.IGNORECASE | re.ASCII)
# Each kind with its pattern and the length from which a match counts.
FORMS = (("assign", ASSIGNED, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 20), ("hex", re.compile("[0-9a-f]{24,}"), 24))
RANDOM = "random"
KINDS = (*(kind for kind, _, _ in FORMS), RANDOM)
# Texts without a match hold nothing to look at.
ANYTHING = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_=-]{16}"

STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Lengths, in hexadecimal digits, of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words with or without a number behind them, joined by separators: names, paths, dates, versions.
NAME = re.compile(r"([A-Za-z]*+[0-9]*+[+/_=-])*+[A-Za-z]*+[0-9]*+")
# Fewer characters a token than this are taken as random.
LEAST_CHARS_PER_TOKEN = 1.9
# The tokeniser sees long strings in pieces, as its time grows faster than a string's length.
PIECE = 256

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = "array<struct<kind:string,start:int,end:int>>"


@cache
def load_ranks(ranks: bytes) -> tiktoken.Encoding:
    """The tokeniser of a rank file's lines, each with a token in base 64 and its rank."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def is_known(string: str) -> bool:
    """Whether a string is a digest, an identifier or a name rather than a possible secret."""
    if HEX.fullmatch(string) and len(string) in DIGEST_LENGTHS:
        return True
    return bool(UUID.fullmatch(string) or NAME.fullmatch(string))


def chars_per_token(string: str, pieces: tiktoken.Encoding) -> float:
    return len(string) / sum(len(pieces.encode_ordinary(string[i : i + PIECE])) for i in range(0, len(string), PIECE))


def spans_of(text: str, ranks: bytes, least: float = LEAST_CHARS_PER_TOKEN) -> list[dict]:
    """Kind, start and end (in code points) of every secret, by start, then in the order of ``KINDS``."""
    found = []
    for kind, pattern, length in FORMS:
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= length]
    taken = sorted(found)
    at = 0
    for m in STRING.finditer(text):
        # The first known form that ends behind this string's start is the first that can meet it.
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at < len(taken) and taken[at][0] < m.end() or is_known(m[0]):
            continue
        if chars_per_token(m[0], load_ranks(ranks)) < least:
            found.append((m.start(), m.end(), RANDOM))
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))]


def find_secrets(docs: DataFrame, ranks_path: str, least: float = LEAST_CHARS_PER_TOKEN, column: str = "secrets") -> DataFrame:
    """``docs`` with the spans of the secrets in ``text`` as a further column; other columns stay as they are.

    Each span has a ``kind`` (``assign``, ``access``, ``hex`` or ``random``), a
    ``start`` and an ``end`` in code points, the end excluded.  Spans of
    different kinds can overlap, except that ``random`` ones are only looked for
    outside the others.  NULL and empty texts have none.  ``ranks_path`` is a
    rank file on the driver's machine; its lines go to the tasks.  An existing
    column of that name is replaced.
    """
    docs = docs.drop(column)
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            able = pc.fill_null(pc.match_substring_regex(texts, ANYTHING), False)
            spans = [spans_of(text.as_py(), ranks, least) if look.as_py() else [] for text, look in zip(texts, able)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, column])

    return docs.mapInArrow(scan, docs.select("*", F.lit(None).cast(SPANS).alias(column)).schema)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets of all documents; ``tokenizers`` is the folder of the rank file, by default that in TOKENIZER_DIR."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"), ranks)
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    counts = [count_of(kind).alias(f"n_{kind}") for kind, _, _ in FORMS]
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
