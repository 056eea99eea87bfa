"""Counting the tokens of documents without tokenising each document.

No piece of the vocabulary runs from a character into a following space, or
over a line break.  A text is therefore cut before each run of spaces and around
each line break, every distinct part is tokenised once for all documents, and
the numbers of pieces are summed by how often a document holds each part.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.store import parts_of
from civitas.llm.terms import answer_terms, sum_answers, term_blocks
from civitas.llm.text import cut, text_bytes, unpack
from civitas.sources.tables import table_path

SPACE_MARK = "▁"
TOKEN_LIMIT = 4096


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts that are tokenised by themselves, and their rows; a text starts with a space, as the tokeniser adds one."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE_MARK, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space, line = data == 0x20, data == 0x0A
    edge[1:-1] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    starts = np.flatnonzero(edge[:-1])
    return cut(data, starts), np.searchsorted(offsets, starts, side="right") - 1


def load_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def check_pieces(model: bytes) -> None:
    """Fail unless texts may be cut as :func:`text_parts` does."""
    pieces = load_pieces(model)
    if pieces.encode("\n  a", out_type=str)[:2] != [SPACE_MARK, "<0x0A>"]:
        raise ValueError("the tokeniser changes line breaks")
    if any(SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p for p in map(pieces.id_to_piece, range(pieces.get_piece_size()))):
        raise ValueError("a piece of the tokeniser runs into a space or a line break")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs(doc_id, text)``.

    ``model_path`` is a sentencepiece model on the driver's machine; its bytes
    go to the tasks.  Special tokens are neither added nor looked for in texts.
    NULL and empty texts have no tokens; repeated rows are counted each.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_pieces(model)

    def pieces_of(parts: list[bytes]) -> np.ndarray:
        # After a line break nothing is added before a part; the break itself takes two pieces.
        pieces = load_pieces(model)
        return np.array([len(x) - 2 for x in pieces.encode(["\n" + p.decode() for p in parts], num_threads=1)], np.int64)

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.lit(False).alias("learns"))
    blocks = term_blocks(sized, text_parts, parts_of(docs))
    answers = answer_terms(blocks, pieces_of)
    return sum_answers(blocks, answers, lambda row: {"n_tokens": unpack(row["values"])}, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is the folder of the model, by default that in TOKENIZER_DIR."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(table_path(folder, "documents")), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
