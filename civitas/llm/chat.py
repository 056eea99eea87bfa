"""Formatting conversations as training texts of bounded length.

Running sums of the turns' tokens cut a conversation into windows of whole
turns.  Each window after the first begins with the conversation's system turn
and with as many of the last turns as the history allows; what it repeats is
context only.  The loss mask covers the assistant's new turns, each once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 512
HISTORY = 128
# Tokens that a turn's marks take.
MARK_TOKENS = 4
TOKEN = re.compile(r"\w+|[^\w\s]")
TURN = re.compile(r"<turn ((?:[^>\\]|\\[\s\S])*+)>\n([\s\S]*?)\n</turn>\n")
WINDOW_SCHEMA = "conv_id long, window long, text string, repeated int, loss array<struct<start:int,length:int>>"


def escape(text: str) -> str:
    """Put a backslash into whatever could be taken for a turn's mark, and double those in the text."""
    return re.sub(r"<(?=/?turn)", r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\([\s\S])", r"\1", text)


@dataclass
class Turn:
    role: str
    text: str
    tokens: int = field(init=False)

    def __post_init__(self):
        self.tokens = MARK_TOKENS + sum(1 for _ in TOKEN.finditer(self.text))


def write_window(repeated: list[Turn], new: list[Turn]) -> dict:
    """The window's text, and where the assistant's new words stand in it (in code points)."""
    text, at, loss = [], 0, []
    for i, turn in enumerate(repeated + new):
        head, body = f"<turn {escape(turn.role).replace('>', chr(92) + '>')}>\n", escape(turn.text)
        if i >= len(repeated) and turn.role == "assistant":
            loss.append({"start": at + len(head), "length": len(body)})
        text.append(f"{head}{body}\n</turn>\n")
        at += len(text[-1])
    return {"text": "".join(text), "repeated": len(repeated), "loss": loss}


def windows(turns: Iterator[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[dict]:
    """Cut one conversation's turns; only a window's own turns are held at a time.

    A turn that doesn't fit beside what is repeated gets a window without
    history, and one that is longer than the budget has a window to itself.
    """
    system: list[Turn] = []
    repeated: list[Turn] = []
    new: list[Turn] = []
    total = 0
    for i, turn in enumerate(turns):
        if new and total + turn.tokens > budget:
            yield write_window(repeated, new)
            past, room = [], min(history, budget - turn.tokens - sum(t.tokens for t in system))
            for old in reversed([t for t in repeated + new if not any(t is s for s in system)]):
                if (room := room - old.tokens) < 0:
                    break
                past.append(old)
            repeated, new = system + past[::-1], []
            total = sum(t.tokens for t in repeated)
        if i == 0 and turn.role == "system":
            system = [turn]
        new.append(turn)
        total += turn.tokens
    if new:
        yield write_window(repeated, new)


def format_conversations(rows: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of all conversations in ``rows(conv_id, turn, role, text)``.

    Turns come in the order of ``turn``, a NULL last; rows that share a turn
    come by role and text.  NULL roles and texts are empty, and rows without a
    ``conv_id`` are one conversation.  Returns ``conv_id``, ``window`` from 0,
    ``text``, ``repeated`` (how many turns at its start are context only) and
    ``loss`` (the spans to learn from, in code points).  Conversations are read
    in order, turn by turn, so a very long one needs no more memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(turns, key=lambda row: row["conv_id"]):
            for i, window in enumerate(windows((Turn(r["role"] or "", r["text"] or "") for r in own), budget, history)):
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "window": i} | window], schema)

    span = pa.struct([("start", pa.int32()), ("length", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()), ("loss", pa.list_(span))])
    order = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    dealt = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return dealt.select("conv_id", "role", "text").mapInArrow(run, WINDOW_SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, taken from its windows alone, in the order in which they were formatted.

    ``turns_sha256`` is of role, line break, text, line break for each turn, and
    ``loss_sha256`` of all text under the loss mask; both are unescaped.  The
    windows are read in the task that writes them, one at a time, so neither they
    nor a whole conversation is moved or held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for window in own:
                text = window["text"]
                formatted_chars += len(text)
                for role, body in TURN.findall(text)[window["repeated"] :]:
                    turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    part = unescape(text[span["start"] : span["start"] + span["length"]])
                    learnt.update(part.encode())
                    loss_chars += len(part)
            row = [conv_id, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), formatted_chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types)], schema=schema)

    kinds = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    schema = pa.schema(list(kinds.items()))
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
