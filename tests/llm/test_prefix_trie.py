"""Trie nodes against sets of prefixes kept in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from civitas.llm import prefix_trie


def expected(talks: list[tuple[int, tuple[str, ...]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in talks:
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    rows = []
    for prefix, own in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len(p[-1]) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest()
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(own), len(prefix), parent, len(own), len(children[prefix]), sum(not children[p] for p in below), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("most_turns", [1, 6, 40, 10_000])
def test_nodes_match_sets_of_prefixes(spark, most_turns):
    rng = random.Random(9)
    talks = [(i, tuple(rng.choices(["a", "bb", "", "dddd"], k=rng.randint(0, 5)))) for i in range(60)]
    # Made up: a long shared beginning, many copies, one very long conversation and repeated ids.
    talks += [(100 + i, ("hello",) * 9 + (str(i % 4),)) for i in range(12)] + [(200 + i, ("same", "talk")) for i in range(30)] + [(300, ("word",) * 300), (7, ("a",)), (7, ("a",))]
    ids = {text: hashlib.md5(text.encode()).hexdigest() for _, turns in talks for text in turns}
    rows = [(conv_id, [(ids[t], len(t)) for t in turns]) for conv_id, turns in talks]
    sequences = spark.createDataFrame(rows, "conv_id long, turns array<struct<id:string,chars:int>>")
    got = prefix_trie.prefix_nodes(sequences, most_turns)
    assert sorted(map(tuple, got.collect()), key=str) == expected(talks)


def test_turns_are_ordered_and_told_apart_by_role(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 5, None, None), (3, 0, "use", "ra"), (3, 0, "", "é🙂"), (None, 0, "user", "a")]
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r["turns"] for r in sequences.collect()}
    assert {c: [t["chars"] for t in turns] for c, turns in got.items()} == {1: [1, 1], 2: [1, 0], 3: [2, 2]}
    assert got[1][0]["id"] == got[2][0]["id"] != got[3][1]["id"]
    assert prefix_trie.prefix_nodes(sequences.limit(0)).count() == 0
