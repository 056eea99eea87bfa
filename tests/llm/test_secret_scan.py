"""Secrets of every kind, and strings that only look like some.  All credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import string

import pytest

from civitas.llm import secret_scan

DIGEST = "9e107d9d372bb6826bd81d3542a419d6"
KEY = "AKIA" + "Q7ZK" * 4
RANDOM = "vT9qLx2ZpR7mWc4KdY8s"
CASES = [
    ("password=hunter22 and more", ["assign:0:17"]),
    ("é API_KEY = 'abcdef' Apikey:abcde", ["assign:2:19"]),
    # The first match takes the second name as its value and is too short, so nothing is left to match.
    ("secret: token: abcdefgh", []),
    # A long s and a Kelvin sign, which equal s and k only beyond ASCII.
    ("\u017fecret=abcdefgh to\u212aen=abcdefgh", []),
    (f"{KEY} {KEY[:19]}", ["access:0:20", "random:21:40"]),
    (f"sum {DIGEST}", ["hex:4:36"]),
    (f"token={DIGEST}", ["assign:0:38", "hex:6:38"]),
    (f"see {RANDOM}, ok", ["random:4:24"]),
    (f"{DIGEST.upper()} 123E4567-e89b-12d3-a456-426614174000", []),
    ("internationalisation/of_long-names_2024-01-15 getUserByIdAndName2ForUpdate " + "=" * 5000, []),
    ("x" * 100_000 + "1a", []),
    (None, []), ("", []), ("\n", []),
]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_spans_of_each_kind(spark, ranks):
    docs = spark.createDataFrame([(i % 5, text, i) for i, (text, _) in enumerate(CASES)], "doc_id long, text string, at long")
    got = secret_scan.find_secrets(docs, ranks)
    assert got.columns == ["doc_id", "text", "at", "secrets"]
    rows = got.select("at", "text", secret_scan.written(got["secrets"]).alias("spans")).collect()
    assert {r["at"]: (r["text"], [s for s in r["spans"].split(",") if s]) for r in rows} == dict(enumerate(CASES))
    assert secret_scan.find_secrets(docs.limit(0), ranks).count() == 0
    assert secret_scan.find_secrets(got, ranks).columns == got.columns


def test_random_strings_are_told_from_words(ranks):
    rng = random.Random(8)
    with open(ranks, "rb") as file:
        lines = file.read()
    words = [w for w in re.findall("[a-z]{4,}", secret_scan.__doc__.lower())]
    kind = secret_scan.RANDOM
    hits = [bool(secret_scan.spans_of("".join(rng.choices(string.ascii_letters + string.digits, k=24)), lines)) for _ in range(300)]
    camel = ["".join(w.title() for w in rng.choices(words, k=4)) + "2" + rng.choice(words) for _ in range(300)]
    wrong = [name for name in camel if any(s["kind"] == kind for s in secret_scan.spans_of(name, lines))]
    assert sum(hits) > 285 and len(wrong) < 6
