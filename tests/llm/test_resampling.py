"""Weighted draws against the same computation on plain Python lists."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from civitas.llm import resampling

WORDS = "fish cold river tower bridge oven bread night 7 éte naïve ΣΑΣ x".split()


def found(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def expected(docs, target, share, least_words, longest, buckets, seed):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(found(text, longest, buckets)[1])
    for text in target:
        wanted.update(found(text, longest, buckets)[1])
    totals = corpus.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((corpus[b] + 1) * totals[1]))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        n_words, runs = found(text, longest, buckets)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[2], r[1]))
    drawn = [(*r[:4], rank) for rank, r in enumerate(able[: len(able) * share // 100], 1)]
    rest = Counter(r[:4] for r in rows) - Counter(r[:4] for r in drawn)
    return Counter(drawn) + Counter({(*r, None): n for r, n in rest.items()})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 40)))) for i in range(300)]
    # Made up: missing and repeated ids, repeated rows, no text, a very long text, marks between words.
    return rows + [(None, rows[3][1]), (None, None), (5, "A fish, a FISH;\ta fish"), *[rows[9]] * 40, (900, ""), (901, "x " * 60000), (902, "-- !")]


@pytest.mark.parametrize(("longest", "buckets", "share"), [(2, 10_000, 25), (1, 7, 50), (3, 100, 100), (2, 50, 0)])
def test_scores_and_ranks(spark, texts, longest, buckets, share):
    target = ["Cold river bridge", None, "bread oven bread"]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in texts], "doc_id long, text string, score string").repartition(5)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), share, 10, longest, buckets, seed=3)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(texts, target, share, 10, longest, buckets, 3)


def test_empty_tables(spark, texts):
    docs, none = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).where("rank IS NOT NULL").count() == sum(found(t, 1, 9)[0] >= 20 for _, t in texts) // 4


def test_key_at_every_place(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9] * 4
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(F.struct("v").alias("key"))
    for place in (1, 8, 30, 59, 60):
        assert resampling.key_at(rows, place, pivots=2) == (sorted(values)[place - 1],)
    assert resampling.key_at(rows, 61) is None and resampling.key_at(rows.limit(0), 1) is None
