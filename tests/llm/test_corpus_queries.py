"""The queries over a folder of tables, and the pipeline, on small made-up tables against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from civitas.llm import decontamination, lines, mixing, quality, scoring, simhash, tokens, topk, urls

SPACE = " \t\n\v\f\r"
SHARED = "All rights are reserved by their owners.\n"
ITEM = "which of these rivers runs through four capital cities before it reaches the black sea at last"


@pytest.fixture(scope="module")
def texts():
    """Made up: good prose, shouting, copies, a shared line and a benchmark item deep in a very long text."""
    rng = random.Random(14)
    vocabulary = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + ".\n"
    out = {i: (SHARED if i % 9 == 0 else "") + prose(rng.randint(30, 90)) for i in range(120)}
    out |= {i: "BUY NOW!!! " * rng.randint(5, 40) for i in range(120, 200)}
    out |= {200: out[1], 201: out[1] + "x", 202: prose(3000) + ITEM.upper() + "\n" + prose(2000), 203: prose(40) + ITEM, 204: None, 205: "", 206: "word " * 6000}
    return out


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = tempfile.mkdtemp(prefix="civitas-corpus-")
    tables = {
        # A column that operators add themselves stays or is replaced, but never stops them.
        "documents": ([(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long, score long"),
        "labels": ([(i, int(i < 120), 0) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("b1", ITEM), ("b2", None), ("b3", "never seen")], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def remainder(i: int, n: int) -> int:
    return crc32(str(i).encode()) % n


def test_quality_of_held_out_documents(spark, folder, texts):
    got = by_id(quality.document_quality(spark, folder))
    assert set(got) == set(texts) and all(r["held_out"] == (remainder(i, 3) == 1) and r["predicted"] == int(r["score"] >= 0.5) for i, r in got.items())
    assert np.mean([r["predicted"] == (i < 120) for i, r in got.items() if r["held_out"] and i < 200]) > 0.95


def test_votes_match_all_cosines():
    rng = np.random.default_rng(15)
    sample = [bytes(rng.integers(97, 110 + 8 * (i % 2), 60, dtype=np.uint8)) for i in range(40)]
    counts = np.array([quality.features(t) for t in sample], np.float32)
    model = quality.NeighbourVote.fit(counts, np.arange(40) % 2)
    asked = np.array([quality.features(t[::-1]) for t in sample], np.float32)
    for row, score in zip(quality.NeighbourVote.weighted(asked, model.rarity) @ model.directions, model.scores(asked)):
        cosines = [float(row @ v / np.linalg.norm(row) / np.linalg.norm(v)) for v in model.vectors]
        near = sorted(range(40), key=lambda i: -cosines[i])[: quality.NEIGHBOURS]
        votes = [max(cosines[i], 1e-6) for i in near]
        assert score == pytest.approx(sum(v * (i % 2) for v, i in zip(votes, near)) / sum(votes), abs=1e-4)


def test_rules_match_a_plain_search(spark):
    rng = random.Random(16)
    hosts = ["org", "example.org", "a.example.org", "notexample.org", "b.com", "COM", "c.net", ""]
    pages = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/es/1', '/en/12', '/fr/x', '/de/', '/de'])}{rng.choice(['', '?q=/fr/', '#x'])}" for _ in range(300)]

    def ruled(url):
        host, path = re.fullmatch(r"[^:]*://([^/?#]*)([^?#]*).*", url).groups()
        host = host.lower()
        fits = [(len(d + p), d + p, v) for v, d, p in urls.RULES if (host == d or host.endswith("." + d)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, None)))

    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")).collect()}
    for i, url in enumerate(pages):
        host, path, rule, verdict = ruled(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule) and got[i]["verdict"] in ({verdict} if verdict else {"allow", "block"})


def test_mix_fills_targets_like_pouring_by_hand(spark, folder, texts):
    size = {i: len((t or "").split()) for i, t in texts.items()}
    held = defaultdict(int)
    for i, n in size.items():
        held[f"s{i % 3}" if i % 7 else None] += n
    weights = dict(zip(sorted(held, key=lambda s: (s is None, s or "")), [1, 2, 3, 1]))
    capped, open_sources = {}, set(held)
    while True:
        rest = sum(held.values()) - sum(capped.values())
        share = {s: rest * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 3 * held[s]}
        if not full:
            break
        capped |= {s: 3 * held[s] for s in full}
        open_sources -= full
    target = capped | share
    got = by_id(mixing.document_mix(spark, folder))
    taken = defaultdict(int)
    for i, r in got.items():
        source = f"s{i % 3}" if i % 7 else None
        taken[source] += r["taken"]
        assert (r["size"], r["source_size"]) == (size[i], held[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 3 * size[i] and (size[i] == 0 or r["taken"] % size[i] == 0)
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in held)


def test_lines_tokens_and_scores_of_documents(spark, folder, texts):
    kept = by_id(lines.document_lines(spark, folder))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).lower()].add(i)
    for i, text in texts.items():
        own = (text or "").split("\n")
        left = [x for x in own if len(k := x.strip(SPACE).lower()) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        assert (kept[i]["n_lines"], kept[i]["n_dropped"]) == (len(own), len(own) - len(left))
        assert kept[i]["kept_sha256"] == hashlib.sha256("\n".join(left).encode()).hexdigest()
    counted = by_id(tokens.document_tokens(spark, folder))
    assert {i for i, r in counted.items() if r["over_limit"]} == {i for i, r in counted.items() if r["n_tokens"] > 4096} >= {202, 206}
    scored = by_id(scoring.document_scores(spark, folder))
    assert all(r["held_out"] == (remainder(i, 7) == 2) and r["score"] < 0 for i, r in scored.items())


def test_benchmark_item_in_a_very_long_text(spark, folder, texts):
    got = by_id(decontamination.document_contamination(spark, folder))
    n = len(ITEM.split())
    assert {i: (r["n_hit"], r["n_items"], r["contaminated"]) for i, r in got.items() if r["n_hit"]} == {202: (n, 1, False), 203: (n, 1, True)}
    assert got[203]["items_sha256"] == hashlib.sha256(b"b1").hexdigest() and got[204]["items_sha256"] == hashlib.sha256(b"").hexdigest()


def test_fingerprints_and_groups_of_documents(spark, folder, texts):
    got = by_id(simhash.document_groups(spark, folder))
    assert got[200]["component_id"] == got[1]["component_id"] == 1 and got[204]["fingerprint"] == got[205]["fingerprint"] == "0" * 16
    assert Counter(len(r["fingerprint"]) for r in got.values()) == {16: len(texts)}


def test_empty_tables_give_empty_results(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    none = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(none).count() == 0 and decontamination.decontaminate(docs, docs.select("doc_id", "text").toDF("item_id", "text")).count() == 0
    model = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).count() == 0 and topk.top_k(docs.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"), docs.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding")).count() == 0


def test_pipeline_keeps_good_documents_once(spark, folder, texts):
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
    kept = Counter(r["doc_id"] for r in mixed.collect())
    assert not set(kept) & (set(range(120, 200)) | {200, 203}) and max(kept.values()) <= 3
    assert len(set(kept) & set(range(120))) > 60 and all(SHARED not in r["text"] for r in mixed.where("doc_id < 117").collect())
