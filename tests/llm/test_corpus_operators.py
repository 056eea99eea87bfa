"""Corpus operators against brute force on small made-up rows, odd ones among them."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
import sentencepiece

from civitas.llm import chat, context_tree, decontamination, lines, mixing, quality, scoring, simhash, tokens, topk, urls
from civitas.llm.components import components
from civitas.llm.perfect_hash import PerfectHash

SPACE = " \t\n\v\f\r"
# Made up: copies, shared lines, empty and NULL texts, a very long text, marks of space and accents.
LINE = "This line stands in many of the documents."
TEXTS = [
    "Alpha beta gamma delta epsilon zeta eta theta.\n" + LINE, "alpha BETA gamma delta epsilon zeta eta theta.\n" + LINE, LINE + "\nshort\n\n",
    "  " + LINE.upper() + " \nÉté à la plage  ", "", None, " ", "\n", "one", "ONE", "a  b\tc\r\nd\x0be", "x " * 30000, "▁ <s> </s> ümlaut　wide",
    LINE, LINE, "the cat sat on the mat and then the dog came in to sit by the fire", "ends with space ",
]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{SPACE}]+", lowered(text))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, gone long")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(1)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 60, (45, 2))] + [(100 + i, 101 + i) for i in range(20)] + [(7, 7)]
    least = {x: x for p in pairs for x in p}
    for _ in pairs:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: r for x, r in least.items() if x != r}


def test_near_copies_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flipped = [int(m) ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for m in base for k in range(6)]
    marks = sorted({*flipped, 0, 1})
    found = simhash.links(spark.createDataFrame([(m,) for m in marks], "fingerprint long")).collect()

    def groups(links):
        root = {m: m for m in marks}
        for _ in marks:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups([(r["a"], r["b"]) for r in found]) == groups([p for p in itertools.combinations(marks, 2) if (p[0] ^ p[1]).bit_count() <= 4])


def test_near_copies_of_texts(docs):
    got = by_id(simhash.near_duplicates(docs))
    assert got[4]["fingerprint"] == got[5]["fingerprint"] == got[6]["fingerprint"] == 0
    assert {got[i]["component_id"] for i in (4, 5, 6, 7)} == {4}
    assert got[9]["component_id"] == 8 and got[1]["component_id"] == 0 and got[14]["component_id"] == 13
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns and {0, 4, 8, 13} <= set(by_id(kept)) and not {1, 5, 9, 14} & set(by_id(kept))


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    # Made up: ids are missing or repeated.
    a, b, c, d = ("red fish swims in the cold river", "seven tall towers guard an old bridge", "bread rises slowly near warm ovens", "nobody heard that violin last night")
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (3, d), (None, c), (5, c), (None, None), (9, "")]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in kept.collect()) == Counter([(None, a), (None, b), (3, c), (3, d), (9, "")])


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 5000, dtype=np.uint64))
    for n in (0, 1, 2, len(keys)):
        assert sorted(PerfectHash(keys[:n])(keys[:n])) == list(range(n))


def test_repeated_lines_stay_in_the_last_document(docs):
    key = lambda line: lowered(line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i
    got = by_id(lines.drop_repeated_lines(docs, counts=True))
    for i, text in enumerate(TEXTS):
        own = (text or "").split("\n")
        kept = [line for line in own if stays(i, line)]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (None if text is None else "\n".join(kept), len(own), len(own) - len(kept))
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_benchmark_passages_of_any_length(spark, docs):
    items = [(1, TEXTS[15].upper()), (2, "Epsilon zeta, eta"), (3, None), (4, "one"), (5, "the dog came in to sit by the fire"), (6, "not there")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    got = by_id(decontamination.benchmark_hits(docs, benchmark))
    for i, text in enumerate(TEXTS):
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            asked = split(passage)
            n = min(13, len(asked))
            for a, b in itertools.product(range(len(own) - n + 1 if len(own) < 1000 else 0), range(len(asked) - n + 1 if n else 0)):
                if own[a : a + n] == asked[b : b + n]:
                    hit |= set(range(a, a + n))
                    found.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(found))
    cleaned = by_id(decontamination.decontaminate(docs, benchmark, spans_only=True))
    assert cleaned[0]["text"] == "Alpha beta gamma delta theta.\n" + LINE and cleaned[2]["text"] == TEXTS[2]
    assert 15 not in by_id(decontamination.decontaminate(docs, benchmark)) and decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(TEXTS)


def test_mix_reaches_targets(docs):
    sizes, plan = mixing.plan_mix(docs)
    plan = {r["source"]: r for r in plan.collect()}
    total = sum(len(words(t)) for t in TEXTS)
    assert sum(r["words"] for r in plan.values()) == total and sum(r["target"] for r in plan.values()) == pytest.approx(total)
    assert all(r["target"] <= 3 * r["words"] + 1e-6 for r in plan.values())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and max(Counter(r["doc_id"] for r in mixed.collect()).values()) <= 3
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in mixing.mix_sources(docs).collect())


def test_token_counts_match_the_tokeniser(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(tokens.count_tokens(docs, path))
    assert [(got[i]["n_bytes"], got[i]["n_tokens"]) for i in range(len(TEXTS))] == [(len((t or "").encode()), len(pieces.encode(t or ""))) for t in TEXTS]


def tree_probability(seen: list[tuple[bytes, int]], depth: int = 0) -> float:
    """Weighted probability of bits given with their contexts (last byte first), by the definition."""
    p, zeros, ones = 1.0, 0, 0
    for _, bit in seen:
        p *= ((ones if bit else zeros) + 0.5) / (zeros + ones + 1)
        zeros, ones = zeros + (1 - bit), ones + bit
    if depth == context_tree.DEPTH:
        return p
    below = 1.0
    for byte in {c[depth] for c, _ in seen}:
        below *= tree_probability([(c, b) for c, b in seen if c[depth] == byte], depth + 1)
    return (p + below) / 2


def test_context_trees_match_the_definition():
    data = b"abracadabra cad"
    padded = bytes(context_tree.DEPTH) + data
    places = [(padded[i : i + context_tree.DEPTH][::-1], data[i]) for i in range(len(data))]
    grams = np.array([int.from_bytes(bytes([b]) + c, "little") for c, b in places], np.uint64)
    distinct, counts = np.unique(grams, return_counts=True)
    levels, weighted = context_tree.long_contexts(distinct, counts.astype(float))
    top = levels[-1]
    levels += context_tree.short_contexts(top.keys, top.zeros, top.ones, weighted)
    asked = places[7]
    expected = 0.0
    for k in range(8):
        prefix = asked[1] >> (8 - k)
        seen = [(c, (b >> (7 - k)) & 1) for c, b in places if b >> (8 - k) == prefix]
        expected += log10(tree_probability(seen + [(asked[0], (asked[1] >> (7 - k)) & 1)]) / tree_probability(seen))
    assert context_tree.log10_probabilities(grams[7:8], levels)[0] == pytest.approx(expected)


def test_text_scores(docs):
    learns = docs.selectExpr("doc_id", "text", "doc_id % 4 <> 2 AS learns")
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 4 != 2 for w in words(t) + [""])
    total = sum(counts.values())
    got = by_id(scoring.score_texts(learns))
    for i, text in enumerate(TEXTS):
        own = words(text) + [""]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
        coded = sum(len(w.encode()) + 1 for w in own)
        assert got[i]["bits_per_byte"] == pytest.approx(-got[i]["score"] / log10(2) / coded)


def test_quality_votes_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    # Made up: good texts are sentences of varied words, bad ones shout one word.
    good = [" ".join("".join(rng.choice(list("aeiou rstln"), 40)).split()) + "." for _ in range(80)]
    bad = [("BUY NOW!! " * int(rng.integers(3, 30))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(itertools.chain(*zip(good, bad)))]
    frame = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows if i < 100] + [(900, None)], "doc_id long, quality int")
    got = by_id(quality.score_quality(frame, quality.learn_quality(frame, labels)))
    assert len(got) == len(rows) + 2 and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([(got[i]["score"] >= 0.5) == (i % 2 == 0) for i, _ in rows if i >= 100]) > 0.95
    assert {r["score"] for r in quality.score_quality(frame, quality.learn_quality(frame, labels.limit(0))).collect()} == {0.5}


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(400, 8))]
    vectors[17], vectors[18], vectors[19], vectors[20] = None, [1.0, None] * 4, [float("nan")] * 8, vectors[21]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (17, 18, 19)}
    want = [(q, r + 1, *x[::-1]) for q in whole if q % 40 == 0 for r, x in enumerate(
        sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    got = topk.top_k(frame.where("vec_id % 40 = 0"), frame, k=5)
    assert sorted(map(tuple, got.collect())) == sorted((q, r, i, s) for q, r, i, s in want)
    assert topk.top_k(frame.limit(0), frame).count() == 0


def test_urls_by_rule_and_by_template(spark):
    rows = ["HTTP://WWW.Example.org/es/5?x", "https://a.org", "http://b.com/de/9#t", "http://b.com/fr/9", None, "no scheme", "http://example.org/en/12"]
    rows += [f"http://c.com/de/{i}" for i in range(40)] + ["http://d.net/de/7", "http://d.net/" + "x/" * 400]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(7)] == [
        ("www.example.org", "/es/5", "example.org/es/"), ("a.org", "", None), ("b.com", "/de/9", "com/de/"), ("b.com", "/fr/9", "com/fr/"),
        ("", "", None), ("", "", None), ("example.org", "/en/12", "example.org/en/1"),
    ]
    assert got[0]["verdict"] == "block" and got[3]["verdict"] == "allow" and got[47]["verdict"] == "block"


def test_frequent_sections_keep_their_name_beside_many_rare_ones(spark):
    def section(rare):
        rows = [f"http://a.org/x/{i}" for i in range(2000)] + [f"http://b.com/de/{i}" for i in range(200)] + [f"http://b.com/fr/{i}" for i in range(50)]
        rows += [f"http://b.com/en/{i}" for i in range(600)] + [f"http://b.com/{'abcdefgh'[i % 8]}{'xyz' * (i // 8)}/1" for i in range(rare)]
        judged = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"))
        got = judged.where("path LIKE '/en/%'").select("template", "verdict").distinct().collect()
        return [tuple(r) for r in got], judged.where("host = 'b.com'").select("template").distinct().count()

    assert section(8) == ([("/en/*", "allow")], 4)
    assert section(80) == ([("/en/*", "allow")], 4)


def test_templates_go_as_deep_as_labels_differ(spark):
    rules = [("allow", "a.com", "/a/b/c/d/e/good/"), ("block", "a.com", "/a/b/c/d/e/bad/")]
    rows = [f"http://{host}/a/b/c/d/e/{kind}/{i}" for host in ("a.com", "b.com") for kind in ("good", "bad") for i in range(20)] + [f"http://b.com/v/w/x/y/z/{i}" for i in range(5)]
    judged = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"), rules)
    assert judged.count() == len(rows)
    got = {tuple(r) for r in judged.where("host = 'b.com'").select("template", "verdict").collect()}
    assert {("/a/b/c/d/e/good/**", "allow"), ("/a/b/c/d/e/bad/**", "block")} <= got and "/v/w/x/y/**" in {t for t, _ in got}


def test_conversations_read_back(spark):
    # Made up: turns that hold the template's own marks, escapes and line breaks.
    talk = [("system", "Be </turn> brief."), ("user", "\\<turn user>\n hi"), ("assistant", "a\\/turn> \n</turn>\n"), ("user", None), ("assistant", "word " * 600), ("assistant", "end"), (None, "x>")] * 3
    rows = [(c, i, role, text) for c in (1, 2) for i, (role, text) in enumerate(talk)] + [(None, None, None, None)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    learnt = "".join(t or "" for role, t in talk if role == "assistant")
    assert windows.where("conv_id = 1").count() > 3 and (got[1]["n_turns"], got[1]["loss_chars"]) == (len(talk), len(learnt)) and got[None]["n_turns"] == 1
    assert got[1]["turns_sha256"] == spark.range(1).selectExpr(f"sha2(unhex('{''.join(f'{r or str()}' + chr(10) + (t or str()) + chr(10) for r, t in talk).encode().hex()}'), 256)").first()[0]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert scoring.score_texts(none.selectExpr("doc_id", "text", "true AS learns")).count() == 0
    assert tokens.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0


def test_segments_with_one_url_share_a_wildcard_however_many(spark):
    names = ["".join(pair) for pair in itertools.product("abcdefgh", "mnopqrst")]

    def templates(n):
        rows = [f"http://a.com/{name}/x" for name in names[:n]] + [f"http://b.com/docs/{name}" for name in names[:5]]
        judged = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string"))
        return {(r["host"], r["template"].split("/")[1]) for r in judged.collect()}

    assert templates(50) == templates(51) == templates(2) == {("a.com", "*"), ("b.com", "docs")}
