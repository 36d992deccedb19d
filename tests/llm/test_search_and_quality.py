"""Ranked search, hard negatives and line quality against brute-force versions on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from acerto.llm import hard_negatives, lexical_search, line_quality, url_reputation

WORDS = ["ba", "do", "ki", "lemu", "norati", "pesolu", "rimato", "sutede", "vokani", "zelupi", "Água", "x1"]


def prose(n: int, seed: int, words: int = len(WORDS)) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS[:words]) for _ in range(n))


# ---------------------------------------------------------------- search


def ranked_by_hand(docs, items, top=10):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scored = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in set(terms(text)) if bag[w])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, k, doc_id, -s) for k, (s, _, _, doc_id) in enumerate(sorted(scored)[:top], start=1)]
    return out


@pytest.fixture(scope="module")
def texts():
    copies = [prose(12, 5)] * 40
    rows = [prose(random.Random(k).randrange(1, 60), k) for k in range(120)] + copies + ["", None, " \t.", "LEMU lemu,lemu", "rare-word água"]
    rows = list(enumerate(rows)) + [(7, prose(9, 7)), (7, prose(9, 7)), (None, prose(12, 5))]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 22, 60])
def test_search_equals_brute_force(spark, texts, block_bytes):
    items = [(k, prose(5, 900 + k)) for k in range(12)] + [(50, "rare"), (51, ""), (52, None), (53, "unseen words"), (54, "lemu LEMU"), (None, "ki do")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("item_id", F.lit("clash"))
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked_by_hand(texts, items), key=str)


def test_search_of_nothing_is_empty(spark, texts):
    some, none = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "lemu")], "item_id string, text string")
    assert lexical_search.search(none, items).count() == lexical_search.search(some, items.limit(0)).count() == 0


def test_chunks_do_not_change_scores(spark, texts, monkeypatch):
    docs = pd.DataFrame({"bag": [np.array([[0, 2], [1, 1]], np.uint32).tobytes(), b"", np.array([[1, 3]], np.uint32).tobytes()], "m": [50, 60, 70]})
    scores = lexical_search._scores(docs, lexical_search.Queries(["a b", "b", None]), np.array([3, 5]))
    part = lambda count, m: 10**9 * count // (1000 * count + 8 * m)
    assert scores.tolist() == [[3 * part(2, 50) + 5 * part(1, 50), 5 * part(1, 50), 0], [0, 0, 0], [5 * part(3, 70), 5 * part(3, 70), 0]]


# ------------------------------------------------------- hard negatives


@pytest.mark.parametrize("high", [3, 256, 10**6, 10**8])
def test_packed_products_are_exact(high):
    r = np.random.default_rng(high)
    a, v = r.integers(-high, high + 1, (7, 20)), r.integers(-high, high + 1, (11, 20))
    a[0], v[0], v[1] = high, high, -high
    assert (hard_negatives.inner_products(a, v) == a @ v.T).all()
    assert hard_negatives.inner_products(a[:0], v).shape == (0, 11) and hard_negatives.inner_products(a, v[:0]).shape == (7, 0)


def test_products_beyond_64_bits_stop():
    with pytest.raises(OverflowError):
        hard_negatives.inner_products(np.full((1, 4), 1 << 40), np.full((1, 4), 1 << 40))


def mined_by_hand(rows, every):
    whole = [(i, k, [math.floor(256 * x) for x in v]) for i, k, v in rows if None not in (i, k, v) and None not in v and all(map(math.isfinite, v))]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, k, v in whole:
        if i % every:
            continue
        scored = sorted((-dot(v, w), j, m) for j, m, w in whole if j != i)
        for s, j in [(s, j) for s, j, m in scored if m == k][:5]:
            hard = [(t, n) for t, n, m in scored if m != k and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(i, j, rank, n, -s, -t) for rank, (t, n) in enumerate(hard, start=1)]
    return out


@pytest.mark.parametrize("blocks", [(4096, 1 << 13), (5, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHORS", blocks[0])
    monkeypatch.setattr(hard_negatives, "VECTORS", blocks[1])
    r = random.Random(4)
    rows = [(k, r.randrange(3), [r.choice((-0.5, 0.1, 0.3, 0.7)) for _ in range(6)]) for k in range(200)]
    rows += [(k, 1, [0.3] * 6) for k in range(200, 240)]
    rows += [(300, None, [0.1] * 6), (310, 1, None), (320, 1, [0.1, None]), (330, 1, [float("nan")] * 6), (340, 1, [float("inf")] * 6), (350, 2, []), (360, 0, [0.7, 0.7]), (None, 1, [0.3] * 6), (370, 9, [0.5] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<float>")
    single = [(i, k, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, k, v in rows]
    found = hard_negatives.hard_negatives(table.withColumn("score", F.lit("clash")), F.col("vec_id") % 10 == 0)
    expected = mined_by_hand(single, 10)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_of_nothing_and_of_repeated_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.8]), (2, 2, [0.8])], "vec_id long, label int, vector array<float>")
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    found = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2), (1, 2, 2)]


# --------------------------------------------------------- line quality


def test_marginals_equal_enumeration():
    r = np.random.default_rng(2)
    sizes, moves = np.array([3, 0, 1, 5]), r.normal(size=(2, 2))
    evidence = r.normal(size=sizes.sum()) * 2
    good, pairs = line_quality.marginals(evidence, sizes, moves)
    at, later = 0, 0
    for n in sizes:
        e, total, single, double = evidence[at : at + n], 0.0, np.zeros(n), np.zeros((max(0, n - 1), 2, 2))
        for labels in product((0, 1), repeat=int(n)):
            p = math.exp(sum(e[k] for k in range(n) if labels[k]) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            total += p
            single += p * np.array(labels)
            for k, (a, b) in enumerate(zip(labels, labels[1:])):
                double[k, a, b] += p
        assert np.allclose(good[at : at + n], single / total) and np.allclose(pairs[later : later + len(double)], double / total)
        at, later = at + n, later + len(double)


def test_quality_of_held_out_documents_and_single_lines(spark):
    line = lambda k, bad: " ".join(w + "%%#" for w in prose(12, k).split()) if bad else prose(12, k).capitalize() + "."
    rows = [(k, "\n".join(line(10 * k + j, k % 3 == 0) for j in range(1 + k % 7)), int(k % 3 > 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("clash"))
    chain = line_quality.fit(table, table.select("doc_id", "quality"))
    held = table.where(line_quality.is_held_out(F.col("doc_id"))).select("quality", line_quality.scorer(chain)("text").alias("s")).collect()
    assert len(held) > 50 and all((r.s >= 0.7) == (r.quality == 1) for r in held)
    mixed = "\n".join(line(5000 + j, 4 <= j < 8) for j in range(12))
    good, sizes = line_quality.good_lines(pd.Series([mixed, None, "", " \n\n"]), chain)[0]
    assert len(sizes) == 12 and (good[[0, 1, 2, 9, 10, 11]] > 0.5).all() and (good[5:7] < 0.5).all()


def test_quality_without_labels_or_text(spark):
    table = spark.createDataFrame([(1, None), (None, ""), (3, "a\n" * 5000 + "b " * 50000), (3, "one")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.fit(table, none) is None
    assert [r[0] for r in table.select(line_quality.scorer(None)("text")).collect()] == [0.5] * 4
    r = np.random.default_rng(1)
    chain = line_quality.Chain(np.zeros(3 * line_quality.OWN), np.ones(3 * line_quality.OWN), r.normal(size=3 * line_quality.OWN + 1), np.eye(2), 0.8)
    scores = [r[0] for r in table.select(line_quality.scorer(chain)("text")).collect()]
    assert scores[:2] == [0.8, 0.8] and all(0 <= s <= 1 for s in scores)
    assert table.limit(0).select(line_quality.scorer(chain)("text")).count() == 0


# -------------------------------------------------------- URL reputation


def test_page_outcomes_follow_the_text_and_not_the_markup(spark):
    rows = [(k, (" ".join(f"{w}%%#" for w in prose(20, k).split()) if k % 2 else prose(20, k)), k % 2 ^ 1) for k in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.fit(known, known)
    pages = [("a", f"<style>%%# %%#</style><p class='%%#'>{prose(20, 900)}</p>"), ("b", f"<p>{rows[1][1]}</p>"), ("c", "<p></p>"), ("d", None), (None, prose(20, 901))]
    found = url_reputation.page_outcomes(spark.createDataFrame(pages, "url string, html string"), model)
    assert {r.url: r.bad for r in found.collect()} == {"a": 0, "b": 1, None: 0}
    assert {r.bad for r in url_reputation.page_outcomes(spark.createDataFrame(pages, "url string, html string"), None).collect()} == {None}


def test_host_rates_are_shrunk_towards_their_parents(spark):
    r = random.Random(8)
    hosts = ["a.one.test", "b.one.test", "two.test", "w.three.co.uk", "three.co.uk", "x.other"]
    rows = [(f"http://{r.choice(hosts)}/{k}", int(r.random() < 0.3)) for k in range(300)] + [("http://rare.one.test/", 1), ("nothing", 1), (None, 0), ("http://two.test", None)]
    strength, z = 10, 1.645
    host = lambda u: u.split("://")[1].split("/")[0] if u and "://" in u else ""
    domain = lambda h: ".".join(h.split(".")[-3 if h.endswith(".co.uk") else -2 :])
    levels = [host, lambda u: domain(host(u)), lambda u: domain(host(u)).partition(".")[2], lambda u: "all"]
    known = [(u, b) for u, b in rows if host(u) and b is not None]
    rates = {"all": (sum(b for _, b in known) + 0.5) / (len(known) + 1)}
    for level, above in zip(levels[2::-1], levels[:0:-1]):
        groups = defaultdict(list)
        for u, b in known:
            groups[level(u), above(u)].append(b)
        counts = {name: (len(b), (sum(b) + strength * rates[parent]) / (len(b) + strength)) for (name, parent), b in groups.items()}
        rates = {name: rate for name, (_, rate) in counts.items()}
    found = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(rows, "url string, bad int"), strength, z).collect()}
    assert set(found) == set(counts)
    for name, (n, rate) in counts.items():
        assert found[name].pages == n and found[name].mean == pytest.approx(rate)
        assert found[name].lower == pytest.approx(rate - z * math.sqrt(rate * (1 - rate) / (n + strength + 1)))
