"""The corpus operators against brute-force versions on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from acerto.llm import benchmark_overlap, fingerprints, mixing, near_duplicates, private_data, pseudo_likelihood, repeated_text, shards, tokens, toxicity, url_reputation
from acerto.llm.components import connected_components
from acerto.llm.shared import written

WORDS = ["ba", "do", "ki", "lemu", "norati", "pesolu", "rimato", "sutede", "vokani", "zelupi"]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, a periodic text, repeated rows, and null and empty texts."""
    base, passage = prose(80, 1), prose(40, 2)
    texts = [prose(60, k) for k in range(10, 25)] + [base, base, base.replace("norati", "xx", 1), base + " end"]
    texts += [prose(30, 31) + " " + passage, passage + " " + prose(30, 32), "la " * 200, "short", "", None, " \t\n", "Ä" + prose(50, 33)]
    return [(k, t, f"s{k % 3}" if k % 7 else None) for k, t in enumerate(texts)] + [(3, texts[3], "s0"), (None, base, None), (None, None, "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("key", F.lit("clash")).withColumn("size", F.lit("clash"))


def test_repeated_text_equals_brute_force(docs, rows):
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = Counter(t[k : k + 200] for t in texts for k in range(len(t) - 199))
    expected = []
    for (doc_id, _, _), t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        spans = len(re.findall(b"\x01+", gone.tobytes()))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected.append((doc_id, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = [tuple(r) for r in repeated_text.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in found) > 0


def test_exploded_keys_are_never_broadcast(spark):
    texts = spark.createDataFrame([(k, f"one two three four five {k % 3}") for k in range(30)], "id long, text string")
    keys = near_duplicates.shared_keys(near_duplicates.keyed(near_duplicates.signed(texts)))
    plan = keys._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert keys.count() == 30 * 64 and keys.agg(F.min("n")).first()[0] >= 10
    central = near_duplicates.central_texts(written(keys))
    plan = central._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    found = {r.id: r.a for r in central.collect()}
    assert sorted(found) == list(range(1, 30)) and set(found.values()) <= {0, 1, 2}


def test_near_duplicates_equal_brute_force(docs, rows):
    def shingle_set(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingle_set(t) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs.select(F.col("doc_id").alias("id"), "text")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.component == (group[r.id] if r.id is not None else None)
        assert r.id is None or r.n_shingles == len(sets[r.id])


def test_shingles_do_not_depend_on_white_space():
    for text in ("a b c d", "a b c d e f", prose(50, 5)):
        for spaced in (" " + text, "\n\t  " + text + " ", text.replace(" ", "  ")):
            assert np.array_equal(tokens.shingles(spaced), tokens.shingles(text))
    long = " ".join([prose(1000, 6)] * (3 * tokens.BLOCK // len(prose(1000, 6))))
    words = long.split()
    assert len(long) > 2 * tokens.BLOCK and len(tokens.shingles(long)) == len({tuple(words[k : k + 5]) for k in range(len(words) - 4)})


def test_texts_after_white_space_are_linked(spark):
    texts = ["a b c d", " a b c d", "e f g h i j", "\n e f g h i j", "k l m n o p"]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    assert {r.id: r.component for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_links_between_components_finds_every_link(spark):
    texts = {k: prose(60, 5).split() for k in range(12)}
    for k, words in texts.items():
        for at in range(0, k // 2 * 7, 7):
            words[at] = f"edit{k}x{at}"
    texts = {k: " ".join(w) for k, w in texts.items()}
    sets = {k: set(near_duplicates.shingles(t).tolist()) for k, t in texts.items()}
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    members = spark.createDataFrame([(k, k) for k in texts], "id long, component long")
    found = near_duplicates.links_between(members, spark.createDataFrame(list(texts.items()), "id long, text string"), 75)
    assert {tuple(r) for r in found.collect()} == linked and linked


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 1 for n in (1, 2, 3, 7, 8, 9)} | {20: 20, 21: 20}


def test_benchmark_overlap_equals_brute_force(spark, docs, rows):
    items = [("a", prose(40, 2)), ("b", "short"), ("c", None), ("d", ""), ("e", prose(20, 99)), (None, "short")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("L", "l"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (4 << 20, 100):
        found = benchmark_overlap.mark_overlap(docs, benchmark, block_bytes=block).select("doc_id", "text", "overlap.*", benchmark_overlap.hit_words(F.col("overlap.spans")).alias("n_hit"))
        for r in found.collect():
            words, hit, who = split(r.text), set(), set()
            for item, text in items:
                w = split(text)
                for k in range(max(1, len(w) - 9) if w and item else 0):
                    n = len(w[k : k + 10])
                    for at in range(len(words) - n + 1):
                        if words[at : at + n] == w[k : k + 10]:
                            hit.update(range(at, at + n))
                            who.add(item)
            assert (r.n_words, r.n_hit, sorted(r["items"])) == (len(words), len(hit), sorted(who))


def test_personal_data_spans():
    # addresses, numbers and the password are made up for this test
    text = "é mail x.y@a-b.example.org, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, +49 (30) 123-4567, (555) 123-4567, password=abc123def"
    found = {k: text[s:e] for k, s, e in private_data.find_spans(text)}
    assert found == {
        "email": "x.y@a-b.example.org",
        "ip": "10.0.0.25",
        "card": "4111 1111 1111 1111",
        "phone": "+49 (30) 123-4567",
        "local_phone": "(555) 123-4567",
        "account": "abc123def",
    }
    assert private_data.find_spans(None) == private_data.find_spans("") == private_data.find_spans("@ + 1 a@ @b.c") == []


def test_mix_meets_targets(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.mix(sized).collect()
    assert len(found) == len(rows)
    size, target, taken = defaultdict(int), {}, defaultdict(int)
    for r in found:
        size[r.source] += r["size"]
        target[r.source] = r.target
        taken[r.source] += r.taken
        assert r.taken <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(t <= 3 * size[s] + 1e-6 and abs(taken[s] - t) <= 200 for s, t in target.items())


def test_shards_are_even_and_gapless(docs, rows):
    found = shards.shard_rows(docs, 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and set(slots) == set(range(5))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.text_crc32 for r in found} == {zlib.crc32((t or "").encode()) for _, t, _ in rows}


def test_shards_keep_pairs_whole(spark):
    found = shards.shard_rows(spark.range(8000).select(F.col("id").alias("doc_id"), (F.col("id") % 4000).cast("string").alias("text"))).collect()
    of = defaultdict(set)
    for r in found:
        of[r.doc_id % 4000].add(r.shard)
    assert sum(len(s) == 1 for s in of.values()) > 3600
    assert max(n := Counter(r.shard for r in found).values()) - min(n) <= 1


def test_close_fingerprints_equal_brute_force(spark):
    r = random.Random(3)
    near = [0]
    for _ in range(60):
        near.append(near[r.randrange(len(near))] ^ (1 << r.randrange(128)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = spark.createDataFrame([(signed(p >> 64), signed(p & (1 << 64) - 1)) for p in near], "high long, low long")
    found = {((x.high % (1 << 64)) << 64) | (x.low % (1 << 64)): x.n_close for x in fingerprints.close_prints(prints, prints, 3).collect()}
    assert found == {p: sum((p ^ q).bit_count() <= 3 for q in near) for p in near}


def test_equal_texts_have_equal_fingerprints(docs):
    prints = fingerprints.simhash(docs.select(F.monotonically_increasing_id().alias("row"), "text"), ["row"]).join(
        docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text")), "row"
    )
    assert prints.select("text", "high", "low").distinct().count() == prints.select("text").distinct().count()


def test_language_model_prefers_held_out_text_of_its_corpus(spark):
    order = lambda k: " ".join(WORDS[(k + j) % len(WORDS)] for j in range(40))
    train = spark.createDataFrame([(k, order(k)) for k in range(40)] + [(99, None), (98, "")], "doc_id long, text string")
    model = pseudo_likelihood.train(train)
    every = np.arange(model.size)
    for left, right in ((0, 1), (3, 3), (model.size, 2), (model.size - 1, model.size)):
        assert np.isclose(np.exp(model.log_probability(np.full(model.size, left), np.full(model.size, right), every)).sum(), 1, atol=1e-3)
    test = spark.createDataFrame([(1, order(7) + " " + order(7)), (2, " ".join(random.Random(1).choices(WORDS, k=80))), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score(test, model).collect()}
    assert score[1] > score[2] + 1 and score[3] is None


def test_language_model_knows_every_common_word(spark):
    names = [a + b for a in "bcdfghklmn" for b in ("arat", "erut", "imol", "opas", "ulek", "yrin", "anod", "esif", "itug", "ovam")]
    pairs = [f"{names[k]} {names[(k + 1) % 100]} {names[(k + 2) % 100]}" for k in range(100)]
    train = spark.createDataFrame([(k, " ".join(pairs[(k * 7 + j) % 100] for j in range(50))) for k in range(60)], "doc_id long, text string")
    model = pseudo_likelihood.train(train)
    assert len(model.words) == 100
    right, wrong = pairs[40], f"{names[40]} {names[77]} {names[42]}"
    score = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score(spark.createDataFrame([(1, right), (2, wrong)], "doc_id long, text string"), model).collect()}
    assert score[1] > score[2] + 1


def test_toxicity_grammar_and_learnt_words(spark):
    model = toxicity.grammar()
    weight = lambda text: toxicity.clause_weights(text, model)[0]
    assert weight("you idiot") > weight("an idiot") > weight("he said idiot") > weight("not an idiot") > weight("a clear day") == weight(None) == 0
    score = lambda text: 1 / (1 + np.exp(-toxicity._features([text], model) @ np.array(model.weights)))[0]
    for mild in ("you aren't an idiot", "You aren\u2019t an idiot.", "you are not an idiot", "He said you are an idiot", "", None):
        assert score(mild) < 0.5 < score("you are an idiot")
    texts = [(k, prose(40, 100 + k) + (f" grumbak {WORDS[k % 10]} grumbak" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(240)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    score = toxicity.scorer(toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic")))
    held = table.where(toxicity.is_held_out(F.col("doc_id"))).select("toxic", score("text").alias("score")).collect()
    assert held and all((r.score >= 0.5) == (r.toxic == 1) for r in held)


def test_rules_and_reputation(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/x", "https://B.Example.com/de/", "http://w.org/fr/2", "http://net", "nothing", None, "http://bad.test/1", "http://good.test/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.test/", 1)] * 60 + [("http://good.test/", 0)] * 60 + [(None, 1)], "url string, bad int")
    rules = [url_reputation.Rule(*r) for r in (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_pages(pages, rules, outcomes).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[1][2:] == ("net/", "block")
    assert found[2] == ("b.example.com", "/de/", "example.com/de/", "block") and found[3][2:] == ("org/fr/", "allow")
    assert found[4] == ("net", "", None, "allow") and found[5] == found[6] == ("", "", None, "allow")
    assert (found[7][3], found[8][3]) == ("block", "allow")
