"""Near-duplicate classes against all pairs of small texts."""

import random
import re

from farebox.llm import minhash_dedup
from farebox.llm.components import connected_components
from farebox.llm.minhash_dedup import near_duplicates


def _brute(rows, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    part = {d: d for d in sets}

    def root(d):
        while part[d] != d:
            d = part[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                part[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(900, None), (901, ""), (902, " \t "), (903, "One two"), (904, "one  TWO"), (905, "É a"), (906, "é a")]
    for family in range(12):  # made-up texts and edited copies of them
        base = [rng.choice(words) for _ in range(rng.choice([8, 60, 400]))]
        for copy in range(12):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((family * 12 + copy, " ".join(text)))
    rows.append((907, " ".join(rng.choice(words) for _ in range(200_000))))
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component_id string, kept int")
    for percent in (80, 85):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect()}
        assert got == _brute(rows, percent)


def test_empty_null_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(1, 1, True)] * 2
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 300), (5, 5), (None, 7)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {300: 300, 301: 300}


def test_many_texts_near_the_limit_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 20_000)
    rng = random.Random(8)
    text = [f"w{i}" for i in range(150)]  # made-up text, edited step by step, so that only neighbours are alike
    rows = []
    for doc_id in rng.sample(range(1000), 90):
        text[rng.randrange(150)] = f"x{doc_id}"
        rows.append((doc_id, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (80, 92):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect()}
        assert got == _brute(rows, percent)
