"""Benchmark matches against a search at every position."""

import random
import re

from farebox.llm import decontaminate
from farebox.llm.decontaminate import benchmark_matches, hit_words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(text, items):
    words, hit, found = _words(text), set(), set()
    for item, passage in items:
        w = _words(passage)
        size = min(10, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_matches_equal_every_position(spark):
    rng = random.Random(1)
    vocabulary = ["The", "of", "É", "x1", *(f"w{i}" for i in range(40))]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(f"i{k}", passage(rng.choice([1, 9, 10, 25]))) for k in range(30)]
    items += [("none", None), ("blank", " -- "), ("i0", "again " + passage(12))]
    docs = [(0, None), (1, ""), (2, items[0][1]), (3, passage(50_000))]
    docs += [(k, f"{passage(9)}, {rng.choice(items)[1]}\n{passage(5)}") for k in range(4, 60)]
    frame = spark.createDataFrame([(d, t, "made up") for d, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = benchmark_matches(frame, benchmark).withColumn("n_hit", hit_words("spans")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {d: _brute(t, items) for d, t in docs}


def test_proximity_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    docs = spark.createDataFrame([(None, item.replace("four", "4")), (1, item.replace("one two three", "1 2 3"))], "doc_id long, text string")
    rows = benchmark_matches(docs, benchmark).collect()
    assert [(r.doc_id, r["items"], r.near_items) for r in rows if r.doc_id is None] == [(None, [], ["a"])]
    assert [r.near_items for r in rows if r.doc_id == 1] == [[]]
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert [r["items"] for r in benchmark_matches(docs, benchmark.limit(0)).collect()] == [[], []]


def test_near_match_without_its_first_words(spark):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    docs = [(1, "other words"), (2, item.removeprefix("one ")), (3, ""), (4, item.removeprefix("one two ")), (5, item.removesuffix(" nine ten")), (6, "more")]
    rows = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), benchmark).collect()
    assert {r.doc_id for r in rows if r.near_items == ["a"]} == {2, 4, 5}


def test_blocks_are_searched_one_at_a_time(spark, monkeypatch):
    passages = [" ".join(f"p{k}w{i}" for i in range(12)) for k in range(3)]
    benchmark = spark.createDataFrame([(f"i{k}", p) for k, p in enumerate(passages)], "item_id string, text string")
    docs = spark.createDataFrame([(1, " and ".join(passages)), (None, passages[1]), (1, "none")], "doc_id long, text string")
    whole = sorted(map(str, benchmark_matches(docs, benchmark).collect()))
    steps = []
    for name in ("benchmark_windows", "checkpointed"):
        monkeypatch.setattr(decontaminate, name, lambda x, name=name, f=getattr(decontaminate, name): steps.append(name) or f(x))
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 10)
    assert sorted(map(str, benchmark_matches(docs, benchmark).collect())) == whole
    assert steps == ["benchmark_windows", "checkpointed"] * 3
