"""Removed passages against a plain pass over all windows."""

import random
import re

from farebox.llm.substring_dedup import remove_repeats


def _brute(rows, size=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_kept_words_equal_plain_pass(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "a b", "W1"]
    passage = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [passage(rng.choice([19, 20, 21, 70])) for _ in range(10)]
    rows = [(0, None), (1, ""), (2, "x " * 200), (3, passage(20)), (4, passage(40_000))]
    for k in range(5, 70):
        rows.append((k, f"{passage(rng.randint(0, 30))}\n {rng.choice(shared)} {passage(9)} {rng.choice(shared)}"))
    rows += [(k, rows[k - 60][1]) for k in range(70, 100)]
    frame = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(frame).collect()}
    assert got == _brute(rows)


def test_null_ids_and_empty_table(spark):
    text = "a b c d e " * 4
    frame = spark.createDataFrame([(None, text), (1, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(frame).collect()) == [(0, 0, 0), (0, 20, 0), (1, 20, 0)]
    assert remove_repeats(frame.limit(0)).count() == 0


def test_texts_that_share_an_id_lose_nothing(spark):
    passage = lambda tag: " ".join(f"{tag}{i}" for i in range(30))
    rows = [(1, passage("a")), (2, passage("a")), (2, passage("b")), (3, passage("b")), (4, passage("a")), (5, passage("b")), (6, None), (6, passage("a"))]
    got = sorted((r.doc_id, r.n_removed, r.kept_text) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    gone = {(4, passage("a")), (5, passage("b")), (6, passage("a"))}
    assert got == sorted((d, 30 if (d, t) in gone else 0, "" if (d, t) in gone else t or "") for d, t in rows)
