"""Vector links against all cosines."""

import math

import numpy as np

from farebox.llm.vector_dedup import vector_links


def _brute(rows, cosine=0.9):
    good = {i: np.array(v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = x @ x.T >= cosine
    part = np.arange(len(ids))
    for _ in range(len(ids)):
        new = np.where(near, part, len(ids)).min(axis=1)
        if (new == part).all():
            break
        part = new
    found = {i: (int(near[k].sum()) - 1, ids[part[k]]) for k, i in enumerate(ids)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def test_recall_against_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 32))
    spread = rng.choice([0.01, 0.1, 0.2, 0.3], 150)
    x = [centres[k % 150] + spread[k % 150] * rng.normal(size=32) for k in range(2500)]
    x += [centres[0] + 0.01 * rng.normal(size=32) for _ in range(2000)]  # one large group
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9001, [0.0] * 32), (9002, [None] + [1.0] * 31), (9003, [float("nan")] * 32), (9004, []), (9005, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, list int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(frame).collect()}
    want = _brute(rows[:-1]) | {9005: (0, 9005)}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.97 * len(want)


def test_scattered_pairs_count_for_both_vectors(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.902 * a + math.sqrt(1 - 0.902**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate((a, b)))], "vec_id long, embedding array<double>")
    n = {r.vec_id: r.n_links for r in vector_links(frame).collect()}
    assert all(n[i] == n[i + 4000] <= 1 for i in range(4000))
    assert sum(n.values()) >= 0.97 * 8000


def test_no_usable_vector(spark):
    frame = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_links(frame).collect()} == {(1, 0, 1, True), (None, 0, None, True)}
    assert vector_links(frame.limit(0)).count() == 0


def test_each_length_is_linked_among_itself(spark):
    rows = [(i, [1.0] * 8 if i % 2 else [1.0, -1.0] * 4) for i in range(20)] + [(30, [1.0, 1.0]), (31, [2.0, 2.0]), (32, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links(frame).collect()}
    assert got == {i: (9, i % 2) for i in range(20)} | {30: (1, 30), 31: (1, 30), 32: (0, 32)}
