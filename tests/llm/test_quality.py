"""Quality scores: held-out accuracy, the network's slopes, and odd rows."""

from __future__ import annotations

import numpy as np

from farebox.llm.quality import PASSAGES, WIDTH, Attention, document_quality, passages, run_quality
from farebox.sources.tables import read_table


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = run_quality(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    bad = [r.predicted for r in rows if r.quality == 0]
    good = [r.predicted for r in rows if r.quality == 1]
    assert bad.count(0) >= 0.9 * len(bad) and good.count(1) >= 0.98 * len(good)


def test_slopes_match_small_steps():
    rng = np.random.default_rng(0)
    x, sizes, labels = rng.normal(size=(9, WIDTH)), np.array([2, 1, 6]), np.array([1.0, 0.0, 1.0])
    model = Attention(np.zeros(WIDTH), np.ones(WIDTH), 0.6)

    def loss() -> float:
        score = model.forward(x, sizes)["score"]
        return -float(np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score)))

    for name, slope in model.slopes(x, sizes, labels).items():
        place = np.unravel_index(int(np.abs(slope).argmax()), slope.shape)
        losses = []
        for step in (1e-5, -2e-5):
            model.p[name][place] += step
            losses.append(loss())
        model.p[name][place] += 1e-5
        assert np.isclose((losses[0] - losses[1]) / 2e-5, slope[place], rtol=1e-3), name


def test_passages_cover_whole_texts():
    x, sizes = passages([b"word " * 81, None, b"", b"a " * 100_000 + b"### " * 3000])
    assert sizes.tolist() == [2, 1, 1, PASSAGES]
    assert not x[2:4].any() and x[:2, :-3].any(axis=1).all()
    assert np.abs(x[-1] - x[4]).max() > 0.5  # the end of the long text differs, and is seen


def test_odd_rows(spark):
    schema = "doc_id long, text string, quality string, score int"
    docs = spark.createDataFrame([(1, None, "x", 0), (1, "", "x", 0), (None, "A text.", "x", 0), (4, "word " * 50_000, "x", 0)], schema)
    labels = spark.createDataFrame([(4, 1), (4, 0), (1, 0), (None, 1), (7, 5)], "doc_id long, quality int")
    assert {r.score for r in document_quality(docs, labels.where("quality = 0")).collect()} == {0.0}
    assert {r.score for r in document_quality(docs, labels.limit(0)).collect()} == {0.5}
    both = document_quality(docs, labels.where("doc_id = 4 and quality = 1 or doc_id = 1"))
    assert both.count() == 4 and all(0 <= r.score <= 1 for r in both.collect())
    assert document_quality(docs.limit(0), labels).count() == 0
