"""The corpus pipeline's stages on rows made up for the test."""

import pytest

from corpus_pipeline import STAGES, _keyed, _without, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_dir):
    words = lambda k, n=60: " ".join(f"w{k}x{i}" for i in range(n))
    passage = words("bench", 14)
    docs = [(1, words(1)), (2, words(1)), (3, f"{words(3)} {passage} {words(4)}"), (4, f"{words(5)} write to ann@mail.example.org"), (5, None), (6, "")]
    # Rows without an id or with one that repeats are judged by their own texts.
    docs += [(None, words(7) + " you stupid, pathetic loser, worthless clown"), (None, words(8)), (9, words(9)), (9, words(9)), (9, words(10)), (None, words(9))]
    docs += [(k, words(k, 12) + (" you stupid, pathetic loser, worthless clown" if k % 10 == 0 else "")) for k in range(100, 300)]
    spark.createDataFrame([(d, t, None, None, len(t or "")) for d, t in docs], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    labels = [(k, 1, int(k % 10 == 0)) for k in range(100, 300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    return tmp_dir


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    rows = docs.collect()
    assert sorted(r.text[:2] + r.doc_id.__repr__() for r in rows if r.doc_id in (9, None)) == ["w19", "w8None", "w99"]
    left = {r.doc_id: r.text for r in rows}
    assert set(left) == {None, 1, 4, 5, 6, 9} | {k for k in range(100, 300) if k % 10}
    assert left[4].endswith("write to <email>") and left[5] is None
    assert {r.doc_id for r in run(spark, folder).select("doc_id").collect()} == set(left)


def test_empty_tables(spark, folder, tmp_dir):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_dir}/empty/{name}.parquet")
    assert run(spark, f"{tmp_dir}/empty").count() == 0


def test_rows_are_dropped_without_a_shuffle_of_texts(spark, tmp_dir):
    ids = spark.range(40_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    ids.repartitionByRange(2, "doc_id").write.parquet(f"{tmp_dir}/docs")
    rows = _keyed(spark.read.parquet(f"{tmp_dir}/docs"))
    rows.where("doc_id % 3 = 0").selectExpr("row AS doc_id").write.parquet(f"{tmp_dir}/rejected")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        left = _without(rows, spark.read.parquet(f"{tmp_dir}/rejected"))
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert [r.doc_id for r in left.orderBy("doc_id").collect()] == [i for i in range(40_000) if i % 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
