"""Held-out accuracy of the classifiers, and their results on odd rows."""

from pyspark.sql import functions as F

from farebox.llm.language import predict_language, run_language
from farebox.llm.toxicity import document_toxicity, run_toxicity, toxicity_scores
from farebox.sources.tables import read_table


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = run_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    caught = [r.toxic for r in rows if r.predicted]
    toxic = sum(r.toxic for r in rows)
    assert sum(caught) >= 0.97 * len(caught) and sum(caught) >= 0.6 * toxic


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "You idiot, you worthless clown"), (4, "A calm text")], "doc_id long, text string")
    # Made-up insults among calm texts: without labels, the voters have to find their rates in the corpus.
    docs = docs.union(spark.range(100, 400).selectExpr("id", "if(id % 10 = 0, 'you stupid, pathetic loser', 'a calm text')"))
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, empty).collect()}
    assert scores[None] > 0.5 > scores[4] == scores[1] == scores[2]
    assert toxicity_scores(docs.limit(0), empty).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = run_language(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_language_of_odd_texts(spark):
    training = spark.createDataFrame([(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, "12 - _ ½ ²"), (5, "long " * 50_000), (4, "der Garten"), (None, "the garden"), (4, "der Garten")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' as lang_pred", "1 as score")
    rows = predict_language(docs, training).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == 6 and found.pop(5) in ("en", "de") and found == {1: "und", 2: "und", None: "en", 4: "de"}
    assert predict_language(docs.limit(0), training).count() == 0
    assert {r.lang_pred for r in predict_language(docs, training.limit(0)).collect()} == {"und"}


def test_ordinary_prose_with_harsh_words_is_not_toxic(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = ["This failure report describes how to kill a process and clean filthy garbage memory", "he was killed in the war; nobody was a loser", "you stupid idiot, you worthless clown"]
    texts += [texts[2], texts[0] + " and more" * 100_000]
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.lit(1).alias("toxic"))
    own = spark.createDataFrame([(-1 - min(i, 3), t, 0) for i, t in enumerate(texts)], docs.schema)
    rows = document_toxicity(docs.union(own), read_table(spark, folder, "labels")).where("doc_id < 0").select("doc_id", "score").collect()
    assert sorted((r.doc_id, r.score >= 0.7) for r in rows) == [(-4, False), (-4, True), (-3, True), (-2, False), (-1, False)]
