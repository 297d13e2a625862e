"""Language of documents by nearest centroid over byte n-grams.

Texts become TF-IDF vectors of hashed runs of two to four bytes, scaled to
length one. Document frequencies are counted over all training rows. Each
language has several centroids, clustered by cosine on a bounded sample, so
that different kinds of text in one language keep a centroid of their own. A
text goes to the language of its nearest centroid; it is marked rejected if it
lies farther off than nearly all texts of the sample did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import LOWER, text_slices
from farebox.session import checkpointed
from farebox.sources.tables import read_table

BUCKETS = 1 << 13
CENTROIDS = 3
#: At most so many documents of each language are clustered.
SAMPLE_PER_LANGUAGE = 400


def _counts(text: bytes | None) -> np.ndarray:
    """How often each n-gram bucket occurs in a text."""
    data = LOWER[np.frombuffer(b" " + (text or b"") + b" ", np.uint8)].astype(np.uint32)
    total, code = np.zeros(BUCKETS, np.float32), data
    for size in (2, 3, 4):
        code = code[:-1] * np.uint32(0x01000193) ^ data[size - 1 :]
        if len(code):
            total += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=BUCKETS)
    return total


def _vector(text: bytes | None, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(_counts(text)) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for _, texts in text_slices(batch.column("text")):
            for text in texts:
                total += _counts(text) > 0
                rows += 1
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(total, rows))], ["bucket", "n"])


def _cluster(idf: np.ndarray):
    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([_vector(text.encode(), idf) for text in rows["text"]])
        centres = x[:1]
        while len(centres) < min(CENTROIDS, len(x)):  # the text farthest from all centres so far
            centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
        for _ in range(10):
            own = (x @ centres.T).argmax(axis=1)
            sums = [x[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]
            centres = np.stack([s / max(float(np.linalg.norm(s)), 1e-9) for s in sums])
        limit = float(np.quantile((x @ centres.T).max(axis=1), 0.005)) * 0.9
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tolist() for c in centres], "least": limit})

    return cluster


def predict_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every row of `docs` (doc_id, text).

    `training` (doc_id, text, lang) is where languages are learned; rows with a
    null text or lang are left out. A text that is null or has no letter gets
    `und` and score 0, as does every text if there is nothing to learn from.
    The score is the cosine to the nearest centroid.
    """
    known = training.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counted = known.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency = np.zeros(BUCKETS + 1)
    for row in counted.collect():
        frequency[row["bucket"]] = row["n"]
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1).astype(np.float32)
    hashed = F.xxhash64("doc_id", F.lit(9))
    picked = (
        known.groupBy("lang", F.pmod(hashed, F.lit(SAMPLE_PER_LANGUAGE)).alias("cell"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("lang", "doc_id")
    )
    sample = checkpointed(known.join(F.broadcast(picked), ["lang", "doc_id"]).dropDuplicates(["lang", "doc_id"]))
    rows = sample.groupBy("lang").applyInPandas(_cluster(idf), "lang string, centre array<float>, least double").collect()
    rows.sort(key=lambda r: r["lang"])
    langs, least = [r["lang"] for r in rows], np.array([r["least"] for r in rows])
    centres = np.array([r["centre"] for r in rows], np.float32).reshape(-1, BUCKETS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                found = []
                for text in texts:
                    if not langs or not text or not any(map(str.isalpha, text.decode())):
                        found.append(("und", 0.0, True))
                        continue
                    near = centres @ _vector(text, idf)
                    k = int(near.argmax())
                    found.append((langs[k], min(max(float(near[k]), 0.0), 1.0), bool(near[k] < least[k])))
                columns = [pa.array(c) for c in zip(*found, strict=True)]
                ids = batch.column("doc_id").slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    test = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = predict_language(docs, docs.where(~test))
    return found.select("doc_id", test.alias("held_out"), "lang_pred", "score", "rejected")
