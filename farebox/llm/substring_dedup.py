"""Passages that repeat across documents, removed after their first occurrence.

Repeats are found level by level. Every text is first reduced to anchors: in
each run of consecutive half-length windows that make up one full window, the
one with the least hash. Equal full windows have equal anchors, so a full
window can repeat only if its anchor does. Anchors seen once are dropped; the
others are extended to full windows, whose first occurrence is then looked up.
Exact copies of a text are set aside first: only the first copy can hold a
first occurrence, and from the others everything but short texts goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import NOT_SPACE, Words, text_slices, window_hashes
from farebox.session import checkpointed, written
from farebox.sources.tables import read_table

WINDOW_WORDS = 20


def _anchors(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hash of every full window of `size` words, and the first windows of each anchor.

    An anchor is the leftmost least one, so that equal windows that overlap
    have it at different places and both count.
    """
    halves = window_hashes(words, size // 2)
    count = len(words) - size + 1
    if count <= 0:
        return halves[:0], np.empty(0, int)
    least, place = halves[:count].copy(), np.arange(count)
    for k in range(1, size - size // 2 + 1):
        less = halves[k : k + count] < least
        least[less] = halves[k : k + count][less]
        place[less] = np.flatnonzero(less) + k
    return least, np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray, int, int]]:
    for row, texts in text_slices(batch.column("text")):
        words = Words(texts, NOT_SPACE, lower=False)
        hashes = words.hashes()
        for i in range(len(texts)):
            yield row + i, words, hashes, words.first[i], words.first[i + 1]


def _anchor_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_pylist(), ([], [])
            for row, _, hashes, start, end in _documents(batch):
                least, changes = _anchors(hashes[start:end], size)
                anchors, counts = np.unique(least[changes], return_counts=True)
                found[0].append(np.full(len(anchors), ids[row]))
                found[1].append(np.stack([anchors.view(np.int64), counts]))
            if found[0]:
                values = np.concatenate(found[1], axis=1)
                columns = [np.concatenate(found[0]), values[0].view(np.int64), values[1].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "anchor", "times"])

    return rows


def _window_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, anchors = batch.column("doc_id").to_pylist(), batch.column("anchors")
            for row, _, hashes, start, end in _documents(batch):
                least, _ = _anchors(hashes[start:end], size)
                wanted = np.array(anchors[row].as_py(), np.int64).view(np.uint64)
                at = np.flatnonzero(np.isin(least, wanted))
                windows = window_hashes(hashes[start:end], size)[at].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), ids[row]), pa.int64()), pa.array(at, pa.int64()), pa.array(windows, pa.int64())],
                    ["doc_id", "start", "window"],
                )

    return rows


def _kept_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, copies = (batch.column(c).to_pylist() for c in ("doc_id", "starts", "copy"))
            out = []
            for row, words, _, start, end in _documents(batch):
                n = int(end - start)
                cover = np.zeros(n + 1, int)
                at = np.array(starts[row] or (), int)
                if copies[row]:
                    at = np.arange(max(0, n - size + 1))
                np.add.at(cover, at, 1)
                np.add.at(cover, np.minimum(at + size, n), -1)
                keep = np.flatnonzero(np.cumsum(cover[:n]) == 0)
                text = words.data.data
                kept = b" ".join(text[a:b].tobytes() for a, b in zip(words.starts[start + keep], words.ends[start + keep], strict=True))
                out.append((ids[row], n, n - len(keep), kept.decode()))
            names = ["doc_id", "n_words", "n_removed", "kept_text"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            for i in range(0, len(out), 500):
                columns = list(zip(*out[i : i + 500], strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return rows


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for every row of `docs` (doc_id, text).

    A word goes if a window of `size` words over it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same one. Words are runs
    of anything but white space; the kept ones are joined by single spaces.
    Null texts have no words. Rows whose id is null, or is that of another text
    too, have no place in that order: they come back whole, and take no part in
    the comparison.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = checkpointed(
        texts.where("doc_id is not null and text is not null").select("doc_id", F.unhex(F.sha2("text", 256)).alias("print"))
    )
    shared = written(prints.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    prints = prints.join(shared, "doc_id", "left_anti")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1")
    # Small tables are written, so that Spark knows their size and can send them to the texts instead of sorting those.
    copies = written(prints.join(first, "print").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")), "copies")
    single = texts.where("doc_id is not null").join(copies.select("doc_id").union(shared), "doc_id", "left_anti")
    anchors = written(single.mapInArrow(_anchor_rows(size), "doc_id long, anchor long, times long"), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    windows = written(
        texts.join(wanted, "doc_id").mapInArrow(_window_rows(size), "doc_id long, start long, window long"), "windows"
    )
    # Written before the join, so that Spark can split the places of a very common window over several tasks.
    earliest = written(
        windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("e"), F.count(F.lit(1)).alias("c")).where("c > 1").drop("c"),
        "earliest",
    )
    later = (
        windows.join(earliest, "window")
        .where(F.struct("doc_id", "start") > F.col("e"))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )
    marks = later.join(copies, "doc_id", "full")
    return texts.join(marks, "doc_id", "left").mapInArrow(
        _kept_rows(size), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document without repeated passages, as a digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
