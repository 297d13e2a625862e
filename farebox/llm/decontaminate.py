"""Benchmark passages in documents, found with a positional inverted index.

The index is split by documents: each segment holds, for a few megabytes of
text, every distinct word's hash with the sorted positions where it stands.
Segments are written below the shared folder as Parquet. Positions leave a gap
between documents, so that no phrase runs from one into the next.

A search takes a window of consecutive benchmark words, shifts each word's
positions back by its offset in the window and intersects them. It starts from
the window's rarest words: all words matching is an exact match, all but
`misses` a proximity match. The benchmark is the stated query set; it is
searched in blocks of bounded size, each against every segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import ALNUM, Words, text_slices
from farebox.session import checkpointed, work_path
from farebox.sources.tables import read_table

WINDOW_WORDS = 10
MISSES = 2
#: Benchmark windows searched at once; each takes about 100 bytes.
BLOCK_WINDOWS = 200_000

_SEGMENT = "doc_ids array<long>, first array<long>, terms binary, counts binary, positions binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            words = Words(texts, ALNUM, lower=True)
            hashes, first = words.hashes(), words.first.astype(np.int64)
            gaps = np.repeat(np.arange(len(texts)) * WINDOW_WORDS, np.diff(first))
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            positions = (np.arange(len(hashes)) + gaps)[order].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column("doc_id").slice(row, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([first.tolist()], pa.list_(pa.int64())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (terms, counts.astype(np.uint32), positions)),
                ],
                ["doc_ids", "first", "terms", "counts", "positions"],
            )


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the segments of all `docs` (doc_id, text) to `path` and return them."""
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index, _SEGMENT).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def benchmark_windows(items: list[tuple[str, str | None]]) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """For each window length, the distinct windows' word hashes and (item, window) pairs."""
    words = Words([(text or "").encode() for _, text in items], ALNUM, lower=True)
    hashes, by_size = words.hashes(), {}
    for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        size = min(WINDOW_WORDS, end - start)
        for at in range(start, end - size + 1) if size else ():
            by_size.setdefault(int(size), []).append((item, hashes[at : at + size]))
    windows, owners = {}, {}
    for size, rows in by_size.items():
        windows[size], place = np.unique(np.stack([w for _, w in rows]), axis=0, return_inverse=True)
        owners[size] = np.stack([[i for i, _ in rows], place.ravel()], axis=1)
    return windows, owners


def _search(terms, ends, positions, windows: np.ndarray, misses: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(window, starts of exact matches, starts of proximity matches) where there is any."""
    if not len(terms):
        return
    size = windows.shape[1]
    misses = misses if size == WINDOW_WORDS else 0
    at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    known = terms[at] == windows
    begins = np.where(at > 0, ends[at - 1], 0)
    counts = np.where(known, ends[at] - begins, 0)
    for w in np.flatnonzero(known.sum(axis=1) >= size - misses):
        rarest = np.argsort(counts[w], kind="stable")
        lists = lambda k: positions[begins[w, k] : begins[w, k] + counts[w, k]].astype(np.int64) - k
        starts = np.unique(np.concatenate([lists(k) for k in rarest[: misses + 1]]))
        hits = np.zeros(len(starts), int)
        for seen, k in enumerate(rarest):
            own = lists(k)
            if len(own):
                near = np.minimum(np.searchsorted(own, starts), len(own) - 1)
                hits += own[near] == starts
            keep = hits >= seen + 1 - misses
            starts, hits = starts[keep], hits[keep]
            if not len(starts):
                break
        if len(starts):
            yield w, starts[hits == size], starts[hits < size]


def _matcher(windows: dict[int, np.ndarray], owners: dict[int, np.ndarray], items: list[str], misses: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                terms = np.frombuffer(segment["terms"], np.uint64)
                ends = np.cumsum(np.frombuffer(segment["counts"], np.uint32), dtype=np.int64)
                positions = np.frombuffer(segment["positions"], np.uint32)
                first = np.array(segment["first"])
                begins = first[:-1] + np.arange(len(first) - 1) * WINDOW_WORDS
                hit: dict[int, list] = {}
                found: dict[int, set] = {}
                close: dict[int, set] = {}
                for size, rows in windows.items():
                    by_window = owners[size][np.argsort(owners[size][:, 1], kind="stable")]
                    for w, exact, near in _search(terms, ends, positions, rows, misses):
                        lo, hi = np.searchsorted(by_window[:, 1], [w, w + 1])
                        names = [items[i] for i in by_window[lo:hi, 0]]
                        for starts, into in ((exact, found), (near, close)):
                            for start in starts:
                                # The first words of a near match may be missing and lie before its document.
                                doc = int(np.searchsorted(begins, start + size - 1, "right")) - 1
                                into.setdefault(doc, set()).update(names)
                                if into is found:
                                    hit.setdefault(doc, []).append((int(start - begins[doc]), size))
                rows = []
                for doc, doc_id in enumerate(segment["doc_ids"]):
                    spans, end, merged = sorted(hit.get(doc, ())), -1, []
                    for start, size in spans:
                        if start > end:
                            merged.append([start, start + size])
                        merged[-1][1] = end = max(end, start + size)
                    rows.append(
                        {
                            "doc_id": doc_id,
                            "n_words": int(first[doc + 1] - first[doc]),
                            "spans": [{"start": a, "end": b} for a, b in merged],
                            "items": sorted(found.get(doc, ())),
                            "near_items": sorted(close.get(doc, set()) - found.get(doc, set())),
                        }
                    )
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                texts = pa.list_(pa.string())
                yield pa.RecordBatch.from_pylist(
                    rows,
                    pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", span), ("items", texts), ("near_items", texts)]),
                )

    return match


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, misses: int = MISSES) -> DataFrame:
    """Exact and proximity matches of `benchmark` (item_id, text) in every row of `docs` (doc_id, text).

    Returns doc_id, n_words, the merged word `spans` of exact matches
    (start, end exclusive), the `items` with an exact match and the
    `near_items` with a proximity match only. Words are runs of digits,
    letters a-z without regard to case and characters outside ASCII. Texts
    that are null or have no words match nothing; every row of `docs` is
    returned, repeated rows and null ids included. Null item ids are ignored.
    """
    spark = docs.sparkSession
    segments = build_index(docs, work_path(spark, "word-index"))
    schema = (
        "doc_id long, n_words long, spans array<struct<start: long, end: long>>, "
        "items array<string>, near_items array<string>"
    )
    results, block, size = [], [], 0
    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item_id, text in rows:
        if block and size + len(text or "") > 5 * BLOCK_WINDOWS:
            results.append(_numbered(_block(segments, block, misses, schema)))
            block, size = [], 0
        block.append((item_id, text))
        size += len(text or "")
    last = _block(segments, block, misses, schema)
    return _merged([*results, _numbered(last)]) if results else last


def _block(segments: DataFrame, items: list[tuple[str, str | None]], misses: int, schema: str) -> DataFrame:
    windows, owners = benchmark_windows(items)
    return segments.mapInArrow(_matcher(windows, owners, [i for i, _ in items], misses), schema)


def _numbered(result: DataFrame) -> DataFrame:
    """The rows of one benchmark block, searched now: its windows need not wait for those of the next."""
    return checkpointed(result.withColumn("row", F.monotonically_increasing_id()))


def _merged(results: list[DataFrame]) -> DataFrame:
    """One row for each document from the numbered rows of several benchmark blocks."""
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    merged = whole.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    return merged.drop("row").withColumn("near_items", F.array_except("near_items", "items"))


def hit_words(spans: str) -> F.Column:
    """Number of words covered by a sorted array of spans, which may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end"),
    )
    return F.aggregate(spans, zero, step)["n"]


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, with a digest of its items."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
