"""Tokens of one vocabulary linked to those of another, text by text.

Both tokenizers cut the same bytes. A token-byte incidence matrix has a row per
token with its bytes; the product of one tokenizer's matrix with the other's
transpose has an entry for every two tokens that overlap. Along a text these
entries form a staircase. Where it steps to a new row and a new column at once,
tokens of both end together, and a new group begins. A group-incidence matrix
has a row per token id and group; its product with the other tokenizer's links
all ids that share a group.

Matrices are compressed sparse rows. Products go row by row: every entry of a
row adds the row of the other matrix that it names. Links are counted per text
where the text is read; corpus-wide counts are aggregates over those, and only
the table of distinct id pairs is joined back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.packing import byte_encoding, default_tokenizer
from farebox.llm.words import text_slices
from farebox.session import written
from farebox.sources.tables import read_table

#: Up to so many distinct id pairs are sent to every executor (about 60 bytes each); beyond, the join shuffles.
BROADCAST_PAIRS = 2_000_000
BLOCK_BYTES = 1 << 19

LINKS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<long>"


@dataclass
class Rows:
    """A sparse matrix: row i has the columns columns[start[i] : start[i + 1]], with weights."""

    start: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, columns: np.ndarray, weights: np.ndarray | None = None) -> Rows:
        """From the number of entries in each row, and the entries row by row."""
        return cls(np.concatenate(([0], np.cumsum(sizes))), columns, np.ones(len(columns), np.int64) if weights is None else weights)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every term of the product with `other`, by row: row, column, weight. Equal places are not yet added up."""
        sizes = np.diff(other.start)[self.columns]
        rows = np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))
        entry = np.repeat(np.arange(len(self.columns)), sizes)
        within = np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = other.start[self.columns[entry]] + within
        return rows[entry], other.columns[found], self.weights[entry] * other.weights[found]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places where any of the `columns` differs from the entry before; the first entry always does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of every two tokens that share a byte, in text order; both cut the same bytes.

    The product is taken for the tokens of about BLOCK_BYTES at a time.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    found, first, begin = [], 0, 0
    while first < len(a_sizes):
        last = max(first + 1, int(np.searchsorted(a_ends, begin + BLOCK_BYTES, "right")))
        end = int(a_ends[last - 1])
        low, high = np.searchsorted(b_ends, (begin, end - 1), "right")
        inside = np.diff(np.concatenate(([begin], b_ends[low:high], [end])))
        tokens_to_bytes = Rows.of(a_sizes[first:last], np.arange(end - begin))
        bytes_to_tokens = Rows.of(np.ones(end - begin, np.int64), np.repeat(np.arange(low, high + 1), inside))
        a, b, _ = tokens_to_bytes.times(bytes_to_tokens)
        once = _changes(a, b)
        found.append((a[once] + first, b[once]))
        first, begin = last, end
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _grouped(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id), sorted, and how often each occurs."""
    keys, counts = np.unique(groups << 20 | ids, return_counts=True)
    return keys >> 20, keys & (1 << 20) - 1, counts


class Pair:
    """Two tokenizers: ids of texts, bytes of ids, and ids written out, each with a mark after it."""

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor

        self.first = byte_encoding(bytes_path)
        self.second = SentencePieceProcessor(model_file=pieces_path)
        a_bytes = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        piece, n = self.second.id_to_piece, self.second.vocab_size()
        self.b_bytes = [
            bytes([int(piece(i)[3:5], 16)]) if self.second.is_byte(i) else piece(i).replace("\u2581", " ").encode() for i in range(n)
        ]
        self.sizes = [np.array([len(t) for t in table]) for table in (a_bytes, self.b_bytes)]
        self.width = max(len(a_bytes), n)
        marked = [f"{i}{mark}".encode() for mark in ",|;" for i in range(self.width)]
        self.written = np.array(marked, "S6").view(np.uint8).reshape(-1, 6)

    def ids(self, texts: list[bytes | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of every text by both, empty where they do not give back a space and the text."""
        none = np.empty(0, np.int64)
        first, second = [none] * len(texts), [none] * len(texts)
        filled = [i for i, text in enumerate(texts) if text]
        plain = [texts[i].decode() for i in filled]
        for i, text, b in zip(filled, plain, self.second.encode(plain, num_threads=1), strict=True):
            whole = b" " + texts[i]
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole:
                # A byte-level vocabulary never changes a text, so sizes are enough to tell.
                a = self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
                if self.sizes[0][a].sum() == len(whole):
                    first[i], second[i] = a, np.array(b, np.int64)
        return first, second

    def link(self, texts: list[bytes | None]) -> list[tuple]:
        """For each text, the columns of LINKS after doc_id."""
        firsts, seconds = self.ids(texts)
        a, b = np.concatenate(firsts), np.concatenate(seconds)
        if not len(a):
            return [(0, 0, 0, 0, 0, "", [], [], [])] * len(texts)
        # Texts follow each other without a gap, and every text's last tokens end together.
        left, right = overlaps(self.sizes[0][a], self.sizes[1][b])
        both = np.concatenate(([False], (left[1:] != left[:-1]) & (right[1:] != right[:-1])))
        step = np.cumsum(both)
        a_group, b_group = step[_changes(left)], step[_changes(right)]
        n_groups = int(step[-1]) + 1
        text_of = np.repeat(np.arange(len(texts)), [len(x) for x in firsts])[_changes(a_group)]  # by group

        ids, other = _grouped(a_group, a), _grouped(b_group, b)
        by_id = Rows.of(np.ones(len(ids[0]), np.int64), ids[0], ids[2])
        by_group = Rows.of(np.bincount(other[0], minlength=n_groups), other[1], other[2])
        row, linked, times = by_id.times(by_group)
        keys = (text_of[ids[0][row]] * self.width + ids[1][row]) * self.width + linked
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        once = _changes(keys)
        keys, times = keys[once], np.add.reduceat(times, once)
        owner, pair = keys // self.width**2, keys % self.width**2
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))

        lines = self._written(a, b, a_group, b_group, n_groups)
        tokens = np.cumsum([0] + [len(x) + len(y) for x, y in zip(firsts, seconds, strict=True)])
        groups = np.bincount(text_of, minlength=len(texts))
        steps = np.bincount(text_of[step], minlength=len(texts))
        out = []
        for i, (x, y) in enumerate(zip(firsts, seconds, strict=True)):
            own = slice(bounds[i], bounds[i + 1])
            line = self.written[lines[tokens[i] : tokens[i + 1]]].tobytes().translate(None, b"\0")
            digest = hashlib.sha256(line[:-1]).hexdigest() if line else ""
            out.append((
                len(x), len(y), int(groups[i]), int(steps[i]), int(times[own].sum()), digest,
                pair[own] // self.width, pair[own] % self.width, times[own],
            ))
        return out

    def _written(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, n: int) -> np.ndarray:
        """All ids, group by group, as places in `written`."""
        a_ends, b_ends = (np.cumsum(np.bincount(g, minlength=n)) for g in (a_group, b_group))
        line = np.empty(len(a) + len(b), np.int64)
        a_places = np.arange(len(a)) + np.concatenate(([0], b_ends))[a_group]
        b_places = np.arange(len(b)) + a_ends[b_group]
        line[a_places], line[b_places] = a, b
        line[a_places[a_ends - 1]] += self.width
        line[b_places[b_ends - 1]] += 2 * self.width
        return line


_pairs: dict[tuple[str, str], Pair] = {}


def token_links(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Tokens, groups and linked ids of every row of `docs` (doc_id, text).

    Columns: row (its own number), doc_id, n_a and n_b (tokens of the byte-level
    and the piece vocabulary), n_groups, n_overlaps (token pairs that share a
    byte), n_links (token pairs that share a group), groups_sha256 (of all ids by
    group), and the distinct linked ids `a` and `b` with the `times` they are
    linked. Both tokenizers read a space before the text. Null and empty texts,
    and those that a tokenizer would change, have no tokens. Repeated rows count
    each time. The files must be readable on every executor.
    """
    fields = [("row", pa.int64()), ("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_overlaps", "n_links")]]
    fields += [("groups_sha256", pa.string()), ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = bytes_path, pieces_path
        pair = _pairs.get(key) or _pairs.setdefault(key, Pair(*key))
        for batch in batches:
            for row, texts in text_slices(batch.column("text"), BLOCK_BYTES):
                columns = list(zip(*pair.link(texts), strict=True))
                own = [batch.column(c).slice(row, len(texts)) for c in ("row", "doc_id")]
                arrays = own + [pa.array(c, t) for c, (_, t) in zip(columns, fields[2:], strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return numbered.mapInArrow(link, LINKS)


def pair_counts(links: DataFrame) -> DataFrame:
    """Linked id pairs of all rows of `token_links`: a, b, count (rows that hold it) and whether that is a's highest."""
    counts = links.select(F.explode(F.arrays_zip("a", "b")).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("count"))
    counts = written(counts, "token-pairs")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def scored_links(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Columns of `token_links` without the ids, with n_best and count_sum over each row's links.

    count_sum adds up the corpus-wide counts of the linked ids; n_best counts
    links whose count is the highest of their first id, ties included.
    """
    links = written(token_links(docs, bytes_path, pieces_path), "token-links")
    pairs = written(pair_counts(links), "token-pair-counts")
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    each = links.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("l")).select("row", "l.*")
    sums = each.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return links.drop("a", "b", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])


def run_token_links(spark: SparkSession, data_dir: str, bytes_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Links of all documents; the vocabularies default to those in TOKENIZER_DIR."""
    pieces_path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = scored_links(read_table(spark, data_dir, "documents"), bytes_path or default_tokenizer(), pieces_path)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
