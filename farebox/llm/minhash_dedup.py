"""Near-duplicate documents by b-bit MinHash signatures and a multi-index Hamming join.

A signature has `CHUNKS * WIDTH` values of 16 bits, each the low bits of the
smallest shingle hash under one permutation. Two signatures that differ in at
most `2 * CHUNKS - 1` values have, by the pigeonhole principle, a chunk with
at most one differing value. So each chunk is indexed once for every value
that may differ, with that value left out, and every pair within that distance
shares an index key. At a similarity of 0.85 a pair shares none with a
probability of about 5e-7. Candidates whose whole signatures are further apart
than similar texts ever are go; the others are confirmed on full shingle sets.

Documents with equal shingle sets are one class from the start. Candidates are
then taken in two rounds. First every class meets the centre of each of its
keys, the least class there. Then, for keys whose classes are still in several
components, those outside the centre's component meet all others of the key,
in blocks, and each pair in one of its keys only. Texts travel to blocks of
candidates, not to single pairs, so a group of many texts near the limit costs
comparisons but no space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.words import NOT_SPACE, Words, mix, text_slices, window_hashes
from farebox.session import checkpointed
from farebox.sources.tables import read_table

SHINGLE_WORDS = 5
CHUNKS = 8
WIDTH = 5
#: Weight of a block of documents that one task compares with another.
BLOCK = 1 << 20

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, CHUNKS * WIDTH, dtype=np.uint64) | np.uint64(1)
_SALTS = mix(np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64))


def _shingles(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; a shorter text is one shingle."""
    words = Words(texts, NOT_SPACE, lower=True)
    hashes = words.hashes()
    for start, end in zip(words.first[:-1], words.first[1:], strict=True):
        yield np.unique(window_hashes(hashes[start:end], min(SHINGLE_WORDS, end - start))) if end > start else hashes[:0]


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row), one key for each chunk and each value of it that may differ."""
    parts = mix(signatures.astype(np.uint64) + _SALTS).reshape(-1, CHUNKS, WIDTH)
    left_out = parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts
    return mix(left_out + _SALTS.reshape(CHUNKS, WIDTH)).reshape(-1, CHUNKS * WIDTH).view(np.int64)


def furthest(percent: int) -> int:
    """The signature distance that a pair of this similarity exceeds with a probability below 1e-5."""
    n, differ = CHUNKS * WIDTH, 1 - percent / 100
    tail, distance = 0.0, n
    while distance > 0:
        tail += math.comb(n, distance) * differ**distance * (1 - differ) ** (n - distance)
        if tail >= 1e-5:
            break
        distance -= 1
    return distance


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, CHUNKS * WIDTH)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(batch.column("text")):
            sizes, classes, signatures = [], [], []
            for shingles in _shingles(texts):
                sizes.append(len(shingles))
                if not len(shingles):
                    classes.append(None)
                    signatures.append(None)
                    continue
                sums = (shingles.sum(dtype=np.uint64), mix(shingles ^ _FACTORS[0]).sum(dtype=np.uint64))
                classes.append(b"".join(int(x).to_bytes(8, "little") for x in sums))
                smallest = np.array([(shingles * factor).min() for factor in _FACTORS])
                signatures.append((smallest & np.uint64(0xFFFF)).astype(np.uint16).tobytes())
            ids = batch.column("doc_id").slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "class", "signature"],
            )


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index_keys(_signatures(batch.column("signature")))
        ids = np.repeat(batch.column("id").to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], ["key", "id"])


def _close(percent: int):
    """Keep pairs (a, b) whose sizes and signatures (n and s, m and t) allow the similarity."""
    limit = furthest(percent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            apart = (_signatures(batch.column("s")) != _signatures(batch.column("t"))).sum(axis=1)
            near = (apart <= limit) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
            yield batch.select(["a", "b", "m"]).filter(pa.array(near))

    return rows


COMPARED = "key long, id long, part long, far boolean, n long, signature binary, asks boolean, unit long"


def _candidates(table: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the candidate pairs of each unit, a block of one key: asking rows with others.

    A pair is taken only under the first chunk that both signatures share, and
    there under the value that differs, or the first if none does.
    """
    limit = furthest(percent)
    units, ids, parts, sizes, keys, far, asks = (
        table.column(c).to_numpy() for c in ("unit", "id", "part", "n", "key", "far", "asks")
    )
    signatures = _signatures(table.column("signature"))
    order = np.lexsort((~asks, units))
    edges = np.flatnonzero(np.concatenate(([True], np.diff(units[order]) != 0, [True])))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        rows = order[start:end]
        others = rows[~asks[rows]]
        slot = int(np.flatnonzero(index_keys(signatures[rows[:1]])[0] == keys[rows[0]])[0])
        chunk = slot // WIDTH
        for i in range(0, len(rows) - len(others), 64):
            q = rows[i : min(i + 64, len(rows) - len(others))]
            n, m = sizes[q][:, None], sizes[others][None]
            near = (parts[q][:, None] != parts[others][None]) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
            near &= ~far[others][None] | (ids[q][:, None] < ids[others][None])
            x, y = np.nonzero(near)
            x, y = q[x], others[y]
            apart = signatures[x] != signatures[y]
            differ = apart.reshape(-1, CHUNKS, WIDTH).sum(axis=2)
            here = (np.argmax(differ <= 1, axis=1) == chunk) & (differ[:, chunk] <= 1)
            here &= apart[:, slot] | ((differ[:, chunk] == 0) & (slot % WIDTH == 0))
            here &= differ.sum(axis=1) <= limit
            yield x[here], y[here]


def _with_candidates(percent: int):
    """The rows that are in any candidate pair."""

    def rows(table: pa.Table) -> pa.Table:
        wanted = np.zeros(len(table), bool)
        for x, y in _candidates(table, percent):
            wanted[x] = wanted[y] = True
        return table.drop_columns("bin").filter(pa.array(wanted))

    return rows


class _Sets:
    """The shingle sets of the documents of one bin."""

    def __init__(self, texts: pa.Table):
        ids, sets = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for batch in texts.to_batches():
            for first, some in text_slices(batch.column("text")):
                found = list(_shingles(some))
                full = np.array([len(s) > 0 for s in found])
                ids.append(batch.column("id").slice(first, len(some)).to_numpy()[full])
                sets += [s for s in found if len(s)]
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.sizes = np.array([len(s) for s in sets[1:]], int)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids, self.place = np.unique(np.concatenate(ids), return_index=True)
        self.marked = np.zeros(len(self.codes), bool)

    def _codes(self, i: int) -> np.ndarray:
        return self.codes[self.starts[i] : self.starts[i] + self.sizes[i]]

    def overlap(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether the sets of each pair of ids share at least `percent` of their union; equal `a` stand together."""
        a, b = (self.place[np.searchsorted(self.ids, ids)] for ids in (a, b))
        common = np.zeros(len(a), int)
        edges = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1], [True]))) if len(a) else np.zeros(1, int)
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            self.marked[self._codes(a[start])] = True
            common[start:end] = [np.count_nonzero(self.marked[self._codes(i)]) for i in b[start:end]]
            self.marked[self._codes(a[start])] = False
        return 100 * common >= percent * (self.sizes[a] + self.sizes[b] - common)


def _overlapping(percent: int):
    """The pairs whose full shingle sets overlap enough, given the texts of both."""

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        pairs = pairs.select(["a", "b"]).sort_by("a")
        a, b = (pairs.column(c).to_numpy() for c in ("a", "b"))
        return pairs.filter(pa.array(_Sets(texts).overlap(a, b, percent)))

    return compare


def _joining(percent: int):
    """Links among the candidates of each unit, as many as it takes to join what they join."""

    def compare(rows: pa.Table, texts: pa.Table) -> pa.Table:
        sets, ids, leader, links = _Sets(texts), rows.column("id").to_numpy(), {}, []

        def lead(node: int) -> int:
            while (above := leader.get(node, node)) != node:
                leader[node] = node = leader.get(above, above)
            return node

        for x, y in _candidates(rows, percent):
            a, b = ids[x], ids[y]
            linked = sets.overlap(a, b, percent)
            for pair in zip(a[linked].tolist(), b[linked].tolist(), strict=True):
                one, other = map(lead, pair)
                if one != other:
                    leader[one] = other
                    links.append(pair)
        columns = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table([pa.array(c) for c in columns], names=["a", "b"])

    return compare


def _weight(column: str) -> Column:
    """Room that a document takes in a block: its shingles and a fixed part."""
    return F.col(column) + 1000


def _bins(rows: DataFrame, size: str) -> Column:
    """Units (blocks of bounded weight) thrown together into bins of about one block each."""
    total = rows.agg(F.sum(_weight(size))).first()[0] or 0
    return F.pmod("unit", F.lit(total // BLOCK + 1)).alias("bin")


def _texts(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """The texts of the documents `needed` (place, id), once for each place."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(needed.distinct(), "id")


def _centre_links(shared: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links of classes to the centres of their keys; a unit is a block of one centre's partners."""
    pairs = shared.where("centre < id").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    close = checkpointed(
        pairs.join(classes.select(F.col("id").alias("a"), "n", F.col("signature").alias("s")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("signature").alias("t")), "b")
        .mapInArrow(_close(percent), "a long, b long, m long")
    )
    blocks = close.groupBy("a").agg(F.ceil(F.sum(_weight("m")) / BLOCK).alias("blocks"))
    unit = F.xxhash64("a", F.pmod(F.xxhash64("b"), "blocks")).alias("unit")
    pairs = close.join(blocks, "a").select("a", "b", unit).select("a", "b", _bins(close, "m"))
    place = F.col("bin").alias("place")
    texts = _texts(docs, pairs.select(place, F.col("a").alias("id")).union(pairs.select("bin", "b")))
    return pairs.groupBy("bin").cogroup(texts.groupBy("place")).applyInArrow(_overlapping(percent), "a long, b long")


def _other_links(shared: DataFrame, classes: DataFrame, parts: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links that join classes which share a key but not yet a component.

    Candidate pairs are never written: a first comparison of signatures leaves
    the rows that have any, a second one checks the pairs on the texts.
    """
    placed = shared.join(parts, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    middle = F.max(F.when(F.col("id") == F.col("centre"), F.col("part"))).alias("middle")
    several = placed.groupBy("key").agg(middle, F.min("part").alias("p"), F.max("part").alias("q")).where("p < q")
    rows = checkpointed(
        placed.join(several.select("key", "middle"), "key")
        .select("key", "id", "part", (F.col("part") != F.col("middle")).alias("far"))
        .join(classes.select("id", "n", "signature"), "id")
    )
    far_weight = F.sum(F.when(F.col("far"), _weight("n")))
    blocks = rows.groupBy("key").agg(
        F.ceil(F.sum(_weight("n")) / BLOCK).alias("blocks"), F.ceil(far_weight / BLOCK).alias("far_blocks")
    )
    rows, salt = rows.join(blocks, "key"), F.xxhash64("id")
    every = {c: F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("blocks", "far_blocks")}
    columns = ["key", "id", "part", "far", "n", "signature"]
    others = rows.select(*columns, F.lit(False).alias("asks"), F.pmod(salt, "blocks").alias("x"), every["far_blocks"].alias("y"))
    asking = rows.where("far").select(
        *columns, F.lit(True).alias("asks"), every["blocks"].alias("x"), F.pmod(salt, "far_blocks").alias("y")
    )
    units = others.union(asking).select(*columns, "asks", F.xxhash64("key", "x", "y").alias("unit"))
    rows = checkpointed(
        units.withColumn("bin", _bins(units, "n")).groupBy("bin").applyInArrow(_with_candidates(percent), COMPARED)
    )
    rows = rows.withColumn("bin", _bins(rows, "n"))
    texts = _texts(docs, rows.select(F.col("bin").alias("place"), "id"))
    return rows.groupBy("bin").cogroup(texts.groupBy("place")).applyInArrow(_joining(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Documents are linked if their sets of distinct 5-word shingles overlap by
    at least `percent` of their union. Null and blank texts have no shingles
    and no links. component_id is the least doc_id reachable by links, and
    `kept` marks the document that bears it. A null doc_id is never linked; its
    component is null and the row is kept. Other columns are ignored.
    """
    signed = checkpointed(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _signed, "doc_id long, n_shingles long, class binary, signature binary"
        )
    )
    classes = checkpointed(
        signed.where("class is not null and doc_id is not null")
        .groupBy("class")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
    )
    keyed = classes.select("id", "signature").mapInArrow(_keyed, "key long, id long")
    centres = keyed.groupBy("key").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("c")).where("c > 1")
    shared = checkpointed(keyed.join(centres.select("key", "centre"), "key"))
    links = checkpointed(_centre_links(shared, classes, docs, percent))
    parts = connected_components(links)
    parts = connected_components(links.union(_other_links(shared, classes, parts, docs, percent)))
    placed_classes = classes.join(parts, "id", "left").select("class", F.coalesce("component_id", "id").alias("part"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "doc_id"))
    return signed.join(placed_classes, "class", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the documents table at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
