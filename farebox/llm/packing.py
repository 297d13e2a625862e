"""Documents packed into training sequences by cutting-stock column generation.

Every document becomes token ids with an end mark. Whole sequences are cut off
its front; what remains is an item shorter than a sequence. Items are counted
by size class, and a linear program chooses how often to use each pattern, a
multiset of classes that fits one sequence. New patterns come from a knapsack
over the classes' prices. Whole numbers of each pattern are taken, what is left
is filled greedily, and the items, ranked within their class, are dealt to the
patterns' places. Only the counts by class reach the driver.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import checkpointed
from farebox.sources.tables import read_table

SEQUENCE = 2048
END_ID = 1
#: Items are planned by length, rounded up to a multiple of this.
GRAIN = 8

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, object] = {}


def byte_encoding(path: str):
    """The byte-level vocabulary file at `path` as a tiktoken encoding.

    It gives the ids that the tokenizers library gives for this kind of file in
    about a fifth of the time.
    """
    if path not in _encoders:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        chars = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(chars[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
        _encoders[path] = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def encoder(path: str):
    """A function from text to ids for the byte-level vocabulary file at `path`."""
    return partial(byte_encoding(path).encode_to_numpy, allowed_special="all")


def _cut(path: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])
        for batch in batches:
            ids, out = batch.column("doc_id"), []
            for row, text in enumerate(batch.column("text")):
                tokens = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(tokens), SEQUENCE):
                    piece = tokens[start : start + SEQUENCE]
                    out.append((ids[row].as_py(), start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)))
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return cut


def _price(values: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable multiset of sizes 1, 2, ... that fits into `capacity`."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        size = min(room, len(values))
        total = values[:size] + best[room - size : room][::-1]
        k = int(total.argmax())
        best[room], taken[room] = total[k], k + 1
    pattern, room = Counter(), capacity
    while room > 0 and best[room] > 1e-12:
        pattern[int(taken[room])] += 1
        room -= int(taken[room])
    return float(best[capacity]), pattern


def plan_patterns(counts: dict[int, int], capacity: int, rounds: int = 5000) -> list[tuple[Counter, int]]:
    """Patterns and how often to use each, for `counts` items of each size up to `capacity`."""
    sizes = sorted(size for size, n in counts.items() if n > 0)
    if not sizes:
        return []
    number = np.array(sizes)
    demand = np.array([counts[s] for s in sizes], float)
    # Slightly uneven demands keep the simplex method from standing still at ties.
    uneven = demand * (1 + 1e-4 * np.random.default_rng(1).random(len(sizes)))
    basis = np.diag((capacity // number).astype(float))
    # Prices in proportion to size are feasible and nearly right. New patterns are priced
    # between the best feasible prices so far and the basis's own, which swing at first.
    centre, bound = number / capacity, 0.0
    inverse = np.diag(1 / np.diag(basis))
    level = inverse @ uneven
    for _ in range(rounds):
        own, step = inverse.sum(axis=0), None
        for weight in (0.9, 0.5, 0.0):
            prices = weight * centre + (1 - weight) * np.maximum(own, 0)
            values = np.zeros(capacity)
            values[number - 1] = prices
            value, pattern = _price(values, capacity)
            if prices @ uneven / value > bound:
                centre, bound = prices / value, prices @ uneven / value
            column = np.array([pattern[s] for s in sizes], float) * (own > 0)
            if column @ own > 1 + 1e-6:
                step = inverse @ column
                break
        if step is None or level.sum() <= 1.001 * bound:
            break
        ratios = np.where(step > 1e-7, level / np.where(step > 1e-7, step, 1), np.inf)
        out = int(ratios.argmin())
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        level = level - step * ratios[out]
        level[out] = ratios[out]
        basis[:, out] = column
    patterns = [Counter({s: int(n) for s, n in zip(sizes, column, strict=True) if n}) for column in basis.T]
    left, used = Counter({s: counts[s] for s in sizes}), []
    for pattern, times in zip(patterns, np.floor(np.maximum(level, 0) + 1e-9).astype(int), strict=True):
        times = min([int(times), *(left[s] // n for s, n in pattern.items())])
        if times > 0:
            used.append((pattern, times))
            left.subtract({s: n * times for s, n in pattern.items()})
    while left := +left:  # what rounding has left: largest first, each into the first room that fits
        room, pattern = capacity, Counter()
        for size in sorted(left, reverse=True):
            n = min(left[size], room // size)
            if n:
                pattern[size] = n
                room -= n * size
        times = min(left[s] // n for s, n in pattern.items())
        used.append((pattern, times))
        left.subtract({s: n * times for s, n in pattern.items()})
    return used


def _places(plan: list[tuple[Counter, int]], first: int) -> dict[int, np.ndarray]:
    """For each class, rows (first rank, items a sequence, first sequence, grains before) by rank."""
    ranks, rows = Counter(), {}
    for pattern, times in plan:
        before = 0
        for size in sorted(pattern, reverse=True):
            n = pattern[size]
            rows.setdefault(size, []).append((ranks[size], n, first, before))
            ranks[size] += n * times
            before += n * size
        first += times
    return {size: np.array(r, np.int64) for size, r in rows.items()}


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of every row of `docs` (doc_id, text) with its place in a sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. Null and empty texts are one end mark. Pieces of rows with a null
    or repeated doc_id are packed like all others. `tokenizer` is the path of a
    byte-level vocabulary file that every executor can read.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_cut(tokenizer), schema)
    grains = F.ceil(F.col("length") / GRAIN).cast("long")
    # Ranks are taken within a class and a salt, then moved by what earlier salts hold.
    pieces = checkpointed(
        pieces.withColumn("size", F.when(F.col("length") < SEQUENCE, grains).otherwise(0)).withColumn(
            "salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(max(64, 4 * docs.sparkSession.sparkContext.defaultParallelism)))
        )
    )
    by_salt = pieces.groupBy("size", "salt").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = checkpointed(by_salt.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    counts = {r["size"]: r["n"] for r in bases.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    whole = counts.pop(0, 0)
    places = _places(plan_patterns(counts, SEQUENCE // GRAIN), whole)
    own = Window.partitionBy("size", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("own", F.row_number().over(own) - 1).join(bases.drop("n"), ["size", "salt"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "rank"))
            sequence, slot = ranks.copy(), np.zeros(len(ranks), np.int64)
            for size in np.unique(sizes[sizes > 0]):
                rows, table = np.flatnonzero(sizes == size), places[int(size)]
                found = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1]
                nth = ranks[rows] - found[:, 0]
                sequence[rows] = found[:, 2] + nth // found[:, 1]
                slot[rows] = found[:, 3] + nth % found[:, 1] * size
            columns = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "slot"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence, pa.int64()), pa.array(slot, pa.int64())], names)

    dealt = ranked.withColumn("rank", F.col("own") + F.col("base")).mapInArrow(deal, schema + ", sequence_id long, slot long")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")


def run_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed; the vocabulary defaults to the one in TOKENIZER_DIR."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary below TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
