"""Quality of documents by multiple-instance learning with gated attention.

A label says whether a document is good, not which of its passages make it so.
Every text is cut into passages, and each becomes a vector of how characters of
different kinds follow each other, how long its words are and how much it
repeats itself and the text before it. A small network encodes the passages,
weighs them by gated attention, and scores the weighted mean. Encoder, attention
and score are trained together from document labels alone.

Whole texts are read, in at most PASSAGES passages, so that what a document
brings to training or scoring has a bound however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import NOT_SPACE, Words, text_slices
from farebox.sources.tables import read_table

PASSAGE_WORDS = 80
PASSAGES = 64
#: At most so many labelled documents are learned from, picked by a hash of their id.
SAMPLE_ROWS = 6000
HIDDEN = 12

#: Kinds of characters, by their bytes; all others are of kind 0, bytes beyond ASCII of the last.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:", b"!?", b"'\"()-", b"|/\\_=+<>[]{}"]
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes)] = _number
_KIND[128:] = len(KINDS) + 1
N_KINDS = len(KINDS) + 2
WIDTH = N_KINDS**2 + 3


def passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A vector for every passage, and the number of passages of each text (at least one)."""
    words = Words(texts, NOT_SPACE, lower=False)
    counts = np.diff(words.first)
    size = np.maximum(PASSAGE_WORDS, -(-counts // PASSAGES))
    sizes = np.maximum(1, -(-counts // size))
    first = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts)), counts)
    own = first[text_of] + (np.arange(len(text_of)) - words.first[text_of]) // size[text_of]  # each word's passage
    n = int(sizes.sum())

    out = np.zeros((n, WIDTH))
    in_passage = np.maximum(np.bincount(own, minlength=n), 1)
    if len(own):
        # A passage's characters reach to its last word's end.
        new = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        begins, ends = words.starts[new], words.ends[np.append(new[1:], len(own)) - 1]
        place = np.repeat(own[new], ends - begins)
        at = np.arange(len(place)) + np.repeat(begins - np.cumsum(ends - begins) + (ends - begins), ends - begins)
        kind = _KIND[words.data]
        follows = kind[at] * N_KINDS + kind[np.minimum(at + 1, len(kind) - 1)]
        pairs = np.bincount(place * N_KINDS**2 + follows, minlength=n * N_KINDS**2).reshape(n, -1)
        out[:, :-3] = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
        hashes = words.hashes()
        for column, group in ((-3, own), (-2, text_of)):  # words new to the passage, and to the text
            order = np.lexsort((np.arange(len(own)), hashes, group))
            repeat = (hashes[order][1:] == hashes[order][:-1]) & (group[order][1:] == group[order][:-1])
            fresh = order[np.concatenate(([True], ~repeat))]
            out[:, column] = np.bincount(own[fresh], minlength=n) / in_passage
        out[:, -1] = np.log1p(np.bincount(own, words.ends - words.starts, n) / in_passage)
    return out, sizes


class Attention:
    """Encoder, gated attention and score, with Adam's running means for training."""

    SHAPES = {"encode": (WIDTH, HIDDEN), "shift": (HIDDEN,), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "weigh": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}

    def __init__(self, mean: np.ndarray, scale: np.ndarray, share: float):
        rng = np.random.default_rng(3)
        self.mean, self.scale = mean, scale
        self.p = {name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape) for name, shape in self.SHAPES.items()}
        self.p["bias"][:] = np.log(share / (1 - share))

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for texts of `sizes` passages each, whose vectors are `x`."""
        p, first = self.p, np.cumsum(sizes) - sizes
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = (look * gate) @ p["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        attention = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(h * attention[:, None], first)
        score = 1 / (1 + np.exp(-np.clip(z @ p["score"] + p["bias"], -30, 30)))
        return {"x": x, "h": h, "look": look, "gate": gate, "attention": attention, "z": z, "score": score}

    def slopes(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean cross-entropy by each parameter."""
        p, f, first = self.p, self.forward(x, sizes), np.cumsum(sizes) - sizes
        d = (f["score"] - labels) / len(labels)
        out = {"bias": np.array([d.sum()]), "score": f["z"].T @ d}
        dz = np.repeat(np.outer(d, p["score"]), sizes, axis=0)
        pull = (dz * f["h"]).sum(axis=1)
        de = f["attention"] * (pull - np.repeat(np.add.reduceat(f["attention"] * pull, first), sizes))
        out["weigh"] = (f["look"] * f["gate"]).T @ de
        both = np.outer(de, p["weigh"])
        dlook = both * f["gate"] * (1 - f["look"] ** 2)
        dgate = both * f["look"] * f["gate"] * (1 - f["gate"])
        out["look"], out["gate"] = f["h"].T @ dlook, f["h"].T @ dgate
        dh = (dz * f["attention"][:, None] + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - f["h"] ** 2)
        out["encode"], out["shift"] = f["x"].T @ dh, dh.sum(axis=0)
        return out

    def train(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rounds: int = 25, batch: int = 64, rate: float = 0.01) -> None:
        rng, first = np.random.default_rng(5), np.cumsum(sizes) - sizes
        means = {k: np.zeros_like(v) for k, v in self.p.items()}
        squares = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for start in range(0, len(order), batch):
                rows, step = order[start : start + batch], step + 1
                own = np.concatenate([np.arange(first[r], first[r] + sizes[r]) for r in rows])
                for name, slope in self.slopes(x[own], sizes[rows], labels[rows]).items():
                    slope = slope + 1e-4 * self.p[name]
                    means[name] = 0.9 * means[name] + 0.1 * slope
                    squares[name] = 0.99 * squares[name] + 0.01 * slope**2
                    self.p[name] -= rate * means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            x, sizes = passages(texts)
            ends = np.cumsum(sizes)
            columns = [
                batch.column("quality").slice(row, len(texts)),
                pa.array([x[e - s : e].astype("<f4").tobytes() for s, e in zip(sizes, ends, strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["quality", "passages"])


def fit(docs: DataFrame, labels: DataFrame) -> Attention | float:
    """A trained model, or the one score to give if the labels are all alike (0.5 if there are none).

    `labels` has doc_id and quality (0 or 1; others are left out). The sample is
    picked from the labels alone, and only its texts are read.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    rows = sorted((r["quality"], bytes(r["passages"])) for r in texts.mapInArrow(_vectors, "quality int, passages binary").toLocalIterator())
    target = np.array([q for q, _ in rows], float)
    if not len(rows) or target.min() == target.max():
        return float(target.mean()) if len(rows) else 0.5
    x = np.concatenate([np.frombuffer(p, "<f4").reshape(-1, WIDTH) for _, p in rows]).astype(float)
    model = Attention(x.mean(axis=0), x.std(axis=0) + 0.02, target.mean())
    model.train(x, np.array([len(p) // (4 * WIDTH) for _, p in rows]), target)
    return model


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1), passages and focus for every row of `docs` (doc_id, text).

    `labels` (doc_id, quality) are those that may be learned. `focus` is the
    number, from 0, of the passage with the most attention. Null and empty texts
    have one empty passage and are scored like all others. Ids that are null or
    repeat are no matter; of several labels for one id the lowest counts.
    """
    model = fit(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                x, sizes = passages(texts)
                if isinstance(model, float):
                    scores, focus = np.full(len(texts), model), np.zeros(len(texts), np.int64)
                else:
                    found = model.forward(x, sizes)
                    scores = found["score"]
                    focus = np.array([own.argmax() for own in np.split(found["attention"], np.cumsum(sizes)[:-1])], np.int64)
                columns = [batch.column("doc_id").slice(row, len(texts)), *map(pa.array, (scores, sizes, focus))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages", "focus"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, passages long, focus long"
    )


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scores = document_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages", "focus"
    )
