"""Toxic documents by weak supervision.

Voters look for words of several lexicons, for repeated hits and for hits next
to a second-person word. Two more voters are learned: words that labelled toxic
rows hold far more often than clean ones, and word beginnings that toxic rows
repeat far more often. A generative label model then takes
the vote patterns of all documents and estimates, by expectation maximisation,
how each voter votes on toxic and on clean texts. Voters are correlated, so
each one's vote depends on one other voter's as well, the one it shares most
information with. Labelled rows take part with their label known. The model's
posterior labels of labelled and unlabelled documents train a logistic regression
on single terms, which scores. One hit alone proves little: every voter is taken
to err on some clean texts, also where the corpus has no such text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import ALNUM, Words, mix, text_slices
from farebox.session import checkpointed
from farebox.sources.tables import read_table

# Words that ordinary prose needs as well, as for killing, waste or failure, are left out.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid imbecile dumb dumbass fool retard cretin halfwit dunce dimwit idiota estúpido imbécil idiote stupide crétin dummkopf trottel blöd",
    "worth": "loser losers worthless pathetic coward perdedor minable versager erbärmlich",
    "disgust": "disgusting scum vermin repulsive asqueroso escoria dégoûtant abschaum ekelhaft",
    "mockery": "clown clowns creep weirdo payaso bouffon witzfigur",
    "profanity": "fuck fucking fucker shit bullshit bitch bastard asshole puta mierda cabrón merde putain connard salope scheisse scheiße arschloch hurensohn",
}
SECOND_PERSON = "you your youre u ur tú tu vous toi du ihr dich"
#: At most so many labelled and so many unlabelled documents are fitted, picked by a hash of their id.
SAMPLE_ROWS = 20_000
#: How many learned terms of each sort the classifier has room for; the most frequent ones count.
LEARNED_TERMS = 100
#: Least share of clean texts on which a voter is taken to vote by mistake.
FALSE_ALARMS = 0.001
#: Lengths of the word beginnings that are looked at.
PREFIX_BYTES = (5, 6, 7)


def _hashes(words: str) -> np.ndarray:
    return np.unique(Words([words.encode()], ALNUM, lower=True).hashes())


def _marks(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word numbers, hashes, and how often a hash has to occur: whole words, then word beginnings."""
    yield np.arange(len(words.starts)), words.hashes(), 1
    for size in PREFIX_BYTES:
        long = np.flatnonzero(words.ends - words.starts >= size)
        yield long, mix(words.hashes(np.minimum(words.ends, words.starts + size))[long] + np.uint64(size)), 2


class Terms:
    """Known terms, sorted by hash, each with its voters as bits."""

    def __init__(self, learned: list[int], beginnings: list[int]):
        groups = [_hashes(words) for words in LEXICONS.values()]
        groups += [np.array(terms, np.int64).view(np.uint64) for terms in (learned, beginnings)]
        self.hashes = np.unique(np.concatenate(groups))
        self.bits = sum(np.isin(self.hashes, group).astype(np.int64) << k for k, group in enumerate(groups))
        self.second = _hashes(SECOND_PERSON)
        self.voters = len(groups) + 2

    def read(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
        """The vote pattern of each text, and which terms it holds."""
        words = Words(texts, ALNUM, lower=True)
        n, places, found = len(self.hashes), [], []
        for numbers, hashes, least in _marks(words):
            at = np.minimum(np.searchsorted(self.hashes, hashes), n - 1)
            hits = np.flatnonzero(self.hashes[at] == hashes)
            if least == 1:
                insults, second = numbers[hits], np.flatnonzero(np.isin(hashes, self.second))
            texts_of = np.searchsorted(words.first, numbers[hits], "right") - 1
            keys, counts = np.unique(texts_of * n + at[hits], return_counts=True)
            keys = keys[counts >= least]
            places.append(keys // n)
            found.append(keys % n)
        order = np.argsort(np.concatenate(places), kind="stable")
        places, found = np.concatenate(places)[order], np.concatenate(found)[order]
        bounds = np.searchsorted(places, np.arange(len(texts) + 1))
        hits, persons = np.searchsorted(insults, words.first), np.searchsorted(second, words.first)
        for i in range(len(texts)):
            own, said = insults[hits[i] : hits[i + 1]], second[persons[i] : persons[i + 1]]
            terms = found[bounds[i] : bounds[i + 1]]
            pattern = int(np.bitwise_or.reduce(self.bits[terms])) if len(terms) else 0
            near = len(said) and len(own) and (np.searchsorted(said, own + 4) > np.searchsorted(said, own - 3)).any()
            yield pattern | int(len(own) > 1) << (self.voters - 2) | int(bool(near)) << (self.voters - 1), terms


class LabelModel:
    """Two-class mixture in which every vote depends on the class and one other vote."""

    def __init__(self, patterns: np.ndarray, labels: np.ndarray, weights: np.ndarray, voters: int, rounds: int = 20):
        votes = (patterns[:, None] >> np.arange(voters)) & 1
        self.parents = self._tree(votes, weights)
        known = labels >= 0
        if known.any():  # the known labels weigh as much as all other rows
            weights = np.where(known, weights * max(1.0, weights[~known].sum() / weights[known].sum()), weights)
        p = np.where(known, labels, np.where(votes.sum(axis=1) > 1, 0.9, 0.02))
        self._estimate(votes, p, weights * known if (labels == 1).any() and (labels == 0).any() else weights)
        for _ in range(rounds):
            p = np.where(known, labels, self.posterior(patterns))
            self._estimate(votes, p, weights)

    def _estimate(self, votes: np.ndarray, p: np.ndarray, weights: np.ndarray) -> None:
        """Share of toxic rows, and each vote's rates by class and by its parent's vote."""
        self.share = (p @ weights + 0.1) / (weights.sum() + 1)
        self.rates = np.empty((len(self.parents), 2, 2))
        for v, parent in enumerate(self.parents):
            given = votes[:, parent] if parent is not None else np.zeros(len(votes), int)
            for value in (0, 1):
                # One word can move both voters. What the parent's vote says about this one is
                # taken to be alike in both classes until a class has texts of its own.
                both = weights * (given == value)
                usual = (both @ votes[:, v] + 0.25) / (both.sum() + 1)
                for y, mass in enumerate((weights * (1 - p), weights * p)):
                    own = mass * (given == value)
                    self.rates[v, y, value] = (own @ votes[:, v] + usual) / (own.sum() + 1)
        self.rates[:, 0] = np.maximum(self.rates[:, 0], FALSE_ALARMS)
        self.rates[:, 1] = np.maximum(self.rates[:, 1], self.rates[:, 0])  # no vote speaks for a clean text

    @staticmethod
    def _tree(votes: np.ndarray, weights: np.ndarray) -> list[int | None]:
        """A spanning tree of the voters that share most information."""
        total, n = weights.sum(), votes.shape[1]
        shared = np.zeros((n, n))
        for a in (0, 1):
            for b in (0, 1):
                both = ((votes == a) * weights[:, None]).T @ (votes == b) / total + 1e-12
                shared += both * np.log(both / np.outer(((votes == a).T @ weights) / total + 1e-9, ((votes == b).T @ weights) / total + 1e-9))
        parents, done = [None] * n, [0]
        while len(done) < n:
            left = [v for v in range(n) if v not in done]
            parent, v = max(((p, v) for p in done for v in left), key=lambda e: shared[e])
            parents[v] = parent
            done.append(v)
        return parents

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        votes = (patterns[:, None] >> np.arange(len(self.parents))) & 1
        odds = np.full(len(votes), np.log(self.share / (1 - self.share)))
        for v, parent in enumerate(self.parents):
            given = votes[:, parent] if parent is not None else 0
            clean, toxic = self.rates[v, 0][given], self.rates[v, 1][given]
            odds += np.where(votes[:, v] == 1, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean)))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit_linear(rows: np.ndarray, target: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the intercept."""
    x = np.column_stack([rows, np.ones(len(rows))])
    w = np.zeros(x.shape[1])
    penalty = np.append(np.full(rows.shape[1], 0.05), 1e-3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - target)) + penalty * w
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return w


def _learned_terms(sample: DataFrame) -> tuple[list[int], list[int]]:
    """Hashes of the words and of the repeated word beginnings most typical of toxic rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist())
            for row, texts in text_slices(batch.column("text")):
                words = Words(texts, ALNUM, lower=True)
                for numbers, hashes, least in _marks(words):
                    order = np.lexsort((hashes, texts_of := np.searchsorted(words.first, numbers, "right") - 1))
                    pairs = np.stack([texts_of[order].astype(np.uint64), hashes[order]])
                    new = np.flatnonzero(np.concatenate(([True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: len(order) + 1]))
                    new = new[new < len(order)]
                    often = new[np.diff(np.append(new, len(order))) >= least]
                    terms, place = np.unique(pairs[1, often], return_inverse=True)
                    marks = toxic[row + pairs[0, often].astype(int)]
                    counts = [np.bincount(place, marks == y, len(terms)).astype(np.int64) for y in (0, 1)]
                    columns = [pa.array(c) for c in (terms.view(np.int64), np.full(len(terms), least), *counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["term", "least", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return [], []
    counts = sample.mapInArrow(count, "term long, least long, clean long, toxic long").groupBy("term", "least").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    ratio = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 0.5) / sizes[0])
    typical = checkpointed(counts.where((F.col("toxic") >= max(5, sizes[1] // 50)) & (ratio >= 30)))
    best = lambda least: typical.where(F.col("least") == least).orderBy(F.desc("toxic"), "term").limit(LEARNED_TERMS)
    return tuple([r["term"] for r in best(least).collect()] for least in (1, 2))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and votes for every row of `docs` (doc_id, text).

    `labels` (doc_id, toxic) are those that may be learned; there may be none. An
    id with both labels counts as toxic. The sample is picked from the labels, and
    only its texts are fetched. Null and empty texts get the score of a text
    without any known term. Only the text is scored; null and repeated ids are
    scored row by row, and other columns are ignored.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"))
    terms = Terms(*_learned_terms(sample.dropDuplicates(["text"])))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                patterns, held = zip(*terms.read(texts), strict=True)
                ids = batch.column("doc_id").slice(row, len(texts))
                columns = [ids, pa.array(patterns, pa.int64()), pa.array([h.tolist() for h in held], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pattern", "terms"])

    schema = "doc_id long, pattern long, terms array<long>"
    read = lambda rows: rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(votes, schema)
    voted = checkpointed(read(docs))
    counts = [(r["pattern"], -1, r["count"]) for r in voted.groupBy("pattern").count().collect()]
    fitted = []
    for label in (0, 1):
        rows = read(sample.where(F.col("toxic") == label)).groupBy("pattern", "terms").count().collect()
        fitted += [(r["pattern"], label, r["count"], r["terms"]) for r in rows]
    table = np.array(counts + [f[:3] for f in fitted], np.int64).reshape(-1, 3)
    if not len(table):
        return voted.select("doc_id", F.lit(0.0).alias("score"), F.col("pattern").alias("votes"))
    model = LabelModel(table[:, 0], table[:, 1], table[:, 2].astype(float), terms.voters)
    some = voted.select("pattern", "terms", F.xxhash64("doc_id", F.lit(1)).alias("by")).orderBy("by").limit(SAMPLE_ROWS)
    unlabelled = [(r["pattern"], r["count"], r["terms"]) for r in some.groupBy("pattern", "terms").count().collect()]
    rows = [(f[0], f[2], f[3]) for f in fitted] + unlabelled
    held = np.zeros((len(rows), len(terms.hashes)))
    for i, (_, _, own) in enumerate(rows):
        held[i, own] = 1
    patterns, weights = np.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows])
    linear = _fit_linear(held, model.posterior(patterns), weights)
    weight = F.array(*[F.lit(float(w)) for w in linear[:-1]])
    total = F.aggregate("terms", F.lit(float(linear[-1])), lambda s, k: s + F.get(weight, k.cast("int")))
    return voted.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), F.col("pattern").alias("votes"))


def held_out(doc_id: str) -> F.Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of `docs`, learned from the labels (doc_id, toxic) that are not held out."""
    return toxicity_scores(docs, labels.where(~held_out("doc_id")))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scores = document_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
