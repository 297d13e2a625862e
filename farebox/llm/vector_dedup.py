"""Near-duplicate vectors by product quantisation over inverted lists.

Unit vectors are put on the list of their nearest coarse centroid; what is left
of them after the centroid is cut into subspaces, each stored as the code of its
nearest codeword. Every vector is also a query: it probes its nearest lists and
looks its distance to each member up in a table of query-to-codeword distances.
As a member's own coding error is stored, no true neighbour on a probed list is
lost to the codes. What is near enough is confirmed by exact cosine. A link counts
for both vectors, whichever of them finds it; the number of lists probed is the
one that finds nearly all links of the sample's shape, and grows with the lists.

Long lists are split into blocks, and each block meets its queries in blocks
too. A block pair returns counts of links and only as many links as it takes to
hold its linked vectors together, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.session import checkpointed
from farebox.sources.tables import read_table

#: Codebooks are fitted on at most so many vectors.
SAMPLE_ROWS = 8192
MAX_LISTS = 2048
#: Lists probed at least; more where it takes more to find this share of the farthest links.
PROBES = 8
RECALL = 0.98
SUBSPACES = 8
CODEWORDS = 64
BLOCK = 1500


def _means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the rows of `x`."""
    centres = x[np.random.default_rng(3).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
        sums, counts = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _leaders(x: np.ndarray, n: int, apart: float = 0.8) -> np.ndarray:
    """Up to `n` rows of `x`, no two with a cosine above `apart`.

    Centres that are means of the sample would crowd into a large group of near
    copies and tear it over many lists; a leader keeps such a group on one.
    """
    leaders = np.empty((0, x.shape[1]))
    for row in x:
        if not len(leaders) or (leaders @ row).max() <= apart:
            leaders = np.vstack([leaders, row])
            if len(leaders) == n:
                break
    return leaders


class Codebook:
    """Coarse centroids, and codewords for each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.coarse = _leaders(sample, lists)
        residual = sample - self.coarse[self.nearest(sample, 1)[:, 0]]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.words = [_means(residual[:, part], CODEWORDS) for part in self.parts]

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        far = (self.coarse**2).sum(axis=1) - 2 * x @ self.coarse.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]

    def probes(self, sample: np.ndarray, cosine: float) -> int:
        """How many lists to probe so that one vector of a link finds the other.

        Tried on links of exactly `cosine`, the hardest to find: sampled vectors,
        each with itself turned towards another one.
        """
        x = sample[:2000]
        aside = np.roll(x, 1, axis=0)
        aside = aside - (aside * x).sum(axis=1, keepdims=True) * x
        length = np.linalg.norm(aside, axis=1)
        x, aside = x[length > 1e-6], aside[length > 1e-6] / length[length > 1e-6, None]
        if not len(x):
            return PROBES
        a, b = x @ self.coarse.T, (cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * aside) @ self.coarse.T
        row = np.arange(len(x))
        before = [(here > here[row, there.argmax(axis=1)][:, None]).sum(axis=1) for here, there in ((a, b), (b, a))]
        return max(PROBES, int(np.quantile(np.minimum(*before), RECALL, method="higher")) + 1)

    def encode(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows, and how far each row is from what its code says."""
        codes, error = np.empty((len(residual), len(self.parts)), np.int64), np.zeros(len(residual))
        for k, (part, words) in enumerate(zip(self.parts, self.words, strict=True)):
            far = ((residual[:, None, part] - words) ** 2).sum(axis=2)
            codes[:, k] = far.argmin(axis=1)
            error += far.min(axis=1)
        return codes, np.sqrt(error)

    def distances(self, query: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of residual queries to coded members, by table lookup."""
        total = np.zeros((len(query), len(codes)))
        for k, (part, words) in enumerate(zip(self.parts, self.words, strict=True)):
            total += ((query[:, None, part] - words) ** 2).sum(axis=2)[:, codes[:, k]]
        return np.sqrt(total)


def _holding(near: np.ndarray, queries: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same vectors as all links of one block pair do."""
    left, right = queries.copy(), members.copy()
    far = np.iinfo(np.int64).max
    while True:  # every vector takes the least id it can reach
        new_left = np.minimum(left, np.where(near, right, far).min(axis=1))
        new_right = np.minimum(right, np.where(near, new_left[:, None], far).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return np.concatenate((queries, members)), np.concatenate((left, right))
        left, right = new_left, new_right


def vector_links(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    `cosine`. Vectors that are null, zero, or hold a null or non-finite component
    are linked with nothing, and neither is a row with a null vec_id. Vectors of
    different lengths are never linked; each length has an index of its own.
    component_id is the least vec_id reachable by links; `kept` marks the vector
    that bears it. vec_id must be unique: a repeated one counts once per row.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    found = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for (width,) in sorted(rows.where(good).select(F.size("v")).distinct().collect()):
        found = found.union(_links_of_width(rows.where(good & (F.size("v") == width)), width, cosine))
    return found


def _links_of_width(usable: DataFrame, width: int, cosine: float) -> DataFrame:
    """The columns of `vector_links` for usable vectors of one length."""
    sample = [r["v"] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()]
    x = np.array(sample)
    x /= np.abs(x).max(axis=1, keepdims=True)
    lists = int(min(MAX_LISTS, max(16, usable.count() ** 0.5)))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    book = Codebook(x, lists)
    probes = book.probes(x, cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            lists = book.nearest(x, probes)
            unit = pa.array(list(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), unit, pa.array(list(lists), pa.list_(pa.int64()))], ["vec_id", "v", "lists"])

    placed = checkpointed(
        usable.mapInArrow(place, "vec_id long, v array<double>, lists array<long>")
    )
    member_list, salt = F.get("lists", F.lit(0)), F.xxhash64("vec_id")
    counts = {"m": {}, "q": {}}
    for side, column in (("m", member_list), ("q", F.explode("lists"))):
        for r in placed.select(column.alias("list")).groupBy("list").count().collect():
            counts[side][r["list"]] = -(-r["count"] // BLOCK)
    blocks = lambda side: F.create_map(*[F.lit(x) for pair in sorted(counts[side].items()) for x in pair])
    members = placed.select("vec_id", "v", "lists", member_list.alias("list")).select(
        "vec_id", "v", "lists", "list", F.lit(True).alias("member"),
        F.pmod(salt, blocks("m")[F.col("list")]).cast("long").alias("mblock"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks("q")[F.col("list")].cast("long") - 1)).alias("qblock"),
    )
    queries = placed.select("vec_id", "v", F.slice("lists", 1, 1).alias("lists"), F.explode("lists").alias("list")).where(blocks("m")[F.col("list")].isNotNull()).select(
        "vec_id", "v", "lists", "list", F.lit(False).alias("member"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks("m")[F.col("list")].cast("long") - 1)).alias("mblock"),
        F.pmod(salt, blocks("q")[F.col("list")]).cast("long").alias("qblock"),
    )
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def compare(table: pa.Table) -> pa.Table:
        ids, member = table.column("vec_id").to_numpy(), table.column("member").to_numpy()
        x = table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width)
        out = pa.schema([("vec_id", pa.int64()), ("other", pa.int64()), ("n", pa.int64())])
        if member.all() or not member.any():
            return out.empty_table()
        centre = book.coarse[table.column("list")[0].as_py()]
        own, codes_of = ids[member], x[member]
        codes, error = book.encode(codes_of - centre)
        asked, query = ids[~member], x[~member]
        near = np.zeros((len(query), len(own)), bool)
        for i in range(0, len(query), 256):
            maybe = book.distances(query[i : i + 256] - centre, codes) <= reach + error + 1e-6
            a, b = np.nonzero(maybe)
            for j in range(0, len(a), 1 << 16):
                p, q = a[j : j + (1 << 16)] + i, b[j : j + (1 << 16)]
                near[p, q] = np.einsum("ij,ij->i", query[p], codes_of[q]) >= cosine
        near &= asked[:, None] != own[None, :]
        linked, found = near.any(axis=1), near.any(axis=0)
        if not linked.any():
            return out.empty_table()
        total = near.sum(axis=1)[linked]
        near = near[np.ix_(linked, found)]
        a, b = _holding(near, asked[linked], own[found])
        # A member counts the links here that its own probes do not come upon.
        lists_of = lambda side: table.filter(pa.array(side)).column("lists").combine_chunks().flatten().to_numpy().reshape(side.sum(), -1)
        homes, place = np.unique(lists_of(~member)[linked, 0], return_inverse=True)
        own_lists = lists_of(member)[found]
        probed = np.stack([(own_lists == home).any(axis=1) for home in homes])
        n = np.concatenate((total, (near & ~probed[place]).sum(axis=0)))
        return pa.table([pa.array(c, pa.int64()) for c in (a, b, n)], schema=out)

    found = checkpointed(
        members.union(queries).groupBy("list", "mblock", "qblock").applyInArrow(compare, "vec_id long, other long, n long")
    )
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component_id", "vec_id")
    return (
        usable.select("vec_id")
        .join(links, "vec_id", "left")
        .join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def run_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the embeddings table."""
    return vector_links(read_table(spark, data_dir, "embeddings"))
