"""Approximate nearest neighbours by inner product over balanced posting lists.

A bounded sample is cut in halves again and again, which gives lists of equal size;
their centroids are linked to their neighbours and searched along these links.
Vectors near a boundary stand in several lists.  A query reads the lists whose
distance is within a ratio of the nearest one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored
from tillroll.session import ship_package

SAMPLE = 16_384  # vectors that the centroids are fitted on, about
SAMPLE_NUMBERS = 1 << 22  # fewer of them if they are long
LIST_SAMPLE = 256  # sampled vectors in a list
REPLICAS = 4
OVERLAP = 1.01  # a vector also joins lists whose distance is up to this many times the nearest one
RECALL = 0.96  # share of true neighbours that the reach of queries is chosen for
REACHES = (1.02, 1.04, 1.06, 1.08, 1.1, 1.12, 1.15, 1.2, 1.3, 1.5, 2.0, np.inf)
BLOCK = 8_192  # vectors compared at once


class Centroids:
    """Centres of the lists and a graph that leads to the nearest ones."""

    def __init__(self, sample: np.ndarray, lists: int, links: int = 12, steps: int = 24):
        rng = np.random.default_rng(3)
        parts = [sample]
        while len(parts) < lists and max(map(len, parts)) > 1:
            parts = [half for part in parts for half in self._halves(part, rng) if len(half)]
        self.centres = np.stack([p.mean(axis=0) for p in parts])
        self.squares = (self.centres**2).sum(axis=1)
        apart = self.squares[None] - 2 * self.centres @ self.centres.T
        near = np.argsort(apart, axis=1)[:, : links + 1]
        # A few links at random keep distant parts of the graph connected.
        self.links = np.concatenate([near, rng.integers(len(parts), size=(len(parts), 4))], axis=1)
        self.entries = np.unique(np.linspace(0, len(parts) - 1, 16).astype(int))
        self.steps = steps

    @staticmethod
    def _halves(points: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        """Two halves of equal size, cut across the direction in which two means lie."""
        if len(points) < 2:
            return [points]
        ends = points[rng.choice(len(points), 2, replace=False)].astype(float)
        for _ in range(8):
            order = np.argsort(points @ (ends[0] - ends[1]), kind="stable")
            ends = np.stack([points[order[len(points) // 2 :]].mean(axis=0), points[order[: len(points) // 2]].mean(axis=0)])
        return [points[order[: len(points) // 2]], points[order[len(points) // 2 :]]]

    def nearest(self, points: np.ndarray, ratio: float, most: int | None = None) -> list[np.ndarray]:
        """For each point the lists found within ``ratio`` times the nearest distance, nearest first.

        Every step follows the links of the best centre not yet followed, for all points at once.
        """
        rows, own = np.arange(len(points))[:, None], (points**2).sum(axis=1)
        far = np.full((len(points), len(self.centres)), np.inf)
        far[:, self.entries] = own[:, None] + self.squares[self.entries] - 2 * points @ self.centres[self.entries].T
        followed = np.zeros(far.shape, bool)
        for _ in range(min(self.steps, len(self.centres))):
            best = np.where(followed, np.inf, far).argmin(axis=1)
            followed[rows[:, 0], best] = True
            reached = self.links[best]
            far[rows, reached] = own[:, None] + self.squares[reached] - 2 * np.einsum("nd,nkd->nk", points, self.centres[reached])
        far = np.sqrt(np.maximum(far, 0))
        order = np.argsort(far, axis=1)[:, :most]
        found = np.take_along_axis(far, order, axis=1)
        return [o[f <= ratio * f[0] + 1e-12] for o, f in zip(order, found, strict=True)]


def fit(sample: np.ndarray, k: int, recall: float = RECALL) -> tuple[Centroids, float]:
    """Centroids for the sample, and the least reach that finds ``recall`` of its own neighbours."""
    centroids = Centroids(sample, max(1, len(sample) // LIST_SAMPLE))
    asked = sample[:: max(1, len(sample) // 256)]
    scores = asked @ sample.T
    true = np.argsort(-scores, axis=1)[:, 1 : k + 1]
    member = np.zeros((len(sample), len(centroids.centres)), bool)
    for row, lists in enumerate(centroids.nearest(sample, OVERLAP, REPLICAS)):
        member[row, lists] = True
    for reach in REACHES:
        read = centroids.nearest(asked, reach)
        if np.mean([member[t][:, lists].any(axis=1).mean() if len(t) else 1.0 for t, lists in zip(true, read, strict=True)]) >= recall:
            break
    return centroids, reach


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` largest inner products of each query with one block of a list, ties to smaller ids."""
    names = ["query_id", "ids", "scores"]
    if not len(queries) or not len(vectors):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64())), pa.array([], pa.list_(pa.float64()))], names=names)
    asked, ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, stored_vectors = ids[order], _matrix(vectors["vector"].combine_chunks())[order]
    found = []
    for start in range(0, len(asked), 512):
        products = _matrix(queries["goal"].combine_chunks()[start : start + 512]) @ stored_vectors.T
        for query, row in zip(asked[start : start + 512], products, strict=True):
            row[ids == query] = -np.inf
            near = np.flatnonzero(row >= np.partition(row, -k)[-k]) if len(row) > k else np.arange(len(row))
            near = near[np.argsort(-row[near], kind="stable")][:k]
            near = near[row[near] > -np.inf]
            found.append((ids[near], row[near]))
    return pa.table([pa.array(asked), pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.list_(pa.float64()))], names=names)


def usable(vector: Column) -> Column:
    """True for a vector with finite components only, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) for the ``k`` nearest vectors of each row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``.  Nearest is the largest inner product in
    double precision, equal ones in the order of ``vec_id``; a query never finds its own
    id.  Null and zero vectors, those with null or non-finite components and those of
    another length than most take no part.  Rows of one id count once, with their best
    score.  The centroids come from a sample of about ``SAMPLE`` rows, chosen by a hash;
    every row is indexed.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asked"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("count"), F.max(square).alias("square")).orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    # With one more component all vectors are equally long: the nearest ones then have the largest inner products.
    rows = rows.filter(F.size("vector") == sizes["size"])
    level = lambda column: F.concat(column, F.array(F.sqrt(F.greatest(F.lit(sizes["square"]) - square, F.lit(0.0)))))
    wanted = min(SAMPLE, max(LIST_SAMPLE, SAMPLE_NUMBERS // sizes["size"]))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, wanted / sizes["count"]) * (1 << 30)))
    sample = np.array([r[0] for r in rows.filter(part).select(level(F.col("vector"))).limit(2 * wanted).collect()], float).reshape(-1, sizes["size"] + 1)
    if not len(sample):
        sample = np.zeros((1, sizes["size"] + 1))
    shared = vectors.sparkSession.sparkContext.broadcast(fit(sample, k))

    @F.arrow_udf("array<int>")
    def joined(points: pa.Array) -> pa.Array:
        return pa.array(shared.value[0].nearest(_matrix(points), OVERLAP, REPLICAS), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def read(points: pa.Array) -> pa.Array:
        return pa.array(shared.value[0].nearest(_matrix(points), shared.value[1]), pa.list_(pa.int32()))

    postings = stored(rows.select("vec_id", "vector", F.explode(joined(level(F.col("vector")))).alias("list")))
    blocks = stored(postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    blocks = broadcast_if_small(blocks)
    postings = postings.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    asked = rows.filter("asked").dropDuplicates(["vec_id", "vector"]).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("goal"), F.explode(read(F.concat("vector", F.array(F.lit(0.0))))).alias("list"))
    asked = asked.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = asked.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInArrow(
        lambda q, v: _best(q, v, k), "query_id bigint, ids array<bigint>, scores array<double>")
    best = found.select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    best = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
