"""Cluster vectors around centroids, with Ptolemy's inequality to skip most distances.

For any four points the product of the diagonals is at most the sum of the products of
opposite sides. With two fixed pivots this bounds the distance of a vector and a centroid
from below by their distances to the pivots. Those of the vectors are computed once and kept
with them; those of the centroids are few. A centroid whose bound is above the distance of
another one already known can't be the nearest; all others are measured in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root

WIDTH, CENTROIDS, ROUNDS, PIVOTS = 64, 40, 5, 6
SCALE = 256
#: Components from here on would give squared distances that don't fit in 64 bits.
TOO_LARGE = 1 << 27
#: Far above the rounding error of a bound, relative to the products that it is made of
SLACK = 1e-12
ROWS = 1024
SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_vectors(vectors: DataFrame, width: int = WIDTH) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of 256 times each component, of the vectors with ``width``
    components, none of them null, infinite or not a number."""
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(SCALE * x.cast("double")) < TOO_LARGE, F.lit(False)))
    return vectors.filter((F.size("embedding") == width) & usable).select("vec_id", scaled.cast("array<int>").alias("vector"))


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of each point to each other one."""
    return np.sqrt(np.stack([((points - o) ** 2).sum(1) for o in others], 1).astype(float))


def pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to `n` different points that lie far apart: each is the farthest from those before it."""
    chosen = points[:1]
    while len(chosen) < n:
        gaps = distances(points, chosen).min(1)
        if not gaps.max():
            break
        chosen = np.vstack([chosen, points[gaps.argmax()]])
    return chosen


class Nearest:
    """Finds the nearest of some centroids."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.to_pivots = centroids, distances(centroids, pivots)
        apart = distances(pivots, pivots)
        self.pairs = [(i, j, apart[i, j]) for i, j in combinations(range(len(pivots)), 2)]

    def bounds(self, kept: np.ndarray) -> np.ndarray:
        """A lower bound of each squared distance, from the vectors' distances to the pivots."""
        out = np.zeros((len(kept), len(self.centroids)))
        for i, j, apart in self.pairs:
            one, other = np.outer(kept[:, i], self.to_pivots[:, j]), np.outer(kept[:, j], self.to_pivots[:, i])
            np.maximum(out, (np.abs(one - other) - SLACK * (one + other)) / apart, out=out)
        return out * out * (1 - SLACK)

    def of(self, vectors: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller of equally near ones, and its squared distance."""
        bounds = self.bounds(kept)
        guess = ((vectors - self.centroids[bounds.argmin(1)]) ** 2).sum(1)
        rows, numbers = np.nonzero(bounds <= guess[:, None])
        exact = np.full(bounds.shape, np.iinfo(np.int64).max)
        exact[rows, numbers] = ((vectors[rows] - self.centroids[numbers]) ** 2).sum(1)
        nearest = exact.argmin(1)
        return nearest, exact[np.arange(len(vectors)), nearest]


def _assigned(batches: Iterator[pa.RecordBatch], nearest: Nearest) -> Iterator[tuple]:
    width, n_pivots = nearest.centroids.shape[1], nearest.to_pivots.shape[1]
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            vectors = _matrix(part, "vector", width).astype(np.int64)
            yield part, vectors, *nearest.of(vectors, _matrix(part, "pivots", n_pivots))


def cluster(vectors: DataFrame, width: int = WIDTH, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256`` of the cluster's centroid.

    ``vectors`` has ``vec_id`` and ``embedding``. The first centroids are the vectors whose hashed ids are
    the smallest; each round moves them to the floor of their vectors' mean. Repeated rows count
    each time. Components of 2 ** 19 or more can't be measured in 64 bits and count as infinite. A table
    with fewer vectors than centroids has as many clusters as vectors; an empty one gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_state_root(spark, "clusters")
    rows = whole_vectors(vectors, width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(centroids).collect()
    if not first:
        return spark.createDataFrame([], SCHEMA)
    centres = np.array([r.vector for r in first], np.int64)
    fixed = pivots(centres)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_matrix(batch, "vector", width).astype(np.int64), fixed)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(fixed)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "vector", "pivots"])

    rows = materialise(spark, rows.mapInArrow(measured, "vec_id long, vector array<int>, pivots array<double>"), f"{folder}/vectors")
    for _ in range(rounds):
        nearest = Nearest(centres, fixed)

        def sums(batches: Iterator[pa.RecordBatch], nearest: Nearest = nearest) -> Iterator[pa.RecordBatch]:
            """Number and sum of a task's vectors for each cluster."""
            n, total = np.zeros(len(nearest.centroids), np.int64), np.zeros_like(nearest.centroids)
            for _, found, numbers, _ in _assigned(batches, nearest):
                members = (numbers == np.arange(len(n))[:, None]).astype(float)
                n += members.sum(1).astype(np.int64)
                total += (members @ found).astype(np.int64)  # exact: far below 2 ** 53
            for i in np.flatnonzero(n):
                parts = np.append(n[i], total[i])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), i)), pa.array(np.arange(len(parts))), pa.array(parts)], ["cluster", "part", "value"])

        parts = rows.mapInArrow(sums, "cluster long, part long, value long").groupBy("cluster", "part")
        moved = centres.copy()
        counts: dict[int, int] = {}
        found = parts.agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("cluster", "part").collect()
        for r in found:  # at most one row for each component of each centroid
            if r.part == 0:
                counts[r.cluster] = int(r.value)
            else:
                moved[r.cluster, r.part - 1] = int(r.value) // counts[r.cluster]
        centres = moved
    nearest = Nearest(centres, fixed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, numbers, distance in _assigned(batches, nearest):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(numbers.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    out = materialise(spark, rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), f"{folder}/assigned")
    inertia = {r.cluster: r.inertia for r in out.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[i].tolist())).encode()).hexdigest()) for i in sorted(inertia)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return out.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
