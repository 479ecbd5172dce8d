"""Clustering against plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, width, k, rounds, seed=2):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v, _ in rows
            if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    points, centres = np.array([v for _, v in kept]), np.array([v for _, v in order[:k]])

    def nearest():
        squares = ((points[:, None] - centres[None]) ** 2).sum(2)
        return squares.argmin(1), squares.min(1)

    for _ in range(rounds):
        at, _ = nearest()
        for c in set(at.tolist()):
            centres[c] = points[at == c].sum(0) // (at == c).sum()
    at, near = nearest()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted(((kept[i][0], int(c), int(near[i]), int(near[at == c].sum()), int(near.sum()), names[c]) for i, c in enumerate(at)), key=repr)


def vectors(n, width, spread):
    """Made up for the test: groups of vectors, repeated and equal ones, and some that can't be used."""
    random = np.random.default_rng(n)
    centres = random.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + spread * random.normal(size=width)).astype(np.float32).tolist(), "x") for i in range(n)]
    rows += [(1000 + i, [0.5] * width, None) for i in range(20)] + rows[:1] * 3
    odd = [None, [], [1.0], [None] * width, [math.nan] * width, [math.inf] * width]
    return rows + [(2000 + i, v, "x") for i, v in enumerate(odd)] + [(None, [0.25] * width, "x")]


@pytest.mark.parametrize(("n", "width", "k", "spread"), [(300, 8, 12, 0.1), (200, 4, 7, 1.0), (0, 3, 40, 1.0)])
def test_clusters_equal_plain_k_means(spark, n, width, k, spread):
    rows = vectors(n, width, spread)
    found = clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), width, k, rounds=3)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, width, k, 3)


def test_no_vectors_no_clusters(spark):
    found = clusters.cluster(spark.createDataFrame([(1, [1.0], "x")], SCHEMA))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"] and not found.collect()


def test_bounds_never_exceed_distances_and_skip_most_of_them():
    random = np.random.default_rng(1)
    centres = random.integers(-500, 500, (20, 16))
    points = centres[random.integers(0, 20, 2000)] + random.integers(-20, 20, (2000, 16))
    fixed = clusters.pivots(centres)
    nearest = clusters.Nearest(centres, fixed)
    exact = ((points[:, None] - centres[None]) ** 2).sum(2)
    bounds = nearest.bounds(clusters.distances(points, fixed))
    assert (bounds <= exact).all()
    assert (bounds <= exact.min(1)[:, None]).mean() < 0.3
