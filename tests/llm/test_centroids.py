"""Centroid clustering against a plain version that measures every centroid."""

import hashlib

import numpy as np
import pytest

from carrel.llm.centroids import Orchard, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain_clusters(rows, k, rounds, dimensions):
    kept = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)}
    names = sorted((i for i in kept if i is not None), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in names]
    squared = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((squared(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(x) // len(vectors) for x in zip(*vectors)]
    found = {i: nearest(v)[::-1] for i, v in kept.items()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    inertia = lambda c: sum(d for n, d in found.values() if c in (None, n))
    return {i: (n, d, inertia(n), inertia(None), digest(centroids[n])) for i, (n, d) in found.items()}


@pytest.mark.parametrize("n, k", [(400, 16), (5, 16), (1, 4)])
def test_clusters_equal_measuring_all_centroids(spark, n, k):
    random = np.random.default_rng(n)
    middles = random.normal(0, 1, (6, 8))
    rows = [(i, (middles[i % 6] + random.normal(0, 0.3, 8)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(20)]  # equal vectors
    odd = [(1000, None), (1001, []), (1002, [1.0] * 7), (1003, [None] + [1.0] * 7), (1004, [float("nan")] * 8), (1005, [float("-inf")] * 8)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in cluster_vectors(table, k=k, dimensions=8).collect()}
    assert found == plain_clusters(rows + odd, k, 3, 8)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA)).collect() == []


def test_search_measures_few_centroids_and_breaks_ties():
    centroids = np.array([[10 * i, 0] for i in range(40)] + [[0, 0]], np.int64)
    search = Orchard(centroids)
    cluster, distance = search.nearest(np.array([[0, 0], [395, 0], [15, 0], [204, 3]]))
    assert cluster.tolist() == [0, 39, 1, 20] and distance.tolist() == [0, 25, 25, 25]
