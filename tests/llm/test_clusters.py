"""Exact k-means against a plain loop over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from farebox.llm.clusters import cluster
from farebox.llm.queries import vector_clusters

VECTORS = "vec_id long, embedding array<double>, cluster string"


def _brute(rows, k, rounds, size, scale=1024, seed=3):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return sorted((i, *nearest(v)[::-1]) for i, v in kept), centroids


@pytest.mark.parametrize(("k", "size", "step"), [(8, 6, None), (5, 2, 0.25), (1, 3, None), (30, 2, 0.5)])
def test_clusters_as_by_a_plain_loop(spark, k, size, step):
    rng = random.Random(k)
    middles = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i, [rng.gauss(m, 0.3) for m in rng.choice(middles)]) for i in range(600)]
    if step:  # a coarse grid, so that many vectors are equal or equally near
        rows = [(i, [round(x / step) * step for x in v]) for i, v in rows]
    rows += [(601, None), (602, []), (603, [1.0] * (size + 1)), (604, [None] * size), (605, [math.nan] * size), (606, [math.inf] * size), (None, [0.0] * size)]
    found, centroids = cluster(spark.createDataFrame([(*r, "own") for r in rows], VECTORS).repartition(5), k=k, components=size)
    expected, middle = _brute(rows, k, 10, size)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids == middle


def test_fewer_vectors_than_clusters_and_none(spark):
    found, centroids = cluster(spark.createDataFrame([(1, [0.5]), (2, [0.5])], "vec_id long, embedding array<float>"), components=1)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 0, 0)]
    assert centroids == [[512], [512]]
    found, centroids = cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and found.columns == ["vec_id", "cluster", "distance"] and centroids == []


def test_a_table_of_vectors_with_sums_and_digests(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    expected, centroids = _brute(rows, 8, 10, 64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    sums = np.bincount([c for _, c, _ in expected], [d for _, _, d in expected])
    got = vector_clusters(spark, odd_dir)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == [(i, c, d, int(sums[c]), int(sums.sum()), digests[c]) for i, c, d in expected]
