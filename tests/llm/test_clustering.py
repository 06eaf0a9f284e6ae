"""Centroid clustering against plain integer arithmetic on made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from pedalgrid.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(vectors, clusters, rounds):
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in vectors
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return [(i, k, d) for i, v in kept for d, k in [nearest(v)]], centroids


def made_up_vectors(n):
    rng = np.random.default_rng(1)
    middles = rng.normal(0, 0.2, (5, 64))
    vectors = [(i, (middles[i % 5] + rng.normal(0, 0.05, 64)).astype("float32").tolist()) for i in range(n)]
    odd = [None, [], [0.1] * 63, [0.1] * 65, [float("nan")] * 64, [None] + [0.1] * 63, [0.1] * 63 + [float("inf")]]
    return vectors + list(enumerate(odd, n)) + [(n + 10 + i, [0.5] * 64) for i in range(9)]


@pytest.mark.parametrize("clusters", [1, 12])
def test_clusters_equal_plain_arithmetic(spark, clusters):
    vectors = made_up_vectors(150)
    random.Random(2).shuffle(vectors)
    table = spark.createDataFrame([(*v, "x") for v in vectors], SCHEMA).repartition(5)
    found, centroids = clustering.cluster_vectors(table, clusters, 3)
    expected, expected_centroids = plain(vectors, clusters, 3)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert centroids.tolist() == expected_centroids


def test_search_finds_the_nearest_with_ties_to_the_smaller_number():
    rng = np.random.default_rng(3)
    x, centroids = rng.integers(-3, 4, (2000, 4)), rng.integers(-3, 4, (60, 4))
    distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = clustering.nearest_centroids(x, centroids)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(1, [0.0] * 64, "x")] * 3 + [(None, [1.0] * 64, "x")]
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 4, 2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 3, 0)] + [(1, 0, 0)] * 3
    assert len(centroids) == 4
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_query_sums_distances_per_cluster_and_over_all(spark, tmp_path):
    vectors = made_up_vectors(80)
    spark.createDataFrame([(*v, "x") for v in vectors], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = clustering.vector_clusters(spark, str(tmp_path)).collect()
    expected, centroids = plain(vectors, 40, 5)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == sorted(expected)
    assert {r.inertia for r in rows} == {sum(d for _, _, d in expected)}
    for r in rows:
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
