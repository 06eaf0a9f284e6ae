"""Clusters of vectors around centroids, found by an equal-average equal-variance search.

Centroids are sorted by the mean of their components.  A vector starts at its
own mean and looks outward: the difference of two means bounds the distance
from below, so the search ends where that bound exceeds the best distance, and
the difference of the deviations from the mean sorts out more before any
distance is computed.  Distances, sums and centroids are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.llm.tables import read_table, stored

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
SEED = 2
# Distances between vectors of larger integers would not fit in 64 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of every component x.

    Vectors of another length and those with a null, NaN or infinite component
    are left out.  A component too large for exact distances is an error.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            x = x.astype(np.float64).reshape(-1, components)
            finite = np.isfinite(x).all(axis=1)
            x = np.floor(x[finite] * scale)
            if (np.abs(x) > LARGEST).any():
                raise OverflowError(f"a component times {scale} exceeds {LARGEST}")
            offsets = pa.array(np.arange(len(x) + 1) * components, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(x.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(finite)), lists], ["vec_id", "vector"])

    whole = vectors.where(F.size("embedding") == components).select(F.col("vec_id").cast("long"), "embedding")
    return whole.mapInArrow(convert, "vec_id long, vector array<int>")


def _deviation(x: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - x.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row of ``x`` (ties: the smaller) and its squared distance."""
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    sums = np.concatenate([[-np.inf], centroids.sum(axis=1)[order], [np.inf]])
    deviations = np.concatenate([[0], _deviation(centroids)[order], [0]])
    total, deviation = x.sum(axis=1), _deviation(x)
    right = np.searchsorted(sums, total)
    left = right - 1
    cluster = np.full(len(x), len(centroids))
    best = np.full(len(x), np.iinfo(np.int64).max)
    rows = np.arange(len(x))
    while len(rows):
        below, above = total[rows] - sums[left[rows]], sums[right[rows]] - total[rows]
        bound = np.minimum(below, above) ** 2 / x.shape[1]
        # The bounds are rounded, so a vector is only given up clearly beyond the best distance.
        limit = best[rows] * (1 + 1e-9) + 1
        go_on = bound <= limit
        rows, bound, limit, down = rows[go_on], bound[go_on], limit[go_on], (below <= above)[go_on]
        at = np.where(down, left[rows], right[rows])
        left[rows[down]] -= 1
        right[rows[~down]] += 1
        close = bound + (deviation[rows] - deviations[at]) ** 2 <= limit
        some, found = rows[close], order[at[close] - 1]
        distance = ((x[some] - centroids[found]) ** 2).sum(axis=1)
        better = (distance < best[some]) | (distance == best[some]) & (found < cluster[some])
        best[some[better]], cluster[some[better]] = distance[better], found[better]
    return cluster, best


def _as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column("vector")
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _as_matrix(batch)
                cluster, _ = nearest_centroids(x, centroids)
                for c in np.unique(cluster):
                    total[c] += [*x[cluster == c].sum(axis=0), (cluster == c).sum()]
        cluster, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, column, total[cluster, column])], ["c", "i", "part"])

    parts = vectors.select("vector").mapInArrow(sums, "c long, i long, part long")
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for c, i, value in parts.groupBy("c", "i").agg(F.sum("part")).collect():
        total[c, i] = value
    filled = total[:, -1] > 0
    centroids = centroids.copy()
    centroids[filled] = total[filled, :-1] // total[filled, -1:]
    return centroids


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroids(_as_matrix(batch), centroids)
                columns = [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids.

    Reads ``vec_id`` and ``embedding``; see ``integer_vectors`` for what is
    usable.  The vectors with the smallest hashes of seed and id start as
    centroids, those without an id last; fewer vectors make fewer clusters.
    Repeated rows count as often as they stand.  An empty table gives no rows.
    """
    vectors = stored(integer_vectors(vectors, components), "integer_vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(vectors, centroids)
    return _assigned(vectors, centroids), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the spread of the cluster and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    assigned = stored(assigned, "vector_clusters")
    spread = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, d, sum(spread.values()), digests[c]) for c, d in spread.items()]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    about = spark.createDataFrame(about, schema)  # one row per cluster
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
