"""Clusters around centroids, found by an equal-average equal-variance search.

Centroids are sorted by the mean of their components.  A vector starts at the
centroids whose mean is nearest to its own and looks outwards.  Two
inequalities spare it most exact distances: a centroid is at least as far away
as the difference of the means says, and, together with the difference of the
deviations from the mean, often further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from .vectors import SUMS, floor_means, integer_vectors, matrix, partial_sums


def _mean_and_deviation(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Component sum over sqrt(width), distance from the mean vector, and the rounding to allow."""
    floats = rows.astype(float)
    mean = floats.mean(axis=1, keepdims=True)
    size = np.sqrt((floats ** 2).sum(axis=1))
    return (mean[:, 0] * np.sqrt(rows.shape[1]), np.sqrt(((floats - mean) ** 2).sum(axis=1)),
            size * 1e-12)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and its squared distance.

    Both hold whole numbers.  Ties go to the smaller centroid number.
    """
    means, deviations, slack = _mean_and_deviation(centroids)
    order = np.argsort(means, kind="stable")
    means, deviations, slack = means[order], deviations[order], slack.max()
    own_mean, own_deviation, own_slack = _mean_and_deviation(vectors)

    right = np.searchsorted(means, own_mean)  # the next centroid to look at on either side
    left = right - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(centroids))
    rows = np.arange(len(vectors))
    fence = np.concatenate([means, [np.inf]])  # index -1 and len(means) lie past the ends
    while len(rows):
        to_left = own_mean[rows] - fence[left[rows]]
        to_right = fence[right[rows]] - own_mean[rows]
        to_left[left[rows] < 0] = np.inf
        go_left = to_left < to_right
        looked_at = np.where(go_left, left[rows], right[rows])
        gap = np.where(go_left, to_left, to_right)
        # all centroids not looked at yet are at least this far away in the mean
        open_rows = np.isfinite(gap)
        allowed = own_slack[rows] + slack
        gap = np.maximum(gap - allowed, 0) ** 2
        open_rows &= gap <= best[rows]
        rows, go_left, looked_at, gap, allowed = (
            a[open_rows] for a in (rows, go_left, looked_at, gap, allowed))
        left[rows[go_left]] -= 1
        right[rows[~go_left]] += 1

        spread = np.maximum(np.abs(own_deviation[rows] - deviations[looked_at]) - allowed, 0) ** 2
        near = gap + spread <= best[rows] * (1 + 1e-12)
        some, number = rows[near], order[looked_at[near]]
        distance = ((vectors[some] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[some]) | ((distance == best[some]) & (number < found[some]))
        best[some[better]] = distance[better]
        found[some[better]] = number[better]
    return found, best


def _sums(centroids: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centroids)
        members = np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"), centroids.shape[1])
            cluster, _ = nearest(vectors, centroids)
            np.add.at(totals, cluster, vectors)
            members += np.bincount(cluster, minlength=len(centroids))
        yield partial_sums(totals, members)
    return work


def _assign(centroids: np.ndarray):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch.column("vector"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                ["vec_id", "cluster", "distance"])
    return work


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster, distance and cluster quality of every vector with ``width`` components.

    The first centroids are the vectors whose hashed ``seed:vec_id`` is
    smallest.  Each round moves every centroid to the mean of its vectors,
    rounded down; one without vectors stays.  Distances are squared.

    Rows with an unusable vector (see ``integer_vectors``) or another number of
    components are left out.  With fewer usable rows than ``clusters``, each
    is a first centroid.  Repeated rows count each time, a NULL ``vec_id`` is
    kept, an empty table gives no rows, and further columns are ignored.  The
    centroids are the only vectors that reach the driver.
    """
    spark = embeddings.sparkSession
    path = scratch_dir(spark, "clustered-vectors")
    integer_vectors(embeddings, scale).where(F.size("vector") == width).write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, width)
    if first:
        for _ in range(rounds):
            centroids = floor_means(vectors.mapInArrow(_sums(centroids), SUMS), centroids)

    # written once, since it is both summed up and returned
    vectors.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long").write.parquet(
        f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    inertia = {row.cluster: row.inertia for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    quality = spark.createDataFrame(
        [(number, inertia[number], sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
         for number in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(quality), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
