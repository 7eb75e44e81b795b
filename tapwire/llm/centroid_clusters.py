"""Cluster vectors around centroids in whole numbers, with an equal-average equal-variance search.

The search sorts the centroids by the mean of their components. For each vector
it starts at the centroid whose mean is nearest and goes outward to both sides.
A centroid is passed over if the two means and deviations alone put it further
away than the best one so far, and the search ends where the means alone do so.
Only for the rest are distances computed, in exact integers.

Vectors never leave their tasks. A round sends one sum per centroid and
component from each task, and the new centroids back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapwire.llm.storage import write_and_read
from tapwire.sources.tables import read_table

DIMENSIONS = 64
CENTROIDS = 8
ROUNDS = 10
#: Whole numbers per unit of a component.
SCALE = 1024
#: Components from here on would give squared distances that exceed 64 bits.
TOO_LARGE = float(1 << 17)
#: Rounding errors of the bounds stay below this share of them.
SLACK = 1e-9


def _rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), np.int64).reshape(len(vectors), -1)


def _sums_and_spreads(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of n numbers: n times the mean, and n times the standard deviation."""
    sums = rows.sum(axis=1).astype(float)
    squares = np.square(rows.astype(float)).sum(axis=1)
    return sums, np.sqrt(np.maximum(rows.shape[1] * squares - sums * sums, 0))


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smaller one of equals), and the squared distance to it."""
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    (sums, spreads), (means, deviations) = _sums_and_spreads(rows), _sums_and_spreads(centroids[order])
    means = np.concatenate(([-np.inf], means, [np.inf]))
    above = np.searchsorted(means, sums)
    below = above - 1
    best, cluster = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int64)
    searching = np.arange(len(rows))
    while len(searching):
        s, low, high = sums[searching], below[searching], above[searching]
        down = s - means[low] <= means[high] - s
        at, gap = np.where(down, low, high), np.minimum(s - means[low], means[high] - s)
        # By the inequality of Cauchy and Schwarz, n times a squared distance is at least gap² + (difference of spreads)².
        most = rows.shape[1] * best[searching].astype(float) * (1 + SLACK)
        on = gap * gap * (1 - SLACK) <= most
        searching, at, gap, down, most = searching[on], at[on], gap[on], down[on], most[on]
        real = np.isfinite(gap)
        searching, at, gap, down, most = searching[real], at[real], gap[real], down[real], most[real]
        apart = np.abs(spreads[searching] - deviations[at - 1])
        # Spreads come from differences of large squares, so their error is measured against their own size.
        apart = np.maximum(apart - np.sqrt(SLACK) * (spreads[searching] + np.abs(sums[searching]) + deviations[at - 1] + np.abs(means[at])), 0)
        close = gap * gap + apart * apart <= most
        near, number = searching[close], order[at[close] - 1]
        differences = rows[near] - centroids[number]
        distance = np.einsum("ij,ij->i", differences, differences)
        better = (distance < best[near]) | (distance == best[near]) & (number < cluster[near])
        best[near[better]], cluster[near[better]] = distance[better], number[better]
        below[searching[down]] -= 1
        above[searching[~down]] += 1
    return cluster, best


def _cluster_sums(centroids: np.ndarray):
    """Per cluster: its vectors (at -1) and the sum of each component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            rows = _rows(batch["numbers"])
            cluster, _ = nearest_centroids(rows, centroids)
            for k in np.unique(cluster):
                own = rows[cluster == k]
                total[k, 0] += len(own)
                total[k, 1:] += own.sum(axis=0)
        cluster, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(at - 1), pa.array(total[cluster, at])], names=["cluster", "at", "total"])

    return sums


def _assigned(centroids: np.ndarray):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(_rows(batch["numbers"]), centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return assigned


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3, dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster vectors (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Components count as ``floor(1024 * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``; fewer vectors than
    centroids give fewer clusters. Each round assigns all vectors, then moves
    every centroid that has any to the floor of their mean.

    Vectors that are null, of another length, or hold null or non-finite numbers
    are left out, as are those with a number of 131,072 or more in size, whose
    distances don't fit 64 bits. Repeated rows, also those without an id, count
    each. Sums of distances that don't fit 64 bits are null. An empty table
    gives an empty result, and columns other than the two are ignored.
    """
    usable = f"size(embedding) = {dimensions} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {TOO_LARGE})"
    kept = write_and_read(vectors.where(F.expr(usable)).select("vec_id", F.expr(f"transform(embedding, x -> cast(floor({SCALE} * cast(x as double)) as int))").alias("numbers")), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "numbers").limit(centroids).select("numbers").collect()
    centres = np.array([r.numbers for r in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if len(first) else 0):
        sums = kept.select("numbers").mapInArrow(_cluster_sums(centres), "cluster long, at long, total long").groupBy("cluster", "at").agg(F.sum("total")).collect()
        totals = np.zeros((len(centres), dimensions + 1), np.int64)
        for cluster, at, total in sums:
            totals[cluster, at + 1] = total
        filled = totals[:, 0] > 0
        centres[filled] = totals[filled, 1:] // totals[filled, :1]

    id_type = kept.schema["vec_id"].dataType.simpleString()
    assigned = write_and_read(kept.mapInArrow(_assigned(centres), f"vec_id {id_type}, cluster int, distance long"), "assigned-vectors")
    digests = vectors.sparkSession.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centres.tolist())], "cluster int, centroid_sha256 string")
    by_cluster = assigned.groupBy("cluster").agg(F.expr("try_sum(distance)").alias("cluster_inertia"))
    # One row per centroid, whatever the number of vectors.
    facts = by_cluster.join(F.broadcast(digests), "cluster").crossJoin(F.broadcast(assigned.agg(F.expr("try_sum(distance)").alias("inertia"))))
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
