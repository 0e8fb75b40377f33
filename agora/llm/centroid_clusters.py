"""k-means clusters of embeddings, with nearest centroids found by a threshold algorithm.

Every dimension has its own list of centroids, sorted by their value there.
From a vector's value the lists are walked outward, nearest entry first. A
centroid met for the first time gets its exact distance. Centroids not met yet
lie at or beyond the frontier in every dimension, so the sum of the squared
frontier gaps bounds their distance from below. Once that sum strictly exceeds
the best exact distance, no unseen centroid can win or tie.

All arithmetic is on integers, so results do not depend on the order of rows
or on how they are split. Tasks return sums per centroid and dimension; only
those, k times the dimensions, and the centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.steps import StepTables

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
# Above this size a squared distance over all dimensions might not fit into 64 bits.
LARGEST = 2 ** 27
_FAR = np.iinfo(np.int64).max
_SLICE = 16_384


class CentroidLists:
    """Centroids with one list per dimension, sorted by value."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid number, squared distance) of each vector; ties go to the smaller number."""
        count, dims = self.centroids.shape
        columns = np.arange(dims)
        right = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in columns], axis=1)
        left = right - 1
        number = np.zeros(len(vectors), np.int64)
        best = np.full(len(vectors), _FAR)
        seen = np.zeros((len(vectors), count), bool)
        open_ = np.arange(len(vectors))
        while len(open_):
            x = vectors[open_]
            below = np.where(left >= 0, x - self.values[np.maximum(left, 0), columns], _FAR)
            above = np.where(right < count, self.values[np.minimum(right, count - 1), columns] - x, _FAR)
            upward = above < below
            met = self.order[np.where(upward, right, left), columns]
            right, left = right + upward, left - ~upward

            fresh = np.zeros((len(open_), count), bool)
            fresh[np.arange(len(open_))[:, None], met] = True
            rows, found = np.nonzero(fresh & ~seen[open_])
            seen[open_[rows], found] = True
            exact = np.full((len(open_), count), _FAR)
            exact[rows, found] = np.square(x[rows] - self.centroids[found]).sum(axis=1)
            winner = exact.argmin(axis=1)
            distance = exact[np.arange(len(open_)), winner]
            better = (distance < best[open_]) | ((distance == best[open_]) & (winner < number[open_]))
            number[open_[better]], best[open_[better]] = winner[better], distance[better]

            frontier = np.square(np.minimum(below, above)).sum(axis=1)
            going = (frontier <= best[open_]) & ~seen[open_].all(axis=1)
            open_, left, right = open_[going], left[going], right[going]
        return number, best


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def _sums(centroids: np.ndarray):
    """Per task: the number of vectors of each centroid and their sum in each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, (count, dims) = CentroidLists(centroids), centroids.shape
        members, sums = np.zeros(count, np.int64), np.zeros((count, dims), np.int64)
        for _, vectors in _matrices(batches, dims):
            number, _ = lists.nearest(vectors)
            members += np.bincount(number, minlength=count)
            for c in np.unique(number):
                sums[c] += vectors[number == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(count), dims)), pa.array(np.tile(np.arange(dims), count)),
             pa.array(np.repeat(members, dims)), pa.array(sums.ravel())], ["cluster", "dim", "members", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch, vectors in _matrices(batches, centroids.shape[1]):
            number, distance = lists.nearest(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])
    return run


def integer_vectors(vectors: DataFrame, dims: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, floor(1024 x) of each component, of the vectors that can be clustered.

    Left out are vectors that are null, have another length than ``dims``, or
    hold a component that is null, not finite or 2^17 or more in size.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    fits = F.forall("x", lambda x: F.coalesce(F.abs(x) * SCALE < LARGEST, F.lit(False)) & ~F.isnan(x))
    return rows.where((F.size("x") == dims) & fits).select(
        "id", F.transform("x", lambda x: F.floor(x * SCALE).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    rows = (vectors.where("id IS NOT NULL")
            .withColumn("draw", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
            .orderBy("draw", "vector").limit(clusters).select("vector").collect())
    return np.array([r.vector for r in rows], np.int64)


def fit_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Move every centroid to the floored mean of its vectors, ``rounds`` times; one without vectors stays."""
    for _ in range(rounds):
        totals = (vectors.mapInArrow(_sums(centroids), "cluster long, dim long, members long, total long")
                  .groupBy("cluster", "dim").agg(F.sum(F.col("members")).alias("members"),
                                                 F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
                  .where("members > 0").collect())
        moved = centroids.copy()
        for row in totals:
            moved[row.cluster, row.dim] = int(row.total) // row.members
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return centroids


def cluster_embeddings(vectors: DataFrame, dims: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                       seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector that ``integer_vectors`` keeps, with its cluster.

    Columns: the id, ``cluster``, ``distance`` (squared, in units of 1/1024),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), and ``centroid_sha256``, a hash of the centroid's components.
    Repeated rows count as often as they occur. Vectors without an id get a
    cluster but start none. With fewer vectors than ``clusters`` there are fewer
    clusters; with none the result is empty.
    """
    spark = vectors.sparkSession
    store = StepTables(spark, "centroid-clusters")
    kept = store.keep(integer_vectors(vectors, dims, id_col, vector_col))
    id_type = kept.schema["id"].dataType.simpleString()
    start = first_centroids(kept, clusters, seed)
    if not len(start):
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = fit_centroids(kept, start, rounds)
    placed = store.keep(kept.mapInArrow(_assign(centroids), f"id {id_type}, cluster int, distance long"))
    store.keep_only(placed)
    sums = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = [(c, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                 for c, total in sums.items()]
    facts = spark.createDataFrame(
        described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
