"""Group vectors around centroids, with a table of pivot distances that spares most comparisons.

Every vector's distances to a few fixed pivots are computed once and stored beside it.  In each round
only the centroids' distances to the pivots are new: by the triangle inequality a centroid is at least
as far from a vector as their distances to any pivot differ.  Centroids that this rules out are never
compared; the rest get exact integer distances, so the result does not depend on the pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import give_back_memory
from gridcast.llm.staging import read, stage

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10

# Components become whole numbers of this fraction of one.
GRID = 1_024

# A vector with a larger whole component takes no part: squared distances would not fit 64 bits.
LARGEST = 1 << 27

PIVOTS = 8

# Vectors among which the pivots are chosen; which ones they are changes the work, never the result.
PIVOT_CANDIDATES = 1_024


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, vector``: the usable vectors of ``vectors`` (``vec_id``, ``embedding``) as little-endian 32-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            packed = pa.Array.from_buffers(pa.binary(4 * dimensions), len(x), [None, pa.py_buffer(x.astype("<i4").tobytes())])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], packed.cast(pa.binary())], ["vec_id", "vector"])

    # Comparisons with NaN or infinity put them outside the range too.
    grid = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * GRID))
    usable = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & F.abs(x).between(0, LARGEST // GRID - 1))
    whole = F.when((F.size("embedding") == dimensions) & usable, grid)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x")).where("x is not null").mapInArrow(pack, "vec_id long, vector binary")


def _unpacked(packed: list[bytes] | pa.Array) -> np.ndarray:
    held = packed.to_pylist() if isinstance(packed, pa.Array) else packed
    return np.frombuffer(b"".join(held), "<i4").reshape(len(held), -1 if held else 0).astype(np.int64)


def squared_distances(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    gap = x - point
    return np.einsum("ij,ij->i", gap, gap)


def spread_pivots(candidates: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the candidates, each as far as possible from those before."""
    if not len(candidates):
        return candidates
    chosen, apart = [0], squared_distances(candidates, candidates[0])
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squared_distances(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def nearest_centroids(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the smaller number on ties), its squared distance, and how many distances that took."""
    between = np.sqrt(np.stack([squared_distances(pivots, c) for c in centroids]).astype(float))
    least = np.abs(to_pivots[:, None, :] - between).max(axis=2)
    least -= 1e-9 * (to_pivots.max(axis=1, initial=0)[:, None] + between.max()) + 1e-6  # rounding must never rule a centroid out
    best = least.argmin(axis=1)
    gap = x - centroids[best]
    distance = np.einsum("ij,ij->i", gap, gap)
    first, compared = best.copy(), len(x)
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero((first != number) & (least[:, number] <= np.sqrt(distance.astype(float))))
        compared += len(near)
        exact = squared_distances(x[near], centroid)
        closer = (exact < distance[near]) | ((exact == distance[near]) & (number < best[near]))
        best[near[closer]], distance[near[closer]] = number, exact[closer]
    return best, distance, compared


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every usable row of ``vectors`` (``vec_id``, ``embedding``).

    A vector is usable if it has exactly ``dimensions`` components, all finite and smaller than
    131,071 in size.  Centroids start as the vectors with the smallest hashes of seed and id (ids that
    are null come last), as many as there are.  A centroid becomes the rounded-down mean of its
    vectors after each round; one without vectors stays.  ``distance`` is squared, an inertia is a sum
    of distances.  Repeated rows count each; without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    whole = stage(whole_vectors(vectors, dimensions), "whole-vectors")
    start = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    centroids = _unpacked([bytes(r.vector) for r in start.collect()])
    sample = whole.orderBy(F.xxhash64("vec_id", "vector")).limit(PIVOT_CANDIDATES).select("vector").collect()
    pivots = spread_pivots(_unpacked([bytes(r.vector) for r in sample]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unpacked(batch["vector"])
            table = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1).astype(float))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array([row.tobytes() for row in table], pa.binary())], ["vec_id", "vector", "pivots"])
        give_back_memory()

    table = stage(whole.mapInArrow(measure, "vec_id long, vector binary, pivots binary"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _unpacked(batch["vector"])
        return x, *nearest_centroids(x, np.frombuffer(b"".join(batch["pivots"].to_pylist())).reshape(len(x), -1), centroids, pivots)[:2]

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)  # the last column counts
            for batch in batches:
                x, best, _ = assigned(batch, centroids)
                for number in np.unique(best):
                    own = x[best == number]
                    total[number] += np.append(own.sum(axis=0), len(own))
            place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(place[0]), pa.array(place[1]), pa.array(total.ravel())], ["cluster", "place", "total"])

        parts = table.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        total = {(r.cluster, r.place): int(r.total) for r in parts.collect()}
        return np.array([[total[n, i] // total[n, dimensions] for i in range(dimensions)] if total.get((n, dimensions)) else old for n, old in enumerate(centroids.tolist())], np.int64)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stage(table.mapInArrow(place, "vec_id long, cluster int, distance long"), "clusters") if len(centroids) else spark.createDataFrame([], "vec_id long, cluster int, distance long")
    inertia = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    about = [(n, inertia.get(n, 0), sum(inertia.values()), c) for n, c in enumerate(centroids.tolist())]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(read(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
