import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import clustering as cl


def brute(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [list(v) for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for n in range(clusters)}
    digest = {n: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for n, c in enumerate(centroids)}
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, n, d in found)


def result(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"cluster": F.lit("clash"), "vector": F.lit(1)})
    found = cl.cluster_vectors(df).withColumn("digest", F.sha2(F.array_join("centroid", ","), 256))
    return sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.digest) for r in found.collect())


def test_clusters_equal_plain_rounds(spark, rng):
    centres = rng.normal(size=(5, 64))
    rows = [(i, (centres[i % 5] + rng.normal(size=64) * 0.3).tolist()) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(40)]  # copies make ties
    bad = [(500, None), (501, []), (502, [1.0] * 63), (503, [None] + [1.0] * 63), (504, [math.nan] + [1.0] * 63), (505, [math.inf] + [1.0] * 63)]
    assert result(spark, rows + bad) == brute(rows)


def test_few_equal_and_no_vectors(spark):
    same = [(i, [0.5] * 64) for i in range(3)]
    assert result(spark, same) == brute(same)
    assert result(spark, []) == []


def test_pivots_spare_comparisons(rng):
    centres = rng.integers(-5000, 5000, (16, 64))
    x = centres[rng.integers(16, size=2000)] + rng.integers(-300, 300, (2000, 64))
    pivots = cl.spread_pivots(x[:200])
    table = np.sqrt(np.stack([cl.squared_distances(x, p) for p in pivots], axis=1).astype(float))
    best, distance, compared = cl.nearest_centroids(x, table, centres, pivots)
    every = np.stack([cl.squared_distances(x, c) for c in centres], axis=1)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < every.size / 4
