"""Exact search for the vectors with the largest inner products.

Vectors are dealt to shards of bounded size, each with a ball tree.  A block of queries descends a
tree by branch and bound: nearer nodes first, by the largest inner product that a node's ball
allows, and none whose bound is below the k-th score that a query has already.  Each query meets one
shard first, and the k-th score found there is shared with the search of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.staging import read, stage

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 256


@dataclass
class BallTree:
    """Points in tree order; node ``i`` has the children ``2i+1`` and ``2i+2`` and the rows ``bounds[i]``."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> BallTree:
        depth = max(0, int(np.ceil(np.log2(max(len(ids), 1) / leaf_rows))))
        order = np.arange(len(ids))
        bounds = np.zeros((2 ** (depth + 1) - 1, 2), np.int64)
        bounds[0] = 0, len(ids)
        for node in range(2**depth - 1):
            low, high = bounds[node]
            middle = (low + high) // 2
            rows = order[low:high]
            if len(rows) > 1:
                axis = points[rows] @ _longest_direction(points[rows])
                order[low:high] = rows[np.argpartition(axis, middle - low)]
            bounds[2 * node + 1], bounds[2 * node + 2] = (low, middle), (middle, high)
        for low, high in bounds[2**depth - 1 :]:  # ties in a leaf then stand in order of their ids
            order[low:high] = order[low:high][np.argsort(ids[order[low:high]])]
        ids, points = ids[order], points[order]
        parts = [points[a:b] if b > a else np.zeros((1, points.shape[1])) for a, b in bounds]
        centres = np.array([p.mean(axis=0) for p in parts])
        radii = np.array([np.sqrt(((p - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres, strict=True)])
        return cls(ids, points, centres, radii, bounds)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query position, id, score)`` of each query's ``k`` best, no worse than ``floor``; ties go to smaller ids."""
        best = np.full((len(queries), k), -np.inf)
        kth = floor.astype(float)
        lengths = np.sqrt((queries**2).sum(axis=1))
        limit = queries @ self.centres.T + lengths[:, None] * self.radii
        limit += 1e-9 * (1 + np.abs(limit))  # rounding must not lower a bound
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(node: int, active: np.ndarray) -> None:
            active = active[limit[active, node] >= kth[active]]
            if not len(active):
                return
            left = 2 * node + 1
            if left < len(self.bounds):
                first = limit[active, left] >= limit[active, left + 1]
                visit(left, active[first])
                visit(left + 1, active)
                visit(left, active[~first])
                return
            low, high = self.bounds[node]
            scores = queries[active] @ self.points[low:high].T
            scores[ids[active][:, None] == self.ids[low:high]] = -np.inf
            top = -np.sort(-np.concatenate([best[active], scores], axis=1), axis=1)[:, :k]
            best[active], kth[active] = top, np.maximum(kth[active], top[:, -1])
            fit = (scores >= kth[active][:, None]) & np.isfinite(scores)
            crowded = fit.sum(axis=1) > k
            if crowded.any():
                order = np.argsort(-scores[crowded], axis=1, kind="stable")[:, :k]
                kept = np.zeros((len(order), high - low), bool)
                np.put_along_axis(kept, order, True, axis=1)
                fit[crowded] &= kept
            row, column = np.nonzero(fit)
            found.append((active[row], self.ids[low:high][column], scores[row, column]))

        visit(0, np.arange(len(queries)))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        query, near, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((near, -score, query))
        query, near, score = query[order], near[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], near[rank < k], score[rank < k]


def _longest_direction(points: np.ndarray) -> np.ndarray:
    """From the point farthest from the mean to the one farthest from that."""
    a = points[np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1))]
    return points[np.argmax(((points - a) ** 2).sum(axis=1))] - a


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _packed(vectors: DataFrame, key: str, rows: int) -> DataFrame:
    """One row a group of about ``rows`` vectors, dealt by a hash of their ids: ``key``, ``n`` groups, ids and points.

    Points are padded with zeros to the longest vector of the group.  Of rows that share an id the
    smallest vector stays.
    """
    groups = max(1, -(-vectors.count() // rows))

    def pack(group: pa.Table) -> pa.Table:
        rows = sorted(zip(group["vec_id"].to_pylist(), group["vector"].to_pylist(), strict=True))
        rows = [r for i, r in enumerate(rows) if not i or rows[i - 1][0] != r[0]]
        points = np.zeros((len(rows), max(1, *(len(v) for _, v in rows))))
        for i, (_, v) in enumerate(rows):
            points[i, : len(v)] = v
        return pa.table({key: group[key][:1], "ids": [np.array([i for i, _ in rows]).tobytes()], "points": [points.tobytes()]}, _packed_schema(key))

    dealt = vectors.withColumn(key, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    return stage(dealt.groupBy(key).applyInArrow(pack, f"{key} int, ids binary, points binary"), f"{key}s")


def _packed_schema(key: str) -> pa.Schema:
    return pa.schema([(key, pa.int32()), ("ids", pa.binary()), ("points", pa.binary())])


def _unpacked(ids: bytes, points: bytes) -> tuple[np.ndarray, np.ndarray]:
    held = np.frombuffer(ids, np.int64)
    return held, np.frombuffer(points).reshape(len(held), -1)


def _widened(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1])))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with the largest inner product.

    Both tables have ``vec_id`` and ``vector``, an array of numbers without nulls; rows without an id
    and other columns are ignored.  Ties go to the smaller id, a query never finds its own id, and one with fewer than
    ``k`` others gets them all.  Shorter vectors count as if ended by zeros.  Scores are exact while
    they and their summands are whole numbers below 2**53.
    """
    shards = _packed(vectors.select("vec_id", "vector").where("vec_id is not null"), "shard", shard_rows)
    blocks = _packed(queries.select("vec_id", "vector").where("vec_id is not null"), "block", block_rows)
    n_shards = shards.count()
    numbered = shards.select("shard").distinct().agg(F.sort_array(F.collect_list("shard")).alias("all")).first()["all"]
    if not n_shards:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = F.array(*map(F.lit, numbered))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for row in range(len(batch)):
                r = {c: batch[c][row].as_py() for c in batch.schema.names}
                if r["shard"] != of:
                    tree, of = BallTree.build(*_unpacked(r["ids"], r["points"])), r["shard"]
                ids, points = _unpacked(r["query_ids"], r["query_points"])
                width = max(points.shape[1], tree.points.shape[1])
                if tree.points.shape[1] < width:
                    tree.points, tree.centres = _widened(tree.points, width), _widened(tree.centres, width)
                floor = np.frombuffer(r["floor"]) if r["floor"] else np.full(len(ids), -np.inf)
                query, near, score = tree.search(ids, _widened(points, width), k, floor)
                kth = floor.copy()
                full = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
                kth[full] = score[np.searchsorted(query, full, side="right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["block"]], pa.int32()), pa.array([kth.tobytes()]), *(pa.array([x.astype(np.int64).tobytes()]) for x in (ids[query], near, score))],
                    ["block", "floor", "query_id", "vec_id", "score"],
                )

    def searched(pairs: DataFrame) -> DataFrame:
        asked = pairs.withColumnsRenamed({"ids": "query_ids", "points": "query_points"})
        met = asked.join(shards, "shard").sortWithinPartitions("shard")
        return met.mapInArrow(meet, "block int, floor binary, query_id binary, vec_id binary, score binary")

    home = F.element_at(every, (F.pmod(F.col("block"), F.lit(n_shards)) + 1).cast("int"))
    first = stage(searched(blocks.withColumns({"shard": home, "floor": F.lit(None).cast("binary")})), "first-scores")
    others = blocks.join(first.select("block", "floor"), "block").withColumn("shard", F.explode(F.array_remove(every, home)))
    found = first.union(searched(others)) if n_shards > 1 else first
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.mapInArrow(_unpacked_scores, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unpacked_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["query_id", "vec_id", "score"]
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch[c].to_pylist()), np.int64)) for c in names], names)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on vectors in steps of 1/256."""
    embeddings = read(spark, folder, "embeddings").where(usable(F.col("embedding")))
    vectors = embeddings.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
