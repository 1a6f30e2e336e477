"""Connected components of an edge table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import stage

# Edges that one task contracts in memory.
EDGES_PER_TASK = 1_000_000


def local_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes ``0 .. n-1`` the smallest node that edges ``a[i] - b[i]`` lead to."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a task by as few: every node to the smallest one it reaches here."""
    held = [b.to_pandas() for b in batches]
    edges = pd.concat(held) if held else None
    if edges is None or edges.empty:
        return
    codes, names = pd.factorize(pd.concat([edges["node"], edges["other"]]), sort=True)
    label = local_components(codes[: len(edges)], codes[len(edges) :], len(names))
    far = np.flatnonzero(label != np.arange(len(label)))
    yield pa.RecordBatch.from_arrays([pa.array(names.take(far)), pa.array(names.take(label[far]))], ["node", "other"])


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with an edge to another.

    Tasks first contract their share of the edges.  What is left of a large graph is joined up by
    alternately hanging each node's larger and smaller neighbours on the smallest one, a few
    shuffles a round, until nothing changes.  Null ends are ignored.
    """
    kind = edges.schema[a].dataType.simpleString()
    links = edges.select(F.col(a).alias("node"), F.col(b).cast(kind).alias("other")).where("node != other")
    links = stage(links.distinct(), "links")
    parts = -(-links.count() // EDGES_PER_TASK)
    # Any share of the edges may be contracted by itself, so those of a node with very many are spread too.
    spread = links.repartition(parts) if parts > 1 else links.coalesce(1)
    links = stage(spread.mapInArrow(_contract, f"node {kind}, other {kind}"), "links")
    if parts <= 1:
        return links.withColumnRenamed("other", "component")
    before = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        larger = stage(larger, "links")
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = stage(smaller.union(least.select("node", F.col("least").alias("other"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.withColumnRenamed("other", "component")
        before = now
