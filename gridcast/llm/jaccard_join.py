"""Documents whose word shingles overlap: a Jaccard join and the groups it links.

The shingles of a document are hashed into groups, and the counts of the groups are a point.  Two
documents share at most the sum of their smaller counts, so an R-tree of points finds those that may
overlap enough; the shingles themselves decide.  Documents are compared where they meet in one of
many buckets, keyed by pairs of smallest hashes; two at the threshold miss each other with a chance of
two in a thousand million.  No pair is linked that doesn't overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import mix, shingle_sets, text_slices, tidy
from gridcast.llm.components import connected_components
from gridcast.llm.staging import read, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Documents meet if both smallest hashes of one of these bands agree.  At a similarity of 0.75 all 24
# bands fail with a chance of (1 - 0.75 ** 2) ** 24, about two in a thousand million.
BANDS = 24

COUNT_GROUPS = 256
NODE_ROWS = 16

# Rows of a bucket that are compared at once; a larger bucket is compared in pairs of such blocks.
BLOCK_ROWS = 2_048

_FACTORS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set of shingles one key a band; a set must not be empty."""
    least = np.stack([np.minimum.reduceat(shingles * factor, bounds[:-1]) for factor in _FACTORS], axis=1)
    number = np.arange(BANDS, dtype=np.uint64)
    return mix(mix(least[:, ::2] + number) ^ least[:, 1::2]).view(np.int64)


def group_counts(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set the number of shingles in each group."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    group = (shingles >> np.uint64(20)).astype(np.int64) % COUNT_GROUPS
    return np.bincount(owner * COUNT_GROUPS + group, minlength=(len(bounds) - 1) * COUNT_GROUPS).reshape(-1, COUNT_GROUPS)


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a fingerprint of the set, its band keys and its group counts."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"]):
                shingles, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                starts = np.append(bounds[:-1][full], bounds[-1])
                sums, keys, counts = np.zeros(b - a, np.uint64), np.zeros((b - a, BANDS), np.int64), np.zeros((b - a, COUNT_GROUPS), "<u4")
                if len(full):
                    sums[full] = np.add.reduceat(mix(shingles), starts[:-1])
                    keys[full], counts[full] = band_keys(shingles, starts), group_counts(shingles, starts)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64()))
                points = pa.array([row.tobytes() for row in counts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(size), pa.array(sums.view(np.int64)), lists, points], ["doc_id", "n_shingles", "fingerprint", "bands", "counts"])

    return _texts(documents).mapInArrow(tidy(sign), "doc_id long, n_shingles long, fingerprint long, bands array<long>, counts binary")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def overlap_enough(shared: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members reach the threshold, in whole hundredths."""
    return 100 * shared >= round(100 * threshold) * (a + b - shared)


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of document ids whose shingles overlap enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"]):
                shingles, bounds = shingle_sets(data, offsets, SHINGLE_WORDS)
                ends = pa.array((bounds * 8).astype(np.int32))
                held = pa.Array.from_buffers(pa.binary(), b - a, [None, ends.buffers()[1], pa.py_buffer(shingles.tobytes())])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], held], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["left"], batch["right"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([x, y]))
                kept.append(bool(overlap_enough((both[1:] == both[:-1]).sum(), len(x), len(y))))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = stage(_texts(documents).join(asked, "doc_id").mapInArrow(tidy(sets), "doc_id long, shingles binary"), "shingle-sets")
    left = pairs.join(found.withColumnsRenamed({"doc_id": "a", "shingles": "left"}), "a")
    return left.join(found.withColumnsRenamed({"doc_id": "b", "shingles": "right"}), "b").select("a", "b", "left", "right").mapInArrow(tidy(compare), "a long, b long").distinct()


class CountTree:
    """An R-tree of count vectors, packed bottom-up from points in order of their sums."""

    def __init__(self, points: np.ndarray):
        self.order = np.argsort(points.sum(axis=1), kind="stable")
        self.levels = [(points[self.order],) * 2]  # lower and upper corners, leaves first
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), NODE_ROWS)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def candidates(self, point: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
        """Positions of the points that may stand for a set similar enough to that of ``point``."""
        size, nodes = point.sum(), np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            low, high = self.levels[depth]
            shared = np.minimum(high[nodes], point).sum(axis=1)
            nodes = nodes[overlap_enough(shared, size, np.maximum(low[nodes].sum(axis=1), shared), threshold)]
            if depth:
                nodes = (nodes[:, None] * NODE_ROWS + np.arange(NODE_ROWS)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows in order of ``band, low, high``; a group is a block or a pair of blocks of a bucket."""

    def found(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        ids, component, block = (table[c].to_numpy() for c in ("doc_id", "component", "block"))
        points = np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4").reshape(-1, COUNT_GROUPS).astype(np.int64)
        tree, a, b = CountTree(points), [], []
        within = table["low"][0] == table["high"][0]
        # Every pair across components has a member outside the largest one, so only those are looked up.
        names, n = np.unique(component, return_counts=True)
        largest = component == names[n.argmax()]
        for i in np.flatnonzero(~largest):
            near = tree.candidates(points[i])
            near = near[(largest[near] | (ids[near] < ids[i])) & (component[near] != component[i]) & (within | (block[near] != block[i]))]
            a.append(np.maximum(ids[near], ids[i]))
            b.append(np.minimum(ids[near], ids[i]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in (a, b)], ["a", "b"])

    held, key = [], None
    for batch in batches:
        keys = np.column_stack([batch[c].to_numpy() for c in ("band", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start == end:
                continue
            if held and tuple(keys[start]) != key:
                yield found(held)
                held = []
            key = tuple(keys[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield found(held)


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents are linked if their sets of lower-case five-word shingles have a Jaccard similarity of
    0.75 or more, and ``component_id`` is the smallest id that links lead to.  A text of fewer than
    five words is one shingle; one without words is linked with nothing.  Rows that share an id are
    one document as far as links go.

    Equal sets count once.  Each set is first compared with the smallest id that it meets in any
    bucket, which joins up most groups of near copies.  Then only buckets whose members are still in
    different groups are searched, each with its R-tree, for pairs across groups.
    """
    signed = stage(signatures(documents), "signatures")
    # A fingerprint and a size together tell sets apart.
    classes = signed.where("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    classes = stage(classes.agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("counts").alias("counts")), "classes")
    buckets = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    met = stage(buckets.join(shared, "band").select("band", "doc_id", "first"), "buckets")
    nearest = met.where("doc_id > first").groupBy(F.col("doc_id").alias("a")).agg(F.min("first").alias("b"))
    links = stage(verified(nearest, documents), "links")

    groups = connected_components(links)
    members = met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("long")
    dealt = members.join(mixed.select("band", blocks.alias("blocks")), "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    points = dealt.join(classes.select("doc_id", "counts").dropDuplicates(["doc_id"]), "doc_id")
    grouped = points.select("band", "low", "high", "block", "doc_id", "component", "counts").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    across = stage(grouped.mapInArrow(tidy(_bucket_pairs), "a long, b long").distinct().join(nearest, ["a", "b"], "left_anti"), "candidates")
    groups = connected_components(links.union(verified(across, documents)))

    of_class = classes.select("fingerprint", "n_shingles", F.col("doc_id").alias("node")).join(groups, "node", "left")
    of_class = of_class.select("fingerprint", "n_shingles", F.coalesce("component", "node").alias("component"))
    return signed.join(of_class, ["fingerprint", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, without near copies: of each group the smallest id stays.

    Of repeated rows one stays, and so do rows without an id.
    """
    groups = similar_documents(documents).groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    groups = stage(groups.where("n > 1 or first != doc_id").select(F.col("doc_id").alias("id"), (F.col("first") != F.col("doc_id")).alias("copy")), "copies")
    single = documents.join(groups.select("id"), documents["doc_id"] == F.col("id"), "left_anti")
    repeated = documents.join(groups.where("not copy").select("id"), documents["doc_id"] == F.col("id"), "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return similar_documents(read(spark, folder, "documents"))
