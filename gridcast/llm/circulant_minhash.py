"""Near copies among documents, found by circulant MinHash and confirmed on whole shingle sets.

One permutation scatters the shingles of a document over all 64-bit numbers; a second one, shifted
round by one more step for each coordinate, gives every coordinate of its signature.  Documents meet
where a band of coordinates agrees.  Which pairs are compared there is narrowed by a bound that never
rules out a link: sets differ in at least as many shingles as the parities of their hashed shingles do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import give_back_memory, mix, shingle_sets, text_slices
from gridcast.llm.components import connected_components
from gridcast.llm.staging import read, stage

SHINGLE_WORDS = 4

# Smallest similarity of linked documents, in hundredths.
THRESHOLD = 80

# At a similarity of 0.8 all 28 bands of three coordinates fail with a chance of (1 - 0.8 ** 3) ** 28, two in a thousand million.
BANDS = 28
BAND_ROWS = 3

# How far the second permutation is turned from one coordinate to the next, and what tells the first one from it.
TURN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0x5851F42D4C957F2D)

PARITY_BITS = 2_048

# Documents of a bucket that are compared at once; a larger bucket is compared in pairs of such blocks.
BLOCK_ROWS = 2_048
_PAIRS_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 1_000


def signature(shingles: np.ndarray, bounds: np.ndarray, coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A row of coordinates for each set of shingles; a set must not be empty."""
    scattered = mix(shingles ^ _FIRST)
    turns = np.arange(coordinates, dtype=np.uint64) * TURN
    return np.stack([np.minimum.reduceat(mix(scattered + turn), bounds[:-1]) for turn in turns], axis=1)


def parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set one bit a hash value: whether an odd number of its shingles has it."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = owner * PARITY_BITS + (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(place, minlength=(len(bounds) - 1) * PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, PARITY_BITS), axis=1)


def linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are similar enough."""
    return 100 * shared >= THRESHOLD * (a + b - shared)


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether pairs of sets with these parities (64-bit words) and sizes can be linked, and in how many shingles they differ at least."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return linked((size_a + size_b - apart) // 2, size_a, size_b), apart


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, shingles and bounds of a few documents at a time."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            part = batch.slice(at, _ROWS_AT_ONCE)
            for a, b, data, offsets in text_slices(part["text"]):
                yield part["doc_id"][a:b], *shingle_sets(data, offsets, SHINGLE_WORDS)


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a fingerprint of the set, a key for each band and the parities."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, bounds in _sets(batches):
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            starts = np.append(bounds[:-1][full], bounds[-1])
            sums, keys, odd = np.zeros(len(ids), np.uint64), np.zeros((len(ids), BANDS), np.uint64), np.zeros((len(ids), PARITY_BITS // 8), np.uint8)
            if len(full):
                sums[full], odd[full] = np.add.reduceat(mix(shingles), starts[:-1]), parities(shingles, starts)
                rows = signature(shingles, starts).reshape(len(full), BANDS, BAND_ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for i in range(BAND_ROWS):
                    band = mix(band ^ rows[:, :, i])
                keys[full] = band
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            columns = [ids, pa.array(size), pa.array(sums.view(np.int64)), bands, pa.array([row.tobytes() for row in odd], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "fingerprint", "bands", "parities"])
        give_back_memory()

    return _texts(documents).mapInArrow(sign, "doc_id long, n_shingles long, fingerprint long, bands array<long>, parities binary")


def _words(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        possible, _ = may_link(_words(batch["p"]), _words(batch["q"]), batch["m"].to_numpy(), batch["n"].to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(possible))


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of document ids whose shingle sets are similar enough."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, bounds in _sets(batches):
            ends = pa.array((bounds * 8).astype(np.int32))
            yield pa.RecordBatch.from_arrays([ids, pa.Array.from_buffers(pa.binary(), len(ids), [None, ends.buffers()[1], pa.py_buffer(shingles.tobytes())])], ["doc_id", "shingles"])
        give_back_memory()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.sort(np.concatenate([x, y]))
                similar.append(bool(linked(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y))))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
        give_back_memory()

    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stage(_texts(documents).join(asked, "doc_id").mapInArrow(collect, "doc_id long, shingles binary"), "compared-sets")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()


def _pairs_across(ids: np.ndarray, component: np.ndarray, block: np.ndarray, size: np.ndarray, odd: np.ndarray, crossed: bool, partners: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of different components that may be linked; each document gets its ``partners`` closest ones in each component, and whether there are more."""
    step = max(1, _PAIRS_AT_ONCE // len(ids))
    for at in range(0, len(ids), step):
        row = slice(at, at + step)
        open_ = (ids < ids[row, None]) & (component != component[row, None]) & linked(np.minimum(size, size[row, None]), size, size[row, None])
        if crossed:
            open_ &= block != block[row, None]
        i, j = np.nonzero(open_)
        i += at
        possible, apart = may_link(odd[i], odd[j], size[i], size[j])
        i, j, apart = i[possible], j[possible], apart[possible]
        order = np.lexsort((apart, component[j], i))
        i, j = i[order], j[order]
        new = np.flatnonzero(np.append(True, (np.diff(i) != 0) | (np.diff(component[j]) != 0))) if len(i) else i
        count = np.diff(np.append(new, len(i)))
        kept = np.arange(len(i)) - np.repeat(new, count) < partners
        yield ids[i][kept], ids[j][kept], np.repeat(count > partners, count)[kept]


def candidates(met: DataFrame, classes: DataFrame, groups: DataFrame, partners: int) -> DataFrame:
    """``a, b, more``: pairs that meet in a bucket, may be linked and are not in one component yet."""
    members = met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("long")
    dealt = members.join(mixed.select("band", blocks.alias("blocks")), "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    points = dealt.join(classes.select("doc_id", "n_shingles", "parities"), "doc_id").select("band", "low", "high", "block", "doc_id", "component", "n_shingles", "parities")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(last: bool) -> Iterator[pa.RecordBatch]:
            """Pairs of all groups that are whole; the last one may go on in the next batch."""
            table = pa.Table.from_batches(held)
            band, low, high, block, ids, component, size = (table[c].to_numpy() for c in table.column_names[:-1])
            edges = [0, *(np.flatnonzero((np.diff(band) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1)]
            held.clear()
            if last:
                edges.append(len(ids))
            else:
                held.extend(table.slice(edges[-1]).to_batches())
            odd = _words(table["parities"].slice(0, edges[-1]))
            pairs = [p for x, y in zip(edges[:-1], edges[1:], strict=True) for p in _pairs_across(*(c[x:y] for c in (ids, component, block, size, odd)), low[x] != high[x], partners)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*pairs, strict=True)], ["a", "b", "more"])

        for batch in batches:
            if len(batch):
                held.append(batch)
                yield from found(False)
        if held:
            yield from found(True)
        give_back_memory()

    across = points.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high").mapInArrow(search, "a long, b long, more boolean")
    return across.groupBy("a", "b").agg(F.bool_or("more").alias("more"))


def near_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents are linked if their sets of lower-case four-word shingles have a Jaccard similarity of
    0.8 or more; ``component_id`` is the smallest id that links lead to, and that document is kept.  A
    text of fewer than four words is one shingle; one without words, or null, is linked with nothing.
    Repeated rows are all kept or all not; rows that share an id but not a text may end in different
    groups.  A row without an id is kept unless its set equals that of one with an id.

    Equal sets count once.  Every document is first compared with the smallest id that it meets, which
    joins up most groups; then buckets are searched for links between different groups, the closest
    documents first, until no pair that could be linked is left.
    """
    signed = stage(signatures(documents), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    classes = stage(classes.agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("parities").alias("parities")), "classes")
    points = classes.where("doc_id is not null")
    buckets = points.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    met = stage(buckets.join(shared, "band").select("band", "doc_id", "first"), "buckets")

    nearest = met.where("doc_id > first").groupBy(F.col("doc_id").alias("a")).agg(F.min("first").alias("b"))
    about = points.select("doc_id", "n_shingles", "parities")
    nearest = nearest.join(about.toDF("a", "m", "p"), "a").join(about.toDF("b", "n", "q"), "b").select("a", "b", "m", "n", "p", "q")
    links = stage(confirmed(stage(nearest.mapInArrow(_plausible, "a long, b long"), "pairs"), documents), "links")
    partners = 1
    while True:
        across = stage(candidates(met, points, connected_components(links), partners), "pairs")
        if across.isEmpty():
            break
        links = stage(links.union(confirmed(across.select("a", "b"), documents)), "links")
        if across.where("more").isEmpty():
            break
        partners *= 32

    of_class = classes.select("fingerprint", "n_shingles", F.col("doc_id").alias("node")).join(connected_components(links), "node", "left")
    of_class = of_class.select("fingerprint", "n_shingles", F.coalesce("component", "node").alias("component"))
    found = signed.select("doc_id", "n_shingles", "fingerprint").join(of_class, ["fingerprint", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and which one of each group stays."""
    return near_copies(read(spark, folder, "documents"))
