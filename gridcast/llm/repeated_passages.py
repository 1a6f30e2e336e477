"""Remove passages of 100 bytes and more that stand earlier in the corpus already.

This is a sparse suffix array.  Suffixes begin only where the text itself says so: of the 69
stretches of 32 bytes in a passage of 100, the one with the smallest hash.  Copies of a passage thus
always share a suffix head.  Heads are range-partitioned by their leading bytes with sampled
splitters, and sorting a bucket brings equal ones together.  Around heads that occur more than once,
all 100-byte strings are then sorted by their leading eight bytes and a 64-bit fingerprint of the rest,
which together tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import BYTE_BASE, mix, text_slices, tidy, window_hashes
from gridcast.llm.staging import read, stage

PASSAGE_BYTES = 100
HEAD_BYTES = 32

# A head that so many tasks or documents hold is hot: what surrounds it is then dealt out string by
# string, not by head.  At most this many heads are; any other has less than a millionth of all.
HOT_COUNT = 4_096
MAX_HOT_HEADS = 1_000_000

# Heads that a task gathers before it passes them on.
HELD_HEADS = 4_000_000

# Bytes of strings that a task gathers, likewise.
HELD_BYTES = 32 << 20

SAMPLED_HEADS = 100_000

# Bytes of text for each bucket, which one task holds at once, and for each task; few texts still use every shuffle partition.
BUCKET_BYTES = 8 << 20
TASK_BYTES = 64 << 20
MAX_SPLITTERS = 10_000

# Bytes of strings that are sorted at once; all strings around one head are.
SORTED_BYTES = 1 << 20

_SLICE = 1 << 19
_SPAN = PASSAGE_BYTES - HEAD_BYTES + 1
_PIECE = 1 << 20


@dataclass(frozen=True)
class Buckets:
    """Ranges of head keys, each dealt out by hash to so many ``parts``."""

    splitters: np.ndarray
    parts: int

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.parts

    def of(self, keys: np.ndarray) -> np.ndarray:
        part = (keys % np.uint64(self.parts)).astype(np.int64)
        return np.searchsorted(self.splitters, keys, side="right") * self.parts + part


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    least, reach = values, 1
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach : width - reach + n])


def suffix_heads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 100-byte strings that share a head: ``(text, first start, number of strings, key)``.

    Every string that lies within a text is in one run.  A key orders heads by their first three
    bytes and tells them apart by a hash; equal strings have equal keys.
    """
    n = len(data) - PASSAGE_BYTES + 1
    parts = [_piece_heads(data[a : a + _PIECE + PASSAGE_BYTES - 1], offsets, a) for a in range(0, n, _PIECE)]
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(c) for c in zip(none, *parts, strict=True))


def _piece_heads(data: np.ndarray, offsets: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`suffix_heads` for the strings of a piece that begins at ``first``."""
    at = np.arange(len(data) - HEAD_BYTES + 1)
    hashes = mix(window_hashes(data, at, at + HEAD_BYTES, BYTE_BASE))
    # The low half says where the smallest hash stands.  Of equal ones it is the leftmost, so equal strings
    # that overlap, as in a text that repeats a short phrase, still have heads of their own.
    low = np.uint64((1 << 32) - 1)
    least = sliding_min((hashes & ~low) | at.astype(np.uint64), _SPAN)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[offsets[(offsets >= first) & (offsets < first + len(least))] - first] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(least)) + first
    head = (least[starts] & low).astype(np.int64)
    starts += first
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(ends, offsets[text + 1] - PASSAGE_BYTES + 1)
    inside = ends > starts
    starts, ends, text, head = starts[inside], ends[inside], text[inside], head[inside]
    lead = (data[head].astype(np.uint64) << np.uint64(56)) | (data[head + 1].astype(np.uint64) << np.uint64(48)) | (data[head + 2].astype(np.uint64) << np.uint64(40))
    return text, starts, ends - starts, lead | (hashes[head] >> np.uint64(24))


def _grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the keys, last one first, and where in it a new value of the last key begins."""
    order = np.lexsort(keys)
    return order, np.flatnonzero(np.append(True, np.diff(keys[-1][order]) != 0)) if len(order) else np.empty(0, np.int64)


# Stands for a missing id: with ids that are never null, every join can use the same shuffle of the texts.
_NO_ID = -(1 << 63)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _buckets(texts: DataFrame, n: int) -> Buckets:
    """About ``n`` buckets, from keys that cut the heads of a sample of documents into equal ranges."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"], _SLICE):
                yield pa.RecordBatch.from_arrays([pa.array(suffix_heads(data, offsets)[3].view(np.int64))], ["key"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(256)) == 0).mapInArrow(tidy(keys), "key long")
    found = np.sort(sample.orderBy(F.xxhash64("key")).limit(SAMPLED_HEADS).toArrow()["key"].to_numpy().view(np.uint64))
    ranges = min(n, MAX_SPLITTERS)
    return Buckets(found[np.linspace(0, len(found) - 1, ranges + 1).astype(int)[1:-1]] if len(found) else found, -(-n // ranges))


HEADS = "bucket int, known boolean, keys binary, docs binary, counts binary"


def _packed_heads(buckets: Buckets, key: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One entry a key with its count, and for keys that a task has more than once a note to all their documents."""
    order, firsts = _grouped(doc, key)
    key, doc = key[order], doc[order]
    count = np.diff(np.append(firsts, len(key)))
    again = np.repeat(count > 1, count)
    sole, sole_doc = key[firsts], doc[firsts]
    bucket = buckets.of(sole)
    order = np.argsort(bucket, kind="stable")
    bucket, sole, sole_doc, count = bucket[order], sole[order], sole_doc[order], count[order]
    rows = [(int(bucket[a]), False, sole[a:b], sole_doc[a:b], count[a:b]) for a, b in _runs(bucket)]
    if again.any():
        rows.append((int(key[again][0] % np.uint64(len(buckets))), True, key[again], doc[again], count[:0]))
    columns = zip(*((b, k, *(x.astype("<i8", copy=False).tobytes() if x.dtype != np.uint64 else x.tobytes() for x in rest)) for b, k, *rest in rows), strict=True)
    if rows:
        types = pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "known", "keys", "docs", "counts"])


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(values, prepend=-1, append=-1)) if len(values) else []
    yield from zip(edges[:-1], edges[1:], strict=True)


def _shared_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, key`` of heads that occur more than once, and ``key, n`` without a document for hot ones."""

    def rows(doc: np.ndarray | None, key: np.ndarray, n: np.ndarray | None) -> pa.RecordBatch:
        none = pa.nulls(len(key), pa.int64())
        return pa.RecordBatch.from_arrays([none if doc is None else pa.array(doc), pa.array(key.view(np.int64)), none if n is None else pa.array(n)], ["doc_id", "key", "n"])

    for held in _by_bucket(batches):
        for row in held:
            if row["known"]:
                yield rows(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["keys"], np.uint64), None)
        key, doc, count = (np.frombuffer(b"".join(r[c] for r in held if not r["known"]), t) for c, t in (("keys", np.uint64), ("docs", np.int64), ("counts", np.int64)))
        if not len(key):
            continue
        order, firsts = _grouped(key)
        key, doc, count = key[order], doc[order], count[order]
        total = np.add.reduceat(count, firsts)
        entries = np.diff(np.append(firsts, len(key)))
        again = np.repeat(total > 1, entries) & (count == 1)  # tasks with more know already
        yield rows(doc[again], key[again], None)
        hot = total >= HOT_COUNT
        if hot.any():
            yield rows(None, key[firsts][hot], total[hot])


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one bucket after another, from rows in order of their buckets."""
    rows = (row for batch in batches for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist())
    for _, held in groupby(rows, lambda row: row["bucket"]):
        yield list(held)


STRINGS = "bucket int, docs binary, starts binary, sizes binary, keys binary, contexts binary, lead binary, rest binary"


def _big_endian(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start as a number."""
    value = np.zeros(len(starts), np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | data[starts + i]
    return value


def _string_keys(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of 100-byte strings: the leading eight bytes, then a fingerprint of the rest."""
    return _big_endian(data, starts), mix(window_hashes(data, starts + 8, starts + PASSAGE_BYTES, BYTE_BASE))


def _later_copies(lead: np.ndarray, rest: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings by their keys and place; returns which have an equal one before, and which are the first of their kind."""
    order = np.lexsort((start, doc, rest, lead))
    a, b, doc, start = lead[order], rest[order], doc[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    later, sole = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = (doc != doc[first]) | (start != start[first])
    sole[order] = new
    return later, sole


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that begin at ``starts``, and the range of each."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def _found(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(start + size + PASSAGE_BYTES - 1)], ["doc_id", "start", "end"])


def _by_head(rows: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, starts, numbers and bytes of the strings of a bucket, a few heads at a time."""
    if not rows:
        return
    doc, start, size, key = (np.frombuffer(b"".join(r[c] for r in rows), np.int64) for c in ("docs", "starts", "sizes", "keys"))
    data = np.frombuffer(b"".join(r["contexts"] for r in rows), np.uint8)
    length = size + PASSAGE_BYTES - 1
    begins = np.cumsum(length) - length
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=key[order[0]] - 1))
    share = (np.cumsum(length[order]) - length[order])[new] // SORTED_BYTES
    cuts = new[np.flatnonzero(np.diff(share, prepend=-1))]
    for part in np.split(order, cuts[1:]):
        yield doc[part], start[part], size[part], data[_expanded(begins[part], length[part])[0]]


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges covered by strings with an equal one before, from all strings of some buckets."""
    for held in _by_bucket(batches):
        if held[0]["bucket"] < 0:  # settled by the task that read the texts
            for row in held:
                yield _found(*(np.frombuffer(row[c], np.int64) for c in ("docs", "starts", "sizes")))
            continue
        around, singles = [r for r in held if not r["lead"]], [r for r in held if r["lead"]]
        for doc, start, size, data in _by_head(around):
            ends = np.cumsum(size + PASSAGE_BYTES - 1)
            begins = ends - size - PASSAGE_BYTES + 1
            # Equal surroundings are settled as a whole; only the first of each kind is searched string by string.
            later, new = _later_copies(window_hashes(data, begins, ends, BYTE_BASE), size.astype(np.uint64), doc, start)
            yield _found(doc[later], start[later], size[later])
            doc, start, size, begins = doc[new], start[new], size[new], begins[new]
            at, owner = _expanded(begins, size)
            place = start[owner] + at - begins[owner]
            later, _ = _later_copies(*_string_keys(data, at), doc[owner], place)
            yield _found(doc[owner][later], place[later], np.ones(int(later.sum()), np.int64))
        if singles:
            doc, start, lead, rest = (np.frombuffer(b"".join(r[c] for r in singles), t) for c, t in (("docs", np.int64), ("starts", np.int64), ("lead", np.uint64), ("rest", np.uint64)))
            later, _ = _later_copies(lead, rest, doc, start)
            yield _found(doc[later], start[later], np.ones(int(later.sum()), np.int64))


def _strings(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, wanted: pa.Array, buckets: Buckets, hot: np.ndarray) -> list[tuple]:
    """What surrounds the wanted heads of some texts, in rows of :data:`STRINGS`; copies among these texts are settled here."""
    text, start, size, key = suffix_heads(data, offsets)
    owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()).astype(np.uint64)
    asked = mix(wanted.flatten().to_numpy().view(np.uint64) ^ mix(owner))
    take = np.isin(mix(key ^ mix(text.astype(np.uint64))), asked)
    text, start, size, key = text[take], start[take], size[take], key[take]
    rows: list[tuple] = []
    empty = np.empty(0, np.int64)

    def add(bucket: int, doc: np.ndarray, place: np.ndarray, size: np.ndarray, key: np.ndarray = empty, context: np.ndarray = empty, lead: np.ndarray = empty, rest: np.ndarray = empty) -> None:
        rows.append((bucket, *(x.tobytes() for x in (doc, place, size, key, context, lead, rest))))

    def settle(doc: np.ndarray, place: np.ndarray, size: np.ndarray) -> None:
        if len(doc):
            add(-1 - int(doc[0] % len(buckets)), doc, place, size)

    many = np.isin(key, hot)
    at, of = _expanded(start[many], size[many])
    doc, place = docs[text[many]][of], at - offsets[text[many]][of]
    lead, rest = _string_keys(data, at)
    later, first = _later_copies(lead, rest, doc, place)
    settle(doc[later], place[later], np.ones(int(later.sum()), np.int64))
    doc, place, lead, rest = doc[first], place[first], lead[first], rest[first]
    bucket = (rest % np.uint64(len(buckets))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for a, b in _runs(bucket[order]):
        part = order[a:b]
        add(int(bucket[part[0]]), doc[part], place[part], empty, empty, empty, lead[part], rest[part])

    text, start, size, key = text[~many], start[~many], size[~many], key[~many]
    doc, place = docs[text], start - offsets[text]
    later, first = _later_copies(window_hashes(data, start, start + size + PASSAGE_BYTES - 1, BYTE_BASE), size.astype(np.uint64), doc, place)
    settle(doc[later], place[later], size[later])
    bucket = buckets.of(key)
    order = np.lexsort((start, bucket))
    order = order[first[order]]
    for a, b in _runs(bucket[order]):
        part = order[a:b]
        add(int(bucket[part[0]]), doc[part], place[part], size[part], key[part], data[_expanded(start[part], size[part] + PASSAGE_BYTES - 1)[0]])
    return rows


def _joined(rows: list[tuple]) -> pa.RecordBatch:
    """One row for all rows of a bucket and kind, and one for all that is settled."""
    held: dict[tuple[int, bool], list[tuple]] = {}
    settled = min(row[0] for row in rows)
    for row in rows:
        held.setdefault((row[0] if row[0] >= 0 else settled, bool(row[6])), []).append(row[1:])
    columns = zip(*((bucket, *map(b"".join, zip(*parts, strict=True))) for (bucket, _), parts in held.items()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 7], strict=True)], ["bucket", "docs", "starts", "sizes", "keys", "contexts", "lead", "rest"])


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges covered by 100-byte strings that begin earlier too, in pieces that may overlap.

    Earlier means in a document with a smaller id, or further up in the same one.
    """
    texts = _texts(documents)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)
    buckets = _buckets(texts, max(2 * tasks, size // BUCKET_BYTES))

    def dealt(packed: DataFrame) -> DataFrame:
        return packed.repartitionById(tasks, F.pmod("bucket", F.lit(tasks))).sortWithinPartitions("bucket")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs, n = [], [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for a, _, data, offsets in text_slices(batch["text"], _SLICE):
                text, _, _, key = suffix_heads(data, offsets)
                keys.append(key)
                docs.append(ids[a + text])
                n += len(key)
            if n > HELD_HEADS:
                yield from _packed_heads(buckets, np.concatenate(keys), np.concatenate(docs))
                keys, docs, n = [], [], 0
        if n:
            yield from _packed_heads(buckets, np.concatenate(keys), np.concatenate(docs))

    shared = stage(dealt(texts.mapInArrow(tidy(heads), HEADS)).mapInArrow(tidy(_shared_heads), "doc_id long, key long, n long"), "shared-heads")
    hot = np.sort(shared.where("doc_id is null").orderBy(F.desc("n")).limit(MAX_HOT_HEADS).select("key").toArrow()["key"].to_numpy().view(np.uint64))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n = [], 0
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"], 2 * _SLICE):
                new = _strings(data, offsets, batch["doc_id"][a:b].to_numpy(), batch["keys"][a:b], buckets, hot)
                rows += new
                n += sum(map(len, chain.from_iterable(row[1:] for row in new)))
                if n > HELD_BYTES:
                    yield _joined(rows)
                    rows, n = [], 0
        if rows:
            yield _joined(rows)

    wanted = shared.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    around = texts.join(wanted, "doc_id").mapInArrow(tidy(strings), STRINGS)
    return dealt(around).mapInArrow(tidy(_sorted_buckets), "doc_id long, start long, end long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    A byte goes if a 100-byte string of the same text covers it that begins earlier too; overlaps
    count, and all strings are judged on the texts as they are given.  ``spans`` lists the removed
    byte ranges, ``kept`` the bytes that stay.  Null texts are empty.  Rows that repeat a document
    hold the same place, so none of them is earlier than the others.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch["text"], 2 * _SLICE):
                rise = np.zeros(len(data) + 1, np.int32)
                for column, sign in (("starts", 1), ("ends", -1)):
                    places = batch[column][a:b].fill_null([])
                    owner = np.repeat(np.arange(b - a), places.value_lengths().to_numpy())
                    np.add.at(rise, places.flatten().to_numpy().astype(np.int64) + offsets[owner], sign)
                gone = np.cumsum(rise, dtype=np.int32, out=rise)[:-1] > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[1:-1] = gone[1:] != gone[:-1]
                edge[offsets] = True
                edges = np.flatnonzero(edge)
                spans = np.flatnonzero(gone[edges[:-1]]) if len(data) else edges[:0]
                starts, ends = edges[spans], edges[spans + 1] if len(spans) else edges[:0]
                text = np.searchsorted(offsets, starts, side="right") - 1
                pairs = pa.StructArray.from_arrays([pa.array(starts - offsets[text]), pa.array(ends - offsets[text])], ["start", "end"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)), pairs)
                limits = np.append(np.int32(0), np.cumsum(~gone, dtype=np.int32))[offsets]
                kept = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(limits), pa.py_buffer(data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(np.diff(offsets)), lists, kept], ["doc_id", "n_bytes", "spans", "kept"])

    ranges = repeated_ranges(documents).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    found = _texts(documents).join(ranges, "doc_id", "left").mapInArrow(tidy(cut), "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns, with repeated passages cut from ``text``.

    A character that a cut leaves incomplete goes too.  ``n_chars``, if there is one, is counted anew.
    """

    def readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(kept or b"").decode("utf-8", "ignore") for kept in batch["kept"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["id", "left"])

    left = remove_repeats(documents).select("doc_id", "kept").mapInArrow(tidy(readable), "id long, left string")
    about = documents.drop("text").dropDuplicates(["doc_id"])
    found = left.join(about, F.col("id").eqNullSafe(about["doc_id"])).withColumn("text", F.col("left"))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return found.select(*documents.columns)


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from each document, and a digest of what stays."""
    cleaned = remove_repeats(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
