"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

A code table is built from the counts of all ids.  Documents are coded in order of their ids; each
block has the bit offset of every 128th token, so a reader decodes many stretches of it at once with
one table look-up a token, or starts in the middle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.bytehash import text_slices
from gridcast.llm.staging import read, stage
from gridcast.llm.wordwise import WordwiseEncoder, byte_bpe_encoder, remembered, tokenizer_file

END_ID = 2
CHECKPOINT_TOKENS = 128
MAX_CODE_BITS = 16

BLOCKS = "part int, first long, n long, doc_ids array<long>, n_tokens binary, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """The best code length of each symbol, none above ``max_bits``; 0 for those with count 0.

    Package-merge: at each of ``max_bits`` levels pairs of the cheapest items join the symbols as
    new items, and a symbol's length is how often it is among the cheapest in the end.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, items = [], np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, items])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        merged = merged[by_weight]
        items = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Canonical codes: shorter ones first, equal lengths in order of their ids."""

    lengths: np.ndarray

    @property
    def max_bits(self) -> int:
        return int(self.lengths.max(initial=1))

    def _order(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in order of their codes, and where each code's span of ``max_bits``-bit numbers begins and how long it is."""
        order = np.argsort(self.lengths, kind="stable")
        order = order[self.lengths[order] > 0]
        span = np.int64(1) << (self.max_bits - self.lengths[order].astype(np.int64))
        return order, np.cumsum(span) - span, span

    def codes(self) -> np.ndarray:
        order, first, span = self._order()
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[order] = first // span
        return codes

    def encode(self, ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Big-endian 32-bit words with the codes end to end, and the bit offset of every checkpoint."""
        length = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(length)
        begins = ends - length
        word = begins >> 5
        placed = codes[ids] << (64 - length - (begins & 31)).astype(np.uint64)  # in the word and the next
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(placed, first) if len(first) else placed
        out = np.zeros((int(ends[-1]) >> 5) + 3 if len(ends) else 2, np.uint64)
        out[word[first]] = sums >> np.uint64(32)
        out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4"), begins[::CHECKPOINT_TOKENS]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every ``max_bits``-bit number that a code can begin."""
        order, _, span = self._order()
        ids, lengths = (np.repeat(x, span) for x in (order.astype(np.uint32), self.lengths[order].astype(np.int64)))
        rest = (1 << self.max_bits) - len(ids)
        return np.pad(ids, (0, rest)), np.pad(lengths, (0, rest))

    @staticmethod
    def decode(bits: np.ndarray, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The ``n`` ids of a block, all stretches between checkpoints side by side."""
        ids, lengths = table
        width = np.uint64(64 - int(len(ids) - 1).bit_length()) if len(ids) > 1 else np.uint64(63)
        words = bits.astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = checkpoints.astype(np.int64)
        out = np.empty((len(at), CHECKPOINT_TOKENS), np.uint32)
        for i in range(CHECKPOINT_TOKENS):
            if i == n - CHECKPOINT_TOKENS * (len(at) - 1):  # the last stretch has ended
                at = at[:-1]
            seen = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> width
            out[: len(at), i] = ids[seen]
            at = at + lengths[seen]
        return out.ravel()[:n]


def _encoded(batches: Iterator[pa.RecordBatch], encoder: Callable[[], WordwiseEncoder], end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and each document's bounds, with the end id after every document."""
    encode = encoder().encode
    for batch in batches:
        for a, b, data, offsets in text_slices(batch["text"], 4 << 20):
            ids, bounds = encode(data, offsets)
            yield batch["doc_id"][a:b], np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def count_ids(documents: DataFrame, encoder: Callable[[], WordwiseEncoder], end_id: int = END_ID) -> np.ndarray:
    """How often each id occurs in the corpus; one number an id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_id + 1, np.int64)
        for _, ids, _ in _encoded(batches, encoder, end_id):
            part = np.bincount(ids, minlength=len(total))
            part[: len(total)] += total
            total = part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    sums = documents.select("doc_id", "text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(np.max(sums["id"], initial=end_id)) + 1, np.int64)
    counts[sums["id"].to_numpy()] = sums["n"].to_numpy()
    return counts


def write_token_archive(documents: DataFrame, encoder: Callable[[], WordwiseEncoder], end_id: int = END_ID) -> tuple[DataFrame, Codebook]:
    """Code every text (``doc_id``, ``text``) into blocks in ascending order of ``doc_id``.

    Returns the written blocks (:data:`BLOCKS`) and the code table.  Null texts are empty: they have
    the end id alone.  Rows without an id come first, rows that share one stand next to each other;
    extra columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    book = Codebook(code_lengths(count_ids(texts, encoder, end_id)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, first, part = book.codes(), 0, TaskContext.get().partitionId()
        for docs, ids, bounds in _encoded(batches, encoder, end_id):
            bits, checkpoints = book.encode(ids, codes)
            held = np.diff(bounds).astype("<i8"), checkpoints.astype("<u8"), bits
            listed = pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first]), pa.array([len(ids)]), listed, *(pa.array([x.tobytes()]) for x in held)], ["part", "first", "n", "doc_ids", "n_tokens", "checkpoints", "bits"])
            first += len(ids)

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stage(ordered.mapInArrow(write, BLOCKS), "token-archive"), book


def read_token_archive(blocks: DataFrame, book: Codebook) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the decoded ids.

    ``start`` counts the ids of all documents before, ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit numbers.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = book.table()
        for batch in batches:
            for row in batch.to_pylist():
                docs, sizes = pa.array(row["doc_ids"], pa.int64()), np.frombuffer(row["n_tokens"], "<i8")
                ids = book.decode(np.frombuffer(row["bits"], ">u4"), np.frombuffer(row["checkpoints"], "<u8"), row["n"], table)
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(np.full(len(docs), row["part"], np.int32)), docs, pa.array(row["first"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(load, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row a part of the archive: its ids come after those of all parts before.
    sizes = blocks.groupBy("part").agg(F.max(F.col("first") + F.col("n")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return documents.join(F.broadcast(starts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def archive_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, archive the ids and describe what is read back."""
    path = tokenizer_file("byte_bpe_50k.json")
    blocks, book = write_token_archive(read(spark, folder, "documents"), lambda: remembered(byte_bpe_encoder, path))
    return read_token_archive(blocks, book)
