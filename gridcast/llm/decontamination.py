"""Find passages of a benchmark in a corpus, edited ones too.

A random walk embeds a sequence of words so that few edits change few of its symbols: at each step
the current word is put out, and its hash decides whether the walk moves on.  After an edit two walks
soon fall into step again.  Samples of the symbols are looked up in a table of the benchmark's own
walks, and for every hit the exact edit distance between the item and its place in the text decides.
Short items have too few walks for that; they are looked up by runs of words that no allowed number of
edits can all break.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.bytehash import WORD_BASE, give_back_memory, mix, text_slices, words
from gridcast.llm.staging import read

# An item is found where at most this share of its words was replaced, left out or put in.
MAX_EDITS = 0.25

# Walks start at every word, and each of the WALKS moves by other bits of the words' hashes.  Of its
# STEPS a sample looks at every other one.  For items longer than SHORT_ITEM_WORDS at least 99.9 % of
# the passages with MAX_EDITS agree in a sample, even if the edits are spread evenly.
WALKS, STEPS = 5, 7
SHORT_ITEM_WORDS = 15

# Items looked for in one pass over the corpus; they travel with the tasks.
ITEMS_PER_PASS = 20_000

# Shorter items are found word for word only, and are too short to tell a leak from chance.
MIN_EDITED_WORDS = 5

FILTER_BITS = 20


def allowed_edits(n_words: int) -> int:
    """How many edits a passage may be away from an item of ``n_words``."""
    return int(MAX_EDITS * n_words) if n_words >= MIN_EDITED_WORDS else 0


def run_length(n_words: int) -> int:
    """The words of the longest run that any allowed edits leave whole in an item of ``n_words``."""
    allowed = allowed_edits(n_words)
    return -(-(n_words - allowed) // (allowed + 1))


def walk_keys(hashes: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for the walk from every word, and the last word that it reads."""
    padded = np.concatenate([hashes, np.zeros(STEPS, np.uint64)])
    at, key = np.arange(len(hashes)), np.full(len(hashes), number, np.uint64)
    for step in range(STEPS):
        symbol, last = padded[at], at
        if step % 2 == 0:
            key = (key ^ symbol) * WORD_BASE
        at = at + ((symbol >> np.uint64(number * STEPS + step)) & np.uint64(1)).view(np.int64)
    return mix(key), last


def run_keys(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """One key for the run of ``length`` words from every word, and its last word."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    key = np.full(len(hashes), WALKS + length, np.uint64)
    for step in range(length):
        key = (key ^ padded[step : step + len(hashes)]) * WORD_BASE
    return mix(key), np.arange(len(hashes)) + length - 1


@dataclass
class ItemTable:
    """The words of the items and their keys, each with the item and the word it started from.

    ``kinds`` are the keys that a text needs: the function and its second argument.
    """

    ids: np.ndarray
    items: list[np.ndarray]
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    maybe: np.ndarray
    kinds: list[tuple[Callable, int]]

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> ItemTable:
        hashed = [words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0] for t in texts]
        keys, item, offset, used = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], set()
        for i, h in enumerate(hashed):
            if not len(h):
                continue
            kinds = [(run_keys, run_length(len(h)))] if len(h) <= SHORT_ITEM_WORDS else [(walk_keys, n) for n in range(WALKS)]
            used.update(kinds)
            for make, number in kinds:
                found, last = make(h, number)
                # A walk that stays on one word would meet every place of that word.
                inside = np.flatnonzero((last < len(h)) & ((last > np.arange(len(h))) | (make is run_keys)))
                keys.append(found[inside])
                item.append(np.full(len(inside), i))
                offset.append(inside)
        keys, item, offset = map(np.concatenate, (keys, item, offset))
        order = np.argsort(keys, kind="stable")
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[keys >> np.uint64(64 - FILTER_BITS)] = True
        return cls(np.array(ids, np.int64), hashed, keys[order], item[order], offset[order], maybe, list(used))

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and the words of a text where they may begin, each pair once."""
        found = [np.empty((0, 2), np.int64)]
        for make, number in self.kinds:
            keys, _ = make(hashes, number)
            at = np.flatnonzero(self.maybe[keys >> np.uint64(64 - FILTER_BITS)])
            low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
            n = high - low
            rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.column_stack([self.item[rows], np.repeat(at, n) - self.offset[rows]]))
        pairs = pd.DataFrame(np.concatenate(found)).drop_duplicates().to_numpy()
        return pairs[:, 0], pairs[:, 1]


def best_matches(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits between an item and any part of each row of ``texts``, and where that part ends."""
    column = np.arange(texts.shape[1] + 1)
    cost = np.zeros((len(texts), len(column)), np.int64)
    for i, word in enumerate(item):
        step = np.empty_like(cost)
        step[:, 0] = i + 1
        step[:, 1:] = np.minimum(cost[:, :-1] + (texts != word), cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - column, axis=1) + column
    end = np.argmin(cost, axis=1)
    return cost[np.arange(len(cost)), end], end


def _leaks(table: ItemTable, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(text, item, edits, end word)`` of the best place of each item in each text."""
    hashes, _, _, bounds = words(data, offsets)
    item, start = table.candidates(hashes)
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    firsts = np.flatnonzero(np.diff(item, prepend=-1))
    for i, begins in zip(item[firsts].tolist(), np.split(start, firsts[1:]), strict=False):
        wanted = table.items[i]
        allowed = allowed_edits(len(wanted))
        # Starts next to each other share a window.
        begins = begins[np.concatenate([[True], begins[1:] // (allowed + 1) != begins[:-1] // (allowed + 1)])] if allowed else begins
        width = len(wanted) + 4 * allowed + 1
        places = (begins - 2 * allowed)[:, None] + np.arange(width)
        anchor = np.clip(begins + len(wanted) // 2, 0, len(hashes) - 1)
        text = np.searchsorted(bounds, anchor, side="right") - 1
        outside = (places < bounds[text][:, None]) | (places >= bounds[text + 1][:, None])
        window = np.where(outside, np.uint64(0), hashes[np.clip(places, 0, len(hashes) - 1)])
        # Each edit costs an item one word at most, so enough words of a window must be the item's.
        known = np.zeros(1 << 16, bool)
        known[wanted & np.uint64(0xFFFF)] = True
        likely = np.flatnonzero(known[window & np.uint64(0xFFFF)].sum(axis=1) >= len(wanted) - allowed)
        text, places, window = text[likely], places[likely], window[likely]
        edits, end = best_matches(wanted, window)
        hit = np.flatnonzero(edits <= allowed)
        for k in hit[np.lexsort((edits[hit], text[hit]))]:
            yield int(text[k]), int(i), int(edits[k]), int(places[k, 0] + end[k] - bounds[text[k]])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, end_word`` for every document (``doc_id``, ``text``) and item (``item_id``, ``text``) in it.

    Words are compared in lower case.  Of several places of an item in a document the one with
    fewest edits is given; ``end_word`` counts the words up to its end.  Null texts are empty, and
    items of fewer than five words are found word for word only.  Rows that share an id count apart; extra
    columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().orderBy("item_id", "text").collect()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, edits int, end_word long"

    def search(part: list) -> DataFrame:
        table = ItemTable.build(*([r[i] for r in part] for i in range(2)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, _, data, offsets in text_slices(batch["text"], 1 << 20):
                    best: dict[tuple[int, int], tuple[int, int]] = {}
                    for text, item, edits, end in _leaks(table, data, offsets):
                        best[text, item] = min((edits, end), best.get((text, item), (edits, end)))
                    rows = [(batch["doc_id"][a + text].as_py(), int(table.ids[item]), *found) for (text, item), found in best.items()]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)], ["doc_id", "item_id", "edits", "end_word"])
            give_back_memory()

        return texts.mapInArrow(find, schema)

    found = search(items[:ITEMS_PER_PASS])
    for at in range(ITEMS_PER_PASS, len(items), ITEMS_PER_PASS):
        found = found.union(search(items[at : at + ITEMS_PER_PASS]))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_EDITED_WORDS) -> DataFrame:
    """The rows of ``documents``, all columns, whose text holds no item of the benchmark.

    Items of fewer than ``min_words`` words say nothing about a document: others write them too.
    """
    telling = benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= min_words)
    leaks = benchmark_leaks(documents, telling).select(F.col("doc_id").alias("id")).distinct()
    return documents.join(leaks, documents["doc_id"] == F.col("id"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the documents."""
    return benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
