import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import decontamination as dc


def edited(rng, passage, edits, vocabulary):
    passage = list(passage)
    for _ in range(edits):
        at = int(rng.integers(len(passage)))
        kind = rng.integers(3)
        if kind == 0:
            passage[at] = str(rng.choice(vocabulary))
        elif kind == 1:
            del passage[at]
        else:
            passage.insert(at, str(rng.choice(vocabulary)))
    return passage


def test_edit_distance_to_a_part_of_a_text():
    item = np.array([1, 2, 3, 4, 5], np.uint64)
    texts = np.array([[9, 1, 2, 3, 4, 5, 9], [9, 1, 3, 4, 5, 9, 9], [1, 2, 7, 3, 4, 5, 9], [9, 9, 9, 9, 9, 9, 9]], np.uint64)
    edits, end = dc.best_matches(item, texts)
    assert edits.tolist() == [0, 1, 1, 5] and end[:3].tolist() == [6, 5, 6]


@pytest.mark.parametrize(("share", "recall"), [(0.0, 1.0), (0.1, 0.99), (0.2, 0.9), (0.25, 0.99)])
def test_recall_of_edited_passages(spark, rng, share, recall):
    # Made-up text in which a few words are as common as in real text.
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    chance = 1 / np.arange(1, 3001)
    chance /= chance.sum()
    items = [rng.choice(vocabulary, int(rng.integers(15, 60)), p=chance).tolist() for _ in range(40)]
    rows, planted = [], set()
    for doc in range(400):
        text = rng.choice(vocabulary, 200, p=chance).tolist()
        if doc % 2:
            item = int(rng.integers(len(items)))
            planted.add((doc, item))
            text[90:90] = edited(rng, items[item], int(share * len(items[item])), vocabulary)
        rows.append((doc, " ".join(text).upper() if doc % 3 else "\n".join(text)))
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in dc.benchmark_leaks(documents, benchmark).collect()}
    assert len(planted & set(found)) >= recall * len(planted)
    assert not set(found) - planted
    assert all(r.edits <= dc.MAX_EDITS * len(items[i]) for (_, i), r in found.items())


def test_short_items_are_always_found(spark, rng):
    # Made-up text.
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    items = [rng.choice(vocabulary, n).tolist() for n in range(5, 16) for _ in range(60)]
    rows = []
    for i, item in enumerate(items):
        for k, edits in enumerate((0, int(dc.MAX_EDITS * len(item)))):
            text = rng.choice(vocabulary, 40).tolist()
            text[20:20] = edited(rng, item, edits, vocabulary)
            rows.append((2 * i + k, " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {(doc, doc // 2) for doc in range(len(rows))}


def test_items_under_five_words_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Seven"), (2, "seven green"), (3, "seven green ships\tsail")], "item_id long, text string")
    texts = ["seven", "we saw SEVEN green\nships sail", "seven green ships sank", "sevens green ships sail", "green seven"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits, r.end_word) for r in dc.benchmark_leaks(documents, benchmark).collect())
    assert found == [(0, 1, 0, 1), (1, 1, 0, 3), (1, 2, 0, 4), (1, 3, 0, 6), (2, 1, 0, 1), (2, 2, 0, 2), (4, 1, 0, 2)]
    assert dc.without_leaks(documents, benchmark).count() == len(texts)
    assert {r.doc_id for r in dc.without_leaks(documents, benchmark, min_words=4).collect()} == {0, 2, 3, 4}


@pytest.mark.parametrize("n_words", [16, 19, 24, 40])
def test_walks_meet_after_evenly_spread_edits(rng, n_words):
    missed = 0
    for _ in range(2000):
        item = rng.integers(1, 1 << 63, n_words).astype(np.uint64)
        allowed = int(dc.MAX_EDITS * n_words)
        text = item.copy()
        text[np.linspace(0, n_words - 1, allowed + 2).round().astype(int)[1:-1]] = rng.integers(1, 1 << 63, allowed)
        keys = [(dc.walk_keys(item, n), dc.walk_keys(text, n)[0]) for n in range(dc.WALKS)]
        missed += not any(np.isin(a[(last < n_words) & (last > np.arange(n_words))], b).any() for (a, last), b in keys)
    assert missed <= 2


def test_odd_rows(spark, monkeypatch):
    item = "one two three four five six seven eight"
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, item), (3, ""), (4, "too short"), (5, "nine ten eleven twelve thirteen")], "item_id long, text string")
    texts = [None, "", item, item + " nine", "word " * 100_000 + item, item, "x", "one two three four", "a nine ten eleven twelve thirteen"]
    df = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for per_pass in (100, 1):
        monkeypatch.setattr(dc, "ITEMS_PER_PASS", per_pass)
        got = sorted((r.doc_id, r.item_id, r.edits) for r in dc.benchmark_leaks(df, benchmark).collect())
        assert got == [(1, 1, 0), (1, 1, 0), (2, 1, 0), (2, 1, 0), (4, 5, 0)]
    assert dc.benchmark_leaks(df.limit(0), benchmark).count() == 0
    assert dc.benchmark_leaks(df, benchmark.limit(0)).count() == 0
