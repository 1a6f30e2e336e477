import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import circulant_minhash as cm


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    least = {i: i for i, _ in rows}
    links = [(i, j) for n, (i, a) in enumerate(sets) for j, b in sets[:n] if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((i, len(s), least[i], least[i] == i) for i, s in sets)


@pytest.fixture
def rows(rng):
    """Made-up texts: chains of ever more edited copies, texts around a shared passage, copies and odd ones."""
    words = np.array([f"w{i}" for i in range(300)])
    passage, rows = rng.choice(words, 60).tolist(), []
    for size in (5, 15, 50, 150):
        for _ in range(5):
            text = rng.choice(words, size).tolist()
            for _ in range(10):
                rows.append(" ".join(text))
                text[int(rng.integers(size))] = str(rng.choice(words))
    rows += [" ".join([*rng.choice(words, int(rng.integers(1, 9))), *passage, *rng.choice(words, int(rng.integers(1, 9)))]) for _ in range(60)]
    rows += ["", None, " \n\t ", "one two", "ONE  two", "one two three", "É é x", "é é x", "long " * 50_000, rows[3], rows[3]]
    return [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("block_rows", [2_048, 20])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(cm, "BLOCK_ROWS", block_rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"component": F.lit("clash"), "band": F.lit(1)})
    assert sorted(tuple(r) for r in cm.near_copies(df).collect()) == brute(rows)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(2, "a b c d e"), (2, "a b c d e"), (1, "A b c d e"), (None, "a b c d e"), (None, "x"), (None, None)], "doc_id long, text string")
    found = [tuple(r) for r in cm.near_copies(df).collect()]
    assert sorted(found, key=str) == sorted([(2, 2, 1, False), (2, 2, 1, False), (1, 2, 1, True), (None, 2, 1, False), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert cm.near_copies(df.limit(0)).count() == 0


def test_signatures_estimate_similarity_and_parities_bound_it(rng):
    every = rng.integers(0, 1 << 63, 3_000).astype(np.uint64)
    a, b = np.unique(every[:2_000]), np.unique(every[500:2_500])  # 1,500 of 2,500 are shared
    bounds = np.array([0, len(a), len(a) + len(b)])
    both = np.concatenate([a, b])
    rows = cm.signature(both, bounds, 2_000)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.05
    x, y = cm.parities(both, bounds).view(np.uint64)
    assert cm.may_link(x[None], y[None], np.array([len(a)]), np.array([len(b)]))[1][0] <= 1_000


def test_held_back_pairs_are_compared_later(rng):
    ids = np.arange(6)
    component = np.array([0, 0, 0, 3, 3, 3])
    odd = np.zeros((6, cm.PARITY_BITS // 64), np.uint64)
    one = [np.concatenate(c) for c in zip(*cm._pairs_across(ids, component, ids * 0, ids * 0 + 9, odd, False, 1))]
    assert len(one[0]) == 3 and one[2].all()
    every = [np.concatenate(c) for c in zip(*cm._pairs_across(ids, component, ids * 0, ids * 0 + 9, odd, False, 3))]
    assert len(every[0]) == 9 and not every[2].any()
