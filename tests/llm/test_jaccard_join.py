import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import jaccard_join as jj


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and 100 * len(a & b) >= 75 * len(a | b) and b:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets)


@pytest.fixture
def rows(rng):
    """Made-up texts: chains of ever more edited copies, texts around a shared passage, copies and odd ones."""
    words = np.array([f"w{i}" for i in range(400)])
    passage, rows = rng.choice(words, 40).tolist(), []
    for size in (6, 12, 60, 200):
        for _ in range(6):
            text = rng.choice(words, size).tolist()
            for _ in range(9):
                rows.append(" ".join(text))
                text[int(rng.integers(size))] = str(rng.choice(words))
    rows += [" ".join([*rng.choice(words, 10), *passage, *rng.choice(words, int(rng.integers(3, 12)))]) for _ in range(60)]
    rows += ["", None, " \n\t ", "one two", "ONE  two", "one two three", "É é x", "é é x", "long " * 50_000, rows[3], rows[3]]
    return [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("block_rows", [2_048, 20])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(jj, "BLOCK_ROWS", block_rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"component": F.lit("clash"), "band": F.lit(1)})
    got = jj.similar_documents(df).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in jj.similar_documents(df).orderBy("doc_id").collect()] == [(1, 2, 1), (2, 2, 1), (2, 2, 1)]
    assert jj.similar_documents(df.limit(0)).count() == 0


def test_the_tree_finds_every_point_that_may_overlap_enough(rng):
    base = rng.integers(0, 4, (40, 16))
    points = np.concatenate([base, base + (rng.random((40, 16)) < 0.1), rng.integers(0, 9, (90, 16))])
    tree, sizes = jj.CountTree(points), points.sum(axis=1)
    for point, size in zip(points, sizes):
        enough = jj.overlap_enough(np.minimum(points, point).sum(axis=1), sizes, size)
        assert set(np.flatnonzero(enough)) == set(tree.candidates(point).tolist())
