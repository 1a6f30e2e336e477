import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import inner_product as ip

VECTORS = "vec_id long, vector array<double>, score string"


def brute(rows, queries, k):
    out = []
    for q, v in queries:
        found = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [10_000, 150])
def test_equals_brute_force(spark, rng, shard_rows):
    points = np.concatenate([rng.integers(-9, 9, (500, 6)), np.tile(rng.integers(-9, 9, 6), (200, 1))]).astype(float)
    rows = [(int(i), p.tolist()) for i, p in zip(rng.permutation(700) * 3, points)]
    rows += [(5000, [1.0, 2.0]), (5001, [])]
    queries = [r for r in rows if r[0] % 7 == 0]
    df = spark.createDataFrame([(*r, "clash") for r in rows + rows[:5] + [(None, [1.0])]], VECTORS)
    got = ip.top_inner_products(df, df.where("vec_id % 7 = 0"), 4, shard_rows, 40).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == brute(rows, queries, 4)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0], ""), (1, [-2.0], "")], VECTORS)
    assert [tuple(r) for r in ip.top_inner_products(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, -2)]
    assert ip.top_inner_products(df.limit(0), df).count() == 0
    assert ip.top_inner_products(df, df.limit(0)).count() == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    assert [r.vec_id for r in df.where(ip.usable(F.col("v"))).collect()] == [1, 6]
