"""Series operators on small hand-made inputs, and blocked plans against the
single-partition-per-key plans."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridcast.operators import series

T0 = datetime(2018, 1, 1)


def hours(spark, values, key="a", start=T0, offsets=None):
    offsets = offsets if offsets is not None else range(len(values))
    rows = [(key, start + timedelta(hours=h), v) for h, v in zip(offsets, values)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


@pytest.mark.parametrize("block", [None, 2, 720])
def test_time_and_position_interpolation(spark, block):
    df = hours(spark, [None, 10.0, None, 50.0, None], offsets=[0, 1, 2, 5, 6])
    by_time = series.interpolate(df, ["v"], ["k"], method="time", block_hours=block)
    by_pos = series.interpolate(df, ["v"], ["k"], method="position", block_hours=block)
    assert col(by_time, "v") == [10.0, 10.0, 20.0, 50.0, 50.0]
    assert col(by_pos, "v") == [10.0, 10.0, 30.0, 50.0, 50.0]


def test_all_null_series_stays_null_and_keys_never_mix(spark):
    a = hours(spark, [None, None], key="a")
    b = hours(spark, [5.0, None], key="b")
    out = series.interpolate(a.unionByName(b), ["v"], ["k"], block_hours=1)
    got = {(r["k"], r["ts"]): r["v"] for r in out.collect()}
    assert got[("a", T0)] is None and got[("a", T0 + timedelta(hours=1))] is None
    assert got[("b", T0 + timedelta(hours=1))] == 5.0


@pytest.mark.parametrize("block", [None, 1, 720])
def test_regularize_buckets_and_fills(spark, block):
    rows = [("a", T0 + timedelta(minutes=10), 10.0), ("a", T0 + timedelta(minutes=50), 20.0), ("a", T0 + timedelta(hours=3), 45.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    out = series.regularize(df, "v", ["k"], "ts", "load", block)
    assert col(out, "load") == [15.0, 25.0, 35.0, 45.0]
    assert col(out, "filled") == [False, True, True, False]


@pytest.mark.parametrize("block", [None, 1])
def test_rolling_mean_needs_every_value(spark, block):
    df = hours(spark, [1.0, 2.0, None, 4.0, 5.0])
    out = series.rolling_mean(df, "v", 2, ["k"], block_hours=block, name="ma")
    assert col(out, "ma") == [None, 1.5, None, None, 4.5]


def test_blocked_windows_equal_unblocked_on_random_series(spark):
    rng = random.Random(7)
    rows = []
    for key in ["a", "b", "c"]:
        t = T0
        for _ in range(400):
            t += timedelta(hours=rng.choice([1, 1, 1, 2, 5]))
            v = None if rng.random() < 0.2 else rng.uniform(0, 100)
            rows.append((key, t, v))
    # a hot key: many more rows than the others
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    for method in ("time", "position"):
        blocked = series.interpolate(df, ["v"], ["k"], method=method, block_hours=24).toPandas()
        plain = series.interpolate(df, ["v"], ["k"], method=method, block_hours=None).toPandas()
        m = blocked.merge(plain, on=["k", "ts"], suffixes=("_b", "_p"))
        assert len(m) == len(rows)
        assert ((m.v_b - m.v_p).abs().fillna(0) < 1e-9).all()

    def build(w):
        return {"lag3": F.lag("v", 3).over(w), "ma": series.full_mean("v", 4, w, shift=1)}

    blocked = series.positional_window(df, build, 4, ["k"], block_hours=24, block_rows=16).toPandas()
    plain = series.positional_window(df, build, 4, ["k"], block_hours=None).toPandas()
    m = blocked.merge(plain, on=["k", "ts"], suffixes=("_b", "_p"))
    assert len(m) == len(rows) == len(blocked)
    for c in ("lag3", "ma"):
        diff = (m[f"{c}_b"] - m[f"{c}_p"]).abs()
        assert (diff.fillna(0) < 1e-9).all()
        assert (m[f"{c}_b"].isna() == m[f"{c}_p"].isna()).all()


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("id", (F.col("id") * 7) % 5003)
    out = series.number_rows(df, "id", F.floor(F.col("id") / 100), "n")
    pdf = out.toPandas().sort_values("id")
    assert list(pdf["n"]) == list(range(1, 5001))


def test_hourly_grid_crosses_days(spark):
    spans = spark.createDataFrame([("a", T0 + timedelta(hours=20), T0 + timedelta(hours=30))], "k string, first_ts timestamp, last_ts timestamp")
    grid = series.hourly_grid(spans, ["k"])
    assert grid.count() == 11


def test_only_rows_with_a_gap_carry_known_points(spark):
    """Points on every row would make the sorts of a large table many times as large."""
    df = hours(spark, [1.0, None, 3.0, None]).withColumn("axis", F.unix_seconds("ts").cast("double"))
    for block in (None, 2):
        got = series.neighbours(df, ["v"], ["k"], axis="axis", block_hours=block, only_missing=True).orderBy("ts").collect()
        assert [(r["_prev_v"] and r["_prev_v"]["v"], r["_next_v"] and r["_next_v"]["v"]) for r in got] == [(None, None), (1.0, 3.0), (None, None), (3.0, None)]
