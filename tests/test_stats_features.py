"""Statistics, features, folds and metrics on small hand-made inputs."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from gridcast.plans import features as feat

T0 = datetime(2018, 1, 1)


def frame(spark, values, key="a"):
    rows = [(key, T0 + timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_metrics_golden(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (400.0, 360.0)], "a double, p double")
    m = feat.regression_metrics(df, "a", "p").collect()[0]
    assert (m["mae"], m["rmse"], m["mape_pct"], m["r2"]) == (20.0, 24.5, 8.33, 0.9614)


@pytest.mark.parametrize("block", [None, 24])
def test_feature_frame_golden(spark, block):
    series = frame(spark, [float(i) for i in range(200)]).withColumnRenamed("k", "area_code").withColumnRenamed("v", feat.TARGET)
    out = {r["ts"]: r for r in feat.feature_frame(series, ["area_code"], block).collect()}
    r = out[datetime(2018, 1, 8, 0)]
    assert (r["load_lag1"], r["load_lag24"], r["load_lag168"], r["load_ma24"], r["load_ma168"]) == (167.0, 144.0, 0.0, 155.5, 83.5)
    assert out[datetime(2018, 1, 7, 23)]["load_ma168"] is None
    nxt = feat.next_hour_rows(series.select("area_code", "ts", feat.TARGET))
    f2 = {r["ts"]: r for r in feat.feature_frame(nxt, ["area_code"], block).collect()}
    r = f2[datetime(2018, 1, 9, 8)]
    assert r[feat.TARGET] is None
    assert (r["load_lag1"], r["load_lag24"], r["load_lag168"], r["load_ma24"], r["load_ma168"]) == (199.0, 176.0, 32.0, 187.5, 115.5)


def test_expanding_folds_golden(spark):
    rows = spark.createDataFrame([("a", T0 + timedelta(hours=i)) for i in range(10)], "area_code string, ts timestamp")
    folds = feat.expanding_folds(rows, 3)
    summary = {(r["fold"], r["role"]): (r["first_ts"], r["last_ts"], r["n_rows"]) for r in feat.fold_summary(rows, folds).collect()}

    def h(i):
        return T0 + timedelta(hours=i)

    assert summary[(1, "train")] == (h(0), h(3), 4) and summary[(1, "validate")] == (h(4), h(5), 2)
    assert summary[(2, "train")] == (h(0), h(5), 6) and summary[(2, "validate")] == (h(6), h(7), 2)
    assert summary[(3, "train")] == (h(0), h(7), 8) and summary[(3, "validate")] == (h(8), h(9), 2)


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (5.0,)], "x double")
    row = feat.scaler_stats(df, ["x"]).collect()[0]
    assert row["mean"] == 3.0 and abs(row["sd"] - math.sqrt(8 / 3)) < 1e-12
    const = feat.scaler_stats(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"]).collect()[0]
    assert const["sd"] == 1.0
