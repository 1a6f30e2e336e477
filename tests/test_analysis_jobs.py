"""Analyses on small made-up series whose answers can be worked out by hand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridcast.functions import to_utc
from gridcast.plans import analysis, changes, jobs

T0 = datetime(2022, 3, 1)


class Cleaned:
    """Just the cleaned series that an analysis reads."""

    def __init__(self, demand, generation=None):
        self.clean_demand, self.clean_generation = demand, generation


def demand(spark, loads, price=lambda i: 1.0):
    rows = [("A", T0 + timedelta(hours=i), v, price(i), None) for i, v in enumerate(loads)]
    return spark.createDataFrame(rows, "area_code string, ts timestamp, total_load_actual double, price_actual double, price_day_ahead double")


def test_a_measure_without_values_still_has_a_row(spark):
    got = {r["measure"]: r["n"] for r in analysis.describe_measures(Cleaned(demand(spark, [1.0, 2.0]))).collect()}
    assert got == {"total_load_actual": 2, "price_actual": 2, "price_day_ahead": 0}


def test_only_dated_text_is_an_instant(spark):
    texts = ["2022-03-01 10:00:00+01:00", "2022-03-01T10:00:00Z", "12:30", "T12:30", "2022", "text", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(to_utc("t").alias("u")).collect()
    assert [r["u"] and r["u"].hour for r in got] == [9, 10, None, None, None, None, None]


def test_hourly_profile_by_month(spark):
    got = analysis.hourly_profile_by_month(Cleaned(demand(spark, [10.0, 20.0] + [None] * 22 + [30.0]))).where("hour < 3").orderBy("hour").collect()
    assert [tuple(r) for r in got] == [("A", 3, 0, 2, 20.0), ("A", 3, 1, 1, 20.0), ("A", 3, 2, 1, None)]


def test_price_by_renewables_counts_every_pair(spark, sf0001):
    bins = jobs.price_by_renewables_bins_job(spark, sf0001).groupBy("area_code").agg(F.sum("n").alias("n"))
    pairs = jobs.renewables_price_correlation_job(spark, sf0001).where("n_pairs > 0")
    assert sorted(map(tuple, bins.collect())) == sorted((r["area_code"], r["n_pairs"]) for r in pairs.collect())


def test_published_forecast_errors(spark):
    columns = sorted({c for pair in analysis.PUBLISHED_FORECASTS.values() for c in pair})
    rows = [("A", f"2022-03-01 0{i}:00:00+00:00", *(f if c == "total_load_forecast" else a if c == "total_load_actual" else None for c in columns)) for i, (f, a) in enumerate([(110.0, 100.0), (90.0, 100.0), (5.0, 0.0), (float("nan"), 1.0)])]
    energy = spark.createDataFrame(rows, "area_code string, time string, " + ", ".join(f"{c} double" for c in columns))
    (r,) = analysis.published_forecast_errors(energy).collect()
    assert (r["measure"], r["month"], r["n"]) == ("load", T0, 3)
    assert (r["bias"], r["mae"], r["mape_pct"]) == pytest.approx((5 / 3, 25 / 3, 10.0))
