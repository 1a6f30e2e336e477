"""Runs of hours across time blocks, filled weather, and the price effect of renewables."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.series import longest_run
from gridcast.plans import analysis, jobs

T0 = datetime(2022, 1, 1)


@pytest.mark.parametrize("block_hours", [1, 3, 720])
def test_longest_run_crosses_blocks_once(spark, rng, block_hours):
    rows, expected = [], {}
    for key, share in (("a", 0.8), ("b", 0.5), (None, 1.0), ("none", 0.0)):
        best = run = 0
        before = None
        for hour in np.flatnonzero(rng.random(200) < 0.9).tolist():
            on = bool(rng.random() < share)
            run = (run + 1 if before == hour - 1 else 1) if on else 0
            best, before = max(best, run), hour
            rows.append((key, T0 + timedelta(hours=hour), on))
        expected[key] = best
    df = spark.createDataFrame(rows, "k string, ts timestamp, f boolean")
    assert {r.k: r.longest_run for r in longest_run(df, "f", ["k"], "ts", block_hours).collect()} == expected


def test_filled_weather_of_a_city(spark):
    schema = "dt_iso string, city_name string, obs_id long, temp double, pressure double, humidity double, wind_speed double, clouds_all double"
    rows = [(f"2022-01-01 0{h}:00:00+00:00", " X\t", h, 280.0, p, 5.0, None, 0.0) for h, p in enumerate([1010.0, None, 1100.0, 1012.0])]
    got = analysis.weather_gap_report(spark.createDataFrame(rows, schema)).collect()
    # No wind was ever measured, so nothing could be filled in.
    assert [tuple(r) for r in got] == [("X", 4, 2, 2, 0, 2, 0, 0, 0)]


def test_gap_report_agrees_with_the_cleaned_weather(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    got = jobs.weather_gap_report_job(spark, sf0001)
    hours = wh.clean_weather.groupBy("city_name").agg(F.count("*").alias("n"))
    assert got.join(hours, "city_name").where("n = n_hours and n_filled >= longest_run").count() == hours.count() == got.count()


def test_merit_order_effect_has_every_area(spark, sf0001):
    areas = {r[0] for r in jobs.warehouse(spark, sf0001).raw.energy.select("area_code").distinct().collect()}
    assert {r.area_code for r in jobs.merit_order_effect_job(spark, sf0001).collect()} == areas


@pytest.mark.parametrize("tables", ["sf0001", "odd_root"])
def test_synced_documents_match_the_records(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = jobs.sync_document_store_job(spark, root)
    docs = jobs.documents_after_changes_job(spark, root)
    records = jobs.relational_records_after_changes_job(spark, root).join(docs.select("area_code").distinct(), "area_code", "left_semi")
    same = got.select("area_code", F.col("timestamp").alias("ts"), "demand.*")
    assert same.exceptAll(records).isEmpty() and records.select(same.columns).exceptAll(same).isEmpty()
    kept = got.join(docs.select("_id", F.to_json("generation").alias("g"), F.to_json("weather").alias("w")), "_id")
    assert kept.where(~F.to_json("generation").eqNullSafe(F.col("g")) | ~F.to_json("weather").eqNullSafe(F.col("w"))).isEmpty() and not kept.isEmpty()
    assert got.where("weather is null").join(docs, "_id", "left_anti").isEmpty()
