"""Relational and nested shapes agree, and reshaping round-trips."""

from pyspark.sql import functions as F

from gridcast.plans import analysis, documents, jobs
from gridcast.plans.warehouse import Warehouse, load_warehouse
from gridcast.plans.inputs import GridTables

from conftest import assert_same_rows


def test_generation_wide_unpivots_back_to_the_long_table(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    wide = analysis.generation_wide(wh)
    names = analysis.source_names(wh)
    back = wide.unpivot(["area_code", "ts"], names, "source_name", "generation_mw")
    assert_same_rows(back.toPandas(), wh.clean_generation.toPandas(), ["area_code", "ts", "source_name"])


def test_documents_nest_the_flat_tables(spark, sf0001):
    wh = jobs.warehouse(spark, sf0001)
    docs = wh.documents
    assert docs.count() == wh.demand.count()
    entries = documents.unnest_weather(docs).select(
        "area_code", F.col("timestamp").alias("ts"), F.col("city").alias("city_name"), "temp"
    )
    flat = wh.clean_weather.join(wh.city_areas, "city_name").join(wh.demand_keys, ["area_code", "ts"], "left_semi")
    assert_same_rows(entries.toPandas(), flat.select("area_code", "ts", "city_name", "temp").toPandas(), ["area_code", "ts", "city_name"])
    gen = docs.select("area_code", F.col("timestamp").alias("ts"), F.explode("generation").alias("source_name", "generation_mw"))
    long = wh.clean_generation.join(wh.demand_keys, ["area_code", "ts"], "left_semi")
    assert_same_rows(gen.toPandas(), long.toPandas(), ["area_code", "ts", "source_name"])
    empty = docs.where(F.size("weather") == 0).count()
    assert empty >= 0


def test_load_warehouse_counts_and_rerun(spark, odd_root, tmp_path):
    raw = GridTables(spark, odd_root)
    counts = {r["table_name"]: r["row_count"] for r in load_warehouse(raw, str(tmp_path)).collect()}
    again = {r["table_name"]: r["row_count"] for r in load_warehouse(raw, str(tmp_path)).collect()}
    assert counts == again
    wh = Warehouse(raw)
    assert counts["sources"] == 14
    assert counts["demand"] == wh.demand.count()
    assert counts["generation"] == 14 * counts["demand"]
    assert counts["documents"] == counts["demand"]
    assert counts["quarantine"] == wh.quarantine.count()
    assert counts["weather_observations"] + wh.violations.where("table_name = 'weather'").count() == wh.clean_weather.count()


def test_latest_snapshot_does_not_fan_out(spark):
    from datetime import datetime

    ts = datetime(2022, 1, 1)
    spark_rows = spark.createDataFrame
    # one hour: temperatures 10 and 20, generation 100, 200 and 300
    demand = spark_rows([("A", ts, 500.0, 50.0, 40.0)], "area_code string, ts timestamp, total_load_actual double, price_actual double, price_day_ahead double")
    weather = spark_rows([("A", ts, 10.0), ("A", ts, 20.0)], "area_code string, ts timestamp, temp double")
    generation = spark_rows([("A", ts, v) for v in (100.0, 200.0, 300.0)], "area_code string, ts timestamp, generation_mw double")

    class Stub:
        pass

    wh = Stub()
    wh.demand, wh.weather_observations, wh.generation = demand, weather, generation
    from gridcast.plans import relational

    row = relational.latest_snapshot(wh).collect()[0]
    assert (row["avg_temp_c"], row["total_generation_mw"]) == (15.0, 600.0)
    assert relational.latest_snapshot(wh, fanout=True).collect()[0]["total_generation_mw"] == 1200.0
