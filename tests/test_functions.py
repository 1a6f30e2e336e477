from datetime import datetime

from pyspark.sql import functions as F

from gridcast.functions import calendar_features, instant_with_offset, round_half_even, round_half_up, strip, to_utc


def test_offsets_at_the_autumn_clock_change_are_distinct_instants(spark):
    df = spark.createDataFrame([("2015-10-25 02:00:00+02:00",), ("2015-10-25 02:00:00+01:00",), ("2015-10-25T02:00:00+01:00",), ("nonsense",)], "t string")
    got = [r[0] for r in df.select(to_utc("t")).collect()]
    assert got == [datetime(2015, 10, 25, 0), datetime(2015, 10, 25, 1), datetime(2015, 10, 25, 1), None]


def test_record_ids_need_an_offset(spark):
    df = spark.createDataFrame([("2022-08-07T16:00:00Z",), ("2022-08-07T16:00:00+01:00",), ("2022-08-07T16:00:00",), ("2022-08-07",)], "t string")
    got = [r[0] for r in df.select(instant_with_offset("t")).collect()]
    assert got == [datetime(2022, 8, 7, 16), datetime(2022, 8, 7, 15), None, None]


def test_strip_removes_tabs_and_spaces(spark):
    df = spark.createDataFrame([(" Bilbao",), ("\tBilbao \t",), ("Bilbao",)], "c string")
    assert {r[0] for r in df.select(strip("c")).collect()} == {"Bilbao"}


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "v double")
    assert [r[0] for r in df.select(round_half_up("v", 0)).collect()] == [3.0, 4.0, -3.0]
    assert [r[0] for r in df.select(round_half_even("v", 0)).collect()] == [2.0, 4.0, -2.0]


def test_calendar_features_in_utc(spark):
    df = spark.createDataFrame([(datetime(2018, 1, 6, 6),)], "ts timestamp")
    row = df.select(*[v.alias(k) for k, v in calendar_features("ts").items()]).collect()[0]
    assert row["is_weekend"] == 1
    assert abs(row["hour_sin"] - 1.0) < 1e-12
    assert abs(row["dow_cos"] - __import__("math").cos(2 * __import__("math").pi * 5 / 7)) < 1e-12
