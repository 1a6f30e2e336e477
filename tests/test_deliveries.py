"""CSV deliveries: any column order, quoting and line end give the same rows."""

from datetime import datetime

import pytest

from gridcast.plans import deliveries as dv

SOURCES = {"gas": "generation_fossil_gas", "solar": "generation_solar"}
MEASURES = ["total_load_actual", "price_actual", "price_day_ahead", *SOURCES.values()]
SCHEMA = "delivery_id long, area_code string, file_name string, delivered_at timestamp, content string"
T0 = datetime(2022, 1, 1)

# Files made up for the tests; some of their lines are broken on purpose.
PLAIN = "time,generation fossil gas,total load actual,price actual\n2022-01-01 01:00:00+01:00,5,100,7.5\n2022-01-01 02:00:00+01:00,,nan,8\n2022-01-01 03:00:00+01:00,9,300,x\n"
QUOTED = '"price actual","time","total load actual","generation fossil gas"\r\n"7.5","2022-01-01T01:00:00+01:00","100","5"\r\n"8","2022-01-01 02:00:00+01:00","",""\r\n"","2022-01-01 03:00:00+01:00","300","9"'


def lines(spark, *files):
    rows = [(i, "A", f"f{i}.csv", T0.replace(hour=day), content) for i, (day, content) in enumerate(files)]
    return dv.delivered_lines(spark.createDataFrame(rows, SCHEMA), MEASURES)


@pytest.mark.parametrize("content", [PLAIN, QUOTED])
def test_layout_of_a_file_does_not_matter(spark, content):
    got = dv.hourly_records(lines(spark, (1, content)), SOURCES).orderBy("ts").collect()
    assert [(r.ts.hour, r.total_load_actual, r.price_actual, r.price_day_ahead, r.generation) for r in got] == [
        (0, 100.0, 7.5, None, {"gas": 5.0, "solar": None}),
        (1, 200.0, 8.0, None, {"gas": 7.0, "solar": None}),
        (2, 300.0, 8.0, None, {"gas": 9.0, "solar": None}),
    ]


def test_latest_line_counts_whole_and_broken_ones_are_quarantined(spark):
    again = "time,total load actual\n2022-01-01 01:00:00+01:00,1\n2022-01-01T00:00:00Z,2\n2022-01-01 02:00,3,4\nsoon,5\n\n2022-01-01 03:0"
    found = lines(spark, (3, again), (1, PLAIN), (2, ""), (2, None))
    hour = dv.counting_lines(found, MEASURES).where("hour(ts) = 0").first()
    assert (hour.total_load_actual, hour.price_actual) == (2.0, None)
    assert sorted((r.delivery_id, r.line, r.reason, r.text) for r in dv.quarantined(found).collect() if r.text) == [
        (0, 4, "field_count", "2022-01-01 02:00,3,4"), (0, 5, "bad_time", "soon,5"), (0, 7, "field_count", "2022-01-01 03:0"),
    ]
    assert dv.quarantined(found).where("reason = 'no_header'").count() == 2


def test_corrections_replace_stored_values_once(spark):
    demand = spark.createDataFrame([("A", T0, 100.0, 7.0, 3.0)], "area_code string, ts timestamp, total_load_actual double, price_actual double, price_day_ahead double")
    generation = spark.createDataFrame([("A", T0, 1, "gas", None), ("A", T0, 2, "solar", 4.0)], "area_code string, ts timestamp, source_id int, source_name string, generation_mw double")
    found = lines(spark, (1, PLAIN))
    changed = dv.corrections(found, SOURCES, demand, generation)
    rows = sorted((r.ts.hour, r.measure, r.old_value, r.new_value) for r in changed.collect())
    # The hour without a delivered load isn't added.
    assert rows == [(0, "gas", None, 5.0), (0, "price_actual", 7.0, 7.5), (2, "gas", None, 9.0), (2, "total_load_actual", None, 300.0)]
    demand, generation = dv.refreshed(changed, demand, generation)
    assert sorted(map(tuple, demand.collect()))[0] == ("A", T0, 100.0, 7.5, 3.0) and demand.count() == 2
    assert generation.where("source_id is null").count() == 0
    assert dv.corrections(found, SOURCES, demand, generation).count() == 0


def test_no_deliveries(spark):
    assert dv.hourly_records(lines(spark, (1, PLAIN)).limit(0), SOURCES).count() == 0
