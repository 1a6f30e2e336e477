"""Profiles and sketches of the exports against plain pandas over the same tables."""

import numpy as np
import pandas as pd
import pytest

from gridcast.plans import jobs


@pytest.fixture(scope="module", params=["sf0001", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_null_profile_counts_every_column(spark, root):
    got = {(r.table_name, r.column_name): (r.n_present, r.n_missing) for r in jobs.null_profile_job(spark, root).collect()}
    expected = {}
    for table in ("energy_hourly", "weather_hourly"):
        raw = pd.read_parquet(f"{root}/{table}.parquet")
        expected |= {(table, c): (int(raw[c].notna().sum()), int(raw[c].isna().sum())) for c in raw}
    assert got == expected


def test_latest_document_is_the_newest(spark, root):
    docs = pd.read_parquet(f"{root}/hourly_documents.parquet", columns=["_id", "area_code", "timestamp"])
    newest = docs.sort_values(["timestamp", "_id"], ascending=[False, True]).groupby("area_code").first()
    got = jobs.latest_document_job(spark, root)
    assert "weather" in got.columns
    assert {r.area_code: r._id for r in got.select("area_code", "_id").collect()} == newest["_id"].to_dict()


def test_moving_means_take_out_volatility(spark, root):
    loads = jobs.regularize_hourly_job(spark, root).toPandas()
    start, end = (pd.Timestamp(t) for t in jobs.VOLATILITY_SLICE)
    ts = loads.ts.dt.tz_localize("UTC") if start.tzinfo else loads.ts
    loads = loads[(ts >= start) & (ts <= end)].sort_values("ts")
    got = {r.area_code: r for r in jobs.volatility_reduction_job(spark, root).collect()}
    assert got.keys() == set(loads.area_code)
    for area, rows in loads.groupby("area_code"):
        assert got[area].n_hours == len(rows)
        expected = 100 * (1 - rows.load.rolling(24).mean().std() / rows.load.std())
        if np.isnan(expected):
            assert got[area].pct is None
        else:
            assert got[area].pct == pytest.approx(expected, rel=1e-6)


def test_percentile_sketch_keeps_its_rank_error(spark, root):
    demand = jobs.clean_energy_demand_job(spark, root).toPandas().dropna(subset=["total_load_actual"])
    got = {r.area_code: r for r in jobs.approx_load_percentiles_job(spark, root).collect()}
    for area, loads in demand.groupby("area_code").total_load_actual:
        v = np.sort(loads.to_numpy())
        assert got[area].n == len(v)
        for p, found in ((0.5, got[area].p50), (0.9, got[area].p90), (0.99, got[area].p99)):
            below, to = np.searchsorted(v, found, "left"), np.searchsorted(v, found, "right")
            slack = len(v) / 10_000 + 1
            assert below - slack <= p * len(v) <= to + slack


def test_distinct_hours_are_close(spark, root):
    raw = pd.read_parquet(f"{root}/weather_hourly.parquet", columns=["dt_iso", "city_name"])
    raw = raw.assign(city=raw.city_name.str.strip(" \t"), hour=pd.to_datetime(raw.dt_iso, utc=True, format="ISO8601", errors="coerce").dt.floor("h"))
    exact = raw.groupby("city").agg(n=("city", "size"), hours=("hour", "nunique"))
    got = {r.city: r for r in jobs.approx_city_hour_counts_job(spark, root).collect()}
    assert got.keys() == set(exact.index)
    for city, row in exact.iterrows():
        assert got[city].n_rows == row.n
        assert abs(got[city].distinct_hours - row.hours) <= max(2, 0.05 * row.hours)
