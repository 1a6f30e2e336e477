"""Lagged correlations, errors of filled gaps, reserves and percentiles of spread-out groups."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from gridcast.operators.lags import gap_errors, lagged_correlation
from gridcast.plans import analysis, jobs

T0 = datetime(2022, 1, 1)


def series(spark, values):
    rows = [(k, T0 + timedelta(hours=i), None if v is None else float(v)) for k, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "k string, ts timestamp, v double")


def test_correlation_at_every_lag(spark, rng):
    long = rng.normal(20_000, 3_000, 5_000)  # three blocks of positions
    values = {"golden": [1, 2, 4, 10], "long": long, "flat": [7.1] * 50, "flat but the last": [7.1] * 9 + [8.0], "one": [1.0], "empty": [None] * 4, None: [1, 3, 2]}
    got = {(r.k, r.lag): (r.n_pairs, r.acf) for r in lagged_correlation(series(spark, values), "v", 30, ["k"], block_hours=100).collect()}
    assert len(got) == len(values) * 30
    assert got["golden", 1][0] == 3 and got["golden", 1][1] == pytest.approx(0.995871, abs=1e-6)
    assert got["golden", 4] == (0, None) and got["one", 1] == (0, None) and got["empty", 1] == (0, None)
    assert got["flat", 1] == (49, None) and got["flat but the last", 1] == (9, None)
    assert got[None, 1][0] == 2
    for lag in (1, 7, 30):
        assert got["long", lag][0] == 5_000 - lag
        assert got["long", lag][1] == pytest.approx(np.corrcoef(long[lag:], long[:-lag])[0, 1], abs=1e-12)


def test_errors_of_filled_gaps(spark, rng):
    walk = rng.normal(0, 10, 3_000).cumsum()
    walk[rng.random(3_000) < 0.01] = np.nan
    gaps, earlier = (1, 3, 6), 10
    values = {"square": [t * t for t in range(60)], "walk": [None if np.isnan(v) else v for v in walk], "short": range(12)}
    got = {(r.k, r.gap_hours): r for r in gap_errors(series(spark, values), "v", gaps, earlier, ["k"]).collect()}
    for g in gaps:
        assert got["square", g].mae_interpolated == pytest.approx((g + 1) * (g + 2) / 6)
        line, before = [], []
        for a in range(earlier - 1, len(walk) - g - 1):
            inside, week = walk[a + 1 : a + g + 1], walk[a + 1 - earlier : a + g + 1 - earlier]
            guess = np.interp(np.arange(1, g + 1), [0, g + 1], [walk[a], walk[a + g + 1]])
            if not np.isnan(np.concatenate([inside, week, guess])).any():
                line.append(np.abs(guess - inside).mean())
                before.append(np.abs(week - inside).mean())
        r = got["walk", g]
        assert r.n_gaps == len(line)
        assert (r.mae_interpolated, r.mae_earlier) == (pytest.approx(np.mean(line)), pytest.approx(np.mean(before)))
    assert got["short", 1].n_gaps == 1 and ("short", 3) not in got


def test_reserves_cover_the_stated_share(spark):
    columns = "total_load_forecast, forecast_solar_day_ahead, generation_solar, forecast_wind_onshore_day_ahead, generation_wind_onshore, total_load_actual"
    schema = "area_code string, time string, " + ", ".join(f"{c.strip()} double" for c in columns.split(","))

    def row(day, load, wind=0.0):
        return ("A", f"{T0 + timedelta(days=day)}+00:00", 0.0, 0.0, 0.0, 0.0, wind, load)

    rows = [row(d, float(d + 1)) for d in range(20)] + [row(20, None), row(21, 500.0, float("nan"))]
    rows += [row(30, 19.0), row(31, 19.5), row(32, -1.0), row(33, 25.0, 10.0)]
    got = analysis.reserve_requirement(spark.createDataFrame(rows, schema), T0 + timedelta(days=30)).collect()
    assert [tuple(r) for r in got] == [("A", 0, 20, 19.0, 0.0, 4, 50.0)]


def test_gap_report_covers_the_areas(spark, sf0001):
    got = jobs.gap_filling_error_job(spark, sf0001).toPandas()
    assert set(got.gap_hours) <= {1, 3, 6, 12, 24, 48} and (got.n_gaps > 0).all()
    # Longer gaps are harder to bridge by a line; last week's load does not depend on their length.
    means = got.groupby("gap_hours").mae_interpolated.mean()
    assert means[1] < means[12]
