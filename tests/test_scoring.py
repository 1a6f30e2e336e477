"""Stored networks, against their definition unit by unit."""

import math

import pytest

from gridcast.plans import features, jobs, scoring


@pytest.fixture(scope="module")
def units(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/network_units.parquet").collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["position"]):
        found.setdefault((r["network"], r["layer"]), []).append((r["bias"], r["weights"]))
    return found


def sums(layer, inputs):
    return [b + sum(w * x for w, x in zip(weights, inputs)) for b, weights in layer]


def test_dense_network(spark, sf0001, units):
    test = jobs.forecast_data(spark, sf0001)
    scale = {r["column_name"]: (r["mean"], r["sd"]) for r in features.scaler_stats(test.train).collect()}
    rows = {(r["area_code"], r["ts"]): r for r in test.test.collect()}
    scored = jobs.score_dense_network_job(spark, sf0001).collect()
    assert len(scored) == len(rows) > 0
    for r in scored[:20]:
        x = [(rows[r["area_code"], r["ts"]][f] - scale[f][0]) / scale[f][1] for f in features.FEATURES]
        for layer in ("hidden_1", "hidden_2"):
            x = [max(v, 0.0) for v in sums(units["dense", layer], x)]
        mean, sd = scale[features.TARGET]
        assert r["prediction"] == pytest.approx(sums(units["dense", "output"], x)[0] * sd + mean, rel=1e-5)


def test_recurrent_network(spark, sf0001, units):
    wh = jobs.warehouse(spark, sf0001)
    means, sds = scoring.signal_scaling(features.sequence_rows(wh), jobs.HOLDOUT_START)
    windows = {(r["area_code"], r["ts"]): r["window"] for r in features.sequence_windows(wh).collect()}
    scored = jobs.score_sequence_model_job(spark, sf0001).collect()
    assert scored and all(r["ts"] >= jobs.HOLDOUT_START.replace(tzinfo=None) for r in scored)
    net = {layer: part for (network, layer), part in units.items() if network == "recurrent"}
    sigmoid = lambda v: 1 / (1 + math.exp(-v))
    for r in scored[:5]:
        h, c = [0.0] * 32, [0.0] * 32
        for step in windows[r["area_code"], r["ts"]]:
            x = [(v - m) / s for v, m, s in zip(step, means, sds)] + h
            i, f, o = ([sigmoid(v) for v in sums(net[g], x)] for g in ("input_gate", "forget_gate", "output_gate"))
            g = [math.tanh(v) for v in sums(net["cell"], x)]
            c = [a * b + p * q for a, b, p, q in zip(f, c, i, g)]
            h = [a * math.tanh(b) for a, b in zip(o, c)]
        assert r["prediction"] == pytest.approx(sums(net["output"], h)[0] * sds[0] + means[0], rel=1e-5)
