"""Batch scoring of supplied neural models with Arrow-batched inference.

Models are given as a ``make_predict_fn`` that builds a NumPy function from
batches of inputs to predictions; Spark ships it to the executors and calls
it on Arrow batches through ``predict_batch_udf``.  Inputs are scaled with
parameters fitted on training rows only, and outputs are unscaled with the
target's parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.plans.features import FEATURES, SEQUENCE_SIGNALS, TARGET


def dense_relu(layers: Sequence[tuple[np.ndarray, np.ndarray]]) -> Callable:
    """``make_predict_fn`` of a dense network: ReLU after every layer but the
    last, which is linear."""
    layers = [(np.asarray(w, dtype="float64"), np.asarray(b, dtype="float64")) for w, b in layers]

    def make():
        def predict(x: np.ndarray) -> np.ndarray:
            h = x.astype("float64")
            for i, (w, b) in enumerate(layers):
                h = h @ w + b
                if i < len(layers) - 1:
                    h = np.maximum(h, 0.0)
            return h[:, 0]

        return predict

    return make


def _layer(units: DataFrame, network: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Weights (inputs x units) and biases of every layer of a stored network."""
    rows = units.where(F.col("network") == network).orderBy("position").collect()
    layers = {r["layer"]: [u for u in rows if u["layer"] == r["layer"]] for r in rows}
    return {name: (np.array([u["weights"] for u in part]).T, np.array([u["bias"] for u in part])) for name, part in layers.items()}


def dense_layers(units: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of the stored dense network, in order."""
    layers = _layer(units, "dense")
    return [layers[name] for name in ("hidden_1", "hidden_2", "output")]


def lstm_weights(units: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The gates and the output of the stored recurrent network."""
    return _layer(units, "recurrent")


def score_dense(
    rows: DataFrame,
    make_predict_fn: Callable,
    scaling: dict[str, tuple[float, float]],
    features: Sequence[str] = FEATURES,
    batch_size: int = 4096,
) -> DataFrame:
    """Scale the features, score each Arrow batch with the supplied network and
    unscale its output to the target's units (column ``prediction``).  ``scaling``
    has the mean and deviation of every feature and of the target."""
    scaled = {c: (F.col(c) - F.lit(scaling[c][0])) / F.lit(scaling[c][1]) for c in features}
    target_mean, target_sd = scaling[TARGET]
    udf = predict_batch_udf(
        make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size, input_tensor_shapes=[[len(features)]]
    )
    out = rows.withColumn("_x", F.array(*[scaled[c] for c in features]))
    out = out.withColumn("_y", udf("_x"))
    return out.withColumn("prediction", F.col("_y") * F.lit(target_sd) + F.lit(target_mean)).drop("_x", "_y")


def lstm(weights: dict[str, tuple[np.ndarray, np.ndarray]]) -> Callable:
    """``make_predict_fn`` of a network with one layer of LSTM cells and a linear output."""

    def make():
        def predict(x: np.ndarray) -> np.ndarray:
            size = len(weights["cell"][1])
            state, cell = np.zeros((len(x), size)), np.zeros((len(x), size))
            for t in range(x.shape[1]):
                seen = np.concatenate([x[:, t], state], axis=1)
                total = {name: seen @ w + b for name, (w, b) in weights.items() if name != "output"}
                into, forget, out = (1 / (1 + np.exp(-total[f"{gate}_gate"])) for gate in ("input", "forget", "output"))
                cell = forget * cell + into * np.tanh(total["cell"])
                state = out * np.tanh(cell)
            w, b = weights["output"]
            return (state @ w + b)[:, 0]

        return predict

    return make


def score_sequences(
    windows: DataFrame,
    make_predict_fn: Callable,
    signal_mean: Sequence[float],
    signal_sd: Sequence[float],
    lookback: int = 24,
    batch_size: int = 2048,
) -> DataFrame:
    """Scale every step of each window with per-signal parameters, score the
    ``lookback x signals`` tensors with the supplied recurrent model and unscale
    the output with the first signal's (the load's) parameters."""
    mean = F.array(*[F.lit(float(m)) for m in signal_mean])
    sd = F.array(*[F.lit(float(s)) for s in signal_sd])
    scaled = F.transform(
        "window", lambda step: F.zip_with(F.zip_with(step, mean, lambda v, m: v - m), sd, lambda d, s: d / s)
    )
    n = len(signal_mean)
    udf = predict_batch_udf(
        make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size, input_tensor_shapes=[[lookback, n]]
    )
    out = windows.withColumn("_x", F.flatten(scaled)).withColumn("_y", udf("_x"))
    return out.withColumn("prediction", F.col("_y") * F.lit(float(signal_sd[0])) + F.lit(float(signal_mean[0]))).drop(
        "_x", "_y"
    )


def signal_scaling(rows: DataFrame, cutoff) -> tuple[list[float], list[float]]:
    """Mean and population deviation (1 when 0) of each signal over the rows before
    ``cutoff`` that have them all; ``rows`` holds the signals in ``_step``."""
    whole = rows.where((F.col("ts") < F.lit(cutoff)) & ~F.exists("_step", lambda v: v.isNull()))
    signals = range(len(SEQUENCE_SIGNALS))
    row = whole.agg(*[f(F.col("_step")[i]) for f in (F.avg, F.stddev_pop) for i in signals]).first()
    means, sds = row[: len(signals)], row[len(signals) :]
    return [m or 0.0 for m in means], [s or 1.0 for s in sds]
