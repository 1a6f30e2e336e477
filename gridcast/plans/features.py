"""Forecasting inputs: the feature frame, training and test rows, scaling
parameters, expanding validation folds and holdout metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import calendar_features
from gridcast.functions.time import shift_hours
from gridcast.operators.series import (
    DEFAULT_BLOCK_HOURS,
    full_mean,
    number_rows,
    positional_window,
    with_position,
)
from gridcast.plans.analysis import analysis_table, regularize_hourly
from gridcast.plans.warehouse import Warehouse

TARGET = "total_load_actual"
# The twelve features of the next-hour model, in model order.
FEATURES = (
    "load_lag1",
    "load_lag24",
    "load_lag168",
    "load_ma24",
    "load_ma168",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)
# The seven signals of one step of a sequence window, in order.
SEQUENCE_SIGNALS = ("total_load_actual", "temp", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_weekend")
LOOKBACK = 168


def lag_features(w, value: str = TARGET) -> dict[str, Column]:
    """Lags 1, 24 and 168 and the complete means of the 24 and 168 rows before."""
    return {
        "load_lag1": F.lag(value, 1).over(w),
        "load_lag24": F.lag(value, 24).over(w),
        "load_lag168": F.lag(value, 168).over(w),
        "load_ma24": full_mean(value, 24, w, shift=1),
        "load_ma168": full_mean(value, 168, w, shift=1),
    }


def next_lag_features(loads: np.ndarray) -> dict[str, np.ndarray]:
    """:func:`lag_features` of the hour after the last column of ``loads``, which holds the
    ``LOOKBACK`` loads before it in each row, NaN where unknown."""

    def mean(n: int) -> np.ndarray:
        return np.cumsum(loads[:, -n:], axis=1)[:, -1] / n  # added in order, as Spark does

    lags = {f"load_lag{k}": loads[:, -k] for k in (1, 24, 168)}
    return lags | {f"load_ma{n}": mean(n) for n in (24, 168)}


def feature_frame(series: DataFrame, keys: Sequence[str] = ("area_code",), block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Features of every row of a regular hourly series ``(keys, ts, total_load_actual)``.

    Lags and shifted means are taken by position, so they equal hourly offsets
    on the gap-free grid.  Incomplete rows are kept with null features.
    """
    keys = list(keys)
    out = positional_window(series, lag_features, LOOKBACK, keys, "ts", block_hours)
    return out.withColumns(calendar_features("ts")).select(*keys, "ts", TARGET, *FEATURES)


def build_features(wh: Warehouse) -> DataFrame:
    """Per area, the feature frame of the regularised load."""

    def build():
        reg = regularize_hourly(wh).select("area_code", "ts", F.col("load").alias(TARGET))
        return feature_frame(reg, ["area_code"], wh.block_hours)

    return wh.reuse("features", build)


def complete(df: DataFrame, cols: Sequence[str] = (*FEATURES, TARGET)) -> DataFrame:
    """Rows with every named column present."""
    return df.dropna(subset=list(cols))


@dataclass(frozen=True)
class Split:
    """Pooled training rows (before ``cutoff``) and test rows (on or after it)."""

    train: DataFrame
    test: DataFrame
    cutoff: datetime


def split_by_time(features: DataFrame, cutoff: datetime) -> Split:
    rows = complete(features)
    return Split(rows.where(F.col("ts") < F.lit(cutoff)), rows.where(F.col("ts") >= F.lit(cutoff)), cutoff)


def scaler_stats(train: DataFrame, cols: Sequence[str] = (*FEATURES, TARGET)) -> DataFrame:
    """Per column: n, mean and population deviation (1 when it is 0)."""
    cols = list(cols)
    agg = train.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").alias("n"),
                F.col(f"m_{i}").alias("mean"),
                F.when(F.col(f"s_{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{i}")).alias("sd"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(entries))


@dataclass(frozen=True)
class Fold:
    """One expanding fold: train on ``ts < start``, validate ``start <= ts < end``
    (``end`` None means to the last time)."""

    fold: int
    start: datetime
    end: datetime | None

    def train(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("ts") < F.lit(self.start))

    def validate(self, rows: DataFrame) -> DataFrame:
        cond = F.col("ts") >= F.lit(self.start)
        if self.end is not None:
            cond = cond & (F.col("ts") < F.lit(self.end))
        return rows.where(cond)


def expanding_folds(train: DataFrame, n_splits: int = 3, block_hours: int = DEFAULT_BLOCK_HOURS) -> list[Fold]:
    """Cut training rows into ``n_splits`` expanding folds over their distinct times.

    With m distinct times ranked 0..m-1 and b = m // (n_splits + 1), fold f
    validates ranks ``[m - (n+1-f)b, m - (n-f)b)`` and trains on the ranks
    below.  Times are ranked without a single-partition window; only the fold
    boundary instants come back to the driver.
    """
    times = train.select("ts").distinct()
    ranked = number_rows(times, "ts", F.floor(F.unix_seconds("ts") / F.lit(block_hours * 3600)), "rank", start=0)
    m = times.count()
    b = m // (n_splits + 1)
    if b == 0:
        raise ValueError(f"{m} distinct training times are too few for {n_splits} folds")
    bounds = [m - (n_splits + 1 - f) * b for f in range(1, n_splits + 2)]
    wanted = sorted({r for r in bounds if r < m})
    at = {r["rank"]: r["ts"] for r in ranked.where(F.col("rank").isin(wanted)).select("rank", "ts").collect()}
    folds = []
    for f in range(1, n_splits + 1):
        lo, hi = bounds[f - 1], bounds[f]
        folds.append(Fold(f, at[lo], at[hi] if hi < m else None))
    return folds


def fold_summary(train: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Per fold and role: first and last time and row count."""
    parts = []
    for fd in folds:
        for role, rows in (("train", fd.train(train)), ("validate", fd.validate(train))):
            parts.append(
                rows.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(fd.fold).alias("fold"), F.lit(role).alias("role"), "first_ts", "last_ts", "n_rows")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def regression_metrics(df: DataFrame, actual: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """n, MAE and RMSE (1 place), MAPE % over non-zero actuals (2 places) and R²
    (4 places, null when the actuals do not vary), rounded half to even."""
    a, p = F.col(actual), F.col(prediction)
    err = a - p
    n = F.count(F.lit(1))
    sst = F.var_pop(a) * n
    sse = F.sum(err * err)
    out = df.groupBy(*by).agg(
        n.alias("n"),
        F.bround(F.avg(F.abs(err)), 1).alias("mae"),
        F.bround(F.sqrt(F.avg(err * err)), 1).alias("rmse"),
        F.bround(F.lit(100.0) * F.avg(F.when(a != 0, F.abs(err) / F.abs(a))), 2).alias("mape_pct"),
        F.bround(F.when(sst != 0, F.lit(1.0) - F.try_divide(sse, sst)), 4).alias("r2"),
    )
    return out


def persistence_baseline(wh: Warehouse, cutoff: datetime) -> DataFrame:
    """Per area, holdout accuracy of predicting the previous hour's load."""
    test = split_by_time(build_features(wh), cutoff).test
    return regression_metrics(test, TARGET, "load_lag1", ["area_code"])


def sequence_rows(wh: Warehouse, drop_first: int = LOOKBACK) -> DataFrame:
    """The rows that windows are cut from, with the seven signals in ``_step``: per
    area all but the first ``drop_first``."""
    calendar = build_features(wh).select("area_code", "ts", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos")
    rows = analysis_table(wh).select("area_code", "ts", TARGET, "temp").join(calendar, ["area_code", "ts"], "inner")
    rows = rows.withColumn("_step", F.array(*[F.col(c).cast("double") for c in SEQUENCE_SIGNALS]))
    return with_position(rows, ["area_code"], "ts", wh.block_hours, "_rank").where(F.col("_rank") >= drop_first).drop("_rank")


def sequence_windows(wh: Warehouse, lookback: int = 24, drop_first: int = LOOKBACK) -> DataFrame:
    """Per area, the previous ``lookback`` rows of the seven signals paired with
    the current load, after dropping each area's first ``drop_first`` rows.

    Windows with a null, or rows with a null target, are dropped.
    """
    def windows(w):
        return {"window": F.collect_list("_step").over(w.rowsBetween(-lookback, -1))}

    out = positional_window(sequence_rows(wh, drop_first), windows, lookback, ["area_code"], "ts", wh.block_hours)
    has_null = F.exists("window", lambda s: F.exists(s, lambda v: v.isNull()))
    out = out.where((F.size("window") == lookback) & ~has_null & F.col(TARGET).isNotNull())
    return out.select("area_code", "ts", "window", F.col(TARGET).alias("target"))


def next_hour_rows(history: DataFrame, keys: Sequence[str] = ("area_code",)) -> DataFrame:
    """One row per key at the hour after its latest row, with a null target."""
    keys = list(keys)
    nxt = history.groupBy(*keys).agg(F.max("ts").alias("ts")).withColumn("ts", shift_hours("ts", 1))
    return history.unionByName(nxt.withColumn(TARGET, F.lit(None).cast("double")), allowMissingColumns=True)
