"""Sums over pairs of hours of a series: correlation with itself at many lags, and what filling a gap would miss.

Each block of a series is reduced to one row per lag or length of gap where it lies;
only those rows are shuffled again and added up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.series import DEFAULT_BLOCK_HOURS, map_blocks


def lagged_correlation(
    df: DataFrame, value: str, max_lag: int, keys: Sequence[str], ts: str = "ts", block_hours: int | None = DEFAULT_BLOCK_HOURS
) -> DataFrame:
    """Per key and lag 1..``max_lag``, the number of pairs of a value and the one so many rows before
    (``n_pairs``) and their Pearson correlation (``acf``), null for fewer than two pairs or a constant side."""

    def sums(x: np.ndarray) -> dict[str, np.ndarray]:
        now = x[max_lag:]
        # Row k - 1 holds the values k rows before.
        before = np.lib.stride_tricks.sliding_window_view(x, len(now))[:max_lag][::-1]
        both = ~(np.isnan(now) | np.isnan(before))
        n = both.sum(axis=1)
        out = {"lag": np.arange(1, max_lag + 1), "n": n}
        centred = {}
        for side, v in (("a", now), ("b", before)):
            mean = np.where(both, v, 0.0).sum(axis=1) / np.maximum(n, 1)
            centred[side] = np.where(both, v - mean[:, None], 0.0)
            out |= {f"m{side}": mean, f"lo{side}": np.where(both, v, np.inf).min(axis=1), f"hi{side}": np.where(both, v, -np.inf).max(axis=1)}
        for one, other in ("aa", "bb", "ab"):
            out[f"s{one}{other}"] = np.einsum("ij,ij->i", centred[one], centred[other])
        return out

    schema = "lag int, n long, ma double, loa double, hia double, mb double, lob double, hib double, saa double, sbb double, sab double"
    parts = map_blocks(df, value, max_lag, sums, schema, keys, ts, block_hours)
    n = F.sum("n")

    def total(one: str, other: str):
        """Products of deviations over all blocks: those inside blocks and those of the blocks' means."""
        between = F.sum(F.col("n") * F.col(f"m{one}") * F.col(f"m{other}")) - F.try_divide(F.sum(F.col("n") * F.col(f"m{one}")) * F.sum(F.col("n") * F.col(f"m{other}")), n)
        return F.sum(f"s{one}{other}") + between

    varies = (F.min("loa") < F.max("hia")) & (F.min("lob") < F.max("hib"))
    acf = F.try_divide(total("a", "b"), F.sqrt(total("a", "a")) * F.sqrt(total("b", "b")))
    return parts.groupBy(*keys, "lag").agg(n.alias("n_pairs"), F.when((n >= 2) & varies, acf).alias("acf"))


def gap_errors(
    df: DataFrame,
    value: str,
    gaps: Sequence[int],
    earlier: int,
    keys: Sequence[str],
    ts: str = "ts",
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Per key and length in ``gaps``, the mean absolute error of two guesses for the values of a gap in
    a regular series: on the line between its neighbours, and the value ``earlier`` rows before.

    Every run of that many known values counts as a gap if its neighbours and the earlier values are
    known too.  Keys without such a run get no row.
    """
    lookback = max(gaps) + 1 + earlier

    def errors(x: np.ndarray) -> dict[str, list]:
        out = {"gap_hours": list(gaps), "n_gaps": [], "line": [], "before": []}
        end = len(x)
        for g in gaps:
            first = lookback - g - 1  # the row before the gap whose row after it opens the block
            left, right = x[first : end - g - 1], x[lookback:]
            line, before = np.zeros(len(right)), np.zeros(len(right))
            for i in range(1, g + 1):
                known = x[first + i : end - g - 1 + i]
                line += np.abs(left + (right - left) * (i / (g + 1)) - known)
                before += np.abs(x[first + i - earlier : end - g - 1 + i - earlier] - known)
            whole = ~np.isnan(line + before)
            out["n_gaps"].append(int(whole.sum()))
            out["line"].append(float(line[whole].sum()))
            out["before"].append(float(before[whole].sum()))
        return out

    parts = map_blocks(df, value, lookback, errors, "gap_hours int, n_gaps long, line double, before double", keys, ts, block_hours)
    sums = parts.groupBy(*keys, "gap_hours").agg(*[F.sum(c).alias(c) for c in ("n_gaps", "line", "before")]).where("n_gaps > 0")
    hours = F.col("n_gaps") * F.col("gap_hours")
    return sums.select(*keys, "gap_hours", "n_gaps", (F.col("line") / hours).alias("mae_interpolated"), (F.col("before") / hours).alias("mae_earlier"))
