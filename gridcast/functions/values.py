"""Column expressions for measures: NaN handling, rounding, units, sums, JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value is kept.  Missing is always null."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def strip(c) -> Column:
    """Remove leading and trailing whitespace, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def kelvin_to_celsius(c) -> Column:
    """Kelvin to degrees Celsius."""
    return as_col(c) - F.lit(273.15)


def round_half_up(c, places: int = 0) -> Column:
    """Round half away from zero, as relational stores do."""
    return F.round(as_col(c), places)


def round_half_even(c, places: int = 0) -> Column:
    """Round half to even, as NumPy and pandas do."""
    return F.bround(as_col(c), places)


def mask_outside(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Null a value outside ``[lo, hi]``; both bounds are valid values."""
    c = as_col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return F.when(cond, c)
