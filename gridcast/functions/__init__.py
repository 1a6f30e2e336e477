"""Scalar column functions: time parsing, calendar parts, units, rounding, NaN."""

from gridcast.functions.time import (
    ISO_WITH_OFFSET,
    calendar_features,
    calendar_parts,
    cyclical,
    hour_start,
    instant_with_offset,
    is_weekend,
    month_label,
    month_start,
    shift_hours,
    to_utc,
    utc_text,
    weekday,
)
from gridcast.functions.values import (
    as_col,
    kelvin_to_celsius,
    mask_outside,
    nan_to_null,
    round_half_even,
    round_half_up,
    strip,
)

__all__ = [
    "ISO_WITH_OFFSET",
    "as_col",
    "calendar_features",
    "calendar_parts",
    "cyclical",
    "hour_start",
    "instant_with_offset",
    "is_weekend",
    "kelvin_to_celsius",
    "mask_outside",
    "month_label",
    "month_start",
    "nan_to_null",
    "round_half_even",
    "round_half_up",
    "shift_hours",
    "strip",
    "to_utc",
    "utc_text",
    "weekday",
]
