"""Column expressions for instants and calendar parts.

All calendar parts are taken in the session zone, which every job pins to UTC
(see :func:`gridcast.session.ensure_utc`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.values import as_col

# ISO-8601 local time with an explicit offset: date, 'T' or space, time, then
# 'Z' or +HH:MM / -HH:MM.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def to_utc(c) -> Column:
    """Parse ISO-8601 text (space or ``T`` before the hour, with or without an offset)
    to a UTC instant; text that does not parse becomes null instead of failing.  A bare
    time such as ``12:30`` is null too: it would stand for another instant every day."""
    c = as_col(c)
    return F.when(F.trim(c.cast("string")).like("____-__-__%"), F.try_to_timestamp(c))


def instant_with_offset(c) -> Column:
    """Parse text that must carry an explicit offset (``Z`` or ``+HH:MM``).

    Anything else, including a bare local time or a date, is null: a record id
    without an offset does not name one instant.
    """
    c = F.trim(as_col(c))
    return F.when(c.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(c))


def utc_text(c) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    return F.date_format(as_col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def weekday(c) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(as_col(c))


def is_weekend(c) -> Column:
    """1 on Saturday and Sunday, else 0 (an INT flag)."""
    return (weekday(c) >= 5).cast("int")


def calendar_parts(ts="ts") -> dict[str, Column]:
    """Year, month (1..12), hour (0..23), weekday (Monday = 0) and is_weekend."""
    t = as_col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "hour": F.hour(t),
        "weekday": weekday(t),
        "is_weekend": is_weekend(t),
    }


def cyclical(c, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi x / period``."""
    angle = F.lit(2.0 * math.pi) * as_col(c).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_features(ts="ts") -> dict[str, Column]:
    """The weekend flag and the six cyclical calendar columns of the feature frame."""
    t = as_col(ts)
    hour_sin, hour_cos = cyclical(F.hour(t), 24)
    dow_sin, dow_cos = cyclical(weekday(t), 7)
    month_sin, month_cos = cyclical(F.month(t), 12)
    return {
        "is_weekend": is_weekend(t),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "dow_sin": dow_sin,
        "dow_cos": dow_cos,
        "month_sin": month_sin,
        "month_cos": month_cos,
    }


def month_start(c) -> Column:
    """First instant of the UTC calendar month."""
    return F.date_trunc("month", as_col(c))


def month_label(c) -> Column:
    """``yyyy-MM`` label of the UTC calendar month."""
    return F.date_format(as_col(c), "yyyy-MM")


def hour_start(c) -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", as_col(c))


def shift_hours(c, hours) -> Column:
    """Add (or, with a negative count, subtract) whole hours."""
    return as_col(c) + F.make_dt_interval(F.lit(0), F.lit(hours) if not isinstance(hours, Column) else hours)
