"""Keyed time-series operators that never put one whole series in one task.

Every operator takes ``keys`` (the columns naming a series; empty for a single
series) and ``ts`` (a TIMESTAMP column).  A plain ``Window.partitionBy(*keys)``
sends every row of a key to one task, which fails when one key holds a large
share of all rows.  These operators instead cut each series into time blocks
and run their windows per ``(keys, block)``:

* Interpolation summarises the first and last known point of every block in a
  small table, carries them across blocks with a window over that summary, and
  joins the carried values back.
* Positional windows (lags, moving means, sequences) number the rows of a key
  from block counts, re-cut the key into blocks of positions, and copy the last
  ``lookback`` rows of each block into the next one as a halo that is dropped
  after the window.

Passing ``block_hours=None`` selects the single-partition-per-key plan, which is
simpler and is kept to check the blocked plan against.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Time covered by one block of a series: 30 days of hourly rows (720 rows).
DEFAULT_BLOCK_HOURS = 720
# Minimum number of rows per block for positional windows.
DEFAULT_BLOCK_ROWS = 2048

_BLK = "_gc_blk"
_POS = "_gc_pos"
_HALO = "_gc_halo"


_KEY = "_gc_key"


def _single_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Fold the key columns into one struct column.  Joins and partitions on a
    struct treat null fields as equal, so rows whose key holds a null stay in
    their own series instead of being lost at the block joins."""
    if not keys:
        return df, []
    return df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])), [_KEY]


def _time_block(ts: str, block_hours: int) -> Column:
    # Never null, so joins on the block add no filter that would make the two
    # sides of a plan differ and keep Spark from reusing their common input.
    return F.coalesce(F.floor(F.unix_seconds(F.col(ts)) / F.lit(block_hours * 3600)).cast("long"), F.lit(-1).cast("long"))


def _point(t: str, v: str) -> Column:
    return F.when(F.col(t).isNotNull(), F.struct(F.col(t).alias("t"), F.col(v).alias("v")))


def _known(c: str, axis: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(axis).alias("t"), F.col(c).alias("v")))


def neighbours(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    ts: str = "ts",
    axis: str | None = None,
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
    order: Sequence[str] | None = None,
    directions: Sequence[str] = ("prev", "next"),
    strict: bool = False,
    only_missing: bool = False,
) -> DataFrame:
    """Attach, for every row and column ``c``, the nearest known point at or
    before it (``_prev_c``) and at or after it (``_next_c``) within its key;
    with ``strict``, the row itself doesn't count.  With ``only_missing``, rows
    that know ``c`` need no points of it, so most rows stay narrow.

    Points are ``struct(t, v)`` where ``t`` is the ``axis`` column (default: the
    instant in seconds, or all of ``order`` if it has more columns) and ``v`` the
    value.  Rows are ordered by ``order`` (default ``[ts]``), which must be unique
    within a key and must start with the timestamp ``ts`` that defines the blocks;
    ``axis`` must grow with it.
    """
    keys = list(keys)
    cols = list(cols)
    order = list(order) if order else [ts]
    want_prev, want_next = "prev" in directions, "next" in directions
    helper = []
    if axis is None:
        axis = "_gc_axis"
        instant = F.unix_micros(F.col(ts)).cast("double") / F.lit(1e6)
        df = df.withColumn(axis, F.struct(*order) if len(order) > 1 else instant)
        helper.append(axis)

    def needed(c: str, point: Column) -> Column:
        return F.when(F.col(c).isNull(), point) if only_missing else point

    def in_partition(frame: DataFrame, part: list[str]) -> DataFrame:
        running = (Window.unboundedPreceding, -1 if strict else 0)
        asc = Window.partitionBy(*part).orderBy(*[F.col(o).asc() for o in order]).rowsBetween(*running)
        desc = Window.partitionBy(*part).orderBy(*[F.col(o).desc() for o in order]).rowsBetween(*running)
        out = frame
        if want_prev:
            out = out.withColumns({f"_prev_{c}": needed(c, F.last(_known(c, axis), True).over(asc)) for c in cols})
        if want_next:
            out = out.withColumns({f"_next_{c}": needed(c, F.last(_known(c, axis), True).over(desc)) for c in cols})
        return out

    if block_hours is None:
        return in_partition(df, keys).drop(*helper)

    df, keys = _single_key(df, keys)
    # One shuffle by (key, block) feeds both the block summary and the windows;
    # both read the same exchange, so the input is computed once.
    df = df.withColumn(_BLK, _time_block(ts, block_hours)).repartition(*keys, _BLK)
    # Fixed-width aggregates (hash aggregation): the last and first known axis
    # value and the value there, assembled into points afterwards.
    t_known = {c: F.when(F.col(c).isNotNull(), F.col(axis)) for c in cols}
    summary = df.groupBy(*keys, _BLK).agg(
        *[F.max(t_known[c]).alias(f"_lt_{c}") for c in cols],
        *[F.max_by(F.col(c), t_known[c]).alias(f"_lv_{c}") for c in cols],
        *[F.min(t_known[c]).alias(f"_ft_{c}") for c in cols],
        *[F.min_by(F.col(c), t_known[c]).alias(f"_fv_{c}") for c in cols],
    )
    summary = summary.select(
        *keys,
        _BLK,
        *[_point(f"_lt_{c}", f"_lv_{c}").alias(f"_last_{c}") for c in cols],
        *[_point(f"_ft_{c}", f"_fv_{c}").alias(f"_first_{c}") for c in cols],
    )
    before = Window.partitionBy(*keys).orderBy(F.col(_BLK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(_BLK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        _BLK,
        *[F.last(f"_last_{c}", True).over(before).alias(f"_cin_prev_{c}") for c in cols],
        *[F.last(f"_first_{c}", True).over(after).alias(f"_cin_next_{c}") for c in cols],
    )
    # Carried points join after the windows, which then sort rows without them.
    out = in_partition(df, [*keys, _BLK]).join(carry, [*keys, _BLK], "inner")
    filled = {}
    if want_prev:
        filled.update({f"_prev_{c}": needed(c, F.coalesce(f"_prev_{c}", f"_cin_prev_{c}")) for c in cols})
    if want_next:
        filled.update({f"_next_{c}": needed(c, F.coalesce(f"_next_{c}", f"_cin_next_{c}")) for c in cols})
    out = out.withColumns(filled)
    return out.drop(_BLK, _KEY, *helper, *[f"_cin_prev_{c}" for c in cols], *[f"_cin_next_{c}" for c in cols])


def _interpolated(c: str, axis: Column) -> Column:
    prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
    between = prev["v"] + (nxt["v"] - prev["v"]) * (axis - prev["t"]) / (nxt["t"] - prev["t"])
    return F.coalesce(
        F.col(c),
        F.when(prev.isNull(), nxt["v"])
        .when(nxt.isNull(), prev["v"])
        .when(nxt["t"] == prev["t"], prev["v"])
        .otherwise(between),
    )


def interpolate(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    ts: str = "ts",
    method: str = "time",
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Fill nulls in ``cols`` within each key, ordered by ``ts``.

    A null at t becomes ``p + (n - p)(t - tp) / (tn - tp)`` from the nearest
    earlier known value p at tp and the nearest later known value n at tn.
    ``method="time"`` measures t in seconds; ``method="position"`` uses the row
    number within the key.  Before the first or after the last known value the
    nearest value is taken; gaps have no length limit; a column with no known
    value in a key stays null.  Keys never mix.  ``ts`` must be unique per key.
    """
    cols = list(cols)
    if not cols:
        return df
    if method == "time":
        axis_name = "_gc_axis"
        staged = df.withColumn(axis_name, F.unix_micros(F.col(ts)).cast("double") / F.lit(1e6))
    elif method == "position":
        axis_name = _POS
        staged = with_position(df, keys, ts, block_hours).withColumn(_POS, F.col(_POS).cast("double"))
    else:
        raise ValueError(f"unknown interpolation method {method!r}")
    out = neighbours(staged, cols, keys, ts, axis=axis_name, block_hours=block_hours, only_missing=True)
    out = out.withColumns({c: _interpolated(c, F.col(axis_name)) for c in cols})
    return out.drop(axis_name, *[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])


def with_position(
    df: DataFrame,
    keys: Sequence[str] = (),
    ts: str = "ts",
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
    name: str = _POS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add the 0-based row number of each row within its key, ordered by
    ``order`` (default ``[ts]``; it must start with ``ts`` and be unique).

    Blocked: rows are counted per (key, time block), the counts are summed over
    earlier blocks in a small summary, and the offset is added to the row number
    inside the block.
    """
    keys = list(keys)
    order = list(order) if order else [ts]
    if block_hours is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w) - F.lit(1))
    had_key = _KEY in df.columns
    staged, keys = (df, [_KEY]) if had_key else _single_key(df, keys)
    staged = staged.withColumn(_BLK, _time_block(ts, block_hours)).repartition(*keys, _BLK)
    counts = staged.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("_gc_n"))
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BLK, F.coalesce(F.sum("_gc_n").over(before), F.lit(0)).alias("_gc_off"))
    w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    out = staged.join(offsets, [*keys, _BLK], "inner")
    out = out.withColumn(name, F.col("_gc_off") + F.row_number().over(w) - F.lit(1))
    out = out.drop(_BLK, "_gc_off")
    return out if had_key else out.drop(_KEY)


def _position_blocks(
    df: DataFrame, keys: list[str], ts: str, lookback: int, block_hours: int | None, block_rows: int, order: Sequence[str] | None = None
) -> DataFrame:
    """Rows numbered and cut into blocks of positions, each with marked copies of the ``lookback`` rows before it."""
    size = max(int(block_rows), int(lookback), 1)
    staged = with_position(df, keys, ts, block_hours, order=order).withColumn(_BLK, F.floor(F.col(_POS) / F.lit(size)).cast("long"))
    own = staged.withColumn(_HALO, F.lit(False))
    if lookback <= 0:
        return own
    last = staged.where((F.col(_POS) % F.lit(size)) >= F.lit(size - lookback))
    return own.unionByName(last.withColumn(_BLK, F.col(_BLK) + F.lit(1)).withColumn(_HALO, F.lit(True)))


def positional_window(
    df: DataFrame,
    build: Callable[[WindowSpec], dict[str, Column]],
    lookback: int,
    keys: Sequence[str] = (),
    ts: str = "ts",
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns returned by ``build(w)``, where ``w`` orders each key's rows
    by ``order`` (default ``[ts]``) and frames may reach at most ``lookback``
    rows back (and none forward).

    Blocked: each key is cut into blocks of ``max(block_rows, lookback)``
    positions; the last ``lookback`` rows of a block are copied into the next
    block so every frame is complete, and the copies are dropped afterwards.
    """
    keys = list(keys)
    order = list(order) if order else [ts]
    if block_hours is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(build(w))
    df, keys = _single_key(df, keys)
    rows = _position_blocks(df, keys, ts, lookback, block_hours, block_rows, order)
    w = Window.partitionBy(*keys, _BLK).orderBy(F.col(_POS))
    out = rows.withColumns(build(w)).where(~F.col(_HALO))
    return out.drop(_BLK, _POS, _HALO, _KEY)


def map_blocks(
    df: DataFrame,
    value: str,
    lookback: int,
    compute: Callable[[np.ndarray], dict[str, np.ndarray]],
    schema: str,
    keys: Sequence[str] = (),
    ts: str = "ts",
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Rows that ``compute`` makes of each block of a series, with the key in front.

    ``compute`` gets the DOUBLE column ``value`` of a block in time order, preceded by the
    ``lookback`` values before it; nulls and places before the start of the series are NaN.  It
    returns the columns of ``schema``.  For sums over many pairs of rows, which a window could
    only give as one row each.
    """
    keys = list(keys)
    rows = _position_blocks(df.select(*keys, ts, value), keys, ts, lookback, block_hours, block_rows)
    out = StructType([*df.select(*keys).schema.fields, *StructType.fromDDL(schema).fields])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by(_POS)
        values = table[value].to_numpy().astype(float)
        if table[_HALO][-1].as_py():  # copies for a block that the series does not reach
            found = {f.name: [] for f in out.fields[len(keys) :]}
        else:
            missing = lookback - int(np.count_nonzero(table[_HALO].to_numpy()))
            found = compute(np.concatenate([np.full(missing, np.nan), values]))
        made = pa.table(found)
        key = table.select(keys).take(pa.array(np.zeros(made.num_rows, dtype=np.int64)))
        for name in made.column_names:
            key = key.append_column(name, made[name])
        return key.cast(to_arrow_schema(out))

    return rows.groupBy(*keys, _BLK).applyInArrow(run, out)


def add_lags(
    df: DataFrame,
    value: str,
    lags: Sequence[int] = (1, 24, 168),
    keys: Sequence[str] = (),
    ts: str = "ts",
    names: Sequence[str] | None = None,
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """The value ``k`` rows earlier in the key, for each lag ``k`` (null if absent)."""
    names = list(names) if names is not None else [f"{value}_lag{k}" for k in lags]
    return positional_window(
        df,
        lambda w: {n: F.lag(F.col(value), k).over(w) for n, k in zip(names, lags)},
        max(lags),
        keys,
        ts,
        block_hours,
    )


def full_mean(value: str, n: int, w: WindowSpec, shift: int = 0) -> Column:
    """Mean of ``n`` consecutive rows ending ``shift`` rows before the current one,
    null unless all ``n`` rows exist and are non-null."""
    frame = w.rowsBetween(-(n - 1) - shift, -shift)
    return F.when(F.count(F.col(value)).over(frame) == F.lit(n), F.avg(F.col(value)).over(frame))


def rolling_mean(
    df: DataFrame,
    value: str,
    n: int,
    keys: Sequence[str] = (),
    ts: str = "ts",
    shift: int = 0,
    name: str | None = None,
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Mean of the last ``n`` rows by position: including the current row when
    ``shift == 0``, or the ``n`` rows before it when ``shift == 1``.  Null unless
    all ``n`` values exist and are non-null."""
    name = name or f"{value}_ma{n}"
    return positional_window(df, lambda w: {name: full_mean(value, n, w, shift)}, n - 1 + shift, keys, ts, block_hours)


def hourly_grid(
    spans: DataFrame,
    keys: Sequence[str],
    first: str = "first_ts",
    last: str = "last_ts",
    ts: str = "ts",
) -> DataFrame:
    """Every whole hour from ``first`` to ``last`` (inclusive) for each key row of
    ``spans``.  Days are exploded first and hours within each day second, so no
    single array grows with the length of a series."""
    keys = list(keys)
    days = spans.select(
        *keys,
        F.col(first).alias("_gc_first"),
        F.col(last).alias("_gc_last"),
        F.explode(
            F.sequence(
                F.date_trunc("day", F.col(first)),
                F.date_trunc("day", F.col(last)),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("_gc_day"),
    )
    lo = F.greatest(F.col("_gc_day"), F.col("_gc_first"))
    hi = F.least(F.col("_gc_day") + F.expr("INTERVAL 23 HOURS"), F.col("_gc_last"))
    return days.select(*keys, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias(ts))


def regularize(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    ts: str = "ts",
    out: str | None = None,
    block_hours: int | None = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Put a series on a gap-free hourly grid.

    Each UTC hour's value is the mean of the non-null readings in it; every hour
    from a key's first to last bucket gets a row; empty or null hours are filled
    by time interpolation.  ``filled`` marks values not read in that hour.
    """
    keys = list(keys)
    out = out or value
    buckets = df.groupBy(*keys, F.date_trunc("hour", F.col(ts)).alias(ts)).agg(F.avg(F.col(value)).alias("_gc_v"))
    spans = buckets.groupBy(*keys).agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    grid = hourly_grid(spans, keys, ts=ts)
    series = grid.join(buckets, [*keys, ts], "left").select(*keys, ts, F.col("_gc_v").alias(out))
    series = series.withColumn("filled", F.col(out).isNull())
    return interpolate(series, [out], keys, ts, "time", block_hours)


def longest_run(
    df: DataFrame,
    flag: str,
    keys: Sequence[str] = (),
    ts: str = "ts",
    block_hours: int = DEFAULT_BLOCK_HOURS,
    name: str = "longest_run",
) -> DataFrame:
    """Per key, the most rows in a row that have ``flag`` and follow each other by
    exactly one hour; 0 if none has it.  ``ts`` must be unique per key.

    Each time block is searched by itself.  Only runs that touch the edge of a
    block are then joined to those of the next one, at most two a block.
    """
    df, keys = _single_key(df.select(*keys, ts, flag), list(keys))
    rows = df.withColumns({_BLK: _time_block(ts, block_hours), "_t": F.unix_micros(ts), "_on": F.coalesce(F.col(flag), F.lit(False))})
    w = Window.partitionBy(*keys, _BLK).orderBy(ts)
    hour = F.lit(3_600_000_000)
    rows = rows.withColumns({"_n": F.row_number().over(w), "_k": F.sum(F.col("_on").cast("int")).over(w), "_last": F.lead(ts).over(w).isNull()})
    # Both are the same in rows that follow each other by an hour without an unflagged one between them.
    runs = rows.where("_on").groupBy(*keys, _BLK, (F.col("_t") - hour * F.col("_n")).alias("_step"), (F.col("_n") - F.col("_k")).alias("_off")).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_t").alias("_from"), F.max("_t").alias("_to"), (F.min("_n") == 1).alias("_opens"), F.bool_or("_last").alias("_closes")
    )
    order = Window.partitionBy(*keys).orderBy("_from")
    follows = F.lag("_closes").over(order) & F.col("_opens") & (F.col("_from") == F.lag("_to").over(order) + hour)
    edge = runs.where("_opens or _closes").withColumn("_new", F.when(follows, F.lit(0)).otherwise(F.lit(1)))
    edge = edge.withColumn("_chain", F.sum("_new").over(order)).groupBy(*keys, "_chain").agg(F.sum("_size").alias("_size"))
    best = runs.where("not _opens and not _closes").select(*keys, "_size").union(edge.select(*keys, "_size"))
    found = df.select(*keys).distinct().join(best.groupBy(*keys).agg(F.max("_size").alias(name)), keys, "left") if keys else best.agg(F.max("_size").alias(name))
    found = found.na.fill(0, [name])
    return found.select(f"{_KEY}.*", name) if keys else found


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a list of sort columns)."""
    return top_per_key(df, keys, order, 1)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows of each key under ``order``; optional 1-based ``rank``.

    Spark plans this as a per-partition group limit before the shuffle, so each
    key ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank or "_gc_rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))
    return out if rank else out.drop(name)


def number_rows(
    df: DataFrame,
    order: str,
    bucket: Column,
    name: str = "row_number",
    start: int = 1,
) -> DataFrame:
    """Number all rows of ``df`` by the unique column ``order`` without a
    single-partition window.

    ``bucket`` must be non-decreasing in ``order`` (for example a coarse
    division of it).  Rows are counted per bucket, offsets are summed over the
    small count table, and each row adds its number inside the bucket.
    """
    staged = df.withColumn(_BLK, bucket.cast("long"))
    counts = staged.groupBy(_BLK).agg(F.count(F.lit(1)).alias("_gc_n"))
    offsets = counts.select(
        _BLK,
        F.coalesce(F.sum("_gc_n").over(Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_gc_off"
        ),
    )
    w = Window.partitionBy(_BLK).orderBy(F.col(order))
    out = staged.join(offsets, _BLK, "inner")
    out = out.withColumn(name, F.col("_gc_off") + F.row_number().over(w) - F.lit(1) + F.lit(start))
    return out.drop(_BLK, "_gc_off")
