"""Cleaning jobs: raw energy and weather exports to hourly UTC series.

* :func:`parse_energy` turns local wall-clock text with an offset into UTC
  instants, maps NaN to null and keeps one row per area and instant.
* :func:`clean_energy_demand` and :func:`clean_energy_generation` then fill
  gaps per area by time interpolation; generation is unpivoted to one row per
  area, hour and source.
* :func:`clean_weather` strips city names, keeps the first report per city and
  hour, masks implausible pressure and wind, interpolates per city and converts
  to Celsius.

Repeated rows are removed with aggregations that combine map-side, so a key
repeated many times never ships more than one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import kelvin_to_celsius, mask_outside, nan_to_null, round_half_even, strip, to_utc
from gridcast.operators.series import DEFAULT_BLOCK_HOURS, interpolate
from gridcast.sources.joins import broadcast_if_small
from gridcast.sources.tables import ENERGY_MEASURES, WEATHER_MEASURES

# Plausible ranges; values outside become null, the bounds themselves are kept.
PRESSURE_RANGE_HPA = (931.0, 1051.0)
WIND_SPEED_MAX_MS = 50.0


def parse_energy(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per (area_code, UTC instant) with the named measures, NaN as null.

    ``time`` is local wall-clock text with its offset; the two copies of an
    hour at the autumn clock change carry different offsets and stay distinct.
    Rows whose time does not parse are dropped.  Repeated rows count once; if
    two spellings of one instant ever disagreed, one of them is chosen by a hash
    of its text, so the result never depends on partitioning.
    """
    measures = list(measures)
    parsed = raw.select(
        "area_code",
        to_utc("time").alias("ts"),
        F.xxhash64("time").alias("_pick"),
        *[nan_to_null(m).alias(m) for m in measures],
    ).where(F.col("ts").isNotNull() & F.col("area_code").isNotNull())
    # Fixed-width aggregates run as a hash aggregation that combines copies
    # map-side; every measure comes from the same (deterministically chosen) row.
    return parsed.groupBy("area_code", "ts").agg(*[F.min_by(m, "_pick").alias(m) for m in measures])


def clean_energy_demand(raw: DataFrame, block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Cleaned demand: one row per area and UTC hour with load and both prices,
    gaps filled by time interpolation within each area.  No hours are added."""
    parsed = parse_energy(raw, ENERGY_MEASURES)
    return interpolate(parsed, ENERGY_MEASURES, ["area_code"], "ts", "time", block_hours).select(
        "area_code", "ts", *ENERGY_MEASURES
    )


def clean_energy_generation(
    raw: DataFrame, catalog: DataFrame, block_hours: int | None = DEFAULT_BLOCK_HOURS
) -> DataFrame:
    """Cleaned generation: one row per area, hour and catalogued source.

    Every catalogued generation column is interpolated per area while a row still holds all of
    them, then unpivoted (nulls kept) and matched to the catalog by its header.  Only catalog
    rows with a source name are used; a source with no value in an area yields
    null rows, never missing rows.
    """
    sources = catalog.where(F.col("source_name").isNotNull()).select("csv_header", "source_name")
    # The catalog is a fixed list of sources: reading its headers lets the scan,
    # de-duplication and interpolation carry only the catalogued columns.
    headers = {r["csv_header"] for r in sources.select("csv_header").collect()}
    cols = [c for c in raw.columns if c in headers]
    filled = interpolate(parse_energy(raw, cols), cols, ["area_code"], "ts", "time", block_hours)
    # In order of time while a row still holds all sources, which takes far less memory than afterwards.
    long = filled.select("area_code", "ts", *cols).sortWithinPartitions("ts").unpivot(["area_code", "ts"], cols, "csv_header", "generation_mw")
    return long.join(broadcast_if_small(sources), "csv_header", "inner").select("area_code", "ts", "source_name", "generation_mw")


def dedupe_weather(raw: DataFrame, trim_names: bool = True) -> DataFrame:
    """Parse, optionally strip names, and keep the smallest ``obs_id`` per
    (ts, city_name); NaN becomes null and outliers are masked."""
    city = strip("city_name") if trim_names else F.col("city_name")
    parsed = raw.select(
        to_utc("dt_iso").alias("ts"),
        city.alias("city_name"),
        "obs_id",
        *WEATHER_MEASURES,
    ).where(F.col("ts").isNotNull() & F.col("city_name").isNotNull())
    first = parsed.groupBy("ts", "city_name").agg(*[F.min_by(m, "obs_id").alias(m) for m in WEATHER_MEASURES])
    lo, hi = PRESSURE_RANGE_HPA
    values = {m: nan_to_null(F.col(m)) for m in WEATHER_MEASURES}
    values["pressure"] = mask_outside(values["pressure"], lo, hi)
    values["wind_speed"] = mask_outside(values["wind_speed"], None, WIND_SPEED_MAX_MS)
    return first.select("ts", "city_name", *[values[m].alias(m) for m in WEATHER_MEASURES])


def clean_weather(raw: DataFrame, block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """Cleaned weather: one row per city and UTC hour, in Celsius.

    In order: parse, strip names (spaces and tabs), keep the smallest obs_id per
    (ts, city), mask pressure outside 931..1051 hPa and wind above 50 m/s,
    interpolate every measure by time within each city, and convert temperature
    to Celsius rounded half to even to 2 places.
    """
    first = dedupe_weather(raw, trim_names=True)
    filled = interpolate(first, WEATHER_MEASURES, ["city_name"], "ts", "time", block_hours)
    return filled.select(
        "ts",
        "city_name",
        round_half_even(kelvin_to_celsius("temp"), 2).alias("temp"),
        *WEATHER_MEASURES[1:],
    )


def weather_by_position(raw: DataFrame, block_hours: int | None = DEFAULT_BLOCK_HOURS) -> DataFrame:
    """The exploratory cleaning: names kept exactly as stored (padded names form
    their own cities), gaps filled by row position, temperature left in kelvin."""
    first = dedupe_weather(raw, trim_names=False)
    filled = interpolate(first, WEATHER_MEASURES, ["city_name"], "ts", "position", block_hours)
    return filled.select("ts", "city_name", *WEATHER_MEASURES)
