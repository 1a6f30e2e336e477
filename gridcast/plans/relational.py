"""Questions answered from the relational tables, per area.

Every job takes a :class:`~gridcast.plans.warehouse.Warehouse`, whose tables
hold values exactly as stored.  Child tables are aggregated per (area, hour)
before they meet the demand rows, so a join never multiplies rows, and top-k
selections use ranking windows that Spark limits per partition before the
shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import instant_with_offset, month_start, round_half_up
from gridcast.operators.series import latest_per_key, top_per_key
from gridcast.plans.warehouse import Warehouse

DEMAND_COLUMNS = ("area_code", "ts", "total_load_actual", "price_actual", "price_day_ahead")


def utc(text: str) -> datetime:
    """A naive datetime for a UTC instant given as ``YYYY-MM-DD HH:MM``."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc).replace(tzinfo=None)


def time_range(df: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end``; both bounds inclusive.

    The bounds are literals, so the predicate reaches the Parquet scan and
    prunes month partitions and row groups.
    """
    return df.where((F.col(ts) >= F.lit(start)) & (F.col(ts) <= F.lit(end)))


def latest_snapshot(wh: Warehouse, fanout: bool = False) -> DataFrame:
    """Per area, the latest demand hour with its load and price, the mean
    temperature of the area's cities (2 places) and total generation (0 places).

    Weather and generation are each aggregated per hour before joining, so the
    total counts each source once.  ``fanout=True`` reproduces joining the
    children before summing, which multiplies generation by the number of
    weather rows.
    """
    latest = latest_per_key(wh.demand, ["area_code"], [F.col("ts").desc()]).select(
        "area_code", "ts", "total_load_actual", "price_actual"
    )
    hours = latest.select("area_code", "ts")
    weather = (
        wh.weather_observations.join(hours, ["area_code", "ts"], "left_semi")
        .groupBy("area_code", "ts")
        .agg(F.avg("temp").alias("_temp"), F.count("temp").alias("_n_weather"))
    )
    generation = (
        wh.generation.join(hours, ["area_code", "ts"], "left_semi")
        .groupBy("area_code", "ts")
        .agg(F.sum("generation_mw").alias("_gen"))
    )
    out = latest.join(weather, ["area_code", "ts"], "left").join(generation, ["area_code", "ts"], "left")
    total = F.col("_gen") * F.col("_n_weather") if fanout else F.col("_gen")
    return out.select(
        "area_code",
        "ts",
        "total_load_actual",
        "price_actual",
        round_half_up("_temp", 2).alias("avg_temp_c"),
        round_half_up(total, 0).alias("total_generation_mw"),
    )


def demand_in_range(wh: Warehouse, start, end, limit: int = 10) -> DataFrame:
    """Per area, the ``limit`` earliest stored hours with ``start <= ts <= end``."""
    rows = time_range(wh.demand, start, end)
    return top_per_key(rows, ["area_code"], [F.col("ts").asc()], limit).select(
        "area_code", "ts", "total_load_actual", "price_actual"
    )


def monthly_summary(wh: Warehouse, months: int = 12) -> DataFrame:
    """Per area, mean load (0 places) and price (2 places) and hours for each of
    its first ``months`` UTC calendar months; a partial month counts."""
    monthly = wh.demand.groupBy("area_code", month_start("ts").alias("month")).agg(
        F.avg("total_load_actual").alias("_load"),
        F.avg("price_actual").alias("_price"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    first = top_per_key(monthly, ["area_code"], [F.col("month").asc()], months)
    return first.select(
        "area_code",
        "month",
        round_half_up("_load", 0).alias("avg_load_mw"),
        round_half_up("_price", 2).alias("avg_price"),
        "n_hours",
    )


def generation_mix(wh: Warehouse) -> DataFrame:
    """Total generation in TWh (2 places) and percentage of the total (1 place)
    by renewable flag, renewable first.

    Stored values have 2 decimals, so they are summed as decimals and the
    totals are exact whatever the partitioning.
    """
    flags = wh.sources.select("source_id", "is_renewable")
    gen = wh.generation.join(F.broadcast(flags), "source_id", "inner")
    by_flag = gen.groupBy("is_renewable").agg(F.sum(F.col("generation_mw").cast(T.DecimalType(20, 2))).alias("_mw"))
    # Two rows, one per flag: the grand total is a window over both.
    out = by_flag.withColumn("_all", F.sum("_mw").over(Window.partitionBy()))
    return out.select(
        "is_renewable",
        round_half_up(F.col("_mw") / F.lit(1_000_000), 2).cast("double").alias("total_twh"),
        round_half_up(F.try_divide(F.col("_mw") * F.lit(100), F.col("_all")), 1).cast("double").alias("pct_of_total"),
    ).orderBy(F.col("is_renewable").desc())


def peak_hours_with_weather(wh: Warehouse, k: int = 5) -> DataFrame:
    """Per area, the ``k`` highest-load hours that have weather (earlier hour
    first on ties), with mean temperature (2 places) and humidity (0 places)."""
    weather = wh.weather_observations.groupBy("area_code", "ts").agg(
        F.avg("temp").alias("_temp"), F.avg("humidity").alias("_humidity")
    )
    hours = wh.demand.join(weather, ["area_code", "ts"], "inner")
    top = top_per_key(hours, ["area_code"], [F.col("total_load_actual").desc(), F.col("ts").asc()], k, "rank")
    return top.select(
        "area_code",
        F.col("rank").cast("int").alias("rank"),
        "ts",
        "total_load_actual",
        round_half_up("_temp", 2).alias("avg_temp_c"),
        round_half_up("_humidity", 0).alias("avg_humidity"),
    )


def list_records_page(wh: Warehouse, skip: int = 0, limit: int = 100) -> DataFrame:
    """A page of stored demand ordered by time then area: positions
    ``skip + 1`` to ``skip + limit``.  ``limit`` must be 1..1000, ``skip`` >= 0.

    Spark runs this as a top-(skip + limit) per partition followed by a merge,
    so no full sort of the table happens.
    """
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if skip < 0:
        raise ValueError("skip must be at least 0")
    page = wh.demand.orderBy("ts", "area_code").offset(skip).limit(limit)
    # The page holds at most 1,000 rows, so numbering it in one task is bounded.
    w = Window.orderBy("ts", "area_code")
    return page.select((F.lit(skip) + F.row_number().over(w)).cast("long").alias("position"), *DEMAND_COLUMNS)


def latest_record(wh: Warehouse) -> DataFrame:
    """Per area, the newest stored demand record."""
    return latest_per_key(wh.demand, ["area_code"], [F.col("ts").desc()]).select(*DEMAND_COLUMNS)


def records_in_range(wh: Warehouse, start, end) -> DataFrame:
    """Every stored record with ``start <= ts <= end``, ascending in time."""
    return time_range(wh.demand, start, end).select(*DEMAND_COLUMNS).orderBy("ts", "area_code")


def records_at_latest_hour(wh: Warehouse) -> DataFrame:
    """The stored records at the newest instant of the whole table."""
    newest = wh.demand.agg(F.max("ts").alias("ts"))
    return wh.demand.join(F.broadcast(newest), "ts", "inner").select(*DEMAND_COLUMNS)


def record_keys_from_changes(changes: DataFrame) -> DataFrame:
    """Distinct (area_code, ts) named by relational change record ids that parse
    as instants with an offset."""
    rel = changes.where((F.col("store") == "relational") & F.col("record_id").isNotNull())
    keys = rel.select("area_code", instant_with_offset("record_id").alias("ts")).where(F.col("ts").isNotNull())
    return keys.distinct()


def lookup(table: DataFrame, wanted: DataFrame, on=("area_code", "ts")) -> DataFrame:
    """Fetch rows of ``table`` for every wanted key; ``found`` says whether the
    key exists, and the values are null when it does not."""
    on = list(on)
    marked = table.withColumn("found", F.lit(True))
    out = wanted.select(*on).join(marked, on, "left")
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def record_lookup(wh: Warehouse) -> DataFrame:
    """Stored demand records for every relational record id in the change log."""
    found = lookup(wh.demand, record_keys_from_changes(wh.raw.changes))
    return found.select("area_code", "ts", "found", "total_load_actual", "price_actual", "price_day_ahead")
