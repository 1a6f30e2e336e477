"""Questions answered from the nested hourly documents.

Documents carry a ``demand`` struct, a ``generation`` map keyed by source and
a ``weather`` array of per-city structs.  Nested fields are addressed by path,
so Parquet reads only the leaves a job touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import month_label, round_half_even, utc_text
from gridcast.operators.series import latest_per_key, top_per_key


def nested_load():
    """The nested ``demand.total_load_actual`` field."""
    return F.col("demand.total_load_actual")


def latest_document(docs: DataFrame) -> DataFrame:
    """Per area, the whole document with the largest timestamp (smallest _id on ties)."""
    return latest_per_key(docs, ["area_code"], [F.col("timestamp").desc(), F.col("_id").asc()])


def documents_in_range(docs: DataFrame, start, end, limit: int = 10) -> DataFrame:
    """Per area, the first ``limit`` documents by (timestamp, _id) with
    ``start <= timestamp <= end``, with their nested load."""
    rows = docs.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.lit(end)))
    top = top_per_key(rows, ["area_code"], [F.col("timestamp").asc(), F.col("_id").asc()], limit)
    return top.select("area_code", "_id", "timestamp", nested_load().alias("total_load_actual"))


def document_monthly_summary(docs: DataFrame, months: int = 12) -> DataFrame:
    """Per area and ``yyyy-MM`` label, mean nested load (0 places) and price
    (2 places), half to even, and the document count, for the first ``months``
    labels of each area."""
    monthly = docs.groupBy("area_code", month_label("timestamp").alias("month")).agg(
        F.avg(nested_load()).alias("_load"),
        F.avg("demand.price_actual").alias("_price"),
        F.count(F.lit(1)).alias("n_docs"),
    )
    first = top_per_key(monthly, ["area_code"], [F.col("month").asc()], months)
    return first.select(
        "area_code",
        "month",
        round_half_even("_load", 0).alias("avg_load_mw"),
        round_half_even("_price", 2).alias("avg_price"),
        "n_docs",
    )


def unnest_weather(docs: DataFrame) -> DataFrame:
    """One row per weather entry of every document; empty or null arrays add none."""
    return docs.select("_id", "area_code", "timestamp", F.inline("weather"))


def city_temperatures(docs: DataFrame) -> DataFrame:
    """Mean embedded temperature per city (2 places, half to even), warmest first."""
    entries = unnest_weather(docs)
    return (
        entries.groupBy("city")
        .agg(round_half_even(F.avg("temp"), 2).alias("avg_temp_c"), F.count(F.lit(1)).alias("n_entries"))
        .orderBy(F.col("avg_temp_c").desc_nulls_last(), F.col("city"))
    )


def document_peaks(docs: DataFrame, k: int = 5) -> DataFrame:
    """Per area, the ``k`` documents with the highest nested load; ties go to
    the earlier timestamp, then the smaller _id."""
    rows = docs.where(nested_load().isNotNull()).select("area_code", "_id", "timestamp", nested_load().alias("total_load_actual"))
    top = top_per_key(
        rows,
        ["area_code"],
        [F.col("total_load_actual").desc(), F.col("timestamp").asc(), F.col("_id").asc()],
        k,
        "rank",
    )
    return top.select("area_code", F.col("rank").cast("int").alias("rank"), "_id", "timestamp", "total_load_actual")


def document_json(docs: DataFrame) -> DataFrame:
    """Each document as one JSON object with ``_id`` exposed as ``id``, the
    timestamp as ISO-8601 UTC text and nulls written out, never omitted."""
    record = F.struct(
        F.col("_id").alias("id"),
        "area_code",
        utc_text("timestamp").alias("timestamp"),
        "demand",
        "generation",
        "weather",
    )
    return docs.select("_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))
