"""Bring the document store back in line with the stored demand records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import utc_text
from gridcast.sources.tables import DOCUMENT_SCHEMA, ENERGY_MEASURES, WEATHER_ENTRY


def synced_documents(records: DataFrame, documents: DataFrame, nested: DataFrame, removed_keys: DataFrame) -> DataFrame:
    """One document for every demand record of the areas that ``documents`` cover.

    Load, prices and timestamp are the record's.  ``generation`` and ``weather`` are those of the
    document that has the record's id.  A record without one gets what ``nested`` holds for it, unless
    it is among ``removed_keys``: deleting a record removes its generation and weather for good, even
    if it was created again.  Documents without a record are gone.
    """
    areas = documents.select("area_code").distinct()
    wanted = records.join(areas, "area_code", "left_semi").withColumn("_id", F.concat("area_code", F.lit("|"), utc_text("ts")))
    own = documents.select("_id", F.struct("generation", "weather").alias("_own"))
    empty = F.array().cast(T.ArrayType(WEATHER_ENTRY))
    found = wanted.join(own, "_id", "left")
    lacking = found.where("_own is null").drop("_own")
    built = nested.join(removed_keys.select("area_code", F.col("ts").alias("timestamp")), ["area_code", "timestamp"], "left_anti")
    built = lacking.join(built.select("_id", "generation", "weather"), "_id", "left").withColumn("weather", F.coalesce("weather", empty))
    kept = found.where("_own is not null").select(*wanted.columns, "_own.generation", "_own.weather")
    both = kept.unionByName(built).withColumns({"timestamp": F.col("ts"), "demand": F.struct(*ENERGY_MEASURES)})
    return both.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DOCUMENT_SCHEMA.fields])
