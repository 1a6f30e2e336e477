"""Table readers and writers with declared schemas.

Raw exports are read by column name with a declared schema, so a reordered or
widened export still binds correctly and Parquet scans prune to the columns a
job uses.  Writers replace whole outputs and never write over their input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Demand measures of the energy export, in output order.
ENERGY_MEASURES = ("total_load_actual", "price_actual", "price_day_ahead")

# Weather measures kept by the cleaning job, in output order.
WEATHER_MEASURES = ("temp", "pressure", "humidity", "wind_speed", "clouds_all")

WEATHER_ENTRY = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("clouds_all", T.DoubleType()),
    ]
)

DEMAND_STRUCT = T.StructType([T.StructField(m, T.DoubleType()) for m in ENERGY_MEASURES])

# One hourly document: demand object, generation keyed by source, weather list.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("demand", DEMAND_STRUCT),
        T.StructField("generation", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("weather", T.ArrayType(WEATHER_ENTRY)),
    ]
)

RAW_TABLES = (
    "grid_areas",
    "energy_hourly",
    "weather_sites",
    "weather_hourly",
    "source_catalog",
    "hourly_documents",
    "record_changes",
)


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``, optionally only ``columns``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: dict[str, T.DataType],
    header_names: dict[str, str] | None = None,
) -> DataFrame:
    """Read a headed CSV and bind columns **by header name**, then cast.

    A schema handed to the CSV reader binds by position, so every column is
    read as text and selected by its header; ``header_names`` maps an output
    name to a header containing spaces, slashes or dashes.  Casts use
    ``try_cast`` so a bad cell becomes null instead of failing the job.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    header_names = header_names or {}
    out = []
    for name, dtype in columns.items():
        src = header_names.get(name, name)
        out.append(F.col(f"`{src}`").try_cast(dtype).alias(name) if dtype != T.StringType() else F.col(f"`{src}`").alias(name))
    return raw.select(*out)


def write_table(
    df: DataFrame,
    path: str,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    mode: str = "overwrite",
) -> str:
    """Replace the table at ``path`` with ``df`` coerced to ``schema``.

    Missing columns become null, types are cast to the declared ones, files are
    partitioned by ``partition_by`` and sorted by ``sort_within`` inside each
    file so time-range scans skip partitions and row groups.  Spark refuses to write to a
    path that is being read.
    """
    if schema is not None:
        cols = []
        present = set(df.columns)
        for f in schema.fields:
            c = F.col(f.name) if f.name in present else F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        df = df.select(*cols)
    writer = df
    if partition_by:
        # Range partitioning on (partition columns, sort columns) splits a large
        # partition value over many tasks instead of sending it to one, and each
        # task writes a narrow, sorted range, so files stay few and prunable.
        writer = writer.repartitionByRange(*partition_by, *sort_within)
    if sort_within:
        writer = writer.sortWithinPartitions(*partition_by, *sort_within)
    w = writer.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_documents(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the nested document collection at ``path`` (Parquet or JSON lines)."""
    docs = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DOCUMENT_SCHEMA.fields])
    if fmt == "parquet":
        docs.sortWithinPartitions("area_code", "timestamp").write.mode("overwrite").parquet(path)
    elif fmt == "json":
        docs.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    else:
        raise ValueError(f"unknown document format {fmt!r}")
    return path


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a document collection written by :func:`write_documents`."""
    if fmt == "parquet":
        return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    if fmt == "json":
        return spark.read.schema(DOCUMENT_SCHEMA).json(path)
    raise ValueError(f"unknown document format {fmt!r}")


def write_json_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one JSON text per row (the ``column`` holding it) as text files."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
    return path
