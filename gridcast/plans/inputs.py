"""Access to the raw grid exports under one folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import ensure_utc, size_tasks
from gridcast.sources.tables import RAW_TABLES, read_table


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of the exports under ``root``, listed without opening them; exports that are not there are left out."""
    paths = f"{root.rstrip('/')}/{{{','.join(RAW_TABLES)}}}.parquet"
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)


def files_state(spark: SparkSession, root: str) -> str:
    """A short text that changes when files of the exports under ``root`` are added, removed or replaced."""
    file = F.xxhash64("path", "modificationTime", "length")
    return "{}-{}".format(*export_files(spark, root).agg(F.count(F.lit(1)), F.bit_xor(file)).first())


@dataclass
class GridTables:
    """The raw exports of one load, read lazily from ``root``.

    ``root`` holds one Parquet table per export: ``grid_areas``,
    ``energy_hourly``, ``weather_sites``, ``weather_hourly``,
    ``source_catalog``, ``hourly_documents``, ``record_changes`` and ``csv_deliveries``.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        ensure_utc(self.spark)
        size_tasks(self.spark, export_files(self.spark, self.root).agg(F.sum("length")).first()[0] or 0)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def energy(self) -> DataFrame:
        return self.table("energy_hourly")

    @cached_property
    def weather(self) -> DataFrame:
        return self.table("weather_hourly")

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("weather_sites")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("source_catalog")

    @cached_property
    def areas(self) -> DataFrame:
        return self.table("grid_areas")

    @cached_property
    def documents(self) -> DataFrame:
        return self.table("hourly_documents")

    @cached_property
    def networks(self) -> DataFrame:
        return self.table("network_units")

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("record_changes")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("csv_deliveries")
