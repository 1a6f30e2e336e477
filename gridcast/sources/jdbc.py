"""Bulk exchange of tables with a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Replace (or append to) ``table`` with ``df``; partitions write in parallel,
    ``batchsize`` rows per round trip."""
    opts = {"batchsize": "10000", **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=opts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` and bounds the read is
    split into ``partitions`` range queries that run in parallel."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, partition_column, lower, upper, partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
