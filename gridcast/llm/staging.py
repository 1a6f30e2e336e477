"""Shared plumbing of the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    What follows no longer depends on the steps before, so neither a lost executor nor a second
    use repeats them.  Each call writes a folder of its own, which whoever owns the checkpoint
    folder clears.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# What travels to a Python worker at once: rows of texts, and their bytes.
TEXTS_AT_ONCE = 2_000
BYTES_AT_ONCE = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python in smaller batches: every task holds several copies of
    a batch, and some texts are very long.  A lower limit on rows stays as it is."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_AT_ONCE))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_AT_ONCE:
        spark.conf.set(key, str(TEXTS_AT_ONCE))
