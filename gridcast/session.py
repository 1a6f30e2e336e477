"""Session helpers shared by every job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Calendar parts, month and day buckets and timestamp rendering all follow the
    session zone; every job in this library defines them in UTC.  Tables are written
    with timestamps that Parquet keeps bounds for, so scans can skip by time.
    """
    if spark.conf.get("spark.sql.parquet.outputTimestampType") != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Hourly series take ten times their size in files and more once they are read, so tasks take less
# of them at once than by Spark's own defaults.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
SHUFFLE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Bytes of the exports for each partition of a shuffle.
EXPORTS_PER_PARTITION = 4 << 20


def size_tasks(spark: SparkSession, exports: int) -> None:
    """Let the number of tasks follow the size of the exports, so the memory of each stays the same.

    Sizes that the session sets itself are kept. Shuffles start with at least as many partitions
    as the session asks for; adaptive execution puts small ones together again.
    """
    for name, size in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    have = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if exports > have * EXPORTS_PER_PARTITION:
        spark.conf.set(SHUFFLE_PARTITIONS, str(-(-exports // EXPORTS_PER_PARTITION)))


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage or stage intermediate tables write under
    ``spark.checkpoint.dir`` so that every executor can read the result after a
    node is lost.  Only a local session may leave the setting out; it then gets a
    temporary folder.  On a cluster that is an error, since executors would each
    write to a disk of their own.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="gridcast-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared directory for one run's outputs."""
    import uuid

    return shared_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` write under the shared checkpoint folder named by
    ``spark.checkpoint.dir`` (see :func:`shared_dir`); returns that folder."""
    return shared_dir(spark, "").rstrip("/")
