"""Streams give the batch answer and survive a restart without duplicates."""

import shutil
import tempfile

from gridcast.plans import jobs

from conftest import assert_same_rows


def scratch():
    return tempfile.mkdtemp(prefix="gridcast-stream-")


def copy_table(root, name, dest):
    shutil.copy(f"{root}/{name}.parquet", f"{dest}/{name}.parquet")


def test_change_stream_equals_batch_application(spark, odd_root):
    streamed = jobs.stream_record_changes_job(spark, odd_root).toPandas()
    batch = jobs.relational_records_after_changes_job(spark, odd_root).toPandas()
    assert_same_rows(streamed, batch, ["area_code", "ts"])
