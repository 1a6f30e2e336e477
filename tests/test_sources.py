"""Sources and sinks: CSV bound by header name, document round trips."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.tables import read_csv_columns, read_documents, write_documents


def test_csv_columns_bind_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="gridcast-csv-")
    path = os.path.join(folder, "energy.csv")
    # Headers as an export writes them, with spaces, a slash and reordered columns.
    with open(path, "w") as f:
        f.write("generation fossil brown coal/lignite,time,total load actual\n")
        f.write("12.5,2015-01-01 00:00:00+01:00,25385.0\n")
        f.write("oops,2015-01-01 01:00:00+01:00,24382.0\n")
    df = read_csv_columns(
        spark,
        path,
        {"time": T.StringType(), "total_load_actual": T.DoubleType(), "lignite": T.DoubleType()},
        {"total_load_actual": "total load actual", "lignite": "generation fossil brown coal/lignite"},
    )
    rows = df.orderBy("time").collect()
    assert [r["total_load_actual"] for r in rows] == [25385.0, 24382.0]
    assert [r["lignite"] for r in rows] == [12.5, None]


def test_documents_round_trip_through_json_lines(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/hourly_documents.parquet")
    folder = tempfile.mkdtemp(prefix="gridcast-docs-")
    back = read_documents(spark, write_documents(docs, f"{folder}/json", "json"), "json")
    a = docs.select("_id", F.to_json(F.struct("demand", "generation", "weather")).alias("j"))
    b = back.select("_id", F.to_json(F.struct("demand", "generation", "weather")).alias("j"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert back.count() == docs.count()
