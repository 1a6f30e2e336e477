import os

import pytest

import corpus_pipeline as pipeline
from gridcast.llm import decontamination, repeated_passages
from gridcast.llm.staging import read, stage


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_stage_decides_and_keeps_the_columns(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    docs, kept = read(spark, folder, "documents"), []
    columns = docs.columns
    for name, step in pipeline.STAGES:
        docs = stage(step(spark, docs, folder), "test-pipeline")
        kept.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
        if name == "near copies":
            assert docs.select("doc_id").distinct().count() == kept[-1]
        if name == "repeated passages":
            left = repeated_passages.repeated_ranges(docs).select("doc_id").distinct().count()
            assert left <= 0.02 * kept[-1]  # a cut can join two halves that are found elsewhere
        if name == "benchmark leaks":
            assert decontamination.benchmark_leaks(docs, read(spark, folder, "benchmark")).count() == 0
    good, single, cut, clean, encoded = kept
    assert 0 < clean < cut == single < good < read(spark, folder, "documents").count() and encoded == clean
    assert docs.where("not agrees or not round_trip").count() == 0


def test_rows_without_ids_and_no_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "some words in a text", "en", "x", 1), (7, "", None, None, 0), (7, "", None, None, 0)], docs.schema)
    for name, step in pipeline.STAGES[1:]:
        n = step(spark, odd, folder).count()
        assert n == (3 if name == "near copies" else 4), name
        assert step(spark, odd.limit(0), folder).count() == 0
