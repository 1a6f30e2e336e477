import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import quality


def test_isotonic_curve_rises_and_averages_violations():
    steps, levels = quality.isotonic(np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.0, 1.0, 0.0, 1.0]))
    assert list(steps) == [1.0, 2.5, 4.0]
    assert (np.diff(levels) >= 0).all()


def test_held_out_rows_are_recognised(spark):
    # Documents made up for the test: plain sentences are good, shouted ones are not.
    good = [(i, f"The {w} walked over the hill and saw a {w} by the river, then went home. " * (1 + i % 5), 1) for i, w in enumerate(["fox", "man", "girl", "dog"] * 100)]
    bad = [(i + 1000, f"BUY!! THE!! {w.upper()}!! NOW!! ### " * (1 + i % 5), 0) for i, w in enumerate(["fox", "man", "girl", "dog"] * 100)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int").withColumn("label", F.lit("clash"))
    model = quality.fit(rows.select("doc_id", "text", "label"), rows.select("doc_id", "quality"))
    odd = spark.createDataFrame([(5000, None), (5001, ""), (5002, "x" * 200_000)], "doc_id long, text string")
    scored = quality.score(rows.select("doc_id", "text", "label"), model).join(rows, "doc_id").where(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 100
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert all(0 <= r.score <= 1 for r in quality.score(odd, model).collect())


def test_no_labels_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.fit(documents, labels)
    assert quality.score(documents.limit(0), model).count() == 0
    assert [r.score for r in quality.score(documents, model).collect()] == [0.5]
