import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from gridcast.llm import warc
from gridcast.session import new_run_dir

ROWS = [(1, "http://a/1", "héllo"), (2, "http://a/2", None), (3, None, "x\r\n\r\nWARC/1.1\r\n" * 300), (4, "u\r\nX-Payload-Length: 9", "héllo"), (5, "http://a/5", "héllo"), (6, "b", ""), (6, "b", "")]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, html string").withColumn("size", F.lit("clash"))


def written(spark, pages, chunk_bytes, min_bytes=0):
    digests = warc.payload_chunks(pages, with_data=False).where("last")
    return warc.write_archives(warc.with_revisits(warc.payload_chunks(pages, chunk_bytes), digests, min_bytes), new_run_dir(spark, "test-warc"))


def test_every_payload_returns_chunk_by_chunk(spark, pages):
    archives = written(spark, pages, 100, min_bytes=10**9)
    rows = warc.read_archives(archives, chunk_bytes=64).collect()
    assert max(len(r.data) for r in rows) <= 64
    for page, _, html in ROWS[:5]:
        chunks = sorted((r for r in rows if r.page_id == page), key=lambda r: r.chunk_no)
        body = b"".join(bytes(r.data) for r in chunks)
        assert body == (html or "").encode()
        assert [r.last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert chunks[-1].digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert chunks[-1].record_type == "response"


def test_copies_revisit_the_largest_page(spark, pages):
    archives = written(spark, pages, 1 << 20)
    assert sum(r.n_records for r in archives.collect()) == len(ROWS)
    got = sorted((r.page_id, r.record_type, r.refers_to or 0, r.n_bytes) for r in warc.read_archives(archives, with_data=False).where("last").collect())
    assert got == [(1, "revisit", 5, 6), (2, "revisit", 6, 0), (3, "response", 0, 4500), (4, "revisit", 5, 6), (5, "response", 0, 6), (6, "response", 0, 0), (6, "response", 0, 0)]


def test_empty_table(spark, pages):
    archives = written(spark, pages.limit(0), 100)
    assert archives.count() == 0
    assert warc.read_archives(archives).count() == 0


def test_a_broken_archive_is_an_error():
    whole = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(ValueError, match="within a record"):
        list(warc.records_of(io.BytesIO(whole)))
    with pytest.raises(ValueError, match="not a WARC record"):
        list(warc.records_of(io.BytesIO(gzip.compress(b"nonsense\n"))))


def test_pages_without_an_id_keep_their_bodies(spark, tmp_path):
    rows = [(None, "http://a.example/", "same page"), (None, None, "same page"), (4, "http://b.example/", "same page"), (9, None, "same page"), (None, "x", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(None, 9, "response", None)] * 2 + [(4, 9, "revisit", 9), (9, 9, "response", None), (None, 0, "response", None)], key=str)
