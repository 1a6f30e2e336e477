"""Web archives (WARC 1.1) written and read as tables of chunks.

A record of any size travels as rows of ``(record, chunk number, bytes)``, so no task holds a whole
payload on its way to or from an archive.  Each chunk carries the digest of the payload up to its
end; the last one's is the payload's.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.staging import read, stage
from gridcast.session import new_run_dir

CHUNK_BYTES = 1 << 20

# A new archive begins after this many compressed bytes.
ARCHIVE_BYTES = 1 << 30

COMPRESSION_LEVEL = 2

CHUNKS = (
    "record long, page_id long, url string, size long, payload_digest string, chunk_no int, last boolean, n_bytes long, digest string, data binary"
)
RECORDS = "page_id long, url string, record_type string, refers_to long, chunk_no int, last boolean, n_bytes long, digest string, data binary"
_GZIP = 31


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _rows(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Batches of rows, of about ``size`` bytes in the last column."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[-1] or b"") + 200
        if n >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


_CHUNK_SCHEMA = pa.schema([
    ("record", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()), ("size", pa.int64()), ("payload_digest", pa.string()),
    ("chunk_no", pa.int32()), ("last", pa.bool_()), ("n_bytes", pa.int64()), ("digest", pa.string()), ("data", pa.binary()),
])
_RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int32()),
    ("last", pa.bool_()), ("n_bytes", pa.int64()), ("digest", pa.string()), ("data", pa.binary()),
])


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Cut the UTF-8 payload of each page (``page_id``, ``url``, ``html``) into chunk rows.

    A null or empty payload is one empty chunk.  Repeated rows stay apart by ``record``.
    ``n_bytes`` and ``digest`` describe the payload up to the end of the chunk, ``size`` and
    ``payload_digest`` the whole of it, which an archive states ahead of the body.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for record, page, url, html in zip(batch["record"], batch["page_id"], batch["url"], batch["html"], strict=True):
                    payload = memoryview(html.as_buffer()) if html.is_valid else memoryview(b"")
                    about = record.as_py(), page.as_py(), url.as_py(), len(payload), _digest(hashlib.sha1(payload))
                    state = hashlib.sha1()
                    for number, at in enumerate(range(0, max(len(payload), 1), chunk_bytes)):
                        part = payload[at : at + chunk_bytes]
                        state.update(part)
                        last = at + chunk_bytes >= len(payload)
                        yield *about, number, last, at + len(part), _digest(state), bytes(part) if with_data else None

        yield from _rows(rows(), _CHUNK_SCHEMA, 4 << 20)

    rows = pages.select(F.monotonically_increasing_id().alias("record"), F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("binary").alias("html"))
    return rows.mapInArrow(cut, CHUNKS)


def _place(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI; ``file:/x`` and a bare path are local."""
    scheme, colon, path = uri.partition(":")
    if colon and scheme != "file":
        return FileSystem.from_uri(uri)
    return LocalFileSystem(), "/" + (path or scheme).lstrip("/")


class _Archive:
    """An archive being written; every record is a gzip member of its own."""

    def __init__(self, folder: str):
        files, path = _place(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        files.create_dir(path, recursive=True)
        self.path, self.n_records, self.n_bytes = f"{folder}/{name}", 0, 0
        self._out: BinaryIO = files.open_output_stream(f"{path}/{name}", compression=None)
        self._member = None

    def begin(self, headers: dict[str, object]) -> None:
        self._member = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, _GZIP)
        self.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n").encode())

    def write(self, data: bytes) -> None:
        self._put(self._member.compress(data))

    def end(self) -> None:
        self.write(b"\r\n\r\n")
        self._put(self._member.flush())
        self.n_records += 1

    def _put(self, data: bytes) -> None:
        self._out.write(data)
        self.n_bytes += len(data)

    def close(self) -> tuple[str, int, int]:
        self._out.close()
        return self.path, self.n_records, self.n_bytes


def write_archives(chunks: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write chunk rows as gzipped archives in ``folder`` and return the list of them.

    ``chunks`` has the columns of :data:`CHUNKS` and ``refers_to``, the page whose record holds an
    equal payload, or null.  A record with ``refers_to`` becomes a revisit without a body.  Each attempt of a task writes files of its own
    names; the returned table ``(path, n_records, n_bytes)`` names those of the attempts that
    counted, and only these are to be read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        rows = (r for batch in batches for part in range(0, len(batch), 64) for r in batch.slice(part, 64).to_pylist())
        for r in rows:
            if r["chunk_no"] == 0:
                if archive and archive.n_bytes >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
                archive = archive or _Archive(folder)
                revisit = r["refers_to"] is not None
                archive.begin({
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{'' if r['page_id'] is None else r['page_id']}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": r["url"] and "".join(r["url"].splitlines()),
                    "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
                    "WARC-Refers-To": f"<urn:page:{r['refers_to']}>" if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "X-Payload-Length": r["size"] if revisit else None,
                    "Content-Type": "text/html; charset=utf-8",
                    "Content-Length": 0 if revisit else r["size"],
                })
            if r["refers_to"] is None:
                archive.write(r["data"] or b"")
            if r["last"]:
                archive.end()
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "n_records", "n_bytes"])

    # All chunks of a record come from one task, so they stay together through the join that found refers_to.
    ordered = chunks.sortWithinPartitions("record", "chunk_no")
    return stage(ordered.mapInArrow(write, "path string, n_records long, n_bytes long"), "archives")


class _Members:
    """The decompressed bytes of a gzip file with many members."""

    def __init__(self, source: BinaryIO):
        self._source, self._held, self._more = source, bytearray(), zlib.decompressobj(_GZIP)

    def _fill(self) -> bool:
        data = self._more.unconsumed_tail or self._more.unused_data or self._source.read(1 << 16)
        if not data:
            return False
        if self._more.eof:
            self._more = zlib.decompressobj(_GZIP)
        self._held += self._more.decompress(data, 1 << 20)
        return True

    def line(self) -> bytes:
        while (at := self._held.find(b"\n")) < 0:
            if not self._fill():
                at = len(self._held) - 1
                break
        return self.take(at + 1)

    def take(self, n: int) -> bytes:
        while len(self._held) < n and self._fill():
            pass
        out = bytes(self._held[:n])
        del self._held[:n]
        return out


def records_of(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> Iterator[tuple]:
    """The records of an open archive as chunk rows, with the digest computed from the bytes read."""
    members = _Members(source)
    while first := members.line():
        if not first.startswith(b"WARC/"):
            if first.strip():
                raise ValueError(f"not a WARC record: {first[:60]!r}")
            continue
        headers = {}
        for line in iter(members.line, b"\r\n"):
            if not line:
                raise ValueError("the archive ends within a record's headers")
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        page, refers = (int(number) if (number := headers.get(k, "").strip("<>").rpartition(":")[2]) else None for k in ("warc-record-id", "warc-refers-to"))
        size, about = int(headers["content-length"]), (page, headers.get("warc-target-uri"), headers["warc-type"], refers)
        if headers["warc-type"] == "revisit":
            yield *about, 0, True, int(headers["x-payload-length"]), headers["warc-payload-digest"].partition(":")[2], None
            continue
        state = hashlib.sha1()
        for number, at in enumerate(range(0, max(size, 1), chunk_bytes)):
            part = members.take(min(chunk_bytes, size - at))
            if len(part) < min(chunk_bytes, size - at):
                raise ValueError("the archive ends within a record")
            state.update(part)
            yield *about, number, at + chunk_bytes >= size, at + len(part), _digest(state), part if with_data else None


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Read the archives listed in ``path`` back as chunk rows (:data:`RECORDS`), each file streamed by one task."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(uri: str) -> Iterator[tuple]:
            files, path = _place(uri)
            with files.open_input_stream(path, compression=None) as source:
                yield from records_of(source, chunk_bytes, with_data)

        paths = (p for batch in batches for p in batch["path"].to_pylist())
        yield from _rows(itertools.chain.from_iterable(map(rows, paths)), _RECORD_SCHEMA, 4 << 20)

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(load, RECORDS)


def with_revisits(chunks: DataFrame, digests: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to chunk rows, given the digest of every payload.

    Among equal payloads of at least ``min_bytes`` the largest page id holds the body.  Of repeated
    rows with that id each holds one, and so does every page without an id.
    """
    payload = ["payload_digest", "size"]
    held = digests.where(F.col("size") >= min_bytes).groupBy(*payload).agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
    found = chunks.join(held.where("copies > 1").drop("copies"), payload, "left")
    return found.withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder"))).drop("holder")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as an archive record, read the archives back and describe each record."""
    pages = read(spark, folder, "pages")
    digests = payload_chunks(pages, with_data=False).where("last").select("page_id", "size", "payload_digest")
    archives = write_archives(with_revisits(payload_chunks(pages), digests), new_run_dir(spark, "warc"))
    records = read_archives(archives, with_data=False).where("last")
    return records.select("page_id", F.col("n_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
