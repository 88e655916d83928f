"""WARC archives written from pages and read back as a table of chunks.

One task writes one archive, record by record, and a page whose payload another
page already has becomes a revisit of it.  Reading gives rows of record id and
chunk number, none larger than the chunk size, each with the digest of the
payload up to its end.  So neither side ever builds a whole record in memory.

Defined cases: a null payload counts as empty; payloads below ``REVISIT_FROM``
bytes are always written; of repeated rows with the largest page id each is a
response; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.common import checkpointed, lookup_join, read_table
from tablegate.session import scratch_path

REVISIT_FROM = 1000
CHUNK_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = ("page_id long, record_type string, refers_to long, chunk int, data binary, "
           "digest string, payload_bytes long, last boolean")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-1 of the payload) and ``refers_to``, the page that has the same payload, to page_id, url and html."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = (rows.filter(F.octet_length("html") >= REVISIT_FROM).groupBy("digest")
                .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).filter("n > 1"))
    marked = lookup_join(rows, checkpointed(repeated), "digest", "n")
    return marked.select("page_id", "url", "html", "digest", F.when(~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest")).alias("refers_to"))


def _header(fields: dict[str, str | int]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write marked pages as WARC files below ``folder``; returns the ``path`` and record count of each finished file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        # Each attempt has a file of its own; only those of successful tasks are reported.
        name = f"{root}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc"
        records = 0
        with system.open_output_stream(name, buffer_size=CHUNK_BYTES) as out:
            for batch in batches:
                for page, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                    payload = memoryview(html.as_buffer())
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    target = refers_to.as_py()
                    size = len(http) + (len(payload) if target is None else 0)
                    fields = {"WARC-Type": "response" if target is None else "revisit", "WARC-Record-ID": f"<urn:page:{page.as_py()}>",
                              "WARC-Date": date, "WARC-Target-URI": "".join((url.as_py() or "").split()),
                              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest.as_py())).decode()}
                    if target is not None:
                        fields |= {"WARC-Refers-To": f"<urn:page:{target}>", "WARC-Profile": PROFILE}
                    out.write(_header(fields | {"Content-Type": "application/http;msgtype=response", "Content-Length": size}) + http)
                    for at in range(0, len(payload) if target is None else 0, CHUNK_BYTES):
                        out.write(payload[at : at + CHUNK_BYTES])
                    out.write(b"\r\n\r\n")
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([records], pa.int64())})

    return checkpointed(pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "digest", "refers_to")
                        .mapInArrow(write, "path string, records long"))


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; the first line is left out."""
    fields = {}
    while (line := stream.readline().strip()) != b"":
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.strip().decode()
    return fields


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def _chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        record = _fields(stream)
        length = int(record["content-length"])
        start = stream.tell()
        http = _fields(stream)
        left = length - (stream.tell() - start)
        page, kind = _page(record["warc-record-id"]), record["warc-type"]
        if kind == "revisit":
            digest = base64.b32decode(record["warc-payload-digest"].partition(":")[2]).hex()
            yield page, kind, _page(record["warc-refers-to"]), 0, b"", digest, int(http["content-length"]), True
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"archive ends inside the record of page {page}")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            yield page, kind, None, number, data, digest.hexdigest(), size, not left
            number += 1


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows of all records in the files that ``archives`` lists by ``path``.

    A record has one row for each chunk, numbered from 0.  ``digest`` and
    ``payload_bytes`` cover the payload up to the chunk's end, so those of the
    row marked ``last`` cover it whole.  A revisit has one row without data.
    """
    names = [part.split()[0] for part in _CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.int64(), pa.bool_()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open(path)
                rows, held = [], 0
                with pa.PythonFile(system.open_input_file(name), "r") as raw:
                    for row in _chunks(io.BufferedReader(raw, CHUNK_BYTES), chunk_bytes):
                        rows.append(row)
                        held += len(row[4]) + 200
                        if held > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(read, _CHUNKS)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page of the source and list the records as read back from the archives."""
    archives = write_archives(mark_revisits(read_table(spark, source_dir, "pages")), scratch_path(spark, "warc"))
    return read_chunks(archives).filter("last").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
