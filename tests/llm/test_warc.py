"""Pages written as WARC archives and read back."""

from __future__ import annotations

import hashlib

from tablegate.llm import warc
from tablegate.session import scratch_path


def test_archives_give_back_every_payload(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 500
    # Made-up pages: copies above and below the size from which they are revisits, null and empty ones.
    pages = [(1, "u1", long), (2, "u2", long), (3, None, "short"), (4, "u4", "short"), (5, "u 5", None), (6, "u6", ""), (2, "u2", long), (None, "u", "x")]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    archives = warc.write_archives(warc.mark_revisits(frame), scratch_path(spark, "warc"))
    chunks = warc.read_chunks(archives, chunk_bytes=1000).collect()
    last = sorted(((r.page_id, r.payload_bytes, r.digest, r.record_type, r.refers_to) for r in chunks if r.last), key=str)
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        revisit = html == long and i == 1
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None))
    assert last == sorted(expected, key=str)
    assert max(len(r.data) for r in chunks) == 1000
    three = sorted((r.chunk, bytes(r.data)) for r in chunks if r.page_id == 4)
    assert b"".join(d for _, d in three) == b"short"
    assert warc.read_chunks(warc.write_archives(warc.mark_revisits(frame.limit(0)), scratch_path(spark, "warc"))).count() == 0
