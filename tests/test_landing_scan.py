"""The Spark CSV scan of delivered bodies agrees with a plain character-by-character reading."""

from __future__ import annotations

import codecs

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.commerce import CONTRACTS
from tablegate.plans import landing

from .compare import spark_rows


def _per_byte(err):
    return "�" * (err.end - err.start), err.end


codecs.register_error("tablegate_test_per_byte", _per_byte)


def read_records(body: bytes):
    """Records of a body as (values, quoted_flags, raw_single_field, line_end, unclosed)."""
    text = body.decode("utf-8", errors="tablegate_test_per_byte")
    if text.startswith("﻿"):
        text = text[1:]
    records = []
    fields, quoted, buf = [], [], []
    raw_start = 0
    in_quotes = was_quoted = started = False
    i, n = 0, len(text)

    def end_field():
        nonlocal buf, was_quoted
        fields.append("".join(buf))
        quoted.append(was_quoted)
        buf, was_quoted = [], False

    def end_record(kind, stop):
        nonlocal fields, quoted, started
        records.append((fields, quoted, text[raw_start:stop], kind, in_quotes))
        fields, quoted, started = [], [], False

    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                else:
                    in_quotes = False
                    i += 1
            elif ch == "\r" and i + 1 < n and text[i + 1] == "\n":
                buf.append("\n")
                i += 2
            else:
                buf.append(ch)
                i += 1
            continue
        if not started:
            raw_start = i
            started = True
        if ch == '"' and not buf and not was_quoted:
            in_quotes = was_quoted = True
            i += 1
        elif ch == ",":
            end_field()
            i += 1
        elif ch == "\n":
            end_field()
            end_record("lf", i)
            i += 1
        elif ch == "\r" and i + 1 < n and text[i + 1] == "\n":
            end_field()
            end_record("crlf", i)
            i += 2
        else:
            buf.append(ch)
            i += 1
    if started or in_quotes:
        end_field()
        end_record(None, n)
    return records


def is_blank(rec) -> bool:
    values, quoted, raw, _, _ = rec
    return len(values) == 1 and not quoted[0] and set(raw) <= {" "}


def scan(body: bytes):
    recs = read_records(body)
    nonblank = [r for r in recs if not is_blank(r)]
    header = nonblank[0][0] if nonblank else None
    return recs, nonblank, header


def expected_scan(files):
    out = []
    for fid, body in files:
        _, nonblank, header = scan(bytes(body))
        if header is None or len(set(header)) < len(header):
            continue
        for no, rec in enumerate(nonblank[1:]):
            values = rec[0]
            fields = tuple(sorted((h, values[k] if k < len(values) else None) for k, h in enumerate(header)))
            out.append((fid, no, fields, len(values) > len(header)))
    return out


def expected_profile(files):
    out = []
    for fid, body in files:
        body = bytes(body)
        recs, nonblank, header = scan(body)
        ends = [r[3] for r in recs if r[3] is not None]
        if not ends:
            line_end = None
        elif all(e == "crlf" for e in ends):
            line_end = "crlf"
        elif all(e == "lf" for e in ends):
            line_end = "lf"
        else:
            line_end = "mixed"
        width = len(header) if header else 0
        data = nonblank[1:]
        out.append(
            (
                fid,
                len(body),
                body.startswith(b"\xef\xbb\xbf"),
                line_end,
                body.endswith(b"\n"),
                len(data),
                len(recs) - len(nonblank),
                sum(1 for r in data if len(r[0]) < width),
                sum(1 for r in data if len(r[0]) > width),
            )
        )
    return out


# Hand-made bodies with odd layouts; every value in them is made up for the test.
ODD_BODIES = [
    b"\xef\xbb\xbfa,b,c\r\n1,2,3\r\n\r\n  \r\n4,\"x,y\",\"q\"\"uote\"\r\n5,\"multi\r\nline\",z\r\n6\r\n7,8,9,10",
    b"a,b\n1,2\n3,\"unclosed\nrest\r\n",
    b"",
    b"a,b\n",
    b"a,b\n1,\n,\n\\,x\\\n\xff\xfe1,2\n",
    b"   \n\na,a\n1,2\n",
    b"a,b\r\n\"\"\r\n\"\",\"\"\r\nab\"c,\"d\"e\r\nx\ry,z",
    b"a,b\n1,2\r\n3,4\n5,6",
    b"\xef\xbb\xbf",
    b"a\n\"\n\n\"\n",
    b"h1,h2\n\xc3\xa9\xf0\x9f\x98\x80,\xe2\x82\n",
]

FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def _landing_frame(spark, tmp_path, bodies):
    import datetime as dt

    rows = [
        (i, f"landing/sellers/2017-01/f{i}.csv", "sellers", dt.datetime(2017, 1, 1, 0, 0, i), bytearray(b))
        for i, b in enumerate(bodies)
    ]
    path = tmp_path / "landing_files.parquet"
    spark.createDataFrame(rows, FILE_SCHEMA).coalesce(1).write.parquet(str(path))
    return str(tmp_path)


def _files(spark, source_dir):
    return [(r.file_id, r.body) for r in landing.read_landing(spark, source_dir).collect()]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return _landing_frame(spark, tmp_path_factory.mktemp("odd_landing"), ODD_BODIES)


@pytest.mark.parametrize("scale", ["sf0.1", "odd", "hand"])
def test_csv_scan_matches_reading(spark, data_root, odd_dir, scale):
    source = odd_dir if scale == "hand" else str(data_root / scale)
    got = spark_rows(landing.csv_scan(spark, source))
    from collections import Counter

    want = Counter(expected_scan(_files(spark, source)))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("scale", ["sf0.1", "odd", "hand"])
def test_file_profile_matches_reading(spark, data_root, odd_dir, scale):
    source = odd_dir if scale == "hand" else str(data_root / scale)
    got = spark_rows(landing.landing_file_profile(spark, source))
    from collections import Counter

    want = Counter(expected_profile(_files(spark, source)))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def expected_header_status(header, target):
    if header is None:
        return "empty_file", None
    contract = CONTRACTS[target]
    repeated = [h for h in header if header.count(h) > 1]
    if repeated:
        return "repeated_column", repeated[0]
    unknown = [h for h in header if h not in contract.columns]
    if unknown:
        return "unknown_column", unknown[0]
    missing = [c for c in contract.required_columns if c not in header]
    if missing:
        return "missing_required", missing[0]
    return "ok", None


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_header_check_matches_reading(spark, data_root, scale):
    source = str(data_root / scale)
    from collections import Counter

    rows = landing.read_landing(spark, source).select("file_id", "target_table", "body").collect()
    want = Counter()
    for r in rows:
        _, _, header = scan(bytes(r.body))
        status, column = expected_header_status(header, r.target_table)
        want[(r.file_id, r.target_table, status, column)] += 1
    got = spark_rows(landing.header_check(spark, source))
    assert got == want


def test_row_ordinal_is_dense_and_ordered(spark, data_root):
    source = str(data_root / "sf0.1")
    ords = landing.row_ordinal(spark, source)
    files = landing.read_landing(spark, source).select("file_id", "file_name")
    rows = ords.join(files, "file_id").collect()
    by_target = {}
    for r in rows:
        by_target.setdefault(r.target_table, []).append(((r.file_name, r.record_no), r.ordinal))
    for target, items in by_target.items():
        items.sort()
        assert [o for _, o in items] == list(range(len(items))), target


def test_row_ordinal_independent_of_partitions(spark, data_root):
    source = str(data_root / "sf0.1")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(landing.row_ordinal(spark, source))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = spark_rows(landing.row_ordinal(spark, source))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_fields_keep_text_exactly(spark, odd_dir):
    rows = landing.csv_scan(spark, odd_dir).filter(F.col("file_id") == 0).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == [0, 1, 2, 3, 4]
    assert rows[1].fields == {"a": "4", "b": "x,y", "c": 'q"uote'}
    assert rows[2].fields == {"a": "5", "b": "multi\nline", "c": "z"}
    assert rows[3].fields == {"a": "6", "b": None, "c": None}
    assert rows[4].malformed and not rows[3].malformed
