"""Edge cases of missing-value normalization, casts and CHECK predicates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablegate.commerce import STATE_PATTERN, ZIP_PATTERN
from tablegate.contracts import Check
from tablegate.functions import (
    cast_decimal,
    cast_integer,
    cast_timestamp,
    cast_uuid,
    cast_varchar,
    normalize_null,
    strip_integer_text,
    violates,
)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_missing_tokens_match_whole_field_only(spark):
    values = ["NA", "null", "", "N/A", "#N/A N/A", "-1.#QNAN", "na", " NA", "NA ", "Null", "none", None, "x"]
    got = _apply(spark, values, normalize_null)
    assert got == [None, None, None, None, None, None, "na", " NA", "NA ", "Null", "none", None, "x"]


def test_uuid_spellings_canonicalize(spark):
    canon = "0123abcd-4567-89ab-cdef-0123456789ab"
    values = [
        "0123abcd456789abcdef0123456789ab",
        "0123ABCD-4567-89AB-CDEF-0123456789AB",
        "{0123abcd-4567-89ab-cdef-0123456789ab}",
        "0123-abcd-4567-89ab-cdef-0123-4567-89ab",
        "{0123abcd456789abcdef0123456789ab}",
    ]
    assert _apply(spark, values, cast_uuid) == [canon] * 5


def test_uuid_rejects(spark):
    values = [
        "0123abcd456789abcdef0123456789a",  # 31 digits
        "0123abcd456789abcdef0123456789abc",  # 33 digits
        "0123abcd456789abcdef0123456789ag",
        "{0123abcd456789abcdef0123456789ab",
        "0123abcd456789abcdef0123456789ab}",
        " 0123abcd456789abcdef0123456789ab",
        "0123abcd--456789abcdef0123456789ab",
        "not-a-uuid",
        "0123abcd456789abcdef0123456789ab\n",
    ]
    assert _apply(spark, values, cast_uuid) == [None] * len(values)


def test_uuid_is_idempotent(spark):
    once = _apply(spark, ["0123ABCD456789ABCDEF0123456789AB"], cast_uuid)
    assert _apply(spark, once, cast_uuid) == once


def test_varchar_limits(spark):
    got = _apply(spark, ["são", "abc  ", "abcd", "ab\t ", " abc", "😀😀😀", "éab"], lambda c: cast_varchar(c, 3))
    assert got == ["são", "abc", None, "ab\t", None, "😀😀😀", None]


def test_integer_cast_rounds_and_bounds(spark):
    values = ["32767", "-32768", "40.0", "2.5", "-2.5", "1e2", " 7 ", "+5", ".5", "32768", "32767.5", "x", "1,5", "0x10", "Infinity"]
    got = _apply(spark, values, lambda c: cast_integer(c, "smallint"))
    assert got == [32767, -32768, 40, 3, -3, 100, 7, 5, 1, None, None, None, None, None, None]


def test_int_bounds(spark):
    got = _apply(spark, ["2147483647", "2147483648", "-2147483648", "-2147483648.5"], lambda c: cast_integer(c, "int"))
    assert got == [2147483647, None, -2147483648, None]


def test_decimal_money(spark):
    values = ["1.005", "-1.005", "999999.994", "999999.995", "1,50", "0", "-0.004", "1e3"]
    got = _apply(spark, values, lambda c: cast_decimal(c, 8, 2))
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("999999.99"), None, None, Decimal("0.00"),
                   Decimal("0.00"), Decimal("1000.00")]


def test_decimal_coordinates(spark):
    values = ["-23.54562128115268", "91", "100000", "99999.99999999994", "99999.99999999995"]
    got = _apply(spark, values, lambda c: cast_decimal(c, 15, 10))
    assert got == [Decimal("-23.5456212812"), Decimal("91.0000000000"), None, Decimal("99999.9999999999"), None]


def test_timestamps(spark):
    values = [
        "2017-10-15",
        "2017-10-15 00:00:00",
        "2017-10-15T13:01",
        "2017-10-15 13:01:02.123456",
        "2016-02-29 23:59:59",
        "2017",
        "2017-02-30 00:00:00",
        "2018-02-29",
        "10/15/2017",
        "2017-10-15 24:00:00",
        "2017-10-15 1:00:00",
        "2017-10-15 10:00:00.1234567",
        "2017-10-15 10:00:00+00:00",
        " 2017-10-15",
    ]
    got = _apply(spark, values, cast_timestamp)
    assert got[:5] == [
        dt.datetime(2017, 10, 15),
        dt.datetime(2017, 10, 15),
        dt.datetime(2017, 10, 15, 13, 1),
        dt.datetime(2017, 10, 15, 13, 1, 2, 123456),
        dt.datetime(2016, 2, 29, 23, 59, 59),
    ]
    assert got[5:] == [None] * 9


def test_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = _apply(spark, ["2017-10-15 00:00:00"], cast_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2017, 10, 15)]


def test_integer_text_loses_leading_zeros(spark):
    got = _apply(spark, ["01037", "00123", "00000", "+12", "-007", "-0"], strip_integer_text)
    assert got == ["1037", "123", "0", "12", "-7", "0"]


@pytest.mark.parametrize(
    "pattern,good,bad",
    [
        (ZIP_PATTERN, ["1037", "01037", None], ["123", "12-45", "1037\n", "123456", "１２３４"]),
        (STATE_PATTERN, ["SP", "ZZ", None], ["sp", "S", "S1", "SP\n", "SPX"]),
    ],
)
def test_pattern_checks(spark, pattern, good, bad):
    chk = Check("rule", "v", "pattern", pattern=pattern)
    assert _apply(spark, good, lambda c: violates(c, chk)) == [False] * len(good)
    assert _apply(spark, bad, lambda c: violates(c, chk)) == [True] * len(bad)


def test_range_check(spark):
    chk = Check("review_score", "v", "range", low=1, high=5)
    df = spark.createDataFrame([(1,), (5,), (0,), (6,), (None,)], "v int")
    got = [r.x for r in df.select(violates(F.col("v"), chk).alias("x")).collect()]
    assert got == [False, False, True, True, False]


def test_exponents_of_any_length(spark):
    values = ["1e00002", "0e12345", "1e-12345", "-0.0E+99999999999999999999", "1e99999999999", "5e-99999999999999999999", "0.02e0000000000002", "1e12345"]
    assert _apply(spark, values, lambda c: cast_integer(c, "int")) == [100, 0, 0, 0, None, 0, 2, None]
    assert _apply(spark, values[:3], lambda c: cast_decimal(c, 8, 2)) == [Decimal("100.00"), Decimal("0.00"), Decimal("0.00")]
