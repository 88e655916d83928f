"""Loading CSV files from storage: byte layout, strict refusal and tolerant loads."""

from __future__ import annotations

import pytest

from tablegate.commerce import CATEGORY_TRANSLATION
from tablegate.operators.load import LoadRefused
from tablegate.plans.loads import HeaderRefused, load_csv
from tablegate.session import fresh_database, qualified

# Made-up category names for the test; the first file has a byte-order mark,
# CRLF line ends and no final newline, like exported spreadsheets.
CLEAN = "﻿product_category_name,product_category_name_english\r\nbeleza,beauty\r\ncasa,home\r\n\"mesa, banho\",bath\r\ncasa,house"
DIRTY = "product_category_name_english,product_category_name\nbeauty,beleza\nhome,casa,extra\n,vazio\n" + "x" * 51 + ",long\n"


def _write(folder, name, text):
    path = folder / name
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_clean_file_loads_strictly(spark, tmp_path):
    path = _write(tmp_path, "translation.csv", CLEAN)
    db = fresh_database(spark, "csv_clean")
    result = load_csv(spark, path, CATEGORY_TRANSLATION, database=db)
    assert result.accepted == 4
    rows = {tuple(r) for r in spark.table(qualified(db, CATEGORY_TRANSLATION.name)).collect()}
    assert rows == {("beleza", "beauty"), ("casa", "home"), ("mesa, banho", "bath"), ("casa", "house")}


def test_bad_rows_refuse_a_strict_load(spark, tmp_path):
    folder = tmp_path / "two"
    folder.mkdir()
    _write(folder, "a.csv", CLEAN)
    _write(folder, "b.csv", DIRTY)
    with pytest.raises(LoadRefused) as refused:
        load_csv(spark, str(folder), CATEGORY_TRANSLATION, database=fresh_database(spark, "csv_refused"))
    # b.csv: a repeated pair, an extra field, a missing name and a name over 50 characters.
    assert refused.value.result.rejected == {"type": 1, "not_null": 1, "check": 0, "unique": 1, "malformed": 1}


def test_tolerant_load_keeps_valid_records(spark, tmp_path):
    folder = tmp_path / "tol"
    folder.mkdir()
    _write(folder, "a.csv", CLEAN)
    _write(folder, "b.csv", DIRTY)
    db = fresh_database(spark, "csv_tolerant")
    result = load_csv(spark, str(folder), CATEGORY_TRANSLATION, database=db, strict=False)
    assert (result.accepted, result.rows_read) == (4, 8)


def test_unknown_header_refuses(spark, tmp_path):
    path = _write(tmp_path, "bad.csv", "Product_Category_Name,product_category_name_english\na,b\n")
    with pytest.raises(HeaderRefused):
        load_csv(spark, path, CATEGORY_TRANSLATION, database=fresh_database(spark, "csv_header"))
