"""Tolerant loads and the reject report agree with a row-at-a-time statement of the rules."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablegate.commerce import CONTRACTS, ORDER_ITEMS_BY_ORDER, REGISTRY
from tablegate.contracts import Check, Contract, Field
from tablegate.operators.validate import repeated_keys, validate
from tablegate.plans import loads, raw_checks
from tablegate.sources.raw import read_raw

from . import rules_by_row as ref
from .compare import _norm, spark_rows


def _expected(spark, source, contract):
    rows = read_raw(spark, source, contract).collect()
    return ref.validate(ref.records_of(rows, contract), contract)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale_dir(request, data_root):
    return str(data_root / request.param)


def test_reject_report_matches_rules(spark, scale_dir):
    want = Counter()
    for contract in REGISTRY:
        for r, typed, cause, *_ in _expected(spark, scale_dir, contract):
            if cause:
                raw = {c: r[c] for c in contract.columns}
                want[_norm((contract.name, r["src_file"], r["src_row"], *cause, raw))] += 1
    got = spark_rows(raw_checks.reject_rows_all(spark, scale_dir))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("name", [c.name for c in REGISTRY])
def test_tolerant_load_matches_rules(spark, scale_dir, name):
    contract = CONTRACTS[name]
    want = Counter(
        _norm(tuple(typed[c] for c in contract.columns))
        for _, typed, cause, *_ in _expected(spark, scale_dir, contract)
        if cause is None
    )
    df = loads.load_table(spark, scale_dir, contract)
    assert df.columns == contract.columns
    got = spark_rows(df)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_accepted_plus_rejected_is_distinct_records(spark, scale_dir):
    for contract in REGISTRY:
        rows = read_raw(spark, scale_dir, contract).select("src_file", "src_row").distinct().count()
        out = validate(
            read_raw(spark, scale_dir, contract).select(*contract.columns, "src_file", "src_row", "received_at").distinct(),
            contract,
            ("src_file", "src_row"),
        )
        counts = out.agg(F.count(F.lit(1)).alias("n"), F.count("error_kind").alias("bad")).first()
        assert counts.n == rows, contract.name


def test_key_variant_by_order(spark, data_root):
    source = str(data_root / "sf0.01")
    want = Counter()
    for r, typed, cause, *_ in _expected(spark, source, ORDER_ITEMS_BY_ORDER):
        if cause:
            want[_norm(("order_items_by_order", r["src_file"], r["src_row"], *cause))] += 1
    got = spark_rows(
        loads.diagnostic_load_order_items_by_order(spark, source).select(
            "table_name", "src_file", "src_row", "error_class", "error_kind", "rule", "column_name"
        )
    )
    assert got == want


def test_result_does_not_depend_on_partitions(spark, data_root):
    source = str(data_root / "sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = spark_rows(raw_checks.reject_rows_all(spark, source))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        b = spark_rows(raw_checks.reject_rows_all(spark, source))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def _tiny_contract():
    return Contract(
        "pairs",
        fields=(Field("a", "varchar(5)", True), Field("b", "int"), Field("s", "varchar(2)")),
        checks=(Check("s_format", "s", "pattern", pattern=r"\A[A-Z]{2}\z"),),
        key=("a", "b"),
        key_rule="unique_pair",
        key_is_primary=False,
    )


def test_first_valid_record_claims_the_key(spark):
    # Made-up records: a rejected earlier record must not claim its key.
    rows = [
        ("a", "1", "sp", "f1", 0),  # check error, does not claim (a, 1)
        ("a", "1", "SP", "f1", 1),  # first candidate of (a, 1): kept
        ("a", "1.0", "SP", "f2", 0),  # same typed key: unique reject
        ("a", "2", "SP", "f0", 5),  # kept
        ("b", "1", None, "f0", 6),  # kept, NULL check passes
        ("a", None, "SP", "f3", 0),  # pair holds NULL: never clashes
        ("a", None, "SP", "f3", 1),
    ]
    df = spark.createDataFrame(rows, "a string, b string, s string, src_file string, src_row long")
    out = validate(df, _tiny_contract(), ("src_file", "src_row")).select("src_file", "src_row", "error_kind")
    got = {(r.src_file, r.src_row): r.error_kind for r in out.collect()}
    assert got == {
        ("f1", 0): "check",
        ("f1", 1): None,
        ("f2", 0): "unique",
        ("f0", 5): None,
        ("f0", 6): None,
        ("f3", 0): None,
        ("f3", 1): None,
    }


def test_stored_keys_always_win(spark):
    rows = [("a", "1", "SP", "f1", 0), ("c", "3", "SP", "f1", 1)]
    df = spark.createDataFrame(rows, "a string, b string, s string, src_file string, src_row long")
    stored = spark.createDataFrame([("a", 1)], "a string, b int")
    out = validate(df, _tiny_contract(), ("src_file", "src_row"), stored_keys=stored)
    got = {r.a: r.error_kind for r in out.collect()}
    assert got == {"a": "unique", "c": None}


def test_key_findings_name_the_kept_record(spark, scale_dir):
    want = Counter()
    for table in raw_checks.SINGLE_KEY_TABLES:
        contract = CONTRACTS[table]
        for r, typed, cause, *first in _expected(spark, scale_dir, contract):
            if cause and cause[1] == "unique":
                want[_norm((table, r["src_file"], r["src_row"], typed[contract.key[0]], *first[0], cause[2]))] += 1
    assert spark_rows(raw_checks.check_primary_key(spark, scale_dir)) == want

    items = CONTRACTS["order_items"]
    want = Counter()
    for r, typed, cause, *first in _expected(spark, scale_dir, items):
        if cause and cause[1] == "unique":
            want[_norm(("order_items", r["src_file"], r["src_row"], typed["order_id"], typed["order_item_id"], *first[0], cause[2]))] += 1
    assert spark_rows(raw_checks.check_composite_key(spark, scale_dir)) == want

    pairs = CONTRACTS["product_category_name_translation"]
    want = Counter()
    for r, typed, cause, *first in _expected(spark, scale_dir, pairs):
        if cause and cause[1] == "unique":
            want[_norm((pairs.name, r["src_file"], r["src_row"], first[0][1], cause[2]))] += 1
    assert spark_rows(raw_checks.check_unique(spark, scale_dir)) == want


def test_frequent_key_is_spread(spark):
    """Most records share one key: the wide join goes by position, and the first record still wins."""
    contract = Contract("t", (Field("k", "int", True), Field("v", "varchar(9)")), key=("k",))
    rows = spark.range(5000).select(
        F.when(F.col("id") % 5 < 4, F.lit("7")).otherwise(F.col("id").cast("string")).alias("k"),
        F.lit("x").alias("v"), F.lit("f").alias("src_file"), F.col("id").alias("src_row"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = validate(rows, contract, ("src_file", "src_row"))
        plan = out._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line]
        assert joins and all("_record#" in line and " [k#" not in line for line in joins), joins
        kept = out.filter("error_kind is null")
        assert kept.filter("k = 7").select("src_row").collect() == [(0,)]
        assert kept.count() == 1001
        repeats = repeated_keys(rows, contract, ("src_file", "src_row"))
        assert repeats.count() == 3999
        assert repeats.select("first_position.src_row").distinct().collect() == [(0,)]
        stored = spark.createDataFrame([(7,), (4,)], "k int")
        late = validate(rows, contract, ("src_file", "src_row"), stored_keys=stored)
        assert late.filter("error_kind is null").count() == 999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
