"""Values of the load and audit jobs, against the rules applied row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tablegate.commerce import CONTRACTS, ORDER_PAYMENTS_BY_SEQUENCE, ORDERS, REGISTRY, SELLERS
from tablegate.plans import landing, loads
from tablegate.sources.raw import read_raw

from . import rules_by_row as ref
from .compare import _norm, spark_rows
from .test_landing_scan import expected_header_status, scan

SPLIT = dt.datetime(2018, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, spark, data_root):
    """(folder, distinct raw records of every table)."""
    source = str(data_root / request.param)
    return source, {c.name: ref.records_of(read_raw(spark, source, c).collect(), c) for c in REGISTRY}


def kept(records, contract) -> list[tuple]:
    """Typed values of the records without a cause."""
    return [tuple(r[1][c] for c in contract.columns) for r in ref.validate(records, contract) if r[2] is None]


def as_rows(rows) -> Counter:
    return Counter(tuple(map(_norm, r)) for r in rows)


def batches(records):
    early = [r for r in records if r["received_at"] < SPLIT]
    return early, [r for r in records if r["received_at"] >= SPLIT]


def test_appends(spark, raw):
    source, records = raw
    base, new = batches(records["orders"])
    stored = kept(base, ORDERS)
    keys = {r[0] for r in stored}
    fresh = [r for r in kept(new, ORDERS) if r[0] not in keys]
    assert spark_rows(loads.incremental_append_tolerant(spark, source)) == as_rows(stored + fresh)
    assert spark_rows(loads.incremental_append_strict(spark, source)) == as_rows(stored + (fresh if len(fresh) == len(new) else []))
    early, late = batches(records["sellers"])
    assert spark_rows(loads.table_append(spark, source)) == as_rows(kept(early, SELLERS) + kept(late, SELLERS))
    payments = kept(records["order_payments"], ORDER_PAYMENTS_BY_SEQUENCE)
    assert spark_rows(loads.load_order_payments_by_sequence(spark, source)) == as_rows(payments)


def test_strict_refreshes(spark, raw):
    source, records = raw
    expected, stopped = Counter(), False
    for position, contract in enumerate(REGISTRY, start=1):
        n = len(records[contract.name])
        good = len(kept(records[contract.name], contract)) == n
        outcome = ("not_run", None, None) if stopped else ("loaded", n, n) if good else ("refused", n, 0)
        stopped = stopped or not good
        expected[(contract.name, position, *outcome)] += 1
    assert spark_rows(loads.full_refresh_strict(spark, source)) == expected
    assert spark_rows(loads.full_refresh_to_jdbc(spark, source)) == expected


def test_header_positions_and_landing_rejects(spark, data_root):
    source = str(data_root / "sf0.01")
    expected, rejects = Counter(), defaultdict(Counter)
    outcomes = {r.file_id: r for r in landing.ingest_landing_files(spark, source).collect()}
    for row in landing.read_landing(spark, source).collect():
        _, nonblank, header = scan(bytes(row.body))
        if expected_header_status(header, row.target_table)[0] != "ok":
            continue
        for k, column in enumerate(CONTRACTS[row.target_table].columns, start=1):
            expected[(row.file_id, column, k, header.index(column) + 1 if column in header else None)] += 1
        if outcomes[row.file_id].status != "loaded":
            continue
        for number, (values, *_) in enumerate(nonblank[1:]):
            record = dict(zip(header, values))
            fields = tuple(sorted((h, record.get(h)) for h in header))
            contract = CONTRACTS[row.target_table]
            [(_, _, cause)] = ref.validate([{c: record.get(c) for c in contract.columns} | {"src_file": "", "src_row": 0}], contract)
            cause = ("data", "malformed", "extra_fields", None) if len(values) > len(header) else cause
            rejects[row.file_id][(row.file_id, number, row.target_table, *(cause or ()), fields)] += 1
    assert spark_rows(landing.align_by_name(spark, source)) == expected
    got = spark_rows(landing.landing_reject_report(spark, source))
    own = Counter({r: n for counts in rejects.values() for r, n in counts.items() if len(r) == 8})
    # All others repeat a key, as many as the ingest itself counts.
    repeats = got - own
    assert not own - got and {r[4] for r in repeats} == {"unique"}
    assert got.total() == sum(r.rejected for r in outcomes.values())
