"""Runs that meet long chains of conflicts, or tables that cannot be read, lose nothing silently."""

from __future__ import annotations

import pytest

from tablegate.commerce import REGISTRY
from tablegate.operators.refresh import RefreshIncomplete, full_refresh_tolerant
from tablegate.session import fresh_database
from tablegate.sources.raw import read_records


def test_a_table_that_cannot_be_read_is_reported(spark, small):
    contracts = [c for c in REGISTRY if c.name in ("customers", "sellers")]

    def records(contract):
        if contract.name == "customers":
            raise OSError("unreadable")
        return read_records(spark, small, contract)

    with pytest.raises(RefreshIncomplete) as stopped:
        full_refresh_tolerant(spark, contracts, records, database=fresh_database(spark, "incomplete"))
    assert list(stopped.value.failures) == ["customers"]
    assert [r.table_name for r in stopped.value.summary.collect()] == ["sellers"]
