"""Physical plans stay on the JVM and never gather data rows into one window partition."""

from __future__ import annotations

import re
import threading

import pytest

from tablegate.commerce import CONTRACTS
from tablegate.plans import raw_checks, streams
from tablegate.plans.common import table_outcome

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF|MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_plan_shape(spark, medium):
    """One table's validation: the scan reads only that table, keys are joined, not windowed."""
    df = table_outcome(spark, medium, CONTRACTS["orders"])
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "raw_orders.parquet" in plan
    assert "Window" not in plan
    assert re.search(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin)", plan)
    assert not PYTHON_NODES.search(plan)


def test_rule_views_read_only_needed_columns(spark, medium):
    df = raw_checks.check_range(spark, medium)
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scans and all("review_comment_message" not in line for line in scans)


def test_key_lookup_reads_the_records_that_the_load_reads(spark, medium):
    """No filter reaches one of the two scans only, so both sides of the key lookup can share one shuffle."""
    plan = table_outcome(spark, medium, CONTRACTS["orders"])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(plan) if "Relation [" in line]
    assert len(scans) == 2
    assert not [plan[i - 1] for i in scans if "Filter" in plan[i - 1]]


def test_load_shuffles_the_full_records_once(spark, medium):
    """Distributed by position for removing copies, they stay in place for the key lookup; keys and first records are narrow."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = _plan(table_outcome(spark, medium, CONTRACTS["orders"]))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(re.findall("- Exchange ", plan)) == 3, plan


def test_reject_monitor_runs_streams_side_by_side(spark, small, monkeypatch):
    together = threading.Barrier(3, timeout=60)
    monkeypatch.setattr(streams.RecordStreamLoader, "run", lambda *_: together.wait())
    assert streams.stream_reject_monitor(spark, small).count() == 0
