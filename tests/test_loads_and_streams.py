"""Sink behaviour of loads and refreshes, and streaming jobs over several micro-batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablegate.commerce import ORDERS, REGISTRY, SELLERS
from tablegate.operators.load import LoadRefused, load_strict, load_tolerant
from tablegate.plans import loads, streams
from tablegate.session import fresh_database, qualified
from tablegate.sinks import tables as sink
from tablegate.sources.raw import read_records
from tablegate.streaming.loads import RecordStreamLoader

from .compare import spark_rows


def test_strict_load_refuses_and_leaves_target(spark, medium):
    db = fresh_database(spark, "strict_test")
    records = read_records(spark, medium, ORDERS)
    good = loads.load_orders(spark, medium, database=db)
    before = spark_rows(good)
    with pytest.raises(LoadRefused) as refused:
        load_strict(spark, records, ORDERS, database=db)
    assert refused.value.rejected_count > 0
    assert spark_rows(spark.table(qualified(db, "orders"))) == before


def test_strict_load_refuses_stored_keys(spark, medium):
    db = fresh_database(spark, "strict_stored")
    load_tolerant(spark, read_records(spark, medium, SELLERS), SELLERS, database=db)
    accepted = spark.table(qualified(db, "sellers"))
    n = accepted.count()
    # The accepted rows are clean on their own, so only their stored keys refuse them.
    clean = accepted.select(*SELLERS.columns, F.lit("again.csv").alias("src_file"),
                            F.monotonically_increasing_id().alias("src_row"), F.current_timestamp().alias("received_at"))
    with pytest.raises(LoadRefused) as refused:
        load_strict(spark, clean.checkpoint(), SELLERS, database=db)
    assert refused.value.result.rejected["unique"] == n
    assert spark.table(qualified(db, "sellers")).count() == n


def test_refresh_is_idempotent_and_resumable(spark, small):
    db = fresh_database(spark, "refresh_test")
    first = spark_rows(loads.full_refresh_tolerant(spark, small, database=db))
    tables_first = {c.name: spark_rows(spark.table(qualified(db, c.name))) for c in REGISTRY}
    rejects_first = spark_rows(spark.table(qualified(db, "rejects")))
    second = spark_rows(loads.full_refresh_tolerant(spark, small, database=db))
    assert first == second
    for c in REGISTRY:
        assert spark_rows(spark.table(qualified(db, c.name))) == tables_first[c.name]
    assert spark_rows(spark.table(qualified(db, "rejects"))) == rejects_first
    resumed = spark_rows(loads.refresh_rerun_after_stop(spark, small))
    assert resumed == first


def test_summary_adds_up_and_rejects_are_kept_per_table(spark, small):
    db = fresh_database(spark, "refresh_sum")
    summary = loads.full_refresh_tolerant(spark, small, database=db).collect()
    for r in summary:
        assert r.accepted + r.rejected_type + r.rejected_not_null + r.rejected_check + r.rejected_unique == r.rows_read
    rejects = spark.table(qualified(db, "rejects")).groupBy("table_name").count().collect()
    want = {r.table_name: r.rows_read - r.accepted for r in summary if r.rows_read - r.accepted}
    assert {r.table_name: r["count"] for r in rejects} == want


def test_table_append_keeps_duplicates_across_batches(spark, medium):
    df = loads.table_append(spark, medium)
    assert df.columns == SELLERS.columns
    assert df.count() >= loads.load_sellers(spark, medium).count()


def test_jdbc_round_trip(spark, medium):
    got = spark_rows(loads.jdbc_append(spark, medium))
    want = spark_rows(loads.load_sellers(spark, medium))
    assert got == want


def _stage_batches(spark, medium, tmp_path, table, parts):
    """Write a raw table as several files, one per arrival slice, to stream them in several batches."""
    raw = spark.read.parquet(f"{medium}/{table}.parquet")
    bounds = raw.select(F.percentile_approx(F.unix_micros("received_at"), [i / parts for i in range(1, parts)]).alias("q")).first().q
    folder = tmp_path / table
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received_at") <= edges[i + 1])
        raw.filter(cond).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder), raw.schema


def test_stream_load_matches_batch_over_batches_and_restart(spark, medium, tmp_path):
    folder, schema = _stage_batches(spark, medium, tmp_path, "raw_orders", 4)
    db = fresh_database(spark, "stream_orders")
    loader = RecordStreamLoader(spark, ORDERS, db)
    checkpoint = str(tmp_path / "ckpt")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    loader.run(stream, checkpoint)
    # A restart with the same checkpoint finds nothing new and changes nothing.
    RecordStreamLoader(spark, ORDERS, db).run(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder), checkpoint
    )
    got = spark_rows(loader.accepted.all())
    batches = spark.table(qualified(db, "orders")).select("batch_id").distinct().count()
    assert batches >= 2
    want = spark_rows(loads.load_orders(spark, medium))
    assert got == want


def test_stream_dedup_keeps_each_position_once(spark, medium):
    df = streams.stream_dedup_redelivered(spark, medium)
    raw = spark.read.parquet(f"{medium}/raw_order_reviews.parquet")
    assert df.count() == raw.select("src_file", "src_row").distinct().count()
    assert spark_rows(df) == spark_rows(raw.distinct())


def test_stream_ingest_matches_batch(spark, medium):
    from tablegate.plans import landing

    assert spark_rows(streams.stream_ingest_landing_files(spark, medium)) == spark_rows(
        landing.ingest_landing_files(spark, medium)
    )


def test_reject_monitor_counts_match_report(spark, small):
    from tablegate.plans import raw_checks

    monitor = streams.stream_reject_monitor(spark, small)
    total = monitor.agg(F.sum("rejected")).first()[0] or 0
    assert total == raw_checks.reject_rows_all(spark, small).count()
