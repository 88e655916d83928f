"""Streaming jobs over the raw extracts and the landing files.

Each job reads its input as a file stream, processes everything available,
and returns the final state read back from its outputs.  Progress is kept in
a checkpoint under the session's shared checkpoint folder, so a stopped job
restarted with the same checkpoint and database resumes without repeats or
losses.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..commerce import CONTRACTS, REGISTRY
from ..contracts import Contract
from ..session import fresh_database, scratch_path
from ..streaming.batches import checkpoint_for
from ..streaming.dedup import drop_redelivered, write_once
from ..streaming.loads import LandingStreamIngest, RecordStreamLoader
from ..sources.raw import table_path

_MICROS_PER_HOUR = 3_600_000_000


def stream_source(spark: SparkSession, source_dir: str, name: str, *, max_files: int | None = None) -> DataFrame:
    """A file stream over one table of ``source_dir``, whether stored as a file or a folder.

    A stream source needs a folder or a glob; the bracket makes the path a
    glob that matches exactly this table.
    """
    schema = spark.read.parquet(table_path(source_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(source_dir, f"{name}.parque[t]"))


def utc_hour(ts) -> F.Column:
    """The instant truncated to its hour in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def stream_dedup_redelivered(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Review records streamed with each landing position kept once; raw columns unchanged."""
    output = output or scratch_path(spark, "dedup_redelivered_output")
    stream = stream_source(spark, source_dir, "raw_order_reviews")
    write_once(drop_redelivered(stream), output, checkpoint_for(spark, "dedup_redelivered"))
    return spark.read.parquet(output)


def stream_load_orders(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Orders loaded continuously; the first valid record per order in arrival order is kept."""
    database = database or fresh_database(spark, "stream_load_orders")
    contract = CONTRACTS["orders"]
    loader = RecordStreamLoader(spark, contract, database)
    loader.run(stream_source(spark, source_dir, "raw_orders"), checkpoint_for(spark, "load_orders"))
    return loader.accepted.all()


def stream_reject_monitor(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Rejected records per table, arrival hour (UTC) and error kind over streams of all nine extracts."""
    database = database or fresh_database(spark, "stream_reject_monitor")

    def monitored(contract: Contract) -> DataFrame:
        loader = RecordStreamLoader(spark, contract, database)
        loader.run(stream_source(spark, source_dir, contract.source), checkpoint_for(spark, f"monitor_{contract.name}"))
        return loader.rejects.all()

    # The streams don't depend on each other; one fills the cores that another leaves idle.
    with ThreadPoolExecutor(max_workers=3) as pool:
        rejects = list(pool.map(monitored, REGISTRY))
    all_rejects = rejects[0]
    for r in rejects[1:]:
        all_rejects = all_rejects.unionByName(r)
    return all_rejects.groupBy(
        "table_name", utc_hour(F.col("received_at")).alias("arrival_hour"), "error_kind"
    ).agg(F.count(F.lit(1)).alias("rejected"))


def stream_ingest_landing_files(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Landing files ingested continuously with the same outcome as the batch ingest."""
    database = database or fresh_database(spark, "stream_ingest_landing_files")
    ingest = LandingStreamIngest(spark, REGISTRY, database)
    ingest.run(stream_source(spark, source_dir, "landing_files"), checkpoint_for(spark, "ingest_landing_files"))
    return ingest.results.all().select("file_id", "target_table", "status", "records", "accepted", "rejected")
