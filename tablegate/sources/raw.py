"""Raw extract tables: landing records already split into text fields.

Each raw table holds one row per landing record with every business column as
the text that stood in its file, plus provenance: ``src_file`` (path of the
landing file), ``src_row`` (0-based record number in that file) and
``received_at``.  A re-delivered record repeats with the same ``src_file`` and
``src_row``; such copies count once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..commerce import CONTRACTS, RAW_TABLE
from ..contracts import Contract

POSITION = ("src_file", "src_row")
PROVENANCE = ("src_file", "src_row", "received_at")
# File order: landing path by code point (Spark compares strings as UTF-8 bytes,
# which is code-point order), then record number.
FILE_ORDER = ("src_file", "src_row")
# Arrival order of a stream of raw records.
ARRIVAL_ORDER = ("received_at", "src_file", "src_row")


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, target: str | Contract) -> DataFrame:
    """The raw extract of one target table, all rows as stored."""
    if isinstance(target, Contract):
        raw_name = target.source or RAW_TABLE[target.name]
    else:
        raw_name = RAW_TABLE.get(target, target)
    return spark.read.parquet(table_path(source_dir, raw_name))


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record position.

    The extracts guarantee that rows sharing ``(src_file, src_row)`` are exact
    copies, so removing whole-row duplicates keeps one row per position.  That
    is a hash aggregate on the row (keeping the first row per position would
    be a sort-based one).  The rows are distributed by position before it, so
    that a later join by position doesn't shuffle them again.
    """
    return raw.repartition(*POSITION).distinct()


def read_records(
    spark: SparkSession,
    source_dir: str,
    target: str | Contract,
    *,
    columns: list[str] | None = None,
    with_arrival: bool = False,
) -> DataFrame:
    """Distinct records of a target's raw extract: the chosen columns plus position.

    ``columns`` defaults to all declared columns; ``with_arrival`` adds
    ``received_at``.  Projecting before de-duplicating keeps the scan and the
    shuffle to the columns a job needs (copies agree on every column, so the
    narrow rows are still one per record).
    """
    contract = target if isinstance(target, Contract) else CONTRACTS[target]
    raw = read_raw(spark, source_dir, contract)
    cols = list(columns) if columns is not None else contract.columns
    extra = ["received_at"] if with_arrival else []
    return distinct_records(raw.select(*cols, *POSITION, *extra))
