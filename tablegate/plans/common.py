"""Shared building blocks of the jobs over the raw extract tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..commerce import CONTRACTS, REGISTRY
from ..contracts import Contract, Field
from ..functions.nulls import normalize_null
from ..operators.validate import validate
from ..sources.raw import FILE_ORDER, read_raw, read_records


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def declared_values(
    spark: SparkSession,
    source_dir: str,
    wanted: Callable[[Contract, Field], bool],
    *,
    contracts: Iterable[Contract] = REGISTRY,
) -> DataFrame:
    """Normalized non-NULL texts of the chosen declared columns, one row per raw row.

    Columns: ``table_name``, ``column_name``, ``declared_type``, ``raw``.  Each
    column is its own pruned scan (parquet reads only that column).
    """
    parts = []
    for contract in contracts:
        fields = [f for f in contract.fields if wanted(contract, f)]
        if not fields:
            continue
        raw = read_raw(spark, source_dir, contract)
        for f in fields:
            parts.append(
                raw.select(
                    F.lit(contract.name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.type).alias("declared_type"),
                    normalize_null(F.col(f.name)).alias("raw"),
                ).filter(F.col("raw").isNotNull())
            )
    return union_all(parts)


def table_outcome(spark: SparkSession, source_dir: str, contract: Contract | str) -> DataFrame:
    """Validated distinct records of one raw table in file order, with ``table_name``."""
    contract = CONTRACTS[contract] if isinstance(contract, str) else contract
    records = read_records(spark, source_dir, contract)
    return validate(records, contract, FILE_ORDER).withColumn("table_name", F.lit(contract.name))
