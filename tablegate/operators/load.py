"""Load dataflows: tolerant (keep good rows, set aside bad ones) and strict (all or nothing).

Both run one validation (:func:`tablegate.operators.validate.validate`) and
persist its outcome, so the accepted write, the reject write and the counts
share one computation; the counts are one small aggregate over it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import Contract
from ..sinks import tables as sink
from ..sources.raw import FILE_ORDER
from .validate import ERROR_KINDS, accepted, rejected, validate

REJECT_KINDS = ("type", "not_null", "check", "unique")


class LoadRefused(RuntimeError):
    """A strict load found invalid records; nothing was written."""

    def __init__(self, table_name: str, rejected_count: int, result: "LoadResult | None" = None):
        super().__init__(f"load of {table_name} refused: {rejected_count} record(s) rejected")
        self.table_name = table_name
        self.rejected_count = rejected_count
        self.result = result


@dataclass
class LoadResult:
    table_name: str
    rows_read: int
    accepted: int
    rejected: dict[str, int] = field(default_factory=dict)
    written: bool = True

    @property
    def rejected_total(self) -> int:
        return sum(self.rejected.values())


def reject_rows(outcome: DataFrame, table_name: str, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Rejected records as reject-report rows: position, single cause and raw values."""
    rej = rejected(outcome)
    return rej.select(
        F.lit(table_name).alias("table_name"),
        *[F.col(c) for c in order],
        "error_class",
        "error_kind",
        "rule",
        "column_name",
        "raw",
    )


def _kind_counts(kind: Column) -> list[Column]:
    return [F.count(F.when(kind == k, 1)).alias(k) for k in ERROR_KINDS]


def _result(table_name: str, acc: int, rej_row: dict | None, written: bool = True) -> LoadResult:
    rej = {k: int((rej_row or {}).get(k) or 0) for k in ERROR_KINDS}
    rej = {k: v for k, v in rej.items() if k in REJECT_KINDS or v}
    return LoadResult(table_name, acc + sum(rej.values()), acc, rej, written)


def load_tolerant(
    spark: SparkSession,
    records: DataFrame,
    contract: Contract,
    *,
    database: str | None = None,
    table: str | None = None,
    order: Sequence[str] = FILE_ORDER,
    stored_keys: DataFrame | None = None,
    mode: str = "replace",
    reject_table: str | None = "rejects",
    malformed: Column | None = None,
) -> LoadResult:
    """Write the accepted records to the target and the rejected ones to the reject table.

    ``mode`` is ``replace`` (the target becomes exactly the accepted rows, swapped
    in only when complete) or ``append``.  Rejects replace the target's earlier
    rejects in ``reject_table``.
    """
    table = table or contract.name
    outcome = validate(records, contract, order, stored_keys=stored_keys, malformed=malformed)
    outcome = outcome.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        acc = accepted(outcome, contract)
        if mode == "replace":
            sink.replace_declared(spark, acc, contract, database=database, table=table)
        elif mode == "append":
            sink.append(acc, contract, database=database, table=table)
        else:
            raise ValueError(f"unknown mode {mode}")
        if reject_table:
            sink.replace_rejects(
                spark, reject_rows(outcome, table, order), database=database, table=reject_table, table_name=table
            )
        counts = outcome.agg(
            F.count(F.when(F.col("error_kind").isNull(), 1)).alias("accepted"),
            *_kind_counts(F.col("error_kind")),
        ).first().asDict()
        return _result(table, int(counts["accepted"]), counts)
    finally:
        outcome.unpersist()


@dataclass
class PreparedLoad:
    """A tolerant load whose accepted rows sit in a staging table, not yet visible."""

    spark: SparkSession
    contract: Contract
    table: str
    database: str | None
    outcome: DataFrame
    staging: str
    order: Sequence[str]
    result: LoadResult

    def commit(self, reject_table: str | None = "rejects") -> LoadResult:
        """Swap the staging table in and replace this table's rejects."""
        try:
            sink.swap_in(self.spark, self.staging, self.table, database=self.database)
            if reject_table:
                rej = reject_rows(self.outcome, self.table, self.order)
                sink.replace_rejects(
                    self.spark, rej, database=self.database, table=reject_table, table_name=self.table
                )
            return self.result
        finally:
            self.outcome.unpersist()

    def abandon(self) -> None:
        self.outcome.unpersist()


def prepare_tolerant(
    spark: SparkSession,
    records: DataFrame,
    contract: Contract,
    *,
    database: str | None = None,
    table: str | None = None,
    order: Sequence[str] = FILE_ORDER,
) -> PreparedLoad:
    """Validate, write the accepted rows to a staging table and count outcomes; nothing visible changes."""
    table = table or contract.name
    outcome = validate(records, contract, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staging = sink.write_staging(sink.declared_rows(accepted(outcome, contract), contract), table, database=database)
        counts = outcome.agg(
            F.count(F.when(F.col("error_kind").isNull(), 1)).alias("accepted"),
            *_kind_counts(F.col("error_kind")),
        ).first().asDict()
    except Exception:
        outcome.unpersist()
        raise
    return PreparedLoad(spark, contract, table, database, outcome, staging, order,
                        _result(table, int(counts["accepted"]), counts))


def load_strict(
    spark: SparkSession,
    records: DataFrame,
    contract: Contract,
    *,
    database: str | None = None,
    table: str | None = None,
    order: Sequence[str] = FILE_ORDER,
    mode: str = "append",
    check_stored: bool = True,
    malformed: Column | None = None,
    write: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Write all records or none: any record with a cause refuses the whole load.

    ``write`` takes the accepted rows if they don't go to the table itself.
    With ``check_stored`` a key already present in the target is a unique cause
    too.  The target is left unchanged when the load is refused, and
    :class:`LoadRefused` is raised with the rejected count.
    """
    table = table or contract.name
    stored = None
    if check_stored and contract.key and sink.table_exists(spark, database, table):
        stored = spark.table(f"{database}.{table}" if database else table)
    outcome = validate(records, contract, order, stored_keys=stored, malformed=malformed)
    outcome = outcome.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = outcome.agg(
            F.count(F.when(F.col("error_kind").isNull(), 1)).alias("accepted"),
            *_kind_counts(F.col("error_kind")),
        ).first().asDict()
        result = _result(table, int(counts["accepted"]), counts)
        if result.rejected_total:
            result.written = False
            raise LoadRefused(table, result.rejected_total, result)
        acc = accepted(outcome, contract)
        if write:
            write(acc)
        elif mode == "replace":
            sink.replace_declared(spark, acc, contract, database=database, table=table)
        else:
            sink.append(acc, contract, database=database, table=table)
        return result
    finally:
        outcome.unpersist()
