"""Full refresh of a catalog of contracts, in registry order.

``full_refresh_tolerant`` reloads every table keeping valid records.  It keeps a
journal table with one row per finished table and run: a run that was stopped
part-way is restarted with the same ``run_id`` and skips the tables already
finished.  Each table is replaced through a staging table that is swapped in
only when complete, and its rejects replace that table's partition of the one
reject table, so a table redone after a stop never holds a record twice.

``full_refresh_strict`` validates each table fully before replacing it and
stops at the first table with any bad record, leaving that table and all later
ones untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import Contract
from ..session import qualified
from ..sinks import jdbc as jdbc_sink
from ..sinks import tables as sink
from .load import LoadRefused, PreparedLoad, load_strict, prepare_tolerant

RecordSource = Callable[[Contract], DataFrame]

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected_type", T.LongType()),
        T.StructField("rejected_not_null", T.LongType()),
        T.StructField("rejected_check", T.LongType()),
        T.StructField("rejected_unique", T.LongType()),
    ]
)

SUMMARY_COLUMNS = [f.name for f in JOURNAL_SCHEMA.fields if f.name != "run_id"]

STRICT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)


class RefreshStopped(RuntimeError):
    """A strict refresh stopped at a refused table; ``summary`` has one row per registry entry."""

    def __init__(self, table_name: str, rejected_count: int, summary: list[tuple]):
        super().__init__(f"refresh stopped: {table_name} refused with {rejected_count} rejected record(s)")
        self.table_name = table_name
        self.summary = summary


def _journal(spark: SparkSession, database: str | None) -> str:
    name = qualified(database, "refresh_journal")
    if not sink.table_exists(spark, database, "refresh_journal"):
        sink.create_table(spark, name, JOURNAL_SCHEMA, if_not_exists=True)
    return name


class RefreshIncomplete(RuntimeError):
    """Some tables of a tolerant refresh failed; carries the errors by table, and the summary of those that loaded."""

    def __init__(self, run_id: str, failures: dict[str, Exception], summary: DataFrame):
        super().__init__(f"run {run_id}: not loaded: " + ", ".join(f"{name} ({type(e).__name__})" for name, e in failures.items()))
        self.run_id, self.failures, self.summary = run_id, failures, summary


def full_refresh_tolerant(
    spark: SparkSession,
    contracts: Sequence[Contract],
    records_of: RecordSource,
    *,
    database: str | None = None,
    run_id: str | None = None,
    reject_table: str = "rejects",
    parallelism: int = 3,
) -> DataFrame:
    """Reload every table keeping valid records; returns the per-table summary of the run.

    Pass the ``run_id`` of a stopped run to finish it: tables already recorded
    in the journal for that run are not loaded again.  A table that fails for a
    reason other than bad records does not stop the others.  It gets no journal
    row, so a rerun with the same ``run_id`` retries it, and after the others are
    done :class:`RefreshIncomplete` tells of it.
    """
    run_id = run_id or uuid.uuid4().hex
    journal = _journal(spark, database)
    done = {
        r.table_name
        for r in spark.table(journal).filter(F.col("run_id") == run_id).select("table_name").distinct().collect()
    }
    failures = []
    pending = [(pos, c) for pos, c in enumerate(contracts, start=1) if c.name not in done]

    def prepare(contract: Contract) -> PreparedLoad:
        return prepare_tolerant(spark, records_of(contract), contract, database=database)

    # Tables are validated and staged concurrently (invisible work); swaps, rejects
    # and journal rows then happen strictly in registry order.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(pending)))) as pool:
        futures = [pool.submit(prepare, contract) for _, contract in pending]
        for (position, contract), future in zip(pending, futures):
            try:
                result = future.result().commit(reject_table)
            except Exception as exc:  # one table failing does not stop the refresh
                failures.append((contract.name, exc))
                continue
            _journal_row(spark, journal, run_id, position, contract, result)
    summary = spark.table(journal).filter(F.col("run_id") == run_id).select(*SUMMARY_COLUMNS)
    if failures:
        raise RefreshIncomplete(run_id, dict(failures), summary) from failures[0][1]
    return summary


def _journal_row(spark: SparkSession, journal: str, run_id: str, position: int, contract: Contract, result) -> None:
    """Record a finished table of a run (one row; a restart skips recorded tables)."""
    row = (
        run_id,
        contract.name,
        position,
        result.rows_read,
        result.accepted,
        result.rejected.get("type", 0),
        result.rejected.get("not_null", 0),
        result.rejected.get("check", 0),
        result.rejected.get("unique", 0),
    )
    spark.createDataFrame([row], JOURNAL_SCHEMA).write.mode("append").insertInto(journal)


def _strict_refresh(
    spark: SparkSession,
    contracts: Sequence[Contract],
    records_of: RecordSource,
    write: Callable[[DataFrame, Contract], int],
    validate_only: Callable[[DataFrame, Contract], tuple[int, int]],
) -> list[tuple]:
    summary: list[tuple] = []
    stopped = None
    for position, contract in enumerate(contracts, start=1):
        if stopped:
            summary.append((contract.name, position, "not_run", None, None))
            continue
        rows_read, rejected = validate_only(records_of(contract), contract)
        if rejected:
            summary.append((contract.name, position, "refused", rows_read, 0))
            stopped = (contract.name, rejected)
            continue
        loaded = write(records_of(contract), contract)
        summary.append((contract.name, position, "loaded", rows_read, loaded))
    if stopped:
        raise RefreshStopped(stopped[0], stopped[1], summary)
    return summary


def full_refresh_strict(
    spark: SparkSession,
    contracts: Sequence[Contract],
    records_of: RecordSource,
    *,
    database: str | None = None,
) -> list[tuple]:
    """Strictly reload every table in order; raises :class:`RefreshStopped` at the first refused table.

    Returns (or carries in the exception) rows of ``table_name, position,
    status, rows_read, rows_loaded``.
    """

    def validate_and_write(df: DataFrame, contract: Contract) -> tuple[int, int]:
        try:
            result = load_strict(spark, df, contract, database=database, mode="replace", check_stored=False)
        except LoadRefused as refused:
            return refused.result.rows_read, refused.rejected_count
        validate_and_write.last = result
        return result.rows_read, 0

    def written(df: DataFrame, contract: Contract) -> int:
        return validate_and_write.last.accepted

    return _strict_refresh(spark, contracts, records_of, written, validate_and_write)


def full_refresh_jdbc(
    spark: SparkSession,
    contracts: Sequence[Contract],
    records_of: RecordSource,
    url: str,
    *,
    properties: dict[str, str] | None = None,
    column_types: Callable[[Contract], str | None] | None = None,
) -> list[tuple]:
    """The strict refresh with a relational database over JDBC as the target.

    A table is recreated and written in bulk only after all its records passed;
    ``rows_loaded`` is the row count read back from the database.
    """
    from pyspark import StorageLevel

    from .validate import accepted, validate

    cache: dict[str, DataFrame] = {}

    def validate_only(df: DataFrame, contract: Contract) -> tuple[int, int]:
        outcome = validate(df, contract, ("src_file", "src_row")).persist(StorageLevel.MEMORY_AND_DISK)
        counts = outcome.agg(
            F.count(F.lit(1)).alias("n"), F.count("error_kind").alias("bad")
        ).first()
        if counts["bad"]:
            outcome.unpersist()
        else:
            cache[contract.name] = outcome
        return int(counts["n"]), int(counts["bad"])

    def write(df: DataFrame, contract: Contract) -> int:
        outcome = cache.pop(contract.name)
        try:
            types = column_types(contract) if column_types else None
            jdbc_sink.replace_jdbc(
                accepted(outcome, contract), url, contract.name, contract, properties=properties, column_types=types
            )
        finally:
            outcome.unpersist()
        return jdbc_sink.read_jdbc(spark, url, contract.name, properties).count()

    return _strict_refresh(spark, contracts, records_of, write, validate_only)
