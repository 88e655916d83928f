"""Load jobs over the raw extracts: per-table loads, strict and incremental loads, refreshes.

Every job takes ``(spark, source_dir)`` and writes into a database of its own
(``database=None`` creates a new one for the run), then returns what it wrote,
read back from the catalog or the database.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..commerce import (
    CONTRACTS,
    ORDER_ITEMS_BY_ORDER,
    ORDER_PAYMENTS_BY_SEQUENCE,
    ORDERS,
    REGISTRY,
    SELLERS,
)
from ..contracts import Contract
from ..operators import refresh
from ..operators.load import LoadRefused, LoadResult, load_strict, load_tolerant
from ..operators.profile import infer_column_types
from ..operators.validate import validate
from ..session import fresh_database, qualified
from ..sinks import jdbc as jdbc_sink
from ..sinks import tables as sink
from ..sources.csv_files import csv_records
from ..sources.raw import FILE_ORDER, read_records
from .raw_checks import reject_rows_all

# Arrival instant that splits the raw extracts into a base batch and a newer batch:
# 2018-01-01 00:00:00 UTC, in microseconds since the epoch.
BATCH_SPLIT_MICROS = 1_514_764_800_000_000


def _db(spark: SparkSession, database: str | None, purpose: str) -> str:
    return database or fresh_database(spark, purpose)


def _table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(qualified(database, name))


def load_table(spark: SparkSession, source_dir: str, contract: Contract, database: str | None = None) -> DataFrame:
    """Tolerant load of one raw extract into its typed table; returns the table read back."""
    database = _db(spark, database, f"load_{contract.name}")
    load_tolerant(spark, read_records(spark, source_dir, contract), contract, database=database)
    return _table(spark, database, contract.name)


def load_customers(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Customers: canonical ids, zip text kept with leading zeros, one row per customer id."""
    return load_table(spark, source_dir, CONTRACTS["customers"], database)


def load_geolocation(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Zip-prefix coordinates; no key, so equal rows at different positions are all kept."""
    return load_table(spark, source_dir, CONTRACTS["geolocation"], database)


def load_order_items(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Order lines keyed by (order_id, order_item_id)."""
    return load_table(spark, source_dir, CONTRACTS["order_items"], database)


def load_order_payments(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Payments keyed by order as declared: later payments of an order are unique rejects."""
    return load_table(spark, source_dir, CONTRACTS["order_payments"], database)


def load_order_reviews(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Reviews with free-text comments kept byte for byte."""
    return load_table(spark, source_dir, CONTRACTS["order_reviews"], database)


def load_orders(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Orders with their five wall-clock timestamps."""
    return load_table(spark, source_dir, CONTRACTS["orders"], database)


def load_products(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Product facts; the name length stays text as declared."""
    return load_table(spark, source_dir, CONTRACTS["products"], database)


def load_sellers(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Sellers with address; a state written as a missing-value token is a not_null reject."""
    return load_table(spark, source_dir, CONTRACTS["sellers"], database)


def load_category_translation(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Category translations with the unique (name, English name) pair rule."""
    return load_table(spark, source_dir, CONTRACTS["product_category_name_translation"], database)


def load_order_payments_by_sequence(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Payments keyed by (order_id, payment_sequential), so every payment of an order is kept."""
    database = _db(spark, database, "load_order_payments_by_sequence")
    contract = ORDER_PAYMENTS_BY_SEQUENCE
    load_tolerant(spark, read_records(spark, source_dir, contract), contract, database=database)
    return _table(spark, database, contract.name)


def diagnostic_load_order_items_by_order(
    spark: SparkSession, source_dir: str, database: str | None = None
) -> DataFrame:
    """Order items keyed on the order alone; writes accepted rows and returns every rejected row."""
    database = _db(spark, database, "diagnostic_order_items_by_order")
    contract = ORDER_ITEMS_BY_ORDER
    load_tolerant(spark, read_records(spark, source_dir, contract), contract, database=database)
    rejects = _table(spark, database, "rejects").filter(F.col("table_name") == contract.name)
    return rejects.select(
        "table_name", "src_file", "src_row", "error_class", "error_kind", "rule", "column_name", "raw"
    )


def reject_report(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Every rejected record of the nine raw tables, written as the reject table and read back."""
    database = _db(spark, database, "reject_report")
    sink.replace_rejects(spark, reject_rows_all(spark, source_dir), database=database)
    return _table(spark, database, "rejects").select(
        "table_name", "src_file", "src_row", "error_class", "error_kind", "rule", "column_name", "raw"
    )


def _records_of(spark: SparkSession, source_dir: str):
    return lambda contract: read_records(spark, source_dir, contract)


def full_refresh_tolerant(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Reload all nine tables keeping valid records; one reject table; per-table summary."""
    database = _db(spark, database, "full_refresh_tolerant")
    return refresh.full_refresh_tolerant(spark, REGISTRY, _records_of(spark, source_dir), database=database)


def refresh_rerun_after_stop(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """A tolerant refresh stopped after four tables and in the middle of the fifth, then restarted.

    The stop leaves an abandoned staging write of the fifth table behind; the
    restart with the same run id skips the four finished tables and replaces
    the others, ending with the tables and summary of one uninterrupted run.
    """
    database = _db(spark, database, "refresh_rerun_after_stop")
    run_id = uuid.uuid4().hex
    records_of = _records_of(spark, source_dir)
    refresh.full_refresh_tolerant(spark, REGISTRY[:4], records_of, database=database, run_id=run_id)
    fifth = REGISTRY[4]
    half = read_records(spark, source_dir, fifth).limit(1)
    half.write.format("parquet").saveAsTable(qualified(database, f"{fifth.name}__staging_stopped"))
    return refresh.full_refresh_tolerant(spark, REGISTRY, records_of, database=database, run_id=run_id)


def full_refresh_strict(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Strict reload in registry order, stopping at the first table with any bad record."""
    database = _db(spark, database, "full_refresh_strict")
    try:
        rows = refresh.full_refresh_strict(spark, REGISTRY, _records_of(spark, source_dir), database=database)
    except refresh.RefreshStopped as stopped:
        rows = stopped.summary
    return spark.createDataFrame(rows, refresh.STRICT_SCHEMA)


def derby_memory_url(name: str) -> str:
    """URL of an in-memory embedded Derby database, visible only inside this JVM."""
    return f"jdbc:derby:memory:{name};create=true"


def full_refresh_to_jdbc(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """The strict refresh written to a relational database over JDBC.

    Without ``url`` an in-memory embedded database of this JVM is used.
    """
    url = url or derby_memory_url(f"refresh_{uuid.uuid4().hex[:10]}")
    try:
        rows = refresh.full_refresh_jdbc(spark, REGISTRY, _records_of(spark, source_dir), url)
    except refresh.RefreshStopped as stopped:
        rows = stopped.summary
    return spark.createDataFrame(rows, refresh.STRICT_SCHEMA)


def jdbc_append(spark: SparkSession, source_dir: str, url: str | None = None) -> DataFrame:
    """Accepted sellers appended in bulk to an existing, empty database table; read back."""
    url = url or derby_memory_url(f"sellers_{uuid.uuid4().hex[:10]}")
    database = fresh_database(spark, "jdbc_append")
    load_tolerant(spark, read_records(spark, source_dir, SELLERS), SELLERS, database=database)
    jdbc_sink.recreate_jdbc(spark, url, "sellers", SELLERS)
    jdbc_sink.append_jdbc(_table(spark, database, "sellers"), url, "sellers", SELLERS, num_partitions=8)
    return jdbc_sink.read_jdbc(spark, url, "sellers")


def load_strict_orders(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """All-or-nothing load of the orders extract into an existing empty table; returns the table."""
    database = _db(spark, database, "load_strict")
    sink.recreate(spark, ORDERS, database=database)
    try:
        load_strict(spark, read_records(spark, source_dir, ORDERS), ORDERS, database=database)
    except LoadRefused:
        pass
    return _table(spark, database, ORDERS.name)


def _split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    early = F.unix_micros(F.col("received_at")) < BATCH_SPLIT_MICROS
    return records.filter(early), records.filter(~early)


def incremental_append_strict(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Base batch loaded tolerantly, then the newer batch appended only if all of it is valid and new."""
    database = _db(spark, database, "incremental_append_strict")
    base, new = _split(read_records(spark, source_dir, ORDERS, with_arrival=True))
    load_tolerant(spark, base, ORDERS, database=database)
    try:
        load_strict(spark, new, ORDERS, database=database)
    except LoadRefused:
        pass
    return _table(spark, database, ORDERS.name)


def incremental_append_tolerant(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Base batch loaded, then the newer batch appended with stored keys always winning."""
    database = _db(spark, database, "incremental_append_tolerant")
    base, new = _split(read_records(spark, source_dir, ORDERS, with_arrival=True))
    load_tolerant(spark, base, ORDERS, database=database)
    load_tolerant(
        spark,
        new,
        ORDERS,
        database=database,
        mode="append",
        stored_keys=_stored_snapshot(spark, database, ORDERS),
        reject_table="rejects_new_batch",
    )
    return _table(spark, database, ORDERS.name)


def _stored_snapshot(spark: SparkSession, database: str, contract: Contract) -> DataFrame:
    """Key columns of the rows stored before an append, written aside so the append cannot see itself."""
    name = f"{contract.name}__keys_{uuid.uuid4().hex[:8]}"
    _table(spark, database, contract.name).select(*contract.key).write.format("parquet").saveAsTable(
        qualified(database, name)
    )
    return _table(spark, database, name)


def table_append(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Two validated seller batches appended to a recreated table; the sink checks nothing."""
    database = _db(spark, database, "table_append")
    sink.recreate(spark, SELLERS, database=database)
    early, late = _split(read_records(spark, source_dir, SELLERS, with_arrival=True))
    for i, batch in enumerate((early, late), start=1):
        load_tolerant(
            spark, batch, SELLERS, database=database, mode="append", reject_table=f"rejects_batch_{i}"
        )
    return _table(spark, database, SELLERS.name)


def table_autocreate(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Normalized order item records appended twice to a missing table, created with inferred types.

    Returns one row per column of the created table with its position, Spark
    type and the table's row count.
    """
    from ..functions.nulls import normalize_null

    database = _db(spark, database, "table_autocreate")
    contract = CONTRACTS["order_items"]
    records = read_records(spark, source_dir, contract)
    normalized = records.select(*[normalize_null(F.col(c)).alias(c) for c in contract.columns])
    types = infer_column_types(normalized, contract.columns)
    typed = normalized.select(*[F.col(c).try_cast(types[c]).alias(c) for c in contract.columns])
    name = qualified(database, "order_items_autocreated")
    for _ in range(2):
        typed.write.format("parquet").mode("append").saveAsTable(name)
    table = spark.table(name)
    n = table.count()
    rows = [(f.name, i, f.dataType.simpleString(), n) for i, f in enumerate(table.schema.fields, start=1)]
    return spark.createDataFrame(rows, "column_name string, position int, spark_type string, rows bigint")


class HeaderRefused(RuntimeError):
    """A CSV file's header does not fit the contract; nothing was loaded."""


def _fitting_records(spark: SparkSession, path: str, contract: Contract, skip_unfit: bool) -> DataFrame:
    """Records of the CSV files at ``path``; raises :class:`HeaderRefused` for unfitting headers, unless they are skipped."""
    records, headers = csv_records(spark, path, contract)
    if not skip_unfit:
        checked = headers.agg(F.count("*").alias("files"), F.count_if(F.col("status") != "ok").alias("bad")).first()
        if checked.bad or not checked.files:
            sample = [tuple(r) for r in headers.filter("status <> 'ok'").select("file", "status", "column_name").limit(3).collect()]
            raise HeaderRefused(f"{contract.name}: header check failed for {checked.bad} file(s), e.g. {sample}")
    return records


def load_csv(
    spark: SparkSession,
    path: str,
    contract: Contract,
    *,
    database: str | None = None,
    strict: bool = True,
    skip_unfit: bool = False,
    reject_table: str = "rejects",
    write: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Load CSV files at ``path`` into the contract's table (recreated), all or nothing or tolerantly.

    Any file whose header does not fit refuses the load, or is left out with ``skip_unfit``.  A record with more
    fields than its header is a ``malformed`` reject.  The strict load raises
    :class:`~tablegate.operators.load.LoadRefused` and writes nothing when any
    record has a cause; the tolerant load keeps the valid records.  ``write``
    takes the rows of a strict load elsewhere than to the table.
    """
    database = _db(spark, database, f"load_csv_{contract.name}")
    records = _fitting_records(spark, path, contract, skip_unfit)
    malformed = F.col("n_fields") > F.size("header")
    if strict:
        return load_strict(spark, records, contract, database=database, mode="replace", check_stored=False,
                           malformed=malformed, write=write)
    return load_tolerant(spark, records, contract, database=database, malformed=malformed, reject_table=reject_table)


def load_csv_by_record(spark: SparkSession, path: str, contract: Contract, *, database: str | None = None) -> DataFrame:
    """Load CSV files of any size tolerantly, and tell for each record what became of it.

    The outcome is kept as table ``<table>_records``: ``src_file``, ``record_no`` (from
    0 in the file), the cause of a reject, and the typed values, NULL for
    rejects.  The contract's table is replaced with the accepted rows from it.
    """
    database = _db(spark, database, f"load_csv_{contract.name}")
    records = _fitting_records(spark, path, contract, False)
    outcome = validate(records, contract, FILE_ORDER, malformed=F.col("n_fields") > F.size("header"))
    values = [F.when(F.col("error_kind").isNull(), F.col(c)).alias(c) for c in contract.columns]
    outcome = outcome.select("src_file", F.col("src_row").alias("record_no"), "error_kind", "rule", "column_name", *values)
    sink.replace(spark, outcome, f"{contract.name}_records", database=database)
    kept = _table(spark, database, f"{contract.name}_records")
    sink.replace_declared(spark, kept.filter("error_kind is null"), contract, database=database)
    return kept
