"""Catalog table sinks.

Spark's file tables enforce none of the declared rules, so validation happens
before the sink; the sink only writes.  Replacing a table never exposes a
half-written one: rows go to a staging table first, and only a completed write
is swapped in by drop-and-rename.  A failed write leaves the old table as it
was.  The swap itself is two catalog operations, so one writer per table is
assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..contracts import Contract
from ..functions.casts import spark_type
from ..session import qualified

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("error_class", T.StringType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("raw", T.MapType(T.StringType(), T.StringType())),
        T.StructField("table_name", T.StringType()),
    ]
)


def declared_schema(contract: Contract) -> T.StructType:
    return T.StructType([T.StructField(f.name, spark_type(f), True) for f in contract.fields])


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, *, partition_by: list[str] | None = None, if_not_exists: bool = False
) -> None:
    """Create an empty parquet table with DDL (a catalog operation, no job)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    exists = " IF NOT EXISTS" if if_not_exists else ""
    spark.sql(f"CREATE TABLE{exists} {name} ({cols}) USING parquet{parts}")


def table_exists(spark: SparkSession, database: str | None, table: str) -> bool:
    name = f"{database}.{table}" if database else table
    return spark.catalog.tableExists(name)


def recreate(spark: SparkSession, contract: Contract, *, database: str | None = None, table: str | None = None) -> str:
    """Drop the table if present and create it empty with the declared schema."""
    name = qualified(database, table or contract.name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(spark, name, declared_schema(contract))
    return name


def append(df: DataFrame, contract: Contract, *, database: str | None = None, table: str | None = None) -> None:
    """Append rows in declared column order; the sink checks nothing."""
    name = qualified(database, table or contract.name)
    cols = [df[c].cast(spark_type(contract.field(c))).alias(c) for c in contract.columns]
    df.select(*cols).write.format("parquet").mode("append").saveAsTable(name)


def write_staging(df: DataFrame, table: str, *, database: str | None = None) -> str:
    """Write ``df`` as a new staging table for ``table``; readers of ``table`` do not see it."""
    staging = qualified(database, f"{table}__staging_{uuid.uuid4().hex[:10]}")
    df.write.format("parquet").mode("errorifexists").saveAsTable(staging)
    return staging


def swap_in(spark: SparkSession, staging: str, table: str, *, database: str | None = None) -> None:
    """Make a completed staging table the table ``table`` (drop, then rename)."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {qualified(None, table)}")


def replace(spark: SparkSession, df: DataFrame, table: str, *, database: str | None = None) -> None:
    """Make ``df`` the whole content of ``table``: write a staging table, then swap it in."""
    swap_in(spark, write_staging(df, table, database=database), table, database=database)


def declared_rows(df: DataFrame, contract: Contract) -> DataFrame:
    return df.select(*[df[c].cast(spark_type(contract.field(c))).alias(c) for c in contract.columns])


def replace_declared(
    spark: SparkSession, df: DataFrame, contract: Contract, *, database: str | None = None, table: str | None = None
) -> None:
    replace(spark, declared_rows(df, contract), table or contract.name, database=database)


def ensure_reject_table(spark: SparkSession, database: str | None, table: str = "rejects") -> str:
    name = qualified(database, table)
    if not table_exists(spark, database, table):
        create_table(spark, name, REJECT_SCHEMA, partition_by=["table_name"], if_not_exists=True)
    return name


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def overwrite_partition(spark: SparkSession, df: DataFrame, table: str, column: str, value) -> None:
    """Replace exactly one partition (``column = value``) of a partitioned table with ``df``.

    A static partition spec overwrites that partition only, whatever the
    session's partition overwrite mode; an empty ``df`` empties it.
    """
    # The rows' own session registers the view (a micro-batch frame has a session of its own).
    session = df.sparkSession
    columns = [f.name for f in session.table(table).schema.fields if f.name != column]
    view = f"tablegate_rows_{uuid.uuid4().hex}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in columns)
        session.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {_sql_literal(value)}) SELECT {cols} FROM `{view}`"
        )
    finally:
        session.catalog.dropTempView(view)


def replace_rejects(
    spark: SparkSession,
    rejects: DataFrame,
    *,
    database: str | None = None,
    table: str = "rejects",
    table_name: str | None = None,
) -> None:
    """Write reject rows to the reject table, partitioned by ``table_name``.

    With ``table_name`` only that table's partition is replaced, so rerunning
    one table's load replaces its rejects and leaves the others; without it
    the whole reject table is replaced.
    """
    name = ensure_reject_table(spark, database, table)
    cols = [rejects[f.name].cast(f.dataType).alias(f.name) for f in REJECT_SCHEMA.fields]
    rows = rejects.select(*cols)
    if table_name is not None:
        overwrite_partition(spark, rows, name, "table_name", table_name)
    else:
        rows.write.mode("overwrite").insertInto(name)
