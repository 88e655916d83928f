"""Tables that readers always find, whole and from one version, also while a new version is written.

The rows of every version lie in a partition of their own, in tables that only
grow.  Readers use views, which show the version named last in the table of
publications.  Adding one row there switches all views at once, so no table is
ever dropped, renamed or half written in a reader's sight.  A version that isn't
published stays invisible, and writing it again replaces its partition.

One writer is assumed.  A session that has read the views before may go on
showing the former version until it refreshes the tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..contracts import Contract
from ..session import qualified
from .tables import create_table, declared_rows, declared_schema, overwrite_partition, table_exists

PUBLICATIONS = "publications"


def write_version(spark: SparkSession, rows: DataFrame, contract: Contract, version: str, *, database: str) -> None:
    """Write the rows of a contract's table under ``version``; readers don't see them yet."""
    name = qualified(database, f"{contract.name}__versions")
    schema = T.StructType([*declared_schema(contract).fields, T.StructField("version", T.StringType())])
    create_table(spark, name, schema, partition_by=["version"], if_not_exists=True)
    overwrite_partition(spark, declared_rows(rows, contract), name, "version", version)


def published_version(spark: SparkSession, *, database: str) -> str | None:
    """The version that readers see, or None before the first publication."""
    if not table_exists(spark, database, PUBLICATIONS):
        return None
    return spark.sql(f"SELECT max_by(version, number) FROM {qualified(database, PUBLICATIONS)}").first()[0]


def publish(spark: SparkSession, contracts: Iterable[Contract], version: str, *, database: str) -> None:
    """Show ``version``, which is complete for all ``contracts``, in all views at once."""
    publications = qualified(database, PUBLICATIONS)
    create_table(spark, publications, T.StructType.fromDDL("number bigint, version string"), if_not_exists=True)
    number = spark.table(publications).count() + 1
    spark.createDataFrame([(number, version)], "number bigint, version string").coalesce(1).write.insertInto(publications)
    for contract in contracts:
        columns = ", ".join(f"`{c}`" for c in contract.columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(database, contract.name)} AS SELECT {columns} "
                  f"FROM {qualified(database, f'{contract.name}__versions')} "
                  f"WHERE version = (SELECT max_by(version, number) FROM {publications})")
