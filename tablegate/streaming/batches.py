"""Exactly-once micro-batch outputs for ``foreachBatch`` streams.

A :class:`BatchLog` is a catalog table partitioned by ``batch_id``.  A
micro-batch writes its rows with dynamic partition overwrite, so a batch
replayed after a restart replaces its own partition instead of adding rows
twice.  State that a batch depends on (positions seen, keys stored, files
processed) is read from the logs restricted to earlier batches, so a replay
sees exactly what the first attempt saw.  Progress itself lives in the
stream's checkpoint, which Spark keeps in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import qualified, scratch_path
from ..sinks.tables import create_table, overwrite_partition


class BatchLog:
    """A table of rows written per micro-batch, partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, database: str | None, name: str, schema: T.StructType):
        self.spark = spark
        self.name = qualified(database, name)
        self.columns = [f.name for f in schema.fields]
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        if not spark.catalog.tableExists(f"{database}.{name}" if database else name):
            create_table(spark, self.name, full, partition_by=["batch_id"], if_not_exists=True)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's partition with ``df`` (a replayed batch overwrites itself)."""
        overwrite_partition(self.spark, df.select(*self.columns), self.name, "batch_id", batch_id)

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches earlier than ``batch_id``."""
        return self.spark.table(self.name).filter(F.col("batch_id") < batch_id).select(*self.columns)

    def all(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.columns)


def run_available(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Run a ``foreachBatch`` stream over everything available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def checkpoint_for(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, f"stream_{job}")
