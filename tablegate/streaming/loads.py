"""Streaming loads of raw records and landing files.

Records arrive in micro-batches.  Each batch is validated like a batch load,
with two pieces of state carried between batches in :class:`BatchLog` tables:
the record positions already seen (a re-delivered record counts once, even
across batches) and the keys already accepted (the first valid record of a
key in arrival order wins, and that state is never forgotten).  Late records
are treated like any other: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import Contract
from ..functions.casts import spark_type
from ..operators.ingest import LANDING_REJECT_SCHEMA, RESULT_SCHEMA, ingest_files
from ..operators.validate import validate
from ..sinks.tables import REJECT_SCHEMA
from ..sources.raw import ARRIVAL_ORDER, POSITION
from .batches import BatchLog, run_available

POSITION_SCHEMA = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType())])

STREAM_REJECT_SCHEMA = T.StructType([*REJECT_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])


def _declared_schema(contract: Contract) -> T.StructType:
    return T.StructType([T.StructField(f.name, spark_type(f)) for f in contract.fields])


class RecordStreamLoader:
    """Tolerant load of a stream of raw records of one contract, exactly once per micro-batch.

    Outputs: the accepted rows (``<table>`` log), the rejects (``<table>_rejects``
    log, with ``received_at``) and the seen positions (``<table>_positions`` log).
    """

    def __init__(self, spark: SparkSession, contract: Contract, database: str | None):
        self.contract = contract
        self.accepted = BatchLog(spark, database, contract.name, _declared_schema(contract))
        self.rejects = BatchLog(spark, database, f"{contract.name}_rejects", STREAM_REJECT_SCHEMA)
        self.positions = BatchLog(spark, database, f"{contract.name}_positions", POSITION_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        contract = self.contract
        records = batch.select(*contract.columns, "src_file", "src_row", "received_at").dropDuplicates(list(POSITION))
        new = records.join(self.positions.before(batch_id), list(POSITION), "left_anti")
        stored = self.accepted.before(batch_id).select(*contract.key) if contract.key else None
        # The outcome reads earlier partitions of the logs it is about to write;
        # a reliable checkpoint fixes it first, so the writes read no log.
        outcome = validate(new, contract, ARRIVAL_ORDER, stored_keys=stored).checkpoint(eager=True)
        self.accepted.write(outcome.filter(F.col("error_kind").isNull()), batch_id)
        rejects = outcome.filter(F.col("error_kind").isNotNull()).withColumn("table_name", F.lit(contract.name))
        self.rejects.write(rejects, batch_id)
        self.positions.write(outcome.select(*POSITION), batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, self.process, checkpoint)


class LandingStreamIngest:
    """Ingest of a stream of landing-file deliveries, exactly once per micro-batch.

    File names processed and keys accepted in earlier batches carry over; the
    accepted rows of each target, the rejects and the per-file outcomes are
    batch logs.
    """

    def __init__(self, spark: SparkSession, contracts: tuple[Contract, ...], database: str | None):
        self.spark = spark
        self.database = database
        self.targets = {c.name: BatchLog(spark, database, c.name, _declared_schema(c)) for c in contracts}
        self.rejects = BatchLog(spark, database, "landing_rejects", LANDING_REJECT_SCHEMA)
        results_schema = T.StructType([*RESULT_SCHEMA.fields, T.StructField("file_name", T.StringType())])
        self.results = BatchLog(spark, database, "landing_ingest_results", results_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        processed = self.results.before(batch_id).select("file_name").checkpoint(eager=True)

        def stored(contract: Contract) -> DataFrame:
            return self.targets[contract.name].before(batch_id).select(*contract.key).checkpoint(eager=True)

        def keep(rows: DataFrame, contract: Contract) -> None:
            self.targets[contract.name].write(rows, batch_id)

        result = ingest_files(
            spark,
            batch,
            database=self.database,
            processed_names=processed,
            stored_keys=stored,
            write_accepted=keep,
            write_rejects=lambda rows: self.rejects.write(rows, batch_id),
        )
        names = batch.select("file_id", "file_name")
        self.results.write(result.join(names, "file_id"), batch_id)
        result.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, self.process, checkpoint)
