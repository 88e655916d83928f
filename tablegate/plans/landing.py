"""Jobs over delivered landing files: scan, header checks, profiles and file-by-file ingest.

``source_dir`` holds ``landing_files.parquet`` with one row per delivery:
``file_id, file_name, target_table, received_at, body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import (
    DECLARED,
    FILE_ORDER,
    _lookup,
    file_statuses,
    ingest_files,
    ingest_files_strict,
    ensure_targets,
    parsed_headers,
)
from ..operators.ordinal import running_offsets
from ..session import fresh_database, qualified
from ..sources import landing as L
from ..sources.raw import table_path


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "landing_files"))


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every delivered body as a header-named map, flagged when it has extra fields."""
    records = L.scan_bodies(read_landing(spark, source_dir))
    records = records.filter(~L.has_repeated_name(F.col("header")))
    return records.select(
        "file_id",
        "record_no",
        L.fields_map(F.col("header"), F.col("values")).alias("fields"),
        (F.col("n_fields") > F.size("header")).alias("malformed"),
    )


def header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each delivered file's header fits its target's declared columns, and why not."""
    return parsed_headers(read_landing(spark, source_dir)).select("file_id", "target_table", "status", "column_name")


def align_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each file with a fitting header: where each declared column stands in the header."""
    ok = parsed_headers(read_landing(spark, source_dir)).filter(F.col("status") == "ok")
    declared = F.element_at(_lookup(DECLARED), F.col("target_table"))
    exploded = ok.select("file_id", "header", F.posexplode(declared).alias("pos", "column_name"))
    header_pos = F.array_position(F.col("header"), F.col("column_name")).cast("int")
    return exploded.select(
        "file_id",
        "column_name",
        (F.col("pos") + 1).cast("int").alias("declared_position"),
        F.when(header_pos > 0, header_pos).alias("header_position"),
    )


def landing_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte layout and record shape of every delivered file."""
    files = read_landing(spark, source_dir)
    parsed = L.parse_bodies(files, keep=("file_id", "body"))
    n_breaks = F.size(F.filter(F.col("records"), L.ends_with_break))
    n_crlf = F.size(F.filter(F.col("records"), L.ends_with_crlf))
    line_end = (
        F.when(n_breaks == 0, F.lit(None).cast("string"))
        .when(n_crlf == n_breaks, F.lit("crlf"))
        .when(n_crlf == 0, F.lit("lf"))
        .otherwise(F.lit("mixed"))
    )
    width = F.size("header")
    n_fields = F.transform(F.col("data"), lambda r: F.size(r))
    return parsed.select(
        "file_id",
        F.length("body").cast("bigint").alias("bytes"),
        (F.hex(F.substring("body", 1, 3)) == "EFBBBF").alias("has_bom"),
        line_end.alias("line_end"),
        F.coalesce(F.hex(F.substring("body", -1, 1)) == "0A", F.lit(False)).alias("final_newline"),
        F.size("data").cast("bigint").alias("records"),
        F.col("blank_records"),
        F.size(F.filter(n_fields, lambda k: k < width)).cast("bigint").alias("short_records"),
        F.size(F.filter(n_fields, lambda k: k > width)).cast("bigint").alias("long_records"),
    )


def redelivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """File names delivered more than once, the first delivery and whether all copies are identical.

    Bodies are compared by SHA-256 digest computed where the file is read, so
    only digests travel through the shuffle.
    """
    files = read_landing(spark, source_dir)
    per_name = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct(*FILE_ORDER)).alias("_first"),
        F.min(F.sha2("body", 256)).alias("_lo"),
        F.max(F.sha2("body", 256)).alias("_hi"),
    )
    return per_name.filter(F.col("deliveries") >= 2).select(
        "file_name",
        F.col("deliveries").cast("bigint"),
        F.col("_first.file_id").alias("first_file_id"),
        (F.col("_lo") == F.col("_hi")).alias("same_body"),
    )


def first_delivery_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the first delivery of each file name whose header fits, with file name and target."""
    files = read_landing(spark, source_dir)
    statuses = file_statuses(files)
    firsts_ok = statuses.filter(F.col("status") == "loaded").select("file_id")
    chosen = files.join(firsts_ok, "file_id", "left_semi")
    return L.scan_bodies(chosen, keep=("file_id", "file_name", "target_table"))


def row_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per target, number records from 0 in (file name, record number) order.

    Only per-file record counts take part in the running sum (see
    :mod:`tablegate.operators.ordinal`); records get ``offset + record_no``.
    """
    records = first_delivery_records(spark, source_dir)
    counts = records.groupBy("target_table", "file_name", "file_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = running_offsets(spark, counts, ["target_table"], ["file_name"], "n")
    return records.join(offsets.select("file_id", "offset"), "file_id").select(
        "file_id",
        "record_no",
        "target_table",
        (F.col("offset") + F.col("record_no")).cast("bigint").alias("ordinal"),
    )


def ingest_landing_files(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Load every delivered file into its target table, file by file; one outcome row per delivery.

    Accepted records are appended to the nine target tables, rejects written
    to ``landing_rejects`` and the outcomes to ``landing_ingest_results``.
    """
    database = database or fresh_database(spark, "ingest_landing_files")
    ensure_targets(spark, database)
    result = ingest_files(spark, read_landing(spark, source_dir), database=database)
    result.write.format("parquet").mode("append").saveAsTable(qualified(database, "landing_ingest_results"))
    result.unpersist()
    return spark.table(qualified(database, "landing_ingest_results"))


def landing_reject_report(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Each rejected record of the landing-file ingest with file, record number, cause and fields."""
    database = database or fresh_database(spark, "landing_reject_report")
    ingest_landing_files(spark, source_dir, database).count()
    return spark.table(qualified(database, "landing_rejects"))


def ingest_landing_files_strict(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Load each delivered file all or nothing into its target; one outcome row per delivery."""
    database = database or fresh_database(spark, "ingest_landing_files_strict")
    ensure_targets(spark, database)
    result = ingest_files_strict(spark, read_landing(spark, source_dir), database=database)
    result.write.format("parquet").mode("append").saveAsTable(qualified(database, "landing_ingest_results"))
    result.unpersist()
    return spark.table(qualified(database, "landing_ingest_results"))
