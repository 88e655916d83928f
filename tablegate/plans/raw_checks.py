"""Rule-by-rule views of the raw extracts: normalization, casts and constraint findings.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds the raw
extract tables as ``<name>.parquet``, and returns a lazy DataFrame.  They let a
data team see what a load would do to each value or record before running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..commerce import CONTRACTS, ORDER_ITEMS, REGISTRY
from ..functions.casts import (
    INTEGER_LITERAL_PATTERN,
    cast_decimal,
    cast_integer,
    cast_timestamp,
    cast_uuid,
    cast_varchar,
    strip_integer_text,
)
from ..functions.checks import violates
from ..functions.nulls import normalize_null
from ..operators.validate import repeated_keys
from ..sources.raw import FILE_ORDER, read_raw, read_records
from .common import declared_values, table_outcome, union_all

ORDER_COLUMNS = CONTRACTS["orders"].columns


def null_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order records with every missing-value token turned into NULL."""
    records = read_records(spark, source_dir, "orders")
    return records.select(
        "src_file", "src_row", *[normalize_null(F.col(c)).alias(c) for c in ORDER_COLUMNS]
    )


def cast_uuid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalized text of the declared uuid columns with its canonical form."""
    vals = declared_values(spark, source_dir, lambda c, f: f.kind == "uuid").select("raw").distinct()
    return vals.select("raw", cast_uuid(F.col("raw")).alias("value"))


def cast_varchar_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalized text of each varchar column with its length-limited value."""
    parts = []
    for contract in REGISTRY:
        for f in contract.fields:
            if f.kind != "varchar":
                continue
            vals = (
                read_raw(spark, source_dir, contract)
                .select(normalize_null(F.col(f.name)).alias("raw"))
                .filter(F.col("raw").isNotNull())
                .distinct()
            )
            parts.append(
                vals.select(
                    F.lit(contract.name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    "raw",
                    cast_varchar(F.col("raw"), f.length).alias("value"),
                )
            )
    return union_all(parts)


def cast_integer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalized text of the smallint and int columns with its integer value."""
    vals = (
        declared_values(spark, source_dir, lambda c, f: f.kind in ("smallint", "int"))
        .select(F.col("declared_type").alias("target_type"), "raw")
        .distinct()
    )
    value = F.when(
        F.col("target_type") == "smallint", cast_integer(F.col("raw"), "smallint").cast("bigint")
    ).otherwise(cast_integer(F.col("raw"), "int").cast("bigint"))
    return vals.select("target_type", "raw", value.alias("value"))


def cast_decimal_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalized text of the money and coordinate columns with its exact value."""
    vals = declared_values(spark, source_dir, lambda c, f: f.kind == "decimal")
    target = F.regexp_replace(F.col("declared_type"), "^numeric", "decimal")
    vals = vals.select(target.alias("target_type"), "raw").distinct()
    value = F.when(
        F.col("target_type") == "decimal(8,2)", cast_decimal(F.col("raw"), 8, 2).cast("decimal(18,10)")
    ).otherwise(cast_decimal(F.col("raw"), 15, 10).cast("decimal(18,10)"))
    return vals.select("target_type", "raw", value.alias("value"))


def cast_timestamp_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalized text of the timestamp columns with its wall-clock value."""
    vals = declared_values(spark, source_dir, lambda c, f: f.kind == "timestamp").select("raw").distinct()
    return vals.select("raw", cast_timestamp(F.col("raw")).alias("value"))


ZIP_COLUMNS = (
    ("customers", "customer_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix"),
    ("geolocation", "geolocation_zip_code_prefix"),
)


def numeric_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip texts as a numeric detour would leave them: all-integer columns lose leading zeros.

    Whether a column is all-integer is one aggregate per column (a tiny result,
    one row per zip column), broadcast back to the distinct values.
    """
    parts = []
    for table, column in ZIP_COLUMNS:
        vals = (
            read_raw(spark, source_dir, table)
            .select(normalize_null(F.col(column)).alias("raw"))
            .filter(F.col("raw").isNotNull())
        )
        parts.append(vals.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw"))
    vals = union_all(parts)
    flags = vals.groupBy("table_name", "column_name").agg(
        F.bool_and(F.col("raw").rlike(INTEGER_LITERAL_PATTERN)).alias("all_integer")
    )
    distinct_vals = vals.distinct()
    joined = distinct_vals.join(F.broadcast(flags), ["table_name", "column_name"], "left")
    value = F.when(F.col("all_integer"), strip_integer_text(F.col("raw"))).otherwise(F.col("raw"))
    return joined.select("table_name", "column_name", "raw", value.alias("value"))


UUID_KEYS = (
    ("customers", "customer_id"),
    ("orders", "order_id"),
    ("order_payments", "order_id"),
    ("order_reviews", "review_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)


def uuid_spelling_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key ids written in two or more spellings in one table, which canonicalization merges.

    Records are first counted per (table, id, spelling), an aggregate combined
    map-side, so a hot id costs one partial row per spelling and task; the
    second aggregate then sees only a handful of rows per id.
    """
    parts = []
    for table, column in UUID_KEYS:
        records = read_records(spark, source_dir, table, columns=[column])
        raw = normalize_null(F.col(column))
        parts.append(
            records.select(F.lit(table).alias("table_name"), raw.alias("raw"))
            .withColumn("key_value", cast_uuid(F.col("raw")))
            .filter(F.col("key_value").isNotNull())
        )
    per_spelling = union_all(parts).groupBy("table_name", "key_value", "raw").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_spelling.groupBy("table_name", "key_value").agg(
        F.array_sort(F.collect_list("raw")).alias("spellings"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return per_key.filter(F.size("spellings") >= 2)


def _provenance(table: str) -> list:
    return [F.lit(table).alias("table_name"), F.col("src_file"), F.col("src_row")]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every required column left empty after normalization, per record, over all nine tables."""
    parts = []
    for contract in REGISTRY:
        required = contract.required_columns
        if not required:
            continue
        records = read_records(spark, source_dir, contract, columns=required)
        empty = F.array(*[F.when(normalize_null(F.col(c)).isNull(), F.lit(c)) for c in required])
        parts.append(
            records.select(*_provenance(contract.name), F.explode(F.array_compact(empty)).alias("column_name"))
        )
    return union_all(parts)


def _pattern_findings(spark: SparkSession, source_dir: str, columns_by_table: list[tuple[str, str]], length: int) -> DataFrame:
    parts = []
    for table, column in columns_by_table:
        contract = CONTRACTS[table]
        check = next(c for c in contract.checks if c.column == column)
        records = read_records(spark, source_dir, contract, columns=[column])
        value = cast_varchar(normalize_null(F.col(column)), length)
        parts.append(
            records.select(*_provenance(table), F.lit(check.name).alias("rule"), value.alias("value"))
            .filter(F.col("value").isNotNull() & violates(F.col("value"), check))
        )
    return union_all(parts)


def check_zip_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zip prefixes that are not four or five ASCII digits (NULL and cast failures excluded)."""
    return _pattern_findings(spark, source_dir, [(t, c) for t, c in ZIP_COLUMNS], 5)


STATE_COLUMNS = (
    ("customers", "customer_state"),
    ("sellers", "seller_state"),
    ("geolocation", "geolocation_state"),
)


def check_state_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """State codes that are not two capital ASCII letters (NULL and cast failures excluded)."""
    return _pattern_findings(spark, source_dir, list(STATE_COLUMNS), 2)


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores outside one to five after integer conversion."""
    contract = CONTRACTS["order_reviews"]
    check = contract.checks[0]
    records = read_records(spark, source_dir, contract, columns=["review_score"])
    value = cast_integer(normalize_null(F.col("review_score")), "int")
    return records.select(*_provenance(contract.name), F.lit(check.name).alias("rule"), value.alias("value")).filter(
        F.col("value").isNotNull() & violates(F.col("value"), check)
    )


SINGLE_KEY_TABLES = ("customers", "orders", "order_payments", "order_reviews", "products", "sellers")


def _unique_rejects(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    contract = CONTRACTS[table]
    repeats = repeated_keys(read_records(spark, source_dir, contract), contract, FILE_ORDER)
    return repeats.withColumn("table_name", F.lit(table))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate records repeating an earlier candidate's one-column key, with the kept first record."""
    parts = []
    for table in SINGLE_KEY_TABLES:
        key = CONTRACTS[table].key[0]
        parts.append(
            _unique_rejects(spark, source_dir, table).select(
                F.col("table_name"),
                "src_file",
                "src_row",
                F.col(key).cast("string").alias("key_value"),
                F.col("first_position.src_file").alias("first_src_file"),
                F.col("first_position.src_row").alias("first_src_row"),
                "rule",
            )
        )
    return union_all(parts)


def check_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order item candidates repeating an earlier candidate's (order_id, order_item_id) pair."""
    return _unique_rejects(spark, source_dir, ORDER_ITEMS.name).select(
        "table_name",
        "src_file",
        "src_row",
        "order_id",
        "order_item_id",
        F.col("first_position.src_file").alias("first_src_file"),
        F.col("first_position.src_row").alias("first_src_row"),
        "rule",
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translation candidates repeating an earlier (name, English name) pair."""
    return _unique_rejects(spark, source_dir, "product_category_name_translation").select(
        "table_name",
        "src_file",
        "src_row",
        F.col("first_position.src_row").alias("first_src_row"),
        "rule",
    )


REJECT_REPORT_COLUMNS = (
    "table_name",
    "src_file",
    "src_row",
    "error_class",
    "error_kind",
    "rule",
    "column_name",
    "raw",
)


def all_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation outcome of every distinct record of the nine raw tables (no typed columns)."""
    parts = []
    for contract in REGISTRY:
        out = table_outcome(spark, source_dir, contract)
        parts.append(out.select(*REJECT_REPORT_COLUMNS))
    return union_all(parts)


def reject_rows_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rejected record of the nine raw tables with position, raw values and single first cause."""
    return all_outcomes(spark, source_dir).filter(F.col("error_kind").isNotNull())


def reject_rules_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected records per table, error kind and rule."""
    return (
        reject_rows_all(spark, source_dir)
        .groupBy("table_name", "error_kind", "rule")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def file_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and rejects per landing file of each raw table; clean files would pass a strict load."""
    return (
        all_outcomes(spark, source_dir)
        .groupBy("table_name", "src_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.col("error_kind")).alias("rejected"),
        )
        .withColumn("clean", F.col("rejected") == 0)
    )
