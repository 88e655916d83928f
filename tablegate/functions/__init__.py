"""Column functions: missing-value normalization, declared-type casts and CHECK predicates."""

from .casts import (
    cast_decimal,
    cast_field,
    cast_integer,
    cast_timestamp,
    cast_uuid,
    cast_varchar,
    spark_type,
    strip_integer_text,
)
from .checks import check_predicate, violates
from .nulls import MISSING_TOKENS, normalize_null

__all__ = [
    "MISSING_TOKENS",
    "cast_decimal",
    "cast_field",
    "cast_integer",
    "cast_timestamp",
    "cast_uuid",
    "cast_varchar",
    "check_predicate",
    "normalize_null",
    "spark_type",
    "strip_integer_text",
    "violates",
]
