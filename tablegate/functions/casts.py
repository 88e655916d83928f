"""Text-to-type coercion as Column expressions.

Each cast takes the normalized text of a column and gives the typed value, or
NULL when the text is not a valid value of the declared type.  A load marks
``text IS NOT NULL AND typed IS NULL`` as a type error.  All casts are plain
built-in expressions, so they stay inside whole-stage code generation.

Guards come before Spark's own casts because Spark is more lenient than the
declared types: it would read ``2017`` as a timestamp and ``\\t40`` as a number.
Regular expressions use ``\\A`` and ``\\z`` since Java's ``$`` also matches
before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..contracts import Field

_HEX4 = "[0-9a-fA-F]{4}"
_HEX32 = f"{_HEX4}(?:-?{_HEX4}){{7}}"
# 32 hex digits in four-digit blocks with optional single hyphens, optionally in one pair of braces.
UUID_PATTERN = rf"\A(?:{_HEX32}|\{{{_HEX32}\}})\z"

# A decimal number: optional sign, digits with at most one point, optional exponent,
# with optional surrounding spaces.
_DIGITS = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = rf"\A *[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
# Exponents of five digits or more leave no digit that a declared type holds: the number is zero or too large.
VANISHING_PATTERN = rf"\A *[+-]?(?:{_DIGITS}[eE]-|(?:0+(?:\.0*)?|\.0+)[eE][+-]?)[0-9]+ *\z"

# Wall-clock date with optional time: yyyy-MM-dd[( |T)HH:mm[:ss[.f{1,6}]]], nothing around it.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?\z"
)

# An integer literal as a numeric column detour sees it: optional sign and ASCII digits.
INTEGER_LITERAL_PATTERN = r"\A[+-]?[0-9]+\z"

SPARK_TYPES = {
    "uuid": T.StringType(),
    "varchar": T.StringType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampNTZType(),
}


def cast_uuid(c: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 text of a valid UUID spelling, else NULL."""
    digits = F.lower(F.translate(c, "-{}", ""))
    canonical = F.concat_ws(
        "-",
        F.substring(digits, 1, 8),
        F.substring(digits, 9, 4),
        F.substring(digits, 13, 4),
        F.substring(digits, 17, 4),
        F.substring(digits, 21, 12),
    )
    return F.when(c.rlike(UUID_PATTERN), canonical)


def cast_varchar(c: Column, n: int) -> Column:
    """``c`` if it has at most ``n`` code points; its first ``n`` if only spaces follow; else NULL."""
    return F.when(F.length(c) <= n, c).when(
        F.length(F.regexp_replace(c, " +\\z", "")) <= n, F.substring(c, 1, n)
    )


def exact_number(c: Column, decimal_type: str) -> Column:
    """The exact decimal value of a number text, rounded half away from zero, or NULL on overflow.

    Each text is cast once, and only if its exponent has at most four digits, so
    that no text makes the exact arithmetic expand without bound.
    """
    zero = F.lit(0).cast(decimal_type)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(decimal_type)).when(c.rlike(VANISHING_PATTERN), zero)


def cast_integer(c: Column, type_name: str) -> Column:
    """Integer of the declared type (``smallint`` or ``int``); fractions round half away from zero."""
    return exact_number(c, "decimal(38,0)").try_cast(SPARK_TYPES[type_name])


def cast_decimal(c: Column, precision: int, scale: int) -> Column:
    """Fixed-scale decimal, rounded half away from zero, NULL when it has too many integer digits."""
    return exact_number(c, f"decimal({precision},{scale})")


def cast_timestamp(c: Column) -> Column:
    """Wall-clock timestamp without zone; impossible dates and other layouts give NULL."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast(T.TimestampNTZType()))


def strip_integer_text(c: Column) -> Column:
    """Decimal text of an integer literal without plus sign or leading zeros (``-007`` gives ``-7``)."""
    negative = F.substring(c, 1, 1) == "-"
    digits = F.regexp_replace(F.regexp_replace(c, r"\A[+-]", ""), r"\A0+(?=[0-9])", "")
    return F.when(negative & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)


def spark_type(f: Field) -> T.DataType:
    """The Spark type that holds values of a declared field."""
    if f.kind == "decimal":
        p, s = f.precision_scale
        return T.DecimalType(p, s)
    return SPARK_TYPES[f.kind]


def cast_field(c: Column, f: Field) -> Column:
    """Typed value of normalized text ``c`` under the declared type of ``f``."""
    kind = f.kind
    if kind == "uuid":
        return cast_uuid(c)
    if kind == "varchar":
        return cast_varchar(c, f.length)
    if kind in ("smallint", "int"):
        return cast_integer(c, kind)
    if kind == "decimal":
        return cast_decimal(c, *f.precision_scale)
    if kind == "timestamp":
        return cast_timestamp(c)
    raise ValueError(kind)
