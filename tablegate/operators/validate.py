"""Contract validation: give every record at most one cause, the first that applies.

Causes are checked in this order, each with its error class:

1. ``malformed`` (data): the record had more fields than its header.
2. ``type`` (data): the first column in declared order whose normalized text
   is present but fails its cast; the rule is the declared type.
3. ``not_null`` (integrity): the first required column in declared order whose
   normalized value is NULL.
4. ``check`` (integrity): the first violated CHECK by constraint name.
5. ``unique`` (integrity): the record repeats the key of an earlier candidate
   (a record with no earlier cause) or of a stored row.

Steps 1-4 are one projection.  Step 5 finds the first candidate of each key as
``min(order)``, an aggregate over narrow rows that Spark combines map-side, so
a key with millions of records sends one partial row per task.  The full
records then look themselves up by position, so the rows of a frequent key
spread over all partitions, and records that are already distributed by
position stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contracts import Contract
from ..functions.casts import cast_field, spark_type
from ..functions.checks import violates
from ..functions.nulls import normalize_null

ERROR_KINDS = ("malformed", "type", "not_null", "check", "unique")
REJECT_COLUMNS = ("error_class", "error_kind", "rule", "column_name")

_CAUSE = "_cause"
_TEXTS = "_texts"
_FIRST = "first_position"


def _cause(error_class: str, error_kind: str, rule: Column | str, column: str | None) -> Column:
    rule_col = rule if isinstance(rule, Column) else F.lit(rule)
    return F.struct(
        F.lit(error_class).alias("error_class"),
        F.lit(error_kind).alias("error_kind"),
        rule_col.cast("string").alias("rule"),
        F.lit(column).cast("string").alias("column_name"),
    )


def raw_map(contract: Contract, source: dict[str, Column] | None = None) -> Column:
    """Map of every declared column name to its original raw text (NULL kept)."""
    source = source or {}
    pairs = []
    for name in contract.columns:
        pairs += [F.lit(name), source.get(name, F.col(name)).cast("string")]
    return F.create_map(*pairs)


@dataclass
class _Compiled:
    """Column expressions of one contract; they name columns only, so any frame can use them."""

    normalized: list[Column]
    texts: Column
    raw: Column
    typed: list[Column]
    cause: Column
    outputs: list[Column]


_COMPILED: dict[tuple, _Compiled] = {}


def _compile(contract: Contract) -> _Compiled:
    """Build (once per contract and Spark context) the expressions of :func:`classify`.

    Every literal and function in an expression is a call into the JVM when it
    is built; a contract's expressions take thousands of them, so they are
    reused rather than rebuilt for every load.
    """
    sc = SparkContext._active_spark_context
    key = (id(sc), sc.applicationId if sc else None, contract)
    hit = _COMPILED.get(key)
    if hit is not None:
        return hit
    names = contract.columns
    n = {c: f"__n_{i}" for i, c in enumerate(names)}
    t = {c: f"__t_{i}" for i, c in enumerate(names)}
    causes: list[Column] = []
    for f in contract.fields:
        bad = F.col(n[f.name]).isNotNull() & F.col(t[f.name]).isNull()
        causes.append(F.when(bad, _cause("data", "type", f.type, f.name)))
    for name in contract.required_columns:
        causes.append(F.when(F.col(n[name]).isNull(), _cause("integrity", "not_null", "not_null", name)))
    for chk in sorted(contract.checks, key=lambda c: c.name):
        causes.append(F.when(violates(F.col(t[chk.column]), chk), _cause("integrity", "check", chk.name, chk.column)))
    compiled = _Compiled(
        normalized=[normalize_null(F.col(c)).alias(n[c]) for c in names],
        texts=F.struct(*[F.col(c).cast("string").alias(c) for c in names]).alias(_TEXTS),
        raw=F.when(F.col(_CAUSE).isNotNull(), raw_map(contract, {c: F.col(_TEXTS)[c] for c in names})).alias("raw"),
        typed=[cast_field(F.col(n[f.name]), f).cast(spark_type(f)).alias(t[f.name]) for f in contract.fields],
        cause=F.coalesce(*causes) if len(causes) > 1 else causes[0],
        outputs=[F.col(t[c]).alias(c) for c in names],
    )
    _COMPILED[key] = compiled
    return compiled


def _malformed_cause() -> Column:
    return _cause("data", "malformed", "extra_fields", None)


def classify(
    records: DataFrame,
    contract: Contract,
    *,
    malformed: Column | None = None,
    keep_texts: bool = True,
) -> DataFrame:
    """Type every declared column and attach the first record-level cause.

    ``records`` holds each declared column as raw text (missing columns must be
    added as NULL first) plus any carried columns, which pass through.  The
    declared columns are replaced by their typed values; the original texts
    are kept in the struct ``_texts``.  ``_cause`` is NULL for a candidate record.

    Three projections: normalize, cast, find the cause.  Each typed value is
    used twice (output and cause), so Catalyst keeps the projections apart and
    every regular expression and cast runs once per value.
    """
    compiled = _compile(contract)
    declared = set(contract.columns)
    carried = [c for c in records.columns if c not in declared]
    step = records.select(*carried, *compiled.normalized, *([compiled.texts] if keep_texts else []))
    step = step.select("*", *compiled.typed)
    cause = compiled.cause
    if malformed is not None:
        cause = F.coalesce(F.when(malformed, _malformed_cause()), cause)
    out = compiled.outputs + [F.col(c) for c in carried]
    if keep_texts:
        out.append(F.col(_TEXTS))
    out.append(cause.alias(_CAUSE))
    return step.select(*out)


def first_candidates(
    classified: DataFrame, key: Sequence[str], order: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """One row per key value (within ``scope``) of the candidates with the position of its first one.

    Only candidates count in the minimum; none of the others is filtered out
    before it.  Spark would push such a filter down to the scan, and then
    shuffle the records once with it and once without.  Keys holding a NULL
    may get a row too.
    """
    first = F.min(F.when(F.col(_CAUSE).isNull(), F.struct(*order)))
    return classified.groupBy(*scope, *key).agg(first.alias(_FIRST)).filter(F.col(_FIRST).isNotNull())


def apply_key(
    classified: DataFrame,
    contract: Contract,
    order: Sequence[str],
    *,
    stored_keys: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the unique cause: a candidate that is not the first of its key, or whose key is stored.

    ``order`` names the columns that give file order (compared as a struct).
    ``stored_keys`` holds the key columns of rows already in the target; they
    always win over new records.  Key tuples holding a NULL never clash.
    ``scope`` limits the key to records sharing those columns (e.g. one file).
    """
    key = list(contract.key)
    winners = first_candidates(classified, key, order, scope)
    if stored_keys is not None:
        winners = winners.join(stored_keys.select(*key), key, "left_anti")
    owner = F.struct(*scope, *key)
    at = {c: f"_first_{c}" for c in order}
    winners = winners.select(*[F.col(f"{_FIRST}.{c}").alias(name) for c, name in at.items()], F.array(owner).alias("_record"))
    # Only the position may be a join key: with others beside it, Spark would shuffle the full records again.
    found = F.array_contains("_record", owner)
    for c, name in at.items():
        found = found & (F.col(c) == F.col(name))
    out = classified.join(winners, found, "left")
    repeats = F.col("_record").isNull()
    for k in key:
        repeats = repeats & F.col(k).isNotNull()
    unique = _cause("integrity", "unique", contract.key_rule or f"PK__{contract.name}", None)
    return out.withColumn(_CAUSE, F.coalesce(F.col(_CAUSE), F.when(repeats, unique))).drop("_record", *at.values())


def repeated_keys(records: DataFrame, contract: Contract, order: Sequence[str]) -> DataFrame:
    """Candidates that repeat an earlier one's key, with ``first_position``, the order struct of the first.

    The lookup joins on the key as one struct.  Rows grouped by the key's
    columns are not yet partitioned by that struct, so Spark shuffles both
    sides for this join, and adaptive execution can split a frequent key.
    """
    key = list(contract.key)
    classified = classify(records, contract, keep_texts=False)
    firsts = first_candidates(classified, key, order).select(F.struct(*key).alias("_key"), _FIRST)
    candidates = classified.filter(F.col(_CAUSE).isNull()).select(*order, *key, F.struct(*key).alias("_key"))
    found = candidates.join(firsts, "_key").filter(F.struct(*order) != F.col(_FIRST))
    return found.drop("_key").withColumn("rule", F.lit(contract.key_rule or f"PK__{contract.name}"))


def validate(
    records: DataFrame,
    contract: Contract,
    order: Sequence[str],
    *,
    malformed: Column | None = None,
    stored_keys: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Classify records and apply the key rule.

    The result has the typed declared columns, the carried columns, ``raw`` (the
    original texts by column name) and ``error_class``, ``error_kind``, ``rule``,
    ``column_name``, all NULL for an accepted record.
    """
    out = classify(records, contract, malformed=malformed)
    if contract.key:
        out = apply_key(out, contract, order, stored_keys=stored_keys, scope=scope)
    cols = [c for c in out.columns if c not in (_CAUSE, _TEXTS)]
    return out.select(*cols, _compile(contract).raw, *[F.col(f"{_CAUSE}.{c}").alias(c) for c in REJECT_COLUMNS])


def accepted(outcome: DataFrame, contract: Contract) -> DataFrame:
    """Records with no cause, as the declared typed columns in declared order."""
    return outcome.filter(F.col("error_kind").isNull()).select(*contract.columns)


def rejected(outcome: DataFrame) -> DataFrame:
    return outcome.filter(F.col("error_kind").isNotNull())
