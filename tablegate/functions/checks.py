"""CHECK constraints as Column predicates.

A CHECK fails only when its predicate is false; a NULL value passes.  The
violation of a check is therefore ``NOT coalesce(predicate, TRUE)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..contracts import Check


def check_predicate(c: Column, check: Check) -> Column:
    if check.kind == "pattern":
        return c.rlike(check.pattern)
    if check.kind == "range":
        return c.between(check.low, check.high)
    raise ValueError(f"unknown check kind {check.kind}")


def violates(c: Column, check: Check) -> Column:
    """True when the typed value ``c`` makes the check false."""
    return ~F.coalesce(check_predicate(c, check), F.lit(True))
