"""Table contracts: the declared shape and rules of a target table, as plain data.

A contract names the columns of a table in declared order, the declared type of
each, which ones must hold a value, the CHECK rules and at most one key.  The
operators in :mod:`tablegate.operators` compile a contract into Column
expressions; nothing here touches Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

_VARCHAR = re.compile(r"varchar\((\d+)\)")
_DECIMAL = re.compile(r"(?:decimal|numeric)\((\d+),(\d+)\)")


@dataclass(frozen=True)
class Field:
    """One declared column.

    ``type`` is the declared SQL type in lower case: ``uuid``, ``varchar(n)``,
    ``smallint``, ``int``, ``decimal(p,s)``, ``numeric(p,s)`` or ``timestamp``.
    """

    name: str
    type: str
    required: bool = False

    @property
    def kind(self) -> str:
        if self.type in ("uuid", "smallint", "int", "timestamp"):
            return self.type
        if _VARCHAR.fullmatch(self.type):
            return "varchar"
        if _DECIMAL.fullmatch(self.type):
            return "decimal"
        raise ValueError(f"unsupported declared type {self.type!r} for {self.name}")

    @property
    def length(self) -> int:
        m = _VARCHAR.fullmatch(self.type)
        if not m:
            raise ValueError(f"{self.name} is not a varchar")
        return int(m.group(1))

    @property
    def precision_scale(self) -> tuple[int, int]:
        m = _DECIMAL.fullmatch(self.type)
        if not m:
            raise ValueError(f"{self.name} is not a decimal")
        return int(m.group(1)), int(m.group(2))


@dataclass(frozen=True)
class Check:
    """A named CHECK constraint on one column.

    ``kind`` is ``pattern`` (the value must match ``pattern`` as a whole) or
    ``range`` (``low <= value <= high``).  A check fails only when false, so a
    NULL value passes.
    """

    name: str
    column: str
    kind: str
    pattern: str | None = None
    low: int | None = None
    high: int | None = None


@dataclass(frozen=True)
class Contract:
    """The declared contract of one table.

    ``key`` lists the key columns (empty for no key).  ``key_is_primary`` says
    whether the key is a PRIMARY KEY, which makes its columns required, or a
    UNIQUE constraint, under which tuples holding a NULL never clash.
    """

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()
    key: tuple[str, ...] = ()
    key_rule: str | None = None
    key_is_primary: bool = True
    source: str | None = field(default=None, compare=False)

    def __post_init__(self):
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: repeated column name")
        for c in self.key:
            if c not in names:
                raise ValueError(f"{self.name}: key column {c} is not declared")
        for chk in self.checks:
            if chk.column not in names:
                raise ValueError(f"{self.name}: check {chk.name} names unknown column {chk.column}")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def is_required(self, name: str) -> bool:
        f = self.field(name)
        return f.required or (self.key_is_primary and name in self.key)

    @property
    def required_columns(self) -> list[str]:
        return [f.name for f in self.fields if self.is_required(f.name)]

    def with_key(self, key: tuple[str, ...], rule: str | None = None, name: str | None = None) -> "Contract":
        """A caller override of the key, e.g. a variant keyed on fewer or more columns."""
        new_name = name or self.name
        return replace(self, key=tuple(key), key_rule=rule or f"PK__{new_name}", name=new_name)
