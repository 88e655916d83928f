"""A row-at-a-time statement of the validation rules, used only to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tablegate.commerce import REGISTRY
from tablegate.contracts import Contract, Field

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
HEX = "[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
UUID = re.compile(rf"{HEX}|\{{{HEX}\}}")
NUMBER = re.compile(r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *")
STAMP = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?")
RANGES = {"smallint": (-32768, 32767), "int": (-2147483648, 2147483647)}


def norm(v):
    return None if v is None or v in TOKENS else v


def cast(v: str, f: Field):
    kind = f.kind
    if kind == "uuid":
        if not UUID.fullmatch(v):
            return None
        x = re.sub("[-{}]", "", v).lower()
        return f"{x[:8]}-{x[8:12]}-{x[12:16]}-{x[16:20]}-{x[20:]}"
    if kind == "varchar":
        n = f.length
        if len(v) <= n:
            return v
        return v[:n] if set(v[n:]) == {" "} else None
    if kind in ("smallint", "int", "decimal"):
        if not NUMBER.fullmatch(v):
            return None
        try:
            d = Decimal(v.strip(" "))
        except InvalidOperation:
            return None
        if d and d.adjusted() > 20:
            return None
        if kind == "decimal":
            p, s = f.precision_scale
            q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
            return q if abs(q) < Decimal(10) ** (p - s) else None
        q = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        lo, hi = RANGES[kind]
        return q if lo <= q <= hi else None
    if kind == "timestamp":
        m = STAMP.fullmatch(v)
        if not m:
            return None
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                               int((frac or "").ljust(6, "0") or 0))
        except ValueError:
            return None
    raise ValueError(kind)


def check_fails(value, chk) -> bool:
    if value is None:
        return False
    if chk.kind == "pattern":
        pat = chk.pattern.replace(r"\A", "").replace(r"\z", "")
        return re.fullmatch(pat, value) is None
    return not (chk.low <= value <= chk.high)


def validate(records: list[dict], contract: Contract, order=("src_file", "src_row")):
    """Outcome per record: (typed dict, cause tuple or None); records must be distinct by position."""
    out = []
    for r in records:
        n = {c: norm(r[c]) for c in contract.columns}
        typed = {f.name: (cast(n[f.name], f) if n[f.name] is not None else None) for f in contract.fields}
        cause = None
        for f in contract.fields:
            if n[f.name] is not None and typed[f.name] is None:
                cause = ("data", "type", f.type, f.name)
                break
        if cause is None:
            for c in contract.required_columns:
                if n[c] is None:
                    cause = ("integrity", "not_null", "not_null", c)
                    break
        if cause is None:
            for chk in sorted(contract.checks, key=lambda k: k.name):
                if check_fails(typed[chk.column], chk):
                    cause = ("integrity", "check", chk.name, chk.column)
                    break
        out.append([r, typed, cause])
    if contract.key:
        first = {}
        for item in sorted(out, key=lambda it: tuple(it[0][k] for k in order)):
            r, typed, cause = item
            if cause is not None:
                continue
            key = tuple(typed[k] for k in contract.key)
            if any(k is None for k in key):
                continue
            if key in first:
                item[2] = ("integrity", "unique", contract.key_rule, None)
                item.append(first[key])
            else:
                first[key] = tuple(r[k] for k in order)
    return out


def records_of(rows: list, contract: Contract) -> list[dict]:
    seen = {}
    for row in rows:
        d = row.asDict()
        seen.setdefault((d["src_file"], d["src_row"]), d)
    return list(seen.values())


CONTRACTS_IN_ORDER = REGISTRY
