"""File-by-file ingest agrees with a sequential, file-at-a-time simulation of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

from tablegate.commerce import CONTRACTS
from tablegate.plans import landing

from . import rules_by_row as ref
from .compare import spark_rows
from .test_landing_scan import expected_header_status, scan


def _files(spark, source):
    rows = landing.read_landing(spark, source).collect()
    return sorted(rows, key=lambda r: (r.received_at, r.file_id))


def _file_records(row):
    _, nonblank, header = scan(bytes(row.body))
    out = []
    for rec in nonblank[1:]:
        values = rec[0]
        out.append(({h: (values[i] if i < len(values) else None) for i, h in enumerate(header)}, len(values) > len(header)))
    return header, out


def _record_causes(contract, fields, malformed):
    if malformed:
        return ("data", "malformed", "extra_fields", None), None
    rec = {c: fields.get(c) for c in contract.columns}
    rec.update(src_file="", src_row=0)
    [(_, typed, cause)] = ref.validate([rec], contract)
    key = tuple(typed[k] for k in contract.key) if contract.key and cause is None else None
    return cause, key


def simulate(spark, source, strict: bool):
    seen_names = set()
    stored: dict[str, set] = {}
    results = Counter()
    for row in _files(spark, source):
        target = row.target_table
        contract = CONTRACTS[target]
        if row.file_name in seen_names:
            results[(row.file_id, target, "redelivery_skipped", 0, 0, 0)] += 1
            continue
        seen_names.add(row.file_name)
        if len(bytes(row.body)) == 0:
            results[(row.file_id, target, "refused_empty", 0, 0, 0)] += 1
            continue
        _, _, header = scan(bytes(row.body))
        if expected_header_status(header, target)[0] != "ok":
            results[(row.file_id, target, "refused_header", 0, 0, 0)] += 1
            continue
        _, recs = _file_records(row)
        keys = stored.setdefault(target, set())
        accepted, rejected, file_keys = 0, 0, set()
        new_keys = []
        for fields, malformed in recs:
            cause, key = _record_causes(contract, fields, malformed)
            if cause is None and key is not None and None not in key:
                if key in keys or key in file_keys:
                    cause = "unique"
                else:
                    file_keys.add(key)
                    new_keys.append(key)
            if cause is None:
                accepted += 1
            else:
                rejected += 1
        if strict:
            if rejected:
                results[(row.file_id, target, "refused_records", len(recs), 0, rejected)] += 1
            else:
                keys.update(new_keys)
                results[(row.file_id, target, "loaded", len(recs), len(recs), 0)] += 1
        else:
            keys.update(new_keys)
            results[(row.file_id, target, "loaded", len(recs), accepted, rejected)] += 1
    return results


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_tolerant_ingest_matches_simulation(spark, data_root, scale):
    source = str(data_root / scale)
    got = spark_rows(landing.ingest_landing_files(spark, source))
    want = simulate(spark, source, strict=False)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_strict_ingest_matches_simulation(spark, data_root, scale):
    source = str(data_root / scale)
    got = spark_rows(landing.ingest_landing_files_strict(spark, source))
    want = simulate(spark, source, strict=True)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
