"""Tables recreated in a relational database get the declared column types."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import types as T

from tablegate.commerce import CONTRACTS, REGISTRY
from tablegate.functions.casts import spark_type
from tablegate.operators.refresh import full_refresh_jdbc
from tablegate.operators.validate import accepted, validate

from .compare import spark_rows


def test_every_optional_column_may_be_null(spark):
    """Nine small clean tables, each optional column once missing, written to a database and read back."""
    values = {"uuid": "{:032x}", "varchar": "{}", "smallint": "{}", "int": "{}", "decimal": "{}.50", "timestamp": "2018-01-0{} 10:00:00"}
    special = {"review_score": "5"}

    def records(contract):
        rows = []
        for k in range(1, len(contract.fields) + 2):
            row = {f.name: values[f.kind].format(k) for f in contract.fields}
            row |= {f.name: "SP" for f in contract.fields if f.name.endswith("_state")}
            row |= {f.name: "01037" for f in contract.fields if f.name.endswith("_prefix")}
            row |= {c: v for c, v in special.items() if c in row}
            if k <= len(contract.fields) and not contract.is_required(contract.fields[k - 1].name):
                row[contract.fields[k - 1].name] = None
            rows.append((*row.values(), "a.csv", k))
        schema = ", ".join(f"{c} string" for c in contract.columns)
        return spark.createDataFrame(rows, f"{schema}, src_file string, src_row long").repartition(3)

    url = f"jdbc:derby:memory:optional_{uuid.uuid4().hex[:8]};create=true"
    summary = full_refresh_jdbc(spark, REGISTRY, records, url)
    assert [(r[0], r[2]) for r in summary] == [(c.name, "loaded") for c in REGISTRY]
    for contract in REGISTRY:
        expected = spark_rows(accepted(validate(records(contract), contract, ("src_file", "src_row")), contract))
        assert sum(expected.values()) == len(contract.fields) + 1
        got = spark.read.jdbc(url, contract.name).toDF(*contract.columns)
        got = got.select(*[got[f.name].cast(spark_type(f)).alias(f.name) for f in contract.fields])
        assert spark_rows(got) == expected, contract.name
