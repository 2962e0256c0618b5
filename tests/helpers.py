"""Build small raw tables for hand-worked cases.

Rows are given as dicts of the columns that matter; every other declared
column is NULL.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.tables import TABLE_SCHEMAS, Tables, declared_schema

FAR = dt.datetime(9999, 12, 31, 23, 59, 59)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = declared_schema(name)
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name}: unknown columns {unknown}"
    data = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(v, (int, float)) and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        data.append(tuple(vals))
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A source where every table is empty unless rows are given for it."""
    return Tables(spark, frames={n: table(spark, n, rows.get(n, [])) for n in TABLE_SCHEMAS})


def ts(*parts: int) -> dt.datetime:
    return dt.datetime(*parts)


def claim(claim_id: int, key: int | None = None, seq: int = 1, **kw) -> dict:
    """A current claim version with sensible defaults (made-up values)."""
    row = {
        "claim_key": key if key is not None else claim_id * 10 + seq,
        "claim_id": claim_id,
        "transaction_seq": seq,
        "claim_number": f"IC{claim_id:06d}",
        "current_flag": "Y",
        "eff_start": ts(2023, 1, 1),
        "eff_end": FAR,
        "transaction_date": ts(2023, 1, 1),
    }
    row.update(kw)
    return row
