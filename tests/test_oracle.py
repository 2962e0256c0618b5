"""Every report with a SQL statement of what it returns is checked against
DuckDB running that statement over the same Parquet tables, at sf0.01 and on
the odd-rows copy (nulls, repeats, repeated keys, mixed case)."""

from __future__ import annotations

import functools
import os

import pytest

from claimlens import jobs
from claimlens.operators import relational
from claimlens.plans import operations
from tests.oracle import SQL_DIR, assert_matches_sql, sql_text

QUERIES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    n = assert_matches_sql(df, path, sql_text(name))
    if folder == "sf001":
        assert n > 0, f"{name} returned no rows"


def test_complaints_are_numbered_across_ranges(spark, sf001, monkeypatch):
    """Ranges so narrow that a claim's complaints lie in several."""
    narrow = functools.partial(relational.number_within, width=3)
    monkeypatch.setattr(operations, "number_within", narrow)
    assert_matches_sql(jobs.complaints_report(spark, sf001), sf001, sql_text("complaints_report"))
