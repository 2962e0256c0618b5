"""Plan guards: every report stays JVM-side and pair-free."""

from __future__ import annotations

import inspect

import pytest

from claimlens import jobs

WRITING = {"ingest_landing", "validate_landed", "compact_landed", "refresh_marts", "snapshot_marts"}
REPORTS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == jobs.__name__ and n not in WRITING
)
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_pairs(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_invoice_positions_scan_lines_once(spark, sf001):
    plan = physical_plan(jobs.invoice_positions(spark, sf001))
    assert plan.count("invoice_lines.parquet") == 1
