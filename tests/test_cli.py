"""The command line runs a report and a snapshot end to end."""

from __future__ import annotations

import os

from claimlens.__main__ import main, report_names


def test_report_and_snapshot(spark, sf001, scratch_dir):
    assert "claim_summary" in report_names() and "refresh_marts" not in report_names()
    out = os.path.join(scratch_dir, "jf")
    assert main(["report", "job_financials", "--input", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("claim_id", "job_id").distinct().count() > 0
    snap = os.path.join(scratch_dir, "snap")
    assert main(["snapshot", "--input", sf001, "--target", snap, "--as-of", "2024-07-03T12:00:00"]) == 0
    assert sorted(os.listdir(os.path.join(snap, "complaints_report")))[-1] == "snapshot_date=2024-07-03"


def test_catalog_ingest_then_refresh_from_database(spark, sf001, scratch_dir):
    db = "cli_" + os.path.basename(scratch_dir).replace("-", "_")
    assert main(["catalog-ingest", "--input", sf001, "--database", db, "--target", os.path.join(scratch_dir, "cat"),
                 "--buckets", "4"]) == 0
    snap = os.path.join(scratch_dir, "snap")
    assert main(["snapshot", "--database", db, "--target", snap, "--as-of", "2024-07-03T12:00:00"]) == 0
    assert spark.read.parquet(os.path.join(snap, "claim_summary")).count() > 0
