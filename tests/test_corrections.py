"""Corrections and the clearing of personal data. All values are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimlens.plans import claims, ledgers, retention
from claimlens.sources import corrections
from claimlens.sources.tables import Tables
from tests.helpers import claim, table, tables, ts
from tests.test_writing import rows_of


def correction(key, table_name, column, value, claim_id=1, removes=False, made_at=ts(2023, 1, 1)):
    return key, made_at, table_name, claim_id, column, value, removes


def test_corrections_reach_every_report(spark, scratch_dir):
    versions = [claim(1, key=1, seq=1, current_flag="N"), claim(1, key=2, seq=2, tp_insurer="OLD", subrogated=True), claim(2, key=3), claim(3, key=4)]
    payment = {"payment_id": 1, "job_id": 1, "allocation_amount": 5, "payment_total": 5, "status_description": "ISSUED", "requested_date": ts(2023, 1, 1), "current_flag": "Y"}
    src = tables(spark, claim_versions=versions, payments=[payment | {"payment_line_key": k, "claim_id": 1} for k in (10, 11)])
    raw = {"claim_versions": src.claim_versions.withColumn("extra", F.col("claim_key") * 2), "payments": src.payments}
    asked = [
        correction(1, "claim_versions", "tp_insurer", "FIRST"),
        correction(2, "claim_versions", "tp_insurer", "LAST", made_at=ts(2023, 1, 2)),
        correction(3, "claim_versions", "subrogated", None),
        correction(4, "claim_versions", None, None, claim_id=2, removes=True),
        correction(5, "claim_versions", "tp_insurer", "TOO LATE", claim_id=2, made_at=ts(2024, 1, 1)),
        correction(6, "claim_versions", "no_such", "1"),
        correction(7, "claim_versions", "tp_insurer", "x", claim_id=99),
        correction(8, "claim_versions", "tp_insurer", "x", claim_id=None),
        correction(9, "payments", "allocation_amount", "-12"),
        correction(10, "payments", "allocation_amount", "1e3", made_at=ts(2024, 1, 1)),
    ]
    log = corrections.apply_corrections(raw, spark.createDataFrame(asked, corrections.CORRECTION_SCHEMA), scratch_dir)
    rows = {r.correction_key: r for r in log.collect()}
    assert {k: r.result for k, r in rows.items()} == {
        1: "SUPERSEDED", 2: "APPLIED", 3: "APPLIED", 4: "APPLIED", 5: "SUPERSEDED", 6: "NO COLUMN", 7: "NO ROW", 8: "NO ROW", 9: "APPLIED", 10: "BAD VALUE",
    }
    assert (rows[2].old_value, rows[2].new_value, rows[2].row_key) == ("OLD", "LAST", 2)
    assert (rows[3].old_value, rows[3].new_value) == ("true", None)
    assert rows[4].removed_row["claim_number"] == "IC000002"
    assert {k for k, r in rows.items() if r.target_table is None} == {7, 8}

    corrected = corrections.corrected_tables(src, scratch_dir, tuple(raw))
    assert {(r.claim_id, r.subrogated) for r in claims.current_claims(corrected).collect()} == {(1, None), (3, None)}
    assert {(r.payment_line_key, int(r.signed_allocation)) for r in ledgers.signed_payments(corrected).collect()} == {(10, 5), (11, -12)}
    # All else is as it was, columns that no report reads included.
    copy = spark.read.parquet(os.path.join(scratch_dir, "claim_versions"))
    assert copy.schema == raw["claim_versions"].schema
    assert rows_of(copy.where("claim_key in (1, 4)")) == rows_of(raw["claim_versions"].where("claim_key in (1, 4)"))


def test_personal_data_of_old_claims_goes(spark, scratch_dir):
    old = {"status_code": "closed ", "closed_date": ts(2020, 1, 1), "event_circumstances": "made-up text"}

    def party(key, claim_id, party_id):
        return {"link_key": key, "claim_id": claim_id, "party_id": party_id, "surname": "Mustermann", "nature": "WITNESS", "current_flag": "N"}

    frames = {
        "claim_versions": table(spark, "claim_versions", [claim(1, seq=1, current_flag="N", **old), claim(1, seq=2, **old), claim(2, **old | {"closed_date": ts(2024, 1, 1)})]),
        "claim_parties": table(spark, "claim_parties", [party(1, 1, 7), party(2, 1, 8), party(3, 2, 8), party(4, None, 7)]),
        "complaints": table(spark, "complaints", [{"complaint_key": 1, "claim_id": 1, "description": "made-up text", "origin": "EMAIL"}]),
    }
    first = retention.expire_personal_data(frames, os.path.join(scratch_dir, "a"))
    assert [tuple(r) for r in first.collect()] == [(1, ts(2020, 1, 1), 1, 1, 3)]
    cleared = {name: spark.read.parquet(os.path.join(scratch_dir, "a", name)) for name in frames}
    assert {(r.link_key, r.surname) for r in cleared["claim_parties"].collect()} == {(1, None), (2, "Mustermann"), (3, "Mustermann"), (4, "Mustermann")}
    assert {(r.claim_id, r.event_circumstances) for r in cleared["claim_versions"].collect()} == {(1, None), (2, "made-up text")}
    assert {(r.description, r.origin) for r in cleared["complaints"].collect()} == {(None, "EMAIL")}
    again = retention.expire_personal_data(cleared, os.path.join(scratch_dir, "b"))
    assert rows_of(again) == rows_of(first)
    for name, before in frames.items():
        assert cleared[name].schema == before.schema
        assert rows_of(spark.read.parquet(os.path.join(scratch_dir, "b", name))) == rows_of(cleared[name])


def test_clearing_keeps_other_rows_and_columns(spark, odd, scratch_dir):
    frames = {name: spark.read.parquet(os.path.join(odd, f"{name}.parquet")) for name in retention.PERSONAL}
    retention.expire_personal_data(frames, scratch_dir)
    expired = retention.expired_claims(Tables(spark, odd).claim_versions).select("claim_id")
    for name, before in frames.items():
        after = spark.read.parquet(os.path.join(scratch_dir, name))
        others = [c for c in before.columns if c not in retention.PERSONAL[name]]
        assert rows_of(after.select(others)) == rows_of(before.select(others))
        assert rows_of(after.join(expired, "claim_id", "left_anti")) == rows_of(before.join(expired, "claim_id", "left_anti"))
