"""Hand-worked cases of claims developing over time. All values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.operators.relational import median_per_group
from claimlens.plans import claims, development, movements
from claimlens.sources.tables import Tables
from tests.helpers import claim, tables, ts

AS_OF = dt.datetime(2024, 1, 1)


def reserve(key, reserve_id, amount, date, claim_id=1):
    return {"reserve_line_key": key, "reserve_id": reserve_id, "claim_id": claim_id, "reserve_amount": amount, "transaction_date": date, "current_flag": "N"}


def triangle(spark, reserves, payments=()):
    src = tables(spark, claim_versions=[claim(1, incident_date=ts(2023, 2, 1))], reserves=reserves, payments=list(payments))
    return [(r.development, int(r.paid), int(r.reserved)) for r in development.loss_triangle(src, AS_OF).orderBy("development").collect()]


def test_late_reserve_version_changes_later_quarters_only(spark):
    first = [reserve(1, 1, 100, ts(2023, 2, 2)), reserve(2, 2, 10, ts(2023, 5, 1))]
    assert triangle(spark, first) == [(0, 0, 100), (1, 0, 110), (2, 0, 110), (3, 0, 110)]
    assert triangle(spark, [*first, reserve(3, 1, 70, ts(2023, 9, 30, 23))]) == [(0, 0, 100), (1, 0, 110), (2, 0, 80), (3, 0, 80)]
    # Two versions in one quarter count once; a missing amount adds nothing.
    assert triangle(spark, [*first, reserve(3, 1, 70, ts(2023, 9, 1)), reserve(4, 1, None, ts(2023, 9, 1))]) == [(0, 0, 100), (1, 0, 110), (2, 0, 10), (3, 0, 10)]


def test_payments_count_from_the_quarter_they_are_issued_in(spark):
    def payment(key, date, **kw):
        return {"payment_line_key": key, "payment_id": key, "claim_id": 1, "job_id": 1, "allocation_amount": 5, "issued_date": date, "current_flag": "Y"} | kw

    paid = [
        payment(1, ts(2022, 12, 1)), payment(2, ts(2023, 4, 1)), payment(3, None), payment(4, ts(2023, 3, 1), stopped_yyyymm=202303),
        payment(5, ts(2024, 1, 1)),  # after the last quarter that has ended
    ]
    assert triangle(spark, [], paid) == [(0, 5, 0), (1, 10, 0), (2, 10, 0), (3, 10, 0)]


def test_ultimate_follows_earlier_growth(spark):
    src = tables(
        spark,
        claim_versions=[claim(1, incident_date=ts(2023, 8, 1)), claim(2, incident_date=ts(2023, 11, 1))],
        reserves=[reserve(1, 1, 100, ts(2023, 8, 2)), reserve(2, 1, 150, ts(2023, 12, 1)), reserve(3, 2, 80, ts(2023, 11, 2), claim_id=2)],
    )
    got = {r.incident_quarter: (r.development, r.incurred, r.to_ultimate, r.ultimate, r.outstanding) for r in development.ultimate_losses(src, AS_OF).collect()}
    assert got == {dt.date(2023, 7, 1): (1, Decimal(150), 1.0, 150.0, 0.0), dt.date(2023, 10, 1): (0, Decimal(80), 1.5, 120.0, 40.0)}


def test_movement_balances_and_agrees_with_the_claims_of_each_month(spark, sf001):
    src = Tables(spark, sf001)
    rows = movements.claims_movement(src).orderBy("prefix", "month").collect()
    before = {}
    for r in rows:
        assert r.open_end == r.open_start + r.new + r.reopened - r.closed
        assert r.open_start == before.get(r.prefix, 0)
        before[r.prefix] = r.open_end
    for month in (dt.date(2020, 3, 1), dt.date(2024, 6, 1)):
        end = dt.datetime(month.year, month.month + 1, 1) - dt.timedelta(microseconds=1)
        then = claims.claims_as_of(src, end).where(F.col("status_code").isin("OPEN", "REOPENED")).count()
        assert then == sum(r.open_end for r in rows if r.month == month) > 0


def test_movement_of_one_claim(spark):
    versions = [
        claim(1, seq=1, status_code="OPEN", eff_start=ts(2023, 1, 10), eff_end=ts(2023, 2, 20)),
        claim(1, seq=2, status_code="CLOSED", eff_start=ts(2023, 2, 20), eff_end=ts(2023, 5, 31, 23, 59, 59)),  # ends before May does
        claim(1, seq=3, status_code=" reopened", eff_start=ts(2023, 6, 2)),
    ]
    got = [tuple(r)[2:] for r in movements.claims_movement(tables(spark, claim_versions=versions), dt.datetime(2023, 7, 15)).orderBy("month").collect()]
    # (open_start, new, reopened, closed, open_end) from January to June; no version is valid at the end of May.
    assert got == [(0, 1, 0, 0, 1), (1, 0, 0, 1, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 1, 0, 0, 1)]


def test_stays_join_equal_neighbours(spark):
    def step(seq, status, date, component=1):
        return {"component_txn_key": component * 10 + seq, "job_component_id": component, "job_id": 1, "transaction_seq": seq, "status_description": status, "transaction_date": date, "component_type_code": "HIRE ", "current_flag": "N"}

    rows = [
        step(1, "ASSIGNED", ts(2023, 1, 1)), step(2, "assigned ", ts(2023, 1, 2)), step(3, None, ts(2023, 1, 3)), step(4, "ASSIGNED", ts(2023, 1, 4)),
        step(5, "DEPLOYED", ts(2023, 1, 5)), step(6, "COMPLETE", ts(2023, 1, 4)),
        step(1, "ASSIGNED", ts(2023, 1, 1), 2), step(2, "DEPLOYED", ts(2023, 1, 3), 2),
    ]
    got = {tuple(r) for r in movements.service_flow(tables(spark, job_components=rows), ts(2023, 1, 5)).collect()}
    assert got == {
        ("HIRE", "ASSIGNED", "DEPLOYED", 2, 72.0, 72.0), ("HIRE", "DEPLOYED", "COMPLETE", 1, 0.0, 0.0),
        ("HIRE", "COMPLETE", None, 1, 24.0, 24.0), ("HIRE", "DEPLOYED", None, 1, 48.0, 48.0),
    }


def test_exact_median(spark):
    rows = [("a", v) for v in (5, 1, 900, 901)] + [("b", 7)] * 9 + [("b", -20), ("b", None)] + [(None, 3), (None, 4)]
    df = spark.createDataFrame(rows, "k string, v long")
    for width in (1, 10, 10_000):
        assert {tuple(r) for r in median_per_group(df, ["k"], "v", width).collect()} == {("a", 452.5), ("b", 7.0), (None, 3.5)}
