"""Hand-worked cases for the business rules, one per branch or edge.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.config import DEFAULT_RULES
from claimlens.functions.columns import calendar_days, date_gap, elapsed_years, working_days
from claimlens.operators.relational import classify, lookup
from claimlens.plans import claims, funnels, invoices, ledgers, operations
from tests.helpers import FAR, claim, tables, ts


def one(df, col):
    return [r[col] for r in df.collect()]


def test_working_days_counts_sunday_week_boundaries(spark):
    # Friday to the next Wednesday: 5 calendar days, one weekend crossed.
    pairs = [
        (ts(2024, 7, 5), ts(2024, 7, 10), 3),
        (ts(2024, 7, 7), ts(2024, 7, 8), 0),   # Sunday start: minus one
        (ts(2024, 7, 6), ts(2024, 7, 7), 0),   # Saturday to Sunday: boundary, plus one for a Sunday end
        (ts(2024, 7, 8), ts(2024, 7, 8, 23), 0),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(working_days("a", "b")).collect()]
    assert got == [w for _, _, w in pairs]


def test_calendar_days_ignore_time_of_day(spark):
    df = spark.createDataFrame([(ts(2024, 1, 1, 23), ts(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(calendar_days("a", "b")).first()[0] == 1


def test_elapsed_years_birthday_not_reached(spark):
    df = spark.createDataFrame(
        [(ts(1990, 7, 3), ts(2024, 7, 3, 12)), (ts(1990, 7, 4), ts(2024, 7, 3, 12)), (ts(2000, 2, 29), ts(2023, 2, 28))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_years("a", "b")).collect()] == [34, 33, 22]


def test_classify_first_match_and_null_falls_through(spark):
    df = spark.createDataFrame([(None,), (5,), (50,)], "x int")
    rule = classify([(F.col("x") > 10, "big"), (F.col("x") > 1, "small")], "none")
    assert one(df.select(rule.alias("r")), "r") == ["none", "small", "big"]


def test_current_claim_prefers_highest_sequence_then_key(spark):
    src = tables(
        spark,
        claim_versions=[
            claim(1, key=11, seq=1, status_code=" open "),
            claim(1, key=13, seq=2, status_code="closed"),
            claim(1, key=12, seq=2, status_code="reopened"),
            claim(2, key=21, seq=5, current_flag="n"),
            claim(3, key=31, seq=1, current_flag=" y"),
        ],
    )
    got = {r["claim_id"]: (r["claim_key"], r["status_code"]) for r in claims.current_claims(src).collect()}
    assert got == {1: (13, "CLOSED"), 3: (31, None)}


def test_claims_as_of_uses_validity_ranges(spark):
    src = tables(
        spark,
        claim_versions=[
            claim(1, key=11, seq=1, current_flag="N", eff_start=ts(2023, 1, 1), eff_end=ts(2023, 12, 31, 23, 59, 59)),
            claim(1, key=12, seq=2, eff_start=ts(2024, 1, 1), eff_end=FAR),
            claim(2, key=21, seq=1, eff_start=ts(2024, 2, 1), eff_end=FAR),
        ],
    )
    got = {r["claim_id"]: r["claim_key"] for r in claims.claims_as_of(src).collect()}
    assert got == {1: 11}


def test_workstream_rules(spark):
    own = "Northwind Own Cover Plus"
    src = tables(
        spark,
        claim_versions=[
            claim(1, claim_number="MC1"),
            claim(2, claim_number="IC2", policy_number="nwq123"),
            claim(3, claim_number="IC3", policy_number="LGX9"),
            claim(4, claim_number="IC4", policy_number="  "),
            claim(5, claim_number="IC5"),
            claim(6, claim_number="IC6"),
            claim(7, claim_number="XX7"),
        ],
        claim_parties=[
            {"link_key": 1, "claim_id": 4, "party_id": 40, "nature": "INSURER", "organisation_name": own,
             "audit_key": 1, "current_flag": "Y", "eff_start": ts(2023, 1, 1), "eff_end": FAR},
            {"link_key": 2, "claim_id": 5, "party_id": 50, "nature": "insurer", "organisation_name": "Other Co",
             "audit_key": 2, "current_flag": "Y", "eff_start": ts(2023, 1, 1), "eff_end": FAR},
        ],
    )
    got = {r["claim_id"]: r["workstream"] for r in claims.claim_workstream(src).collect()}
    assert got == {1: "MEMBER", 2: "OWN", 3: "PANEL", 4: "OWN", 5: "PANEL", 6: None, 7: None}
    fin = {r["claim_id"]: r["finance_workstream"] for r in claims.finance_workstream(src).collect()}
    assert fin == {1: "MEMBER", 2: "MEMBER", 3: "MEMBER", 4: "OWN", 5: "PANEL", 6: "MEMBER", 7: "MEMBER"}


def test_finance_overrides_win(spark):
    from dataclasses import replace

    rules = replace(DEFAULT_RULES, finance_overrides={"ic1": "PANEL"})
    src = tables(spark, claim_versions=[claim(1, claim_number="IC1")])
    assert one(claims.finance_workstream(src, rules), "finance_workstream") == ["PANEL"]


def test_repairability_table(spark):
    cases = [
        ("YES", "NO", "REPAIRABLE", "NO"),
        (None, None, "REPAIRABLE", "NO"),
        ("NO", "YES", "TOTAL LOSS", "YES"),
        ("NO", None, "TOTAL LOSS", "NO"),
        (None, "YES", "TOTAL LOSS", "YES"),
        ("YES", "YES", "UNKNOWN", "YES"),
    ]
    cvs = [claim(i + 1) for i in range(len(cases) + 1)]
    links = [
        {"link_key": i + 1, "claim_id": i + 1, "party_id": 100 + i, "nature": "POLICYHOLDER", "audit_key": 1,
         "vehicle_id": 500 + i, "repairable": r, "total_loss": t, "current_flag": "Y",
         "eff_start": ts(2023, 1, 1), "eff_end": FAR}
        for i, (r, t, _, _) in enumerate(cases)
    ]
    src = tables(spark, claim_versions=cvs, claim_parties=links)
    got = {r["claim_id"]: (r["repairability"], r["total_loss_flag"]) for r in claims.repairability(src).collect()}
    for i, (_, _, state, flag) in enumerate(cases):
        assert got[i + 1] == (state, flag)
    assert got[len(cases) + 1] == ("UNKNOWN", "NO")


def test_out_of_hours_windows(spark):
    src = tables(
        spark,
        claim_versions=[
            claim(1, claim_number="IC1", notification_date=ts(2024, 1, 1, 21, 0)),
            claim(2, claim_number="IC2", notification_date=ts(2024, 1, 1, 0, 30)),
            claim(3, claim_number="MC3", notification_date=ts(2024, 1, 1, 23, 0)),
            claim(4, claim_number="MC4", notification_date=ts(2024, 1, 1, 7, 15)),
            claim(5, claim_number="IC5", notification_date=None),
        ],
    )
    got = {r["claim_id"]: r["out_of_hours"] for r in claims.out_of_hours(src).collect()}
    assert got == {1: "YES", 2: "NO", 3: "NO", 4: "YES", 5: "NO"}


def test_period_flags_week_to_date_excludes_today_and_yesterday(spark):
    as_of = dt.datetime(2024, 7, 3, 12)  # a Wednesday: week to date is 2..3 days back
    src = tables(
        spark,
        claim_versions=[claim(i, notification_date=ts(2024, 7, 3 - i, 9)) for i in range(0, 3)]
        + [claim(3, notification_date=ts(2024, 6, 30, 9)), claim(4, notification_date=ts(2024, 6, 29, 9))],
    )
    got = {r["claim_id"]: (r["yesterday"], r["week_to_date"], r["month_to_date"]) for r in claims.period_flags(src, as_of).collect()}
    assert got == {0: (0, 0, 1), 1: (1, 0, 1), 2: (0, 1, 1), 3: (0, 1, 0), 4: (0, 0, 0)}


def test_recovery_status_bands(spark):
    as_of = dt.datetime(2024, 7, 3, 12)
    zero = Decimal("0")
    cases = [
        # pr, rr, pp, rp, d, expected
        (100, 0, 0, 0, None, "Reserved"),
        (100, 50, 24, 0, ts(2024, 6, 1), "TL Fee Paid"),
        (0, 0, 0, 10, ts(2024, 6, 1), "Recovered"),
        (0, 50, 10, 0, None, "Outlay Not Requested"),
        (0, 50, 10, 0, ts(2024, 7, 2), "0-30 Days"),
        (0, 50, 10, 0, ts(2024, 7, 3), None),
        (0, 50, 10, 0, ts(2021, 7, 2), "3 years +"),
        (0, 0, 0, 0, ts(2024, 7, 3), "Zero Claim"),
    ]
    rows = [tuple(Decimal(str(v)) if not isinstance(v, (dt.datetime, type(None))) else v for v in c[:4]) + (c[4],) for c in cases]
    df = spark.createDataFrame(rows, "pr decimal(28,2), rr decimal(28,2), pp decimal(28,2), rp decimal(28,2), d timestamp_ntz")
    rule = ledgers.recovery_status_rule(F.col("pr"), F.col("rr"), F.col("pp"), F.col("rp"), F.col("d"), as_of, DEFAULT_RULES)
    assert [r[0] for r in df.select(rule).collect()] == [c[5] for c in cases]
    assert zero == 0


def test_credit_split_example(spark):
    df = spark.createDataFrame(
        [("CREDIT", "discount", Decimal("40")), ("credit", "OUTLAY_AMENDMENT", Decimal("10")),
         ("INVOICE", "DISCOUNT", Decimal("40")), ("CREDIT", None, Decimal("5"))],
        "t string, r string, g decimal(18,2)",
    )
    e, a, c = invoices.credit_split(F.col("t"), F.col("r"), F.col("g"))
    got = [tuple(float(x) for x in r) for r in df.select(e, a, c).collect()]
    assert got == [(0, 40, 40), (10, 0, 10), (0, 0, 0), (0, 0, 0)]


def test_payment_deduction_example(spark):
    base = {"claim_id": 1, "payment_id": 7, "job_id": 1, "status_description": "ISSUED",
            "requested_date": ts(2024, 1, 1), "current_flag": "Y", "payment_total": 100}
    src = tables(spark, payments=[dict(base, payment_line_key=1, allocation_amount=60),
                                  dict(base, payment_line_key=2, allocation_amount=50)])
    assert sorted(float(x) for x in one(ledgers.payment_deductions(src), "deduction")) == [10.0, 10.0]


def test_claim_profit_example(spark):
    src = tables(
        spark,
        reserves=[{"reserve_line_key": 1, "reserve_id": 1, "claim_id": 1, "current_flag": "Y", "transaction_date": ts(2024, 1, 1),
                   "hod_description": "FIRST PARTY REPAIRS", "reserve_amount": 500, "reserve_recovery_amount": 700}],
        payments=[{"payment_line_key": 1, "payment_id": 1, "claim_id": 1, "job_id": 1, "payment_total": 200,
                   "requested_date": ts(2024, 1, 1), "status_description": "CANCELLED", "current_flag": "Y",
                   "hod_description": "first party repairs ", "approved_amount": 200}],
        recoveries=[{"recovery_line_key": 1, "recovery_id": 1, "claim_id": 1, "current_flag": "Y",
                     "hod_description": "FIRST PARTY REPAIRS", "allocation_amt": 300}] * 2,
    )
    r = ledgers.claim_profit(src).first()
    assert (float(r["anticipated_repair"]), float(r["actual_repair"])) == (-200.0, 100.0)


def test_task_history_deferrer_is_greatest_name(spark):
    staff = [{"user_key": 1, "user_party_id": 1, "username": "z", "full_username": "Zed", "current_flag": "Y",
              "eff_start": ts(2020, 1, 1), "eff_end": FAR},
             {"user_key": 2, "user_party_id": 2, "username": "a", "full_username": "Abe", "current_flag": "Y",
              "eff_start": ts(2020, 1, 1), "eff_end": FAR}]
    t = {"task_id": 9, "task_name": "DIARY", "current_flag": "Y"}
    src = tables(spark, staff=staff, tasks=[
        dict(t, task_txn_key=1, transaction_type="created", transaction_date=ts(2024, 1, 1)),
        dict(t, task_txn_key=2, transaction_type="DEFERRED", transaction_date=ts(2024, 1, 2), performed_by=1),
        dict(t, task_txn_key=3, transaction_type="deferred ", transaction_date=ts(2024, 1, 5), performed_by=2),
    ])
    r = operations.task_history(src).first()
    assert (r["first_created"], r["last_deferred"], r["deferred_by"]) == (ts(2024, 1, 1), ts(2024, 1, 5), "Zed")


def test_funnel_counts_present_status_only(spark):
    prov = [{"serviceprovider_key": 1, "serviceprovider_party_id": 1, "company_name": "Swiftline Towing ",
             "service_type": "RECOVERY AGENTS", "current_flag": "Y", "eff_start": ts(2020, 1, 1), "eff_end": FAR},
            {"serviceprovider_key": 2, "serviceprovider_party_id": 2, "company_name": "Carrick Car Rental",
             "service_type": "HIRE CAR", "current_flag": "Y", "eff_start": ts(2020, 1, 1), "eff_end": FAR}]
    comp = {"job_id": 1, "claim_id": 1, "job_type": "motor", "job_party_type": "First party", "current_flag": "Y",
            "transaction_date": ts(2024, 1, 1), "serviceprovider_key": 1}
    src = tables(spark, claim_versions=[claim(1, liability_decision="FAULT")], providers=prov, job_components=[
        dict(comp, component_txn_key=1, job_component_id=10, transaction_seq=1, status_description="ASSIGNED"),
        dict(comp, component_txn_key=2, job_component_id=10, transaction_seq=2, status_description="refused"),
        dict(comp, component_txn_key=3, job_component_id=11, transaction_seq=1, status_description="COMPLETE"),
        dict(comp, component_txn_key=4, job_component_id=12, transaction_seq=1, status_description="ACCEPTED",
             serviceprovider_key=2),
    ])
    rows = {r["provider_group"]: r for r in funnels.family_report(src, "tow_funnel").collect()}
    assert set(rows) == {"all", "standard", "ab", "b"}
    b = rows["b"]
    assert (b["total"], b["agreed"], b["declined"], b["refused"], b["complete"], b["assigned"]) == (2, 1, 1, 1, 1, 0)


def test_number_within_splits_hot_groups(spark):
    from pyspark.sql import Window

    from claimlens.operators.relational import number_within

    rows = [(1, i) for i in range(200)] + [(2, i) for i in range(5)] + [(None, 7), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").asc())))
    got = number_within(df, ["k"], "v", "n", width=7)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    plain = number_within(df, ["k"], "v", "n")
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_reporting_date_ignores_session_time_zone(spark):
    src = tables(spark, claim_versions=[claim(1, notification_date=ts(2024, 7, 2, 23, 30))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        row = claims.period_flags(src).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["yesterday"], row["week_to_date"]) == (1, 0)


def test_each_affinity_code_has_one_insurer_and_description(spark):
    src = tables(spark, claim_versions=[
        claim(1, affinity_code="af01 ", policy_number="X1"),
        claim(2, affinity_code=None, policy_number="LGX-77"),   # the prefix stands for AF01
        claim(3, affinity_code="", policy_number="NWP1"),       # own cover: no panel insurer
        claim(4, affinity_code="AF02", policy_number="LGX-78"),  # a stored code comes first
        claim(5, affinity_code=None, policy_number=None),
    ])
    got = {r["claim_id"]: tuple(r)[1:] for r in claims.claim_affinity(src).collect()}
    assert got == {
        1: ("Lantern General", "AF01", "LANTERN GENERAL AFFINITY"),
        2: ("Lantern General", "AF01", "LANTERN GENERAL AFFINITY"),
        3: (None, "OWN1", "OWN COVER PERSONAL"),
        4: ("Quayline Underwriting", "AF02", "Quayline Underwriting"),
        5: (None, None, None),
    }


def test_date_gaps_around_midnight_and_month_ends(spark):
    cases = [
        # (start, end), (day, week, month, year) by the calendar, then elapsed
        ((ts(2023, 12, 31, 23), ts(2024, 1, 1, 1)), (1, 0, 1, 1), (0, 0, 0, 0)),  # Sunday night
        ((ts(2024, 1, 5), ts(2024, 1, 8)), (3, 1, 0, 0), (3, 0, 0, 0)),  # Friday to Monday
        ((ts(2024, 1, 31), ts(2024, 2, 29)), (29, 4, 1, 0), (29, 4, 0, 0)),
        ((ts(2024, 1, 31), ts(2024, 3, 1)), (30, 4, 2, 0), (30, 4, 1, 0)),
        ((ts(2024, 3, 1, 12), ts(2024, 3, 1, 11)), (0, 0, 0, 0), (0, 0, 0, 0)),
        ((None, ts(2024, 3, 1)), (None,) * 4, (None,) * 4),
    ]
    df = spark.createDataFrame([(k, *dates) for k, (dates, *_) in enumerate(cases)], "k int, a timestamp_ntz, b timestamp_ntz")
    units = ("day", "week", "month", "year")
    rows = df.select("k", *(date_gap("a", "b", unit, elapsed) for elapsed in (False, True) for unit in units)).collect()
    assert {r[0]: (tuple(r)[1:5], tuple(r)[5:]) for r in rows} == {k: (calendar, elapsed) for k, (_, calendar, elapsed) in enumerate(cases)}


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"))
    names = spark.range(0, 4000, 3).select(F.col("id").alias("k"), F.concat(F.lit("n"), "id").alias("name"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup(rows, names, "k")
        sizes = [r[0] for r in found.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1.5 * sorted(sizes)[len(sizes) // 2]
        assert {r.id: r.name for r in found.collect()} == {i: f"n{i}" if i % 6 == 0 else None for i in range(4000)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_complaint_without_a_reason_counts_nowhere(spark):
    from claimlens.plans.operations import complaints_report

    day = ts(2024, 1, 2)
    row = {"claim_id": 1, "status": "RESOLVED", "created_date": day, "received_date": day, "resolution_date": day, "current_flag": "Y"}
    reasons = {1: None, 2: "DELAY", 3: "eod ", 4: "FEEDBACK"}
    src = tables(spark, claim_versions=[claim(1)], complaints=[row | {"complaint_key": k, "complaint_id": k, "complaint_reason": r} for k, r in reasons.items()])
    got = {r.complaint_id: (r.resolved_count, r.informal_count) for r in complaints_report(src).collect()}
    assert got == {1: (0, 0), 2: (1, 1), 3: (0, 0), 4: (1, 0)}


def test_spellings_of_a_supplier_share_a_row(spark):
    from claimlens.plans.funnels import family_report

    component = {"job_id": 1, "claim_id": 1, "job_type": "MOTOR", "job_party_type": "FIRST PARTY", "transaction_seq": 1, "status_description": "ACCEPTED", "current_flag": "Y"}
    names = {1: "Made Up Hire ", 2: "MADE UP HIRE"}
    src = tables(
        spark, claim_versions=[claim(1, liability_decision="NONFAULT")],
        providers=[{"serviceprovider_key": k, "company_name": n, "service_type": "HIRE CAR", "current_flag": "N"} for k, n in names.items()],
        job_components=[component | {"component_txn_key": k, "job_component_id": k, "serviceprovider_key": k} for k in names],
    )
    assert [(r.supplier, r.total, r.accepted) for r in family_report(src, "hire_supplier_funnel").collect()] == [("MADE UP HIRE", 2, 2)]


def test_intake_is_completed_by_the_first_session_to_end(spark):
    def session(key, user, end, complete=True, flag="Y", claim_id=1):
        return {"session_key": key, "session_id": key, "claim_id": claim_id, "user_party_id": user, "start_time": ts(2024, 1, 1), "end_time": end, "intake_complete": complete, "current_flag": flag}

    src = tables(
        spark, claim_versions=[claim(1), claim(2)],
        staff=[{"user_key": k, "user_party_id": k, "username": "u", "full_username": f"User {k}", "team_description": f"Team {k}", "current_flag": "Y", "eff_start": ts(2020, 1, 1)} for k in (1, 2)],
        handling_sessions=[
            session(1, 1, ts(2024, 1, 2), complete=False), session(2, 9, ts(2024, 1, 3)), session(3, 1, ts(2024, 1, 4), flag="N"),
            session(5, 1, ts(2024, 1, 5)), session(4, 2, ts(2024, 1, 5)), session(6, 1, ts(2024, 1, 1), complete=None), session(7, 1, ts(2024, 1, 1), claim_id=None),
        ],
    )
    assert [tuple(r) for r in claims.intake_completer(src).collect()] == [(1, 2, "User 2", "Team 2", ts(2024, 1, 5))]


def test_repairs_go_to_the_team_that_lists_the_repairer(spark):
    names = {1: ("Listed ", "NO"), 2: ("TWICE LISTED", "YES"), 3: ("Taken Off", "NO"), 4: ("Approved", "YES"), 5: ("Listed", "YES")}
    entries = [("TEAM B", "LISTED", "Y"), ("TEAM C", "Twice Listed", "Y"), ("TEAM A", "Twice Listed ", "y"), ("TEAM A", "Taken Off", "N")]
    src = tables(
        spark,
        providers=[{"serviceprovider_key": k, "company_name": n, "network_approved": a, "current_flag": "Y"} for k, (n, a) in names.items()],
        repairer_teams=[{"entry_key": k, "team": t, "company_name": n, "current_flag": f} for k, (t, n, f) in enumerate(entries)],
        job_components=[
            {"component_txn_key": k, "job_component_id": k, "job_id": 1, "transaction_seq": 1, "serviceprovider_key": k, "component_type_code": "HIRE" if k == 5 else "MOTOR_REPAIR", "current_flag": "Y"}
            for k in names
        ],
    )
    got = {r.job_component_id: r.repairer_team for r in operations.repairer_team(src).collect()}
    assert got == {1: "TEAM B", 2: "TEAM A", 3: DEFAULT_RULES.unlisted_team, 4: "OTHER", 5: None}


def test_prestige_by_make_or_model(spark):
    make = DEFAULT_RULES.prestige_makes[0]
    other, model = DEFAULT_RULES.prestige_models[0]
    vehicles = {1: (make.lower(), None), 2: (other, f"x {model} y"), 3: (other, "PLAIN"), 4: (None, model)}
    src = tables(
        spark, claim_versions=[claim(k) for k in (*vehicles, 5)],
        claim_parties=[{"link_key": k, "claim_id": k, "party_id": k, "nature": "POLICYHOLDER", "vehicle_id": k, "vehicle_make": a, "vehicle_model": b, "current_flag": "Y"} for k, (a, b) in vehicles.items()],
    )
    assert {r.claim_id: r.prestige for r in claims.prestige_vehicle(src).collect()} == {1: "YES", 2: "YES", 3: "NO", 4: "N/A", 5: "N/A"}
