"""The wide claim summary is built from consolidated passes; every column it
shares with a standalone report must agree with that report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.plans import claims, funnels, ledgers, marts
from claimlens.sources.tables import Tables

# (standalone builder, {summary column: standalone column})
SHARED = [
    (claims.intake_channel, {"method": "method", "imported": "imported", "import_sort": "import_sort"}),
    (claims.intake_incomplete, {"intake_incomplete": "intake_incomplete"}),
    (claims.original_insurer, {"original_insurer": "original_insurer"}),
    (claims.claim_affinity, {c: c for c in ("panel_insurer", "affinity_code", "affinity_description")}),
    (claims.claim_workstream, {"workstream": "workstream"}),
    (claims.third_party_counts, {"tp_count": "tp_count", "tp_contactable": "tp_contactable"}),
    (claims.liability_flags, {c: c for c in ("non_fault", "split", "fault", "own_tp_insurer", "reject_reason")}),
    (claims.claim_creator, {"creator": "creator", "creator_team": "creator_team"}),
    (claims.out_of_hours, {"out_of_hours": "out_of_hours"}),
    (claims.period_flags, {c: c for c in ("yesterday", "week_to_date", "month_to_date", "year_to_date")}),
    (claims.policyholder_profile, {"policyholder_name": "name", "policyholder_email": "email",
                                   "policyholder_mobile": "mobile", "policyholder_postcode": "postcode",
                                   "policyholder_age": "age", "days_to_notify": "days_to_notify"}),
    (claims.repairability, {"repairability": "repairability", "total_loss_flag": "total_loss_flag"}),
    (claims.prestige_vehicle, {"prestige": "prestige", "vehicle_id": "vehicle_id",
                               "vehicle_make": "vehicle_make", "vehicle_model": "vehicle_model"}),
    (funnels.service_uptake, None),
    (funnels.tow_products, None),
    (ledgers.reserves_by_head, None),
    (ledgers.payments_by_head, None),
    (ledgers.claim_profit, None),
]


def _compare(summary, other, mapping, left_only_null=True):
    mapping = mapping or {c: c for c in other.columns if c != "claim_id"}
    o = other.select("claim_id", *[F.col(v).alias(f"_o_{k}") for k, v in mapping.items()])
    j = summary.select("claim_id", *mapping).join(o, "claim_id", "left")
    checks = [F.sum(F.when(~F.col(k).eqNullSafe(F.col(f"_o_{k}")), 1)).alias(k) for k in mapping]
    bad = {k: v for k, v in j.agg(*checks).first().asDict().items() if v}
    assert not bad, bad


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_agrees_with_reports(spark, request, folder):
    src = Tables(spark, request.getfixturevalue(folder))
    summary = marts.claim_summary(src).cache()
    assert summary.count() == claims.current_claims(src).count()
    assert summary.groupBy("claim_id").count().filter("count > 1").count() == 0
    for builder, mapping in SHARED:
        _compare(summary, builder(src), mapping)
    completer = claims.intake_completer(src)
    _compare(summary, completer, {"completer_id": "completer_id", "completer": "completer"})
    summary.unpersist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_counters_match_family_reports(spark, request, folder):
    src = Tables(spark, request.getfixturevalue(folder))
    summary = marts.claim_summary(src).cache()
    fams = funnels.families()
    for name in funnels.SUMMARY_FAMILIES:
        report = funnels.family_report(src, name).withColumn("_in", F.lit(True))
        prefix = "cnt_" + name.replace("_funnel", "")
        stages = [st.name for st in fams[name].stages]
        j = summary.join(report, "claim_id", "left")
        # Inside the family the counters equal the report; outside they are
        # zero (or NULL for a claim without any service component).
        checks = [
            F.sum(F.when(F.col("_in").isNotNull() & (F.col(s) != F.col(f"{prefix}_{s}")), 1)).alias(s)
            for s in stages
        ] + [
            F.sum(F.when(F.col("_in").isNull() & (F.coalesce(F.col(f"{prefix}_{s}"), F.lit(0)) != 0), 1)).alias(f"out_{s}")
            for s in stages
        ]
        bad = {k: v for k, v in j.agg(*checks).first().asDict().items() if v}
        assert not bad, (name, bad)
    tow = funnels.family_report(src, "tow_funnel")
    for group, _ in funnels.tow_groups():
        j = tow.filter(F.col("provider_group") == group).join(summary, "claim_id", "left")
        checks = [F.sum(F.when(F.col(st.name) != F.col(f"cnt_tow_{group}_{st.name}"), 1)).alias(st.name)
                  for st in fams["tow_funnel"].stages]
        bad = {k: v for k, v in j.agg(*checks).first().asDict().items() if v}
        assert not bad, (group, bad)
    summary.unpersist()


def test_summary_supplier_and_firm_counters(spark, sf001):
    from claimlens.config import DEFAULT_RULES

    src = Tables(spark, sf001)
    summary = marts.claim_summary(src).cache()
    cnt = [c for c in summary.columns if c.startswith("cnt_")]
    assert len(cnt) == 247
    hire = funnels.family_report(src, "hire_supplier_funnel")
    for label, name in DEFAULT_RULES.hire_suppliers:
        for kind, slug in (("HIRE CAR", "hire"), ("CREDIT HIRE", "credit_hire")):
            part = hire.filter((F.upper("supplier") == name) & (F.col("hire_kind") == kind))
            for st in ("total", "assigned", "accepted", "refused", "complete", "cancelled"):
                want = part.groupBy("claim_id").agg(F.sum(st).alias("w"))
                j = summary.join(want, "claim_id", "left")
                col = f"cnt_supplier_{label}_{slug}_{st}"
                bad = j.filter(F.coalesce("w", F.lit(0)) != F.coalesce(col, F.lit(0))).count()
                assert bad == 0, col
    injury = funnels.family_report(src, "injury_funnel")
    for label, name, by_prefix in DEFAULT_RULES.injury_firms:
        firm = F.upper("firm").startswith(name) if by_prefix else F.upper("firm") == name
        want = injury.filter(firm).groupBy("claim_id").agg(F.sum("accepted").alias("w"))
        j = summary.join(want, "claim_id", "left")
        assert j.filter(F.coalesce("w", F.lit(0)) != F.coalesce(f"cnt_injury_{label}_accepted", F.lit(0))).count() == 0
    summary.unpersist()
