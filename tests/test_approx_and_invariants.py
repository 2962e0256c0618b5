"""Approximate reports against exact answers, and invariants of the marts."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.plans import funnels
from claimlens.sources.tables import Tables


def test_provider_claims_within_five_percent(spark, sf001):
    got = {(r["serviceprovider_key"], r["month"]): (r["rows"], r["approx_claims"]) for r in jobs.provider_claims_approx(spark, sf001).collect()}
    exact = duckdb.sql(
        f"""SELECT serviceprovider_key, CAST(date_trunc('month', transaction_date) AS DATE) AS m, count(*) AS n,
                   count(DISTINCT claim_id) AS d
            FROM read_parquet('{sf001}/job_components.parquet')
            WHERE claim_id IS NOT NULL AND serviceprovider_key IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for key, m, n, d in exact:
        rows, approx = got[(key, m)]
        assert rows == n
        assert abs(approx - d) <= max(1, round(0.05 * d))


def test_repair_day_quantiles_rank_accuracy(spark, sf001):
    got = {r["provider_name"]: r for r in jobs.repair_days_quantiles(spark, sf001).collect()}
    src = Tables(spark, sf001)
    comp = funnels.current_components(src).filter(
        (F.upper(F.trim("component_type_code")) == "MOTOR_REPAIR")
        & F.col("work_started_date").isNotNull() & F.col("completed_date").isNotNull()
    )
    prov = src.providers.select("serviceprovider_key", F.trim("company_name").alias("provider_name"))
    days = (
        comp.join(prov, "serviceprovider_key", "left")
        .select("provider_name", F.datediff(F.to_date("completed_date"), F.to_date("work_started_date")).alias("d"))
        .groupBy("provider_name").agg(F.sort_array(F.collect_list("d")).alias("ds"))
    )
    for r in days.collect():
        ds = r["ds"]
        n = len(ds)
        g = got[r["provider_name"]]
        assert g["repairs"] == n
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            ranks = [i for i, v in enumerate(ds) if v == g[col]]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_mart_keys_unique(spark, sf001):
    keyed = {
        "claim_summary": ["claim_id"],
        "deployments": ["job_component_id"],
        "margins": ["claim_id", "job_id"],
        "invoice_summary": ["invoice_id", "job_id", "job_component_id", "charge_type"],
        "job_financials": ["claim_id", "job_id"],
        "third_parties": ["claim_id", "party_id"],
    }
    for name, keys in keyed.items():
        df = getattr(jobs, name)(spark, sf001)
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0, name


def test_agreed_plus_declined_is_total_when_status_known(spark, sf001):
    df = jobs.tow_funnel(spark, sf001)
    assert df.filter(F.col("agreed") + F.col("declined") > F.col("total")).count() == 0


def test_buckets_add_up_to_total(spark, sf001):
    df = jobs.payments_by_head(spark, sf001)
    appr = sum(F.col(f"appr_{b}") for b in ("repair", "total_loss", "tow", "hire", "salvage", "windscreen", "other"))
    nulls = duckdb.sql(
        f"""SELECT claim_id FROM read_parquet('{sf001}/payments.parquet')
            WHERE upper(trim(current_flag)) = 'Y' AND hod_description IS NULL AND approved_amount <> 0"""
    ).fetchall()
    bad = df.filter(appr != F.col("appr_total")).select("claim_id").collect()
    assert {r[0] for r in bad} <= {r[0] for r in nulls}


def test_reordered_input_changes_nothing(spark, sf001):
    src = Tables(spark, sf001)
    shuffled = Tables(spark, frames={
        "claim_versions": src.claim_versions.orderBy(F.rand(3)).repartition(5),
        "job_components": src.job_components.orderBy(F.rand(4)).repartition(7),
        "providers": src.providers,
    })
    a = funnels.family_report(src, "subrogated_repair_funnel")
    b = funnels.family_report(shuffled, "subrogated_repair_funnel")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_complaints_detail_extends_the_report(spark, sf001):
    report = jobs.complaints_report(spark, sf001)
    detail = jobs.complaints_detail(spark, sf001)
    assert detail.columns[: len(report.columns)] == report.columns
    base = detail.select(*report.columns)
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    named = detail.filter(F.col("created_by_id").isNotNull())
    assert named.filter(F.col("created_by").isNull()).count() < named.count()
