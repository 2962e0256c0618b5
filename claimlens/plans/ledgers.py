"""Money: reserves, payments and recoveries per claim and per job.

The three ledgers are reduced with conditional sums in a single grouped
aggregate each (partial sums are taken before the shuffle).  Where one report
reads all three, they are stacked into one narrow frame first, so a single
shuffle serves them all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimlens.functions.columns import calendar_days, code, is_current, joined_text, ntz_literal
from claimlens.operators.relational import bucket_sums, classify, lookup, top_per_key
from claimlens.plans.claims import current_claim_rows, party_by_id
from claimlens.sources.tables import Tables

MONEY = "decimal(28,2)"



def current_reserves(src: Tables) -> DataFrame:
    return src.reserves.filter(is_current())


def current_payments(src: Tables) -> DataFrame:
    return src.payments.filter(is_current())


def current_recoveries(src: Tables, condition: Column | None = None) -> DataFrame:
    """Current recovery allocations (optionally only those meeting
    ``condition``); copies of one allocation count once.

    Copies are identical rows, so filtering before removing them gives the
    same rows and lets the filter reach the Parquet scan.
    """
    rec = src.recoveries.filter(is_current())
    if condition is not None:
        rec = rec.filter(condition)
    return rec.dropDuplicates(["recovery_line_key"])


# ---------------------------------------------------------------- heads per claim


def reserves_by_head(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current reserve and recovery reserve per claim in head buckets (empty is 0)."""
    cat = code("hod_description")
    return current_reserves(src).groupBy("claim_id").agg(
        *bucket_sums(
            cat,
            rules.heads.named(),
            [("res", F.col("reserve_amount")), ("rec", F.col("reserve_recovery_amount"))],
        )
    )


def payments_by_head(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Requested and approved amounts per bucket, any status.  The requested
    remainder also takes the tow bucket's rows (tow is counted twice there)."""
    cat = code("hod_description")
    return current_payments(src).groupBy("claim_id").agg(
        *bucket_sums(
            cat,
            rules.heads.named(),
            [("req", F.col("requested_amount")), ("appr", F.col("approved_amount"))],
            other_includes={"req": ["tow"]},
        ),
        F.coalesce(F.sum("approved_amount"), F.lit(0)).cast(MONEY).alias("appr_total"),
    )


def recoveries_by_head(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recovered amounts per claim in head buckets, any status; copies count once
    and a missing claim id counts as claim 0."""
    cat = code("hod_description")
    rec = current_recoveries(src).withColumn("claim_id", F.coalesce(F.col("claim_id"), F.lit(0).cast("bigint")))
    return rec.groupBy("claim_id").agg(
        *bucket_sums(cat, rules.heads.named(), [("recd", F.col("allocation_amt"))])
    )


def claim_profit(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Anticipated (reserve less recovery reserve) and actual (recovered less
    approved) profit for repair, tow and hire.  The two use opposite sign
    conventions on purpose."""
    zero = F.lit(None).cast("decimal(18,2)")
    res = current_reserves(src).select(
        "claim_id", "hod_description",
        F.col("reserve_amount").alias("r"), F.col("reserve_recovery_amount").alias("rr"),
        zero.alias("a"), zero.alias("p"),
    )
    pay = current_payments(src).select(
        "claim_id", "hod_description", zero.alias("r"), zero.alias("rr"),
        F.col("approved_amount").alias("a"), zero.alias("p"),
    )
    rec = current_recoveries(src).select(
        F.coalesce(F.col("claim_id"), F.lit(0).cast("bigint")).alias("claim_id"), "hod_description",
        zero.alias("r"), zero.alias("rr"), zero.alias("a"), F.col("allocation_amt").alias("p"),
    )
    ledger = res.unionByName(pay).unionByName(rec).withColumn("_head", code("hod_description"))
    heads = [("repair", rules.heads.repair), ("tow", rules.heads.tow), ("hire", rules.heads.hire)]

    def total(measure: str, vals) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_head").isin(*vals), F.col(measure))), F.lit(0))

    aggs = []
    for name, vals in heads:
        aggs.append((total("r", vals) - total("rr", vals)).cast(MONEY).alias(f"anticipated_{name}"))
        aggs.append((total("p", vals) - total("a", vals)).cast(MONEY).alias(f"actual_{name}"))
    return ledger.groupBy("claim_id").agg(*aggs)


LEDGER_MEASURES = ("res", "rec", "req", "appr", "recd")


def claim_ledger_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Output columns of :func:`claim_ledger` after ``claim_id``."""
    buckets = [b for b, _ in rules.heads.named()] + ["other"]
    cols = [f"{m}_{b}" for m in LEDGER_MEASURES for b in buckets] + ["appr_total"]
    for h in ("repair", "tow", "hire"):
        cols += [f"anticipated_{h}", f"actual_{h}"]
    return cols


def claim_ledger(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reserve, payment and recovery buckets and profit per claim from one
    stacked pass over the three ledgers (one shuffle for all of them).

    A ledger the claim has no current rows in gives NULL columns, as a left
    join of the separate reports would.
    """
    none = F.lit(None).cast("decimal(18,2)")
    cols = LEDGER_MEASURES
    res = current_reserves(src).select(
        "claim_id", "hod_description", F.lit("res").alias("_src"),
        F.col("reserve_amount").alias("res"), F.col("reserve_recovery_amount").alias("rec"),
        none.alias("req"), none.alias("appr"), none.alias("recd"),
    )
    pay = current_payments(src).select(
        "claim_id", "hod_description", F.lit("pay").alias("_src"), none.alias("res"), none.alias("rec"),
        F.col("requested_amount").alias("req"), F.col("approved_amount").alias("appr"), none.alias("recd"),
    )
    rec = current_recoveries(src).select(
        F.coalesce(F.col("claim_id"), F.lit(0).cast("bigint")).alias("claim_id"), "hod_description",
        F.lit("rec").alias("_src"), none.alias("res"), none.alias("rec"), none.alias("req"), none.alias("appr"),
        F.col("allocation_amt").alias("recd"),
    )
    ledger = res.unionByName(pay).unionByName(rec).withColumn("_head", code("hod_description"))
    cat = F.col("_head")
    aggs = bucket_sums(cat, rules.heads.named(), [(c, F.col(c)) for c in cols], other_includes={"req": ["tow"]})
    aggs.append(F.coalesce(F.sum("appr"), F.lit(0)).cast(MONEY).alias("appr_total"))
    for name in ("res", "pay", "rec"):
        aggs.append(F.count(F.when(F.col("_src") == name, 1)).alias(f"_n_{name}"))
    wide = ledger.groupBy("claim_id").agg(*aggs)
    bucket_names = [b for b, _ in rules.heads.named()] + ["other"]
    presence = {"res": "_n_res", "rec": "_n_res", "req": "_n_pay", "appr": "_n_pay", "recd": "_n_rec"}
    out = [F.col("claim_id")]
    for c in cols:
        for b in bucket_names:
            out.append(F.when(F.col(presence[c]) > 0, F.col(f"{c}_{b}")).alias(f"{c}_{b}"))
    out.append(F.when(F.col("_n_pay") > 0, F.col("appr_total")).alias("appr_total"))
    for h in ("repair", "tow", "hire"):
        out.append((F.col(f"res_{h}") - F.col(f"rec_{h}")).cast(MONEY).alias(f"anticipated_{h}"))
        out.append((F.col(f"recd_{h}") - F.col(f"appr_{h}")).cast(MONEY).alias(f"actual_{h}"))
    return wide.select(*out)


# ---------------------------------------------------------------- per job


def first_party_motor_jobs(src: Tables) -> DataFrame:
    """(claim_id, job_id) of first-party motor jobs on current claims."""
    jc = src.job_components.filter(
        is_current() & (code("job_party_type") == "FIRST PARTY") & (code("job_type") == "MOTOR")
    ).select("claim_id", "job_id")
    claims = current_claim_rows(src).select("claim_id")
    return jc.join(claims, "claim_id", "left_semi").distinct()


def job_ledger(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per claim and job: reserve, recovery reserve, paid and recovered per
    head, all heads recovered and the last banked date (no jobs filter)."""
    none = F.lit(None).cast("decimal(18,2)")
    no_ts = F.lit(None).cast("timestamp_ntz")
    res = current_reserves(src).select(
        "claim_id", "job_id", "hod_id", F.col("reserve_amount").alias("pr"),
        F.col("reserve_recovery_amount").alias("rr"), none.alias("pp"), none.alias("rp"), no_ts.alias("banked"),
    )
    pay = current_payments(src).filter(
        F.col("cancelled_yyyymm").isNull() & F.col("stopped_yyyymm").isNull() & F.col("rejected_yyyymm").isNull()
    ).select(
        "claim_id", "job_id", "hod_id", none.alias("pr"), none.alias("rr"),
        F.col("allocation_amount").alias("pp"), none.alias("rp"), no_ts.alias("banked"),
    )
    rec = current_recoveries(
        src, (F.col("financial_status_key") == rules.banked_status_key) & (F.col("include_in_total") == F.lit(True))
    ).select(
        "claim_id", "job_id", "hod_id", none.alias("pr"), none.alias("rr"), none.alias("pp"),
        F.col("allocation_amt").alias("rp"), F.col("banked_date").alias("banked"),
    )
    ledger = res.unionByName(pay).unionByName(rec)
    heads = [("repair", rules.repair_hod), ("hire", rules.hire_hod), ("tow", rules.tow_hod), ("storage", rules.storage_hod)]
    aggs = []
    for measure in ("pr", "rr", "pp", "rp"):
        for name, hod in heads:
            aggs.append(
                F.coalesce(F.sum(F.when(F.col("hod_id") == hod, F.col(measure))), F.lit(0)).cast(MONEY).alias(f"{measure}_{name}")
            )
    aggs.append(F.coalesce(F.sum("rp"), F.lit(0)).cast(MONEY).alias("rp_all"))
    aggs.append(F.max("banked").alias("recovered_date"))
    return ledger.groupBy("claim_id", "job_id").agg(*aggs)


def job_financials(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per first-party motor job on a current claim: reserve, recovery
    reserve, paid and recovered for repair, hire, tow and storage (0 when
    there is nothing), all heads recovered and the last banked date."""
    return src.derived(("job_financials", repr(rules)), lambda: _job_financials(src, rules))


def _job_financials(src: Tables, rules: Rules) -> DataFrame:
    jobs = first_party_motor_jobs(src)
    ledger = job_ledger(src, rules)
    df = jobs.join(ledger, ["claim_id", "job_id"], "left")
    money = [c for c in ledger.columns if c not in ("claim_id", "job_id", "recovered_date")]
    return df.select(
        "claim_id", "job_id",
        *[F.coalesce(F.col(c), F.lit(0).cast(MONEY)).cast(MONEY).alias(c) for c in money],
        "recovered_date",
    )


def last_recovery_negotiation(src: Tables) -> DataFrame:
    """Per claim, the latest date of a live recovery negotiation."""
    neg = src.negotiations.filter(
        is_current()
        & (code("negotiation_type_code") == "RECOVERY")
        & code("status").isNotNull()
        & (code("status") != "REJECTED")
    )
    return neg.groupBy("claim_id").agg(F.max("transaction_date").alias("outlay_date"))


def recovery_status_rule(pr: Column, rr: Column, pp: Column, rp: Column, d: Column, as_of: dt.datetime, rules: Rules) -> Column:
    days = calendar_days(d, ntz_literal(as_of))
    fees = [F.lit(v).cast("decimal(18,2)") for v in rules.fee_amounts]
    rules_list = [
        ((pr > 0) & d.isNull(), "Reserved"),
        (pp.isin(*fees), "TL Fee Paid"),
        ((pr == 0) & (rr == 0) & (rp > 0), "Recovered"),
        ((pp > 0) & (rr > 0) & d.isNull(), "Outlay Not Requested"),
    ]
    for lo, hi, label in rules.ageing_bands:
        band = days >= lo if hi is None else days.between(lo, hi)
        rules_list.append(((rr > 0) & band, label))
    rules_list.append(((rr == 0) & (pp == 0) & (rp == 0), "Zero Claim"))
    return classify(rules_list, None)


def repair_debt(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Job financials with the last recovery negotiation date and the repair
    debt's status band."""
    fin = job_financials(src, rules)
    df = fin.join(last_recovery_negotiation(src), "claim_id", "left")
    status = recovery_status_rule(
        F.col("pr_repair"), F.col("rr_repair"), F.col("pp_repair"), F.col("rp_repair"), F.col("outlay_date"), as_of, rules
    )
    return df.withColumn("recovery_status", status)


def recovery_status(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return repair_debt(src, as_of, rules).select("claim_id", "job_id", "outlay_date", "recovery_status")


def outlay_request(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the repair outlay was demanded: invoice demands win over
    negotiations; amount and latest date of the winning channel."""
    claims = current_claim_rows(src).select(
        "claim_id", F.coalesce(code("claim_number").startswith(rules.member_prefix), F.lit(False)).alias("_member")
    )
    lines = (
        src.invoice_lines.filter(
            is_current()
            & (F.col("line_effective") == F.lit(True))
            & (code("ledger_type") == "SALE")
            & (code("invoice_status") == "AUTHORISED")
        )
        .dropDuplicates(["invoice_line_key"])
        .select("claim_id", code("invoice_category").alias("_cat"), "gross_amt", "invoice_date")
    )
    inv = (
        lines.join(claims, "claim_id", "inner")
        .filter(F.when(F.col("_member"), F.col("_cat") == "RECOVERY").otherwise(F.col("_cat") == "OUTLAY"))
        .groupBy("claim_id")
        .agg(F.sum("gross_amt").alias("_inv_amt"), F.max("invoice_date").alias("_inv_date"), F.lit(True).alias("_inv"))
    )
    neg = (
        src.negotiations.filter(
            is_current()
            & (code("negotiation_type_code") == "RECOVERY")
            & code("status").isNotNull()
            & (code("status") != "REJECTED")
        )
        .groupBy("claim_id")
        .agg(F.sum("demand_amt").alias("_neg_amt"), F.max("transaction_date").alias("_neg_date"), F.lit(True).alias("_neg"))
    )
    df = claims.join(inv, "claim_id", "left").join(neg, "claim_id", "left")
    has_inv, has_neg = F.col("_inv").isNotNull(), F.col("_neg").isNotNull()
    return df.select(
        "claim_id",
        F.when(has_inv, "Invoice").when(has_neg, "Negotiation").alias("channel"),
        F.when(has_inv, F.col("_inv_amt")).when(has_neg, F.col("_neg_amt")).cast(MONEY).alias("amount"),
        F.when(has_inv, F.col("_inv_date")).when(has_neg, F.col("_neg_date")).alias("requested_date"),
    )


# ---------------------------------------------------------------- payments


def signed_payments(src: Tables) -> DataFrame:
    stopped = code("status_description") == "STOPPED"

    def signed(c: str) -> Column:
        return F.when(stopped, -F.col(c)).otherwise(F.col(c)).cast("decimal(18,2)")

    return current_payments(src).select(
        "payment_line_key", "payment_id", "claim_id", "job_id", "status_description",
        signed("payment_total").alias("signed_total"), signed("allocation_amount").alias("signed_allocation"),
    )


def payment_deductions(src: Tables) -> DataFrame:
    """Allocations of the payment summed, less its largest header total, on
    each of its current rows.

    The payment totals are aggregated first (partial sums before the
    shuffle) and joined back, so a payment with very many allocations does
    not gather all its rows into one task.
    """
    pay = current_payments(src)
    totals = pay.groupBy("claim_id", "payment_id").agg(
        (F.sum("allocation_amount") - F.max("payment_total")).cast(MONEY).alias("deduction")
    )
    return pay.select("payment_line_key", "claim_id", "payment_id").join(totals, ["claim_id", "payment_id"], "left").select(
        "payment_line_key", "claim_id", "payment_id", "deduction"
    )


def payees(src: Tables) -> DataFrame:
    """Payee name and type from the provider, else the claim party."""
    prov = top_per_key(
        src.providers.filter(is_current()), ["serviceprovider_party_id"], [F.col("serviceprovider_key").desc()]
    ).select(
        F.col("serviceprovider_party_id").alias("payee_party_id"),
        F.trim("company_name").alias("_prov_name"),
        F.col("service_type").alias("_prov_type"),
    )
    party = party_by_id(src).select(
        F.col("party_id").alias("payee_party_id"),
        "organisation_name",
        joined_text(["forename", "surname"]).alias("_person"),
        "partytype_code",
    )
    df = current_payments(src).select("payment_line_key", "payee_party_id")
    df = lookup(df.join(prov, "payee_party_id", "left"), party, "payee_party_id")
    return df.select(
        "payment_line_key",
        "payee_party_id",
        F.coalesce("_prov_name", "organisation_name", "_person").alias("payee_name"),
        F.coalesce("_prov_type", "partytype_code").alias("payee_type"),
    )


def invoice_settlement(src: Tables) -> DataFrame:
    """Per job and invoice, each settlement attribute's own maximum over the
    payments against it (values may come from different payments)."""
    pay = current_payments(src).filter(F.col("invoice_id").isNotNull())
    return pay.groupBy("job_id", "invoice_id").agg(
        F.max("payment_method").alias("payment_method"),
        F.max("payee_party_id").alias("payee_party_id"),
        F.max("payee_reference").alias("payee_reference"),
        F.max("issued_date").alias("cheque_date"),
        F.max("hod_description").alias("hod_description"),
        F.max("status_description").alias("reason"),
    )
