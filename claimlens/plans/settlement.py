"""What was billed, demanded and expected against what was paid and recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_RULES, Rules
from claimlens.functions.columns import code
from claimlens.operators.relational import classify, sum_or_zero
from claimlens.plans.claims import current_claim_rows
from claimlens.plans.invoices import current_lines
from claimlens.plans.ledgers import MONEY, current_payments, current_recoveries, current_reserves, outlay_request
from claimlens.sources.tables import Tables


def invoice_reconciliation(src: Tables) -> DataFrame:
    """Suppliers' invoices against the payments made on them, one row per invoice that either side knows.

    Rejected and ineffective lines aren't billed, credits count negative, and
    cancelled, stopped or rejected payments don't count. Both ledgers are
    reduced to amounts per invoice and stacked, so neither has to hold the invoice.
    """
    billed = current_lines(src).where(
        (code("ledger_type") == "PURCHASE") & F.col("line_effective") & F.coalesce(code("invoice_status") != "REJECTED", F.lit(True))
    )
    credit = F.coalesce(code("invoice_type") == "CREDIT", F.lit(False))
    lines = billed.groupBy("invoice_id").agg(
        sum_or_zero(F.when(credit, -F.col("gross_amt")).otherwise(F.col("gross_amt"))).alias("billed"), F.lit(0).cast(MONEY).alias("paid"),
        F.lit(0).cast("bigint").alias("payments"), F.lit(True).alias("has_lines"),
    )
    live = F.col("cancelled_yyyymm").isNull() & F.col("stopped_yyyymm").isNull() & F.col("rejected_yyyymm").isNull()
    per_payment = current_payments(src).where(live & F.col("invoice_id").isNotNull()).groupBy("invoice_id", "payment_id").agg(F.sum("allocation_amount").alias("paid"))
    paid = per_payment.groupBy("invoice_id").agg(
        F.lit(0).cast(MONEY).alias("billed"), sum_or_zero("paid").alias("paid"), F.count(F.lit(1)).alias("payments"), F.lit(False).alias("has_lines"),
    )
    both = lines.unionByName(paid).groupBy("invoice_id").agg(
        F.sum("billed").cast(MONEY).alias("billed"), F.sum("paid").cast(MONEY).alias("paid"), F.sum("payments").alias("payments"), F.bool_or("has_lines").alias("has_lines"),
    )
    difference = (F.col("billed") - F.col("paid")).cast(MONEY)
    result = classify(
        [(~F.col("has_lines"), "NO INVOICE"), (F.col("payments") == 0, "UNPAID"), (difference == 0, "PAID"), (difference > 0, "PART PAID")], "OVERPAID"
    )
    return both.select("invoice_id", "billed", "paid", "payments", difference.alias("difference"), result.alias("result"))


def insurer_recoveries(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per insurer of the other side: claims whose outlay was demanded, and what was demanded, recovered and is still expected.

    Claims without a named insurer share one row. Amounts are settled per claim
    before they are added up, so a claim counts once however many demands it has.
    """
    demanded = outlay_request(src, rules).where("channel is not null").select("claim_id", "amount")
    banked = (F.col("financial_status_key") == rules.banked_status_key) & F.col("include_in_total")
    recovered = current_recoveries(src, banked).groupBy("claim_id").agg(F.sum("allocation_amt").alias("recovered"))
    expected = current_reserves(src).groupBy("claim_id").agg(F.sum("reserve_recovery_amount").alias("expected"))
    insurers = current_claim_rows(src).select("claim_id", F.nullif(code("tp_insurer"), F.lit("")).alias("insurer"))
    per_claim = demanded.join(insurers, "claim_id").join(recovered, "claim_id", "left").join(expected, "claim_id", "left")
    totals = per_claim.groupBy("insurer").agg(
        F.count(F.lit(1)).alias("claims"), sum_or_zero("amount").alias("demanded"), sum_or_zero("recovered").alias("recovered"), sum_or_zero("expected").alias("expected")
    )
    share = F.when(F.col("demanded") != 0, F.col("recovered").cast("double") / F.col("demanded").cast("double"))
    return totals.select("*", share.alias("recovered_share"))
