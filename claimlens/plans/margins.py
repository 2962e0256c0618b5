"""Margins per first-party motor job: what each service earned, or is
expected to earn while work is in progress.

Inputs per job are the job ledger (reserve PR, recovery reserve RR, paid PP
and recovered RP per head), the claim's invoice positions (``nP`` purchase
invoices, ``nA`` active and ``nR`` raised sales invoices per service) and the
progress of its repair and tow.  Work in progress is valued with a margin
rate learnt from the previous run's invoiced jobs of the last three months,
or a seed rate on a first run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimlens.functions.columns import code, ntz_literal
from claimlens.operators.relational import classify
from claimlens.plans.marts import claim_profile
from claimlens.plans.funnels import service_progress
from claimlens.plans.invoices import invoice_demands, invoice_positions
from claimlens.plans.ledgers import job_financials
from claimlens.plans.operations import months_before
from claimlens.sources.tables import Tables

MONEY = "decimal(28,2)"
RATE = "decimal(10,2)"
SLICES = (
    "repair_purchase", "repair_active", "repair_raised", "hire_active", "hire_raised",
    "tow_purchase", "tow_active", "tow_raised",
)


@dataclass(frozen=True)
class WipRates:
    repair: Decimal
    hire: Decimal



def wip_rates(previous: DataFrame | None, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> WipRates:
    """Margin over cost of the previous run's invoiced jobs dated within the
    rate window, to two decimals; seed rates when there is no previous run or
    no qualifying cost.

    Two scalars come back to the driver: the only action in the margins plan.
    """
    seed = WipRates(Decimal(rules.seed_repair_rate), Decimal(rules.seed_hire_rate))
    if previous is None:
        return seed
    since = ntz_literal(months_before(as_of, rules.rate_window_months))

    def rate(kind: str) -> Column:
        ok = (F.col(f"{kind}_summary") == "Invoiced") & (F.col(f"{kind}_date") >= since)
        margin = F.sum(F.when(ok, F.col(f"{kind}_margin")))
        cost = F.sum(F.when(ok, F.col(f"{kind}_cost")))
        return F.round(F.try_divide(margin, F.nullif(cost, F.lit(0))), 2).cast(RATE).alias(kind)

    row = previous.agg(rate("repair"), rate("hire")).first()
    return WipRates(
        row["repair"] if row and row["repair"] is not None else seed.repair,
        row["hire"] if row and row["hire"] is not None else seed.hire,
    )


def claim_positions(src: Tables) -> DataFrame:
    """Invoice positions pivoted to one row per claim.

    Raised repair measures fall back to repair outlay invoice demands when the
    claim has no raised repair invoice (such a demand counts as one invoice).
    """
    pos = invoice_positions(src)
    aggs = []
    for s in SLICES:
        hit = F.col("slice") == s
        aggs += [
            F.max(F.when(hit, F.col("invoices"))).alias(f"{s}_invoices"),
            F.max(F.when(hit, F.col("gross"))).alias(f"{s}_gross"),
            F.max(F.when(hit, F.col("last_date"))).alias(f"{s}_last"),
        ]
    wide = pos.groupBy("claim_id").agg(*aggs)
    outlay = (
        invoice_demands(src)
        .filter((F.col("category") == "OUTLAY") & (F.col("charge_type") == "REPAIR") & (code("invoice_type") == "INVOICE"))
        .groupBy("claim_id")
        .agg(F.sum("demanded").alias("_fb_gross"), F.max("requested_date").alias("_fb_last"))
    )
    df = wide.join(outlay, "claim_id", "full")
    fallback = {
        "repair_raised_invoices": F.when(F.col("_fb_last").isNotNull() | F.col("_fb_gross").isNotNull(), F.lit(1).cast("bigint")),
        "repair_raised_gross": F.col("_fb_gross").cast(MONEY),
        "repair_raised_last": F.col("_fb_last"),
    }
    cols = [F.col("claim_id")]
    for s in SLICES:
        for m in ("invoices", "gross", "last"):
            name = f"{s}_{m}"
            c = F.col(name)
            if name in fallback:
                c = F.coalesce(c, fallback[name])
            if m == "invoices":
                c = F.coalesce(c, F.lit(0).cast("bigint"))
            cols.append(c.alias(name))
    return df.select(*cols)


def margin_inputs(src: Tables, rules: Rules = DEFAULT_RULES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per first-party motor job: ledger, claim state, invoice positions and
    service progress, all joined on claim."""
    fin = job_financials(src, rules)
    claims = claim_profile(src, as_of, rules, with_people=False).select(
        "claim_id", "claim_number", "position_code", "status_code", "liability_decision",
        F.coalesce(F.col("subrogated"), F.lit(False)).alias("subrogated"), "finance_workstream", "notification_date",
    )
    return (
        fin.join(claims, "claim_id", "inner")
        .join(claim_positions(src), "claim_id", "left")
        .join(service_progress(src), "claim_id", "left")
        .fillna(0, subset=[f"{s}_invoices" for s in SLICES])
    )


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _b(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def repair_margin_columns(rate: Decimal, rules: Rules) -> list[Column]:
    PP, PR, RR, RP = F.col("pp_repair"), F.col("pr_repair"), F.col("rr_repair"), F.col("rp_repair")
    nP, nA, nR = F.col("repair_purchase_invoices"), F.col("repair_active_invoices"), F.col("repair_raised_invoices")
    zero = F.lit(0).cast(MONEY)
    collected = (PP > 0) & (RP > 0)
    outstanding = (PP > 0) & (nA > 0)
    invoiced = (PP > 0) & (nR > 0) & (RR > 0)
    costed = (PP > 0) & (nP > 0)
    wip = (PP == 0) & (PR > 0) & F.col("subrogated")
    deployed = wip & (PR == F.lit(rules.default_reserve).cast("decimal(18,2)"))
    estimated = wip & ~deployed
    complete = F.col("repair_complete") == 1
    amt_collected = F.when(PP > 0, RP).otherwise(zero)
    amt_outstanding = F.when(outstanding, RR).otherwise(zero)
    amt_invoiced = F.when((PP > 0) & (nR > 0), RR).otherwise(zero)
    cost = F.when(PP > 0, PP).otherwise(zero)
    r = F.lit(rate).cast(RATE)
    margin = classify(
        [
            (wip, PR * r),
            (costed & ~collected & ~invoiced & ~outstanding, cost * r),
        ],
        amt_collected + amt_invoiced + amt_outstanding - cost,
    )
    detail = classify(
        [
            (collected, "Payment Received"),
            (outstanding, "Sales Invoice Outstanding"),
            (invoiced, "Sales Invoice Sent"),
            (costed, "Purchase Invoice Received (Awaiting Sales Invoice)"),
            (estimated & complete & (nP > 0), "Job Complete - Awaiting Payment"),
            (estimated & complete & (nP == 0), "Job Complete - Awaiting Purchase Invoice"),
            (estimated & (nP == 0), "Estimate Received"),
            (deployed, "Deployed"),
        ],
        "OTHER",
    )
    summary = classify([(collected, "Collected"), (invoiced, "Invoiced"), (detail != "OTHER", "WIP")], "OTHER")
    date = classify(
        [
            (outstanding, F.col("repair_active_last")),
            (wip | (costed & ~invoiced & ~outstanding), F.col("notification_date")),
            (PP > 0, F.col("repair_raised_last")),
        ],
        None,
    )
    stage = classify([(deployed, "Deployed"), (estimated, "Estimated"), (complete, "Complete")], None)
    return [
        stage.alias("repair_stage"),
        detail.alias("repair_status"),
        summary.alias("repair_summary"),
        date.alias("repair_date"),
        F.when(wip, PR).otherwise(cost).cast(MONEY).alias("repair_cost"),
        amt_collected.cast(MONEY).alias("repair_collected"),
        amt_invoiced.cast(MONEY).alias("repair_invoiced"),
        amt_outstanding.cast(MONEY).alias("repair_outstanding"),
        margin.cast(MONEY).alias("repair_margin"),
        r.alias("repair_wip_rate"),
    ]


def hire_margin_columns(rate: Decimal) -> list[Column]:
    PP, PR, RR, RP = F.col("pp_hire"), F.col("pr_hire"), F.col("rr_hire"), F.col("rp_hire")
    nA, nR = F.col("hire_active_invoices"), F.col("hire_raised_invoices")
    zero = F.lit(0).cast(MONEY)
    collected = (PP > 0) & (nR > 0) & (RP > 0)
    outstanding = (PP > 0) & (nA > 0)
    invoiced = (PP > 0) & (nR > 0) & (RR > 0)
    wip = (PP == 0) & (PR > 0)
    amt_collected = F.when((PP > 0) & (nR > 0), RP).otherwise(zero)
    amt_outstanding = F.when(outstanding, RR).otherwise(zero)
    amt_invoiced = F.when((PP > 0) & (nR > 0), RR).otherwise(zero)
    cost = F.when((PP > 0) & ((nR + nA) > 0), PP).otherwise(zero)
    r = F.lit(rate).cast(RATE)
    margin = F.when(wip, PR * r).otherwise(amt_collected + amt_invoiced + amt_outstanding - cost)
    detail = classify(
        [
            (collected, "Payment Received"),
            (outstanding, "Sales Invoice Outstanding"),
            (invoiced, "Sales Invoice Sent"),
            (wip, "Deployed"),
        ],
        "OTHER",
    )
    summary = classify([(collected, "Collected"), (invoiced, "Invoiced"), (detail != "OTHER", "WIP")], "OTHER")
    date = classify(
        [
            (outstanding, F.col("hire_active_last")),
            (wip, F.col("notification_date")),
            ((PP > 0) & ((nR + nA) > 0), F.col("hire_raised_last")),
        ],
        None,
    )
    return [
        detail.alias("hire_status"),
        summary.alias("hire_summary"),
        date.alias("hire_date"),
        F.when(wip, PR).otherwise(cost).cast(MONEY).alias("hire_cost"),
        amt_collected.cast(MONEY).alias("hire_collected"),
        amt_invoiced.cast(MONEY).alias("hire_invoiced"),
        amt_outstanding.cast(MONEY).alias("hire_outstanding"),
        margin.cast(MONEY).alias("hire_margin"),
        r.alias("hire_wip_rate"),
    ]


def tow_margin_columns(rules: Rules) -> list[Column]:
    PP, RR, RP = F.col("pp_tow"), F.col("rr_tow"), F.col("rp_tow")
    nP, nA, nR = F.col("tow_purchase_invoices"), F.col("tow_active_invoices"), F.col("tow_raised_invoices")
    progress = F.col("tow_progress")
    collected = RP > 0
    raised = nR > 0
    outstanding = nA > 0
    purchased = _b(progress == "Completed") & (nP > 0)
    completed = _b(progress == "Completed") & (nP == 0) & (PP == 0)
    deployed = _b(progress == "Deployed") & (PP == 0)
    status = classify(
        [
            (collected, "Collected"),
            (raised, "Sales Invoice Raised"),
            (outstanding, "Sales Invoice Outstanding"),
            (purchased, "Purchase Invoice Received (Awaiting Sales Invoice)"),
            (completed, "Job Complete - Awaiting Purchase Invoice"),
            (deployed, "Deployed"),
        ],
        "OTHER",
    )
    summary = classify([(collected, "Collected"), (raised, "Invoiced"), (status != "OTHER", "WIP")], "OTHER")
    flat = F.lit(rules.flat_tow_margin).cast("decimal(18,2)")
    estimating = ~collected & ~raised & ~outstanding & (purchased | completed | deployed)
    margin = F.when(estimating, flat).otherwise(RP + RR - PP)
    date = classify(
        [
            (completed | deployed, F.col("notification_date")),
            (purchased, F.col("tow_purchase_last")),
            (PP > 0, F.col("tow_raised_last")),
        ],
        None,
    )
    return [
        status.alias("tow_status"),
        summary.alias("tow_summary"),
        date.alias("tow_date"),
        PP.cast(MONEY).alias("tow_cost"),
        RP.cast(MONEY).alias("tow_collected"),
        RR.cast(MONEY).alias("tow_outstanding"),
        margin.cast(MONEY).alias("tow_margin"),
    ]


def abandoned_columns() -> list[Column]:
    """On closed claims, amount billed less collected when positive."""
    closed = F.col("status_code") == "CLOSED"
    repair_billed = _z(F.col("repair_raised_gross"))
    repair_left = repair_billed - F.col("repair_collected")
    hire_left = F.col("hire_invoiced") - F.col("hire_collected")
    return [
        F.when(closed & (repair_left > 0), repair_left).cast(MONEY).alias("repair_abandoned"),
        F.when(closed & (hire_left > 0), hire_left).cast(MONEY).alias("hire_abandoned"),
    ]


KEYS = ["claim_id", "job_id"]


def margins(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
            previous: DataFrame | None = None) -> DataFrame:
    """The margins mart: one row per first-party motor job on a current claim."""
    rates = wip_rates(previous, as_of, rules)
    base = margin_inputs(src, rules, as_of)
    staged = base.select(
        "*",
        *repair_margin_columns(rates.repair, rules),
        *hire_margin_columns(rates.hire),
        *tow_margin_columns(rules),
    )
    out = staged.select("*", *abandoned_columns())
    position_cols = [f"{s}_{m}" for s in SLICES for m in ("invoices", "gross", "last")]
    return out.select(
        *KEYS, "claim_number", "position_code", "status_code", "liability_decision", "subrogated",
        "finance_workstream", "notification_date", "repair_complete", "tow_progress",
        *position_cols,
        "repair_stage", "repair_status", "repair_summary", "repair_date", "repair_cost", "repair_collected",
        "repair_invoiced", "repair_outstanding", "repair_margin", "repair_wip_rate", "repair_abandoned",
        "hire_status", "hire_summary", "hire_date", "hire_cost", "hire_collected", "hire_invoiced",
        "hire_outstanding", "hire_margin", "hire_wip_rate", "hire_abandoned",
        "tow_status", "tow_summary", "tow_date", "tow_cost", "tow_collected", "tow_outstanding", "tow_margin",
    )


def repair_margin(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                  previous: DataFrame | None = None) -> DataFrame:
    rates = wip_rates(previous, as_of, rules)
    df = margin_inputs(src, rules).select(*KEYS, *repair_margin_columns(rates.repair, rules))
    return df


def hire_margin(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                previous: DataFrame | None = None) -> DataFrame:
    rates = wip_rates(previous, as_of, rules)
    return margin_inputs(src, rules).select(*KEYS, *hire_margin_columns(rates.hire))


def tow_margin(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return margin_inputs(src, rules).select(*KEYS, *tow_margin_columns(rules))


def abandoned_margin(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    rates = wip_rates(None, as_of, rules)
    staged = margin_inputs(src, rules).select(
        *KEYS, "status_code", "repair_raised_gross",
        *repair_margin_columns(rates.repair, rules), *hire_margin_columns(rates.hire),
    )
    return staged.select(*KEYS, "status_code", *abandoned_columns())
