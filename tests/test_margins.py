"""Hand-worked cases for the margin rules and the work-in-progress rates."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.config import DEFAULT_RULES
from claimlens.plans import margins

NOTIFIED = dt.datetime(2024, 1, 10)
ACTIVE = dt.datetime(2024, 3, 1)
RAISED = dt.datetime(2024, 4, 1)
PURCHASE = dt.datetime(2024, 2, 1)

COLUMNS = (
    "pp_repair decimal(28,2), pr_repair decimal(28,2), rr_repair decimal(28,2), rp_repair decimal(28,2), "
    "pp_hire decimal(28,2), pr_hire decimal(28,2), rr_hire decimal(28,2), rp_hire decimal(28,2), "
    "pp_tow decimal(28,2), rr_tow decimal(28,2), rp_tow decimal(28,2), "
    "repair_purchase_invoices bigint, repair_active_invoices bigint, repair_raised_invoices bigint, "
    "hire_active_invoices bigint, hire_raised_invoices bigint, tow_purchase_invoices bigint, "
    "tow_active_invoices bigint, tow_raised_invoices bigint, repair_active_last timestamp_ntz, "
    "repair_raised_last timestamp_ntz, hire_active_last timestamp_ntz, hire_raised_last timestamp_ntz, "
    "tow_purchase_last timestamp_ntz, tow_raised_last timestamp_ntz, notification_date timestamp_ntz, "
    "subrogated boolean, repair_complete int, tow_progress string"
)
NAMES = [c.strip().split(" ")[0] for c in re.split(r",(?![^()]*\))", COLUMNS)]


def row(**kw):
    base = {n: Decimal("0") for n in NAMES if n.startswith(("pp_", "pr_", "rr_", "rp_"))}
    base.update({n: 0 for n in NAMES if n.endswith("_invoices")})
    base.update(
        repair_active_last=ACTIVE, repair_raised_last=RAISED, hire_active_last=ACTIVE, hire_raised_last=RAISED,
        tow_purchase_last=PURCHASE, tow_raised_last=RAISED, notification_date=NOTIFIED, subrogated=True,
        repair_complete=0, tow_progress=None,
    )
    for k, v in kw.items():
        base[k] = Decimal(str(v)) if k.startswith(("pp_", "pr_", "rr_", "rp_")) else v
    return tuple(base[n] for n in NAMES)


def evaluate(spark, rows, cols):
    df = spark.createDataFrame(rows, COLUMNS)
    return [r.asDict() for r in df.select(*cols).collect()]


def test_repair_statuses_and_margins(spark):
    rate = Decimal("0.25")
    rows = [
        row(pp_repair=100, rp_repair=150),                                     # collected
        row(pp_repair=100, rr_repair=80, repair_active_invoices=1),             # outstanding
        row(pp_repair=100, rr_repair=80, repair_raised_invoices=1),             # invoiced
        row(pp_repair=100, repair_purchase_invoices=1),                         # costed only
        row(pr_repair=500, repair_complete=1, repair_purchase_invoices=1),      # estimated, complete, purchase in
        row(pr_repair=500, repair_complete=1),                                  # estimated, complete
        row(pr_repair=500),                                                     # estimate received
        row(pr_repair="1300.81"),                                               # deployed at the default reserve
        row(pr_repair=500, subrogated=False),                                   # not work in progress
        row(pp_repair=100, rr_repair=80, repair_active_invoices=1, repair_raised_invoices=1),  # both: RR counts twice
    ]
    got = evaluate(spark, rows, margins.repair_margin_columns(rate, DEFAULT_RULES))
    statuses = [g["repair_status"] for g in got]
    assert statuses == [
        "Payment Received", "Sales Invoice Outstanding", "Sales Invoice Sent",
        "Purchase Invoice Received (Awaiting Sales Invoice)", "Job Complete - Awaiting Payment",
        "Job Complete - Awaiting Purchase Invoice", "Estimate Received", "Deployed", "OTHER",
        "Sales Invoice Outstanding",
    ]
    assert [g["repair_summary"] for g in got] == ["Collected", "WIP", "Invoiced", "WIP", "WIP", "WIP", "WIP", "WIP", "OTHER", "Invoiced"]
    margin = [float(g["repair_margin"]) for g in got]
    assert margin[0] == 50.0                     # 150 collected - 100 cost
    assert margin[1] == -20.0                    # 80 outstanding - 100
    assert margin[2] == -20.0                    # 80 invoiced - 100
    assert margin[3] == 25.0                     # cost x rate
    assert margin[4] == 125.0                    # reserve x rate
    assert margin[7] == round(1300.81 * 0.25, 2)
    assert margin[9] == 60.0                     # 80 + 80 - 100
    assert [g["repair_date"] for g in got][:4] == [RAISED, ACTIVE, RAISED, NOTIFIED]
    assert float(got[4]["repair_cost"]) == 500.0


def test_hire_statuses(spark):
    rows = [
        row(pp_hire=100, rp_hire=120, hire_raised_invoices=1),
        row(pp_hire=100, rp_hire=120),                      # collected needs a raised invoice
        row(pr_hire=300),
    ]
    got = evaluate(spark, rows, margins.hire_margin_columns(Decimal("0.20")))
    assert [g["hire_status"] for g in got] == ["Payment Received", "OTHER", "Deployed"]
    assert float(got[0]["hire_margin"]) == 20.0
    assert float(got[1]["hire_margin"]) == 0.0          # no raised or active invoice: no cost, nothing collected
    assert float(got[2]["hire_margin"]) == 60.0


def test_tow_statuses_and_flat_margin(spark):
    rows = [
        row(rp_tow=200, pp_tow=150),
        row(tow_raised_invoices=1, rr_tow=100, pp_tow=90),
        row(tow_active_invoices=2),
        row(tow_progress="Completed", tow_purchase_invoices=1, pp_tow=50),
        row(tow_progress="Completed"),
        row(tow_progress="Deployed"),
        row(tow_progress="Deployed", pp_tow=10),
    ]
    got = evaluate(spark, rows, margins.tow_margin_columns(DEFAULT_RULES))
    assert [g["tow_status"] for g in got] == [
        "Collected", "Sales Invoice Raised", "Sales Invoice Outstanding",
        "Purchase Invoice Received (Awaiting Sales Invoice)", "Job Complete - Awaiting Purchase Invoice",
        "Deployed", "OTHER",
    ]
    assert [float(g["tow_margin"]) for g in got][:6] == [50.0, 10.0, 0.0, 239.4, 239.4, 239.4]
    assert got[3]["tow_date"] == PURCHASE and got[4]["tow_date"] == NOTIFIED


def test_wip_rates_learn_from_previous_run(spark):
    as_of = dt.datetime(2024, 7, 3, 12)
    prev = spark.createDataFrame(
        [
            ("Invoiced", dt.datetime(2024, 6, 1), Decimal("30"), Decimal("100"), "Invoiced", dt.datetime(2024, 6, 1), Decimal("10"), Decimal("50")),
            ("Invoiced", dt.datetime(2024, 5, 1), Decimal("10"), Decimal("100"), "WIP", dt.datetime(2024, 6, 1), Decimal("99"), Decimal("1")),
            ("Invoiced", dt.datetime(2023, 1, 1), Decimal("900"), Decimal("1"), "Invoiced", dt.datetime(2023, 1, 1), Decimal("9"), Decimal("1")),
        ],
        "repair_summary string, repair_date timestamp_ntz, repair_margin decimal(28,2), repair_cost decimal(28,2), "
        "hire_summary string, hire_date timestamp_ntz, hire_margin decimal(28,2), hire_cost decimal(28,2)",
    )
    rates = margins.wip_rates(prev, as_of)
    assert rates.repair == Decimal("0.20") and rates.hire == Decimal("0.20")
    seeded = margins.wip_rates(prev.filter(F.lit(False)), as_of)
    assert seeded.repair == Decimal(DEFAULT_RULES.seed_repair_rate)
    assert margins.wip_rates(None, as_of).hire == Decimal(DEFAULT_RULES.seed_hire_rate)
