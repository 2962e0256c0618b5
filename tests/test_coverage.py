"""The sf0.01 tables reach every branch that matters: key outputs are not
empty or constant, so the equality checks cannot pass vacuously."""

from __future__ import annotations

import pytest

from claimlens import jobs

EXPECTED = [
    ("recovery_status", "recovery_status", {"Reserved", "Zero Claim"}),
    ("claim_workstream", "workstream", {"MEMBER", "OWN", "PANEL"}),
    ("finance_workstream", "finance_workstream", {"MEMBER", "OWN", "PANEL"}),
    ("repairability", "repairability", {"REPAIRABLE", "TOTAL LOSS", "UNKNOWN"}),
    ("intake_channel", "method", {"VOICE", "ENOL"}),
    ("outlay_request", "channel", {"Invoice", "Negotiation"}),
    ("handler_spells", "handler_status", {"Current", "Replaced"}),
    ("complaints_report", "within_3_working_days", {"Y", "N"}),
    ("service_progress", "tow_progress", {"Completed", "Deployed"}),
    ("invoice_positions", "slice", {"repair_purchase", "repair_raised", "hire_raised", "tow_raised"}),
    ("margins", "repair_summary", {"Collected", "WIP", "OTHER"}),
    ("margins", "tow_summary", {"Collected", "WIP", "OTHER"}),
    ("tow_funnel", "provider_group", {"all", "standard", "p"}),
]


@pytest.mark.parametrize("name,column,must", EXPECTED)
def test_branches_reached(spark, sf001, name, column, must):
    values = {r[0] for r in getattr(jobs, name)(spark, sf001).select(column).distinct().collect()}
    assert must <= values, (name, column, values)
