"""Recovery demands of both channels, worked by hand on made-up rows."""

from __future__ import annotations

from claimlens.plans import marts
from tests.helpers import FAR, claim, tables


def test_channels_and_debtors(spark):
    line = dict(
        claim_id=1, job_id=5, current_flag="Y", line_effective=True, ledger_type="Sale", invoice_status="AUTHORISED",
        invoice_type="INVOICE", charge_type="REPAIR", invoice_category="RECOVERY", performed_by=9, gross_amt=100,
    )
    src = tables(
        spark,
        claim_versions=[claim(1, tp_insurer="Other Side", position_code="OPEN", liability_decision="NOT_AT_FAULT", subrogated=True)],
        staff=[dict(user_party_id=9, full_username="A Handler", current_flag="Y", eff_end=FAR)],
        claim_parties=[dict(
            link_key=1, claim_id=1, party_id=7, partytype_code="insurer", organisation_name="Debtor Ltd",
            current_flag="Y", eff_end=FAR,
        )],
        invoice_lines=[dict(line, invoice_line_key=1, invoice_to_party_id=7), dict(line, invoice_line_key=2)],
        negotiations=[dict(
            negotiation_txn_key=1, negotiation_id=3, claim_id=1, negotiation_type_code="RECOVERY", status="OPEN",
            demand_amt=40, handler_id=9, current_flag="Y",
        )],
    )
    got = {r["invoice_line_key"]: r for r in marts.recovery_demands(src).collect()}
    shown = ("category", "channel", "debtor", "debtor_id", "debtor_type", "job_id", "ledger_type")
    assert {k: tuple(r[c] for c in shown) for k, r in got.items()} == {
        1: ("RECOVERY", "Invoice", "Debtor Ltd", 7, "INSURER", 5, "SALE"),
        2: ("RECOVERY", "Invoice", None, None, None, 5, "SALE"),
        None: ("NEGOTIATION", "Negotiation", "Other Side", None, None, None, None),
    }
    assert all((r["position_code"], r["liability_decision"], r["subrogated"]) == ("OPEN", "NOT_AT_FAULT", True) for r in got.values())
