"""The wide reports hold the rows and values of the narrow ones they are made of."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens.plans import claims, details, invoices, ledgers, operations
from claimlens.sources.tables import Tables


@pytest.fixture(params=["sf001", "odd"])
def src(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def by_key(df, keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows) > 0
    return found


def assert_holds(wide, keys, part, columns, on=None):
    """Each row of ``wide`` has the values that ``part`` has for its key, or nulls."""
    on = on or keys
    known = by_key(part, [c for c in on])
    for row in wide.values():
        other = known.get(tuple(row[k] for k in on))
        for ours, theirs in columns.items():
            assert row[ours] == (other[theirs] if other else None), (ours, row)


def test_financials(src):
    wide = by_key(details.financials(src), ["claim_id", "job_id"])
    jobs = ledgers.job_financials(src)
    assert set(wide) == set(by_key(jobs, ["claim_id", "job_id"]))
    assert_holds(wide, ["claim_id", "job_id"], jobs, {c: c for c in jobs.columns})
    assert_holds(wide, ["claim_id", "job_id"], ledgers.recovery_status(src), {"recovery_status": "recovery_status"})
    outlay = {"outlay_channel": "channel", "outlay_amount": "amount", "outlay_requested_date": "requested_date"}
    assert_holds(wide, None, ledgers.outlay_request(src), outlay, ["claim_id"])
    assert_holds(wide, None, claims.finance_workstream(src), {"finance_workstream": "finance_workstream"}, ["claim_id"])
    assert_holds(wide, None, claims.current_claims(src), {c: c for c in ("claim_number", "status_code", "liability_decision", "notification_date", "subrogated")}, ["claim_id"])


def test_tasks(src):
    wide = by_key(details.tasks_detail(src), ["task_id"])
    for part in (operations.open_tasks(src), operations.task_diary(src), operations.task_history(src)):
        assert_holds(wide, ["task_id"], part, {c: c for c in part.columns})
    assert set(wide) == set(by_key(operations.open_tasks(src), ["task_id"]))
    assert_holds(wide, None, claims.claim_workstream(src), {"workstream": "workstream"}, ["claim_id"])


def test_deployments(src):
    wide = by_key(details.deployments_detail(src), ["job_component_id"])
    timeline, actors = operations.service_timeline(src), operations.deployment_actors(src)
    assert set(wide) == set(by_key(timeline, ["job_component_id"]))
    assert_holds(wide, ["job_component_id"], timeline, {c: c for c in timeline.columns})
    assert_holds(wide, ["job_component_id"], actors, {c: c for c in ("deployer", "refuser", "date_added")})
    assert_holds(wide, ["job_component_id"], operations.repairer_team(src), {"team": "repairer_team"})
    assert_holds(wide, ["job_component_id"], operations.hire_vehicles(src), {"hire_registration": "registration", "hire_category": "hire_category"})
    assert_holds(wide, None, claims.claim_creator(src), {"creator": "creator", "creator_team": "creator_team"}, ["claim_id"])
    assert_holds(wide, None, claims.policyholder_profile(src), {"policyholder": "name"}, ["claim_id"])


def test_recovery_demands(src):
    wide = by_key(details.recovery_demands_detail(src), ["channel", "demand_id"])
    lines, agreed = invoices.invoice_demands(src).withColumnRenamed("invoice_line_key", "demand_id"), invoices.negotiation_demands(src).withColumnRenamed("negotiation_id", "demand_id")
    assert len(wide) == lines.count() + agreed.count()
    invoiced, negotiated = ({k: r for k, r in wide.items() if k[0] == channel} for channel in ("Invoice", "Negotiation"))
    same = ("claim_id", "demanded", "requested_date")
    assert_holds(invoiced, None, lines, {c: c for c in (*same, "category", "charge_type", "invoice_type", "raised_by")}, ["channel", "demand_id"])
    assert_holds(negotiated, None, agreed, {c: c for c in same} | {"raised_by": "handler"}, ["channel", "demand_id"])
    credits = invoices.credit_notes(src).withColumnRenamed("invoice_line_key", "demand_id")
    assert_holds(invoiced, None, credits, {c: c for c in ("error_amt", "abandoned_amt", "cleansed_amt")}, ["demand_id"])
    addressees = invoices.invoice_addressees(src).withColumnRenamed("invoice_line_key", "demand_id")
    assert_holds(invoiced, None, addressees, {"debtor": "addressee", "debtor_id": "invoice_to_party_id"}, ["demand_id"])
    contacts = invoices.recovery_contacts(src)
    assert_holds(negotiated, None, contacts, {"debtor_id": "tp_insurer_party_id", "recovery_handler": "recovery_handler"}, ["claim_id"])
    assert all(r.error_amt == 0 and r.ledger_type == "NEGOTIATION" and r.debtor for r in negotiated.values())


def test_linked_claim_is_that_of_the_lowest_id(spark):
    from tests.helpers import claim, tables

    component = {"component_txn_key": 1, "job_component_id": 1, "job_id": 1, "claim_id": 1, "transaction_seq": 1, "current_flag": "Y"}
    citing = [claim(3, claim_number="IC000001X", external_reference="IC000001"), claim(2, claim_number="MC9", external_reference="ic000001 ")]
    got = details.deployments_detail(tables(spark, claim_versions=[claim(1), *citing], job_components=[component]))
    assert got.select("linked_claim_number").first()[0] == "MC9"
    assert got.where(F.col("company_name").isNull()).count() == 1
