"""Runnable jobs: one function per report, taking ``(spark, path)``.

``path`` is a folder holding the raw tables as ``<table>.parquet``.  Each job
loads what it needs lazily, applies the default rules and reporting date, and
returns the result DataFrame without triggering an action (apart from the
jobs whose purpose is to write: landing, compaction, refresh, snapshots,
merges and the streaming state table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans import analytics, claims, details, development, funnels, invoices, ledgers, links, marts, movements, operations, retention, settlement
from claimlens.plans import margins as margin_plans
from claimlens.config import DEFAULT_AS_OF
from claimlens.plans import refresh
from claimlens.sources import landing, snapshots, storage
from claimlens.sources.tables import RAW_TABLES, Tables


def _src(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


# ---------------------------------------------------------------- claims


def current_claims(spark: SparkSession, path: str) -> DataFrame:
    """Present version of every claim: key, number, status, liability, notification date, subrogation."""
    return claims.current_claims(_src(spark, path))


def claims_as_of(spark: SparkSession, path: str) -> DataFrame:
    """Each claim's version as it stood at the default point in time, from validity ranges."""
    return claims.claims_as_of(_src(spark, path))


def intake_channel(spark: SparkSession, path: str) -> DataFrame:
    """How each current claim was notified (voice, portal or other) and whether it was imported."""
    return claims.intake_channel(_src(spark, path))


def intake_incomplete(spark: SparkSession, path: str) -> DataFrame:
    """1 for current claims with an unfinished intake-incomplete task, else 0."""
    return claims.intake_incomplete(_src(spark, path))


def original_insurer(spark: SparkSession, path: str) -> DataFrame:
    """Insurer first linked to each current claim over the whole link history."""
    return claims.original_insurer(_src(spark, path))


def claim_affinity(spark: SparkSession, path: str) -> DataFrame:
    """Panel insurer and affinity code and description of each current claim."""
    return claims.claim_affinity(_src(spark, path))


def claim_workstream(spark: SparkSession, path: str) -> DataFrame:
    """Line of business (member, own underwriter, panel) of each current claim."""
    return claims.claim_workstream(_src(spark, path))


def finance_workstream(spark: SparkSession, path: str) -> DataFrame:
    """Finance view of the line of business: overrides, then insurer name, else member."""
    return claims.finance_workstream(_src(spark, path))


def third_party_counts(spark: SparkSession, path: str) -> DataFrame:
    """Third parties per current claim and how many can be reached by phone."""
    return claims.third_party_counts(_src(spark, path))


def liability_flags(spark: SparkSession, path: str) -> DataFrame:
    """Liability decision as 0/1 flags, own-brand other-side insurer, rejection reason."""
    return claims.liability_flags(_src(spark, path))


def claim_creator(spark: SparkSession, path: str) -> DataFrame:
    """Who opened each current claim and their team, preferring the intake handler when imported."""
    return claims.claim_creator(_src(spark, path))


def intake_completer(spark: SparkSession, path: str) -> DataFrame:
    """User and team of the earliest-ending session that completed intake."""
    return claims.intake_completer(_src(spark, path))


def out_of_hours(spark: SparkSession, path: str) -> DataFrame:
    """Whether each current claim was notified outside office hours."""
    return claims.out_of_hours(_src(spark, path))


def period_flags(spark: SparkSession, path: str) -> DataFrame:
    """Notified yesterday, week, month and year to date against the reporting date."""
    return claims.period_flags(_src(spark, path))


def policyholder_profile(spark: SparkSession, path: str) -> DataFrame:
    """Policyholder name, contacts and age; days from incident to notification."""
    return claims.policyholder_profile(_src(spark, path))


def insured_vehicle(spark: SparkSession, path: str) -> DataFrame:
    """Each current claim's own vehicle with registration, make, model and condition."""
    return claims.insured_vehicle(_src(spark, path))


def repairability(spark: SparkSession, path: str) -> DataFrame:
    """Own vehicle classed as repairable, total loss or unknown."""
    return claims.repairability(_src(spark, path))


def prestige_vehicle(spark: SparkSession, path: str) -> DataFrame:
    """Whether the own vehicle is a prestige make or model."""
    return claims.prestige_vehicle(_src(spark, path))


# ---------------------------------------------------------------- components and funnels


def service_components(spark: SparkSession, path: str) -> DataFrame:
    """Current job components with provider, status and the claim's liability."""
    return funnels.service_components(_src(spark, path))


def component_status_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Components per claim, provider service type and present status."""
    return funnels.component_status_matrix(_src(spark, path))


def repair_network_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Not-at-fault first-party repairs, managed, in and out of the approved network."""
    return funnels.family_report(_src(spark, path), "repair_network_funnel")


def at_fault_repair_funnel(spark: SparkSession, path: str) -> DataFrame:
    """At-fault scheme repairs on member claims by outcome and stage."""
    return funnels.family_report(_src(spark, path), "at_fault_repair_funnel")


def subrogated_repair_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Not-at-fault first-party repairs by non-credit providers by stage."""
    return funnels.family_report(_src(spark, path), "subrogated_repair_funnel")


def credit_repair_funnel(spark: SparkSession, path: str) -> DataFrame:
    """First-party repairs by credit providers by stage."""
    return funnels.family_report(_src(spark, path), "credit_repair_funnel")


def tow_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Tows by provider group and present status."""
    return funnels.family_report(_src(spark, path), "tow_funnel")


def hire_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Not-at-fault direct car hires by stage."""
    return funnels.family_report(_src(spark, path), "hire_funnel")


def credit_hire_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Not-at-fault credit hires by stage."""
    return funnels.family_report(_src(spark, path), "credit_hire_funnel")


def hire_supplier_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Not-at-fault hires per supplier and hire kind by stage."""
    return funnels.family_report(_src(spark, path), "hire_supplier_funnel")


def legal_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Solicitor referrals and recovery-manager referrals by stage."""
    return funnels.family_report(_src(spark, path), "legal_funnel")


def injury_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Injury referrals per solicitor firm by stage."""
    return funnels.family_report(_src(spark, path), "injury_funnel")


def salvage_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Referrals to the salvage agent by stage."""
    return funnels.family_report(_src(spark, path), "salvage_funnel")


def service_uptake(spark: SparkSession, path: str) -> DataFrame:
    """Ten 0/1 flags for services offered and taken up per current claim."""
    return funnels.service_uptake(_src(spark, path))


def tow_products(spark: SparkSession, path: str) -> DataFrame:
    """Offered and accepted flags for the tow products per current claim."""
    return funnels.tow_products(_src(spark, path))


def service_progress(spark: SparkSession, path: str) -> DataFrame:
    """Whether a first-party repair is complete and the state of the latest tow."""
    return funnels.service_progress(_src(spark, path))


# ---------------------------------------------------------------- ledgers


def reserves_by_head(spark: SparkSession, path: str) -> DataFrame:
    """Current reserve and recovery reserve per claim in head-of-damage buckets."""
    return ledgers.reserves_by_head(_src(spark, path))


def payments_by_head(spark: SparkSession, path: str) -> DataFrame:
    """Requested and approved payments per claim in head-of-damage buckets."""
    return ledgers.payments_by_head(_src(spark, path))


def recoveries_by_head(spark: SparkSession, path: str) -> DataFrame:
    """Recovered amounts per claim in head-of-damage buckets."""
    return ledgers.recoveries_by_head(_src(spark, path))


def claim_profit(spark: SparkSession, path: str) -> DataFrame:
    """Anticipated and actual profit per claim for repair, tow and hire."""
    return ledgers.claim_profit(_src(spark, path))


def job_financials(spark: SparkSession, path: str) -> DataFrame:
    """Writes the financials mart and reads it back: reserve, recovery reserve,
    paid and recovered per first-party motor job."""
    target = f"{_run_folder(spark, 'financials')}/job_financials"
    storage.materialize(ledgers.job_financials(_src(spark, path)), target)
    return spark.read.parquet(target)


def recovery_status(spark: SparkSession, path: str) -> DataFrame:
    """Status band of each first-party motor job's repair debt."""
    return ledgers.recovery_status(_src(spark, path))


def outlay_request(spark: SparkSession, path: str) -> DataFrame:
    """How, how much and when the repair outlay was demanded per current claim."""
    return ledgers.outlay_request(_src(spark, path))


def signed_payments(spark: SparkSession, path: str) -> DataFrame:
    """Current payment allocations with stopped payments negated."""
    return ledgers.signed_payments(_src(spark, path))


def payment_deductions(spark: SparkSession, path: str) -> DataFrame:
    """Each payment's allocations less its header total, on every allocation."""
    return ledgers.payment_deductions(_src(spark, path))


def payees(spark: SparkSession, path: str) -> DataFrame:
    """Payee name and type of each current payment allocation."""
    return ledgers.payees(_src(spark, path))


def invoice_settlement(spark: SparkSession, path: str) -> DataFrame:
    """Settlement attributes per job and invoice from the payments against it."""
    return ledgers.invoice_settlement(_src(spark, path))


# ---------------------------------------------------------------- invoices and demands


def invoice_addressees(spark: SparkSession, path: str) -> DataFrame:
    """Display name of each invoice line's addressee."""
    return invoices.invoice_addressees(_src(spark, path))


def invoice_charges(spark: SparkSession, path: str) -> DataFrame:
    """Net, VAT, gross and due per invoice, gross split by charge type."""
    return invoices.invoice_charges(_src(spark, path))


def invoice_demands(spark: SparkSession, path: str) -> DataFrame:
    """Recovery demands raised by authorised sale invoices."""
    return invoices.invoice_demands(_src(spark, path))


def negotiation_demands(spark: SparkSession, path: str) -> DataFrame:
    """Each claim's earliest live recovery negotiation, shaped as a demand."""
    return invoices.negotiation_demands(_src(spark, path))


def credit_notes(spark: SparkSession, path: str) -> DataFrame:
    """Error, abandoned and cleansed credit amounts of invoice demands."""
    return invoices.credit_notes(_src(spark, path))


def recovery_contacts(spark: SparkSession, path: str) -> DataFrame:
    """Newest recovery handler and the other side's insurer party per claim."""
    return invoices.recovery_contacts(_src(spark, path))


def invoice_positions(spark: SparkSession, path: str) -> DataFrame:
    """Invoices, gross and last date per claim and invoice slice."""
    return invoices.invoice_positions(_src(spark, path))


def invoice_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Suppliers' invoices against the payments made on them."""
    return settlement.invoice_reconciliation(_src(spark, path))


def insurer_recoveries(spark: SparkSession, path: str) -> DataFrame:
    """Outlay demanded, recovered and expected per insurer of the other side."""
    return settlement.insurer_recoveries(_src(spark, path))


# ---------------------------------------------------------------- operations


def repairer_team(spark: SparkSession, path: str) -> DataFrame:
    """Handling team each repair is routed to by provider."""
    return operations.repairer_team(_src(spark, path))


def service_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Milestone dates, service label and durations per current component."""
    return operations.service_timeline(_src(spark, path))


def deployment_actors(spark: SparkSession, path: str) -> DataFrame:
    """Deployer, date added and refuser per current component."""
    return operations.deployment_actors(_src(spark, path))


def hire_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Hire vehicle of each current hire component."""
    return operations.hire_vehicles(_src(spark, path))


def complaints_report(spark: SparkSession, path: str) -> DataFrame:
    """Current complaints with timeliness flags, days open and counters."""
    return operations.complaints_report(_src(spark, path))


def handler_spells(spark: SparkSession, path: str) -> DataFrame:
    """Claim-handler assignment spells with assigned and removed times."""
    return operations.handler_spells(_src(spark, path))


def witnesses(spark: SparkSession, path: str) -> DataFrame:
    """Witnesses of each current claim, numbered, with contact details."""
    return operations.witnesses(_src(spark, path))


def third_parties(spark: SparkSession, path: str) -> DataFrame:
    """Non-passenger third-party claimants, numbered, with vehicle and insurer."""
    return operations.third_parties(_src(spark, path))


def open_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Open tasks and tasks closed in the last three months."""
    return operations.open_tasks(_src(spark, path))


def task_diary(spark: SparkSession, path: str) -> DataFrame:
    """Diary and activation date of each current task."""
    return operations.task_diary(_src(spark, path))


def task_history(spark: SparkSession, path: str) -> DataFrame:
    """First creation, latest deferral and deferring user per task."""
    return operations.task_history(_src(spark, path))


def reserve_lines(spark: SparkSession, path: str) -> DataFrame:
    """Current reserve lines on current claims with sub-claim type."""
    return operations.reserve_lines(_src(spark, path))


# ---------------------------------------------------------------- analytics


def daily_intake_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current claims per notification day, channel and claim prefix."""
    return analytics.daily_intake_counts(_src(spark, path))


def debt_ageing_summary(spark: SparkSession, path: str) -> DataFrame:
    """Repair-debt jobs and recovery reserve per status band and workstream."""
    return analytics.debt_ageing_summary(_src(spark, path))


def handler_workload(spark: SparkSession, path: str) -> DataFrame:
    """Open and overdue tasks per user and workgroup."""
    return analytics.handler_workload(_src(spark, path))


def provider_claims_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct claims per provider and month."""
    return analytics.provider_claims_approx(_src(spark, path))


def repair_days_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile repair days per repairer."""
    return analytics.repair_days_quantiles(_src(spark, path))


def claim_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """Versions, reopenings and days open per current claim."""
    return analytics.claim_lifecycle(_src(spark, path))


def provider_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Placements, outcomes and days to acceptance per provider."""
    return analytics.provider_scorecard(_src(spark, path))


def claims_movement(spark: SparkSession, path: str) -> DataFrame:
    """Open, new, reopened and closed claims per month and claim prefix."""
    return movements.claims_movement(_src(spark, path))


def service_flow(spark: SparkSession, path: str) -> DataFrame:
    """How long job components stay in each status, by the next one."""
    return movements.service_flow(_src(spark, path))


def loss_triangle(spark: SparkSession, path: str) -> DataFrame:
    """Paid and reserved amounts of each incident quarter's claims, quarter by quarter."""
    return development.loss_triangle(_src(spark, path))


def ultimate_losses(spark: SparkSession, path: str) -> DataFrame:
    """Expected final cost of each incident quarter's claims."""
    return development.ultimate_losses(_src(spark, path))


def linked_claims(spark: SparkSession, path: str) -> DataFrame:
    """Groups of current claims that refer to each other, directly or through others."""
    return links.linked_claims(_src(spark, path))


def same_accident_claims(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of current claims that look like one accident notified twice."""
    return links.same_accident_claims(_src(spark, path))


# ---------------------------------------------------------------- margins


def margins(spark: SparkSession, path: str) -> DataFrame:
    """Repair, hire and tow margins per first-party motor job."""
    return margin_plans.margins(_src(spark, path))


def repair_margin(spark: SparkSession, path: str) -> DataFrame:
    """Repair stage, status, cost and margin per first-party motor job."""
    return margin_plans.repair_margin(_src(spark, path))


def hire_margin(spark: SparkSession, path: str) -> DataFrame:
    """Hire status, cost and margin per first-party motor job."""
    return margin_plans.hire_margin(_src(spark, path))


def tow_margin(spark: SparkSession, path: str) -> DataFrame:
    """Tow status and margin per first-party motor job."""
    return margin_plans.tow_margin(_src(spark, path))


def abandoned_margin(spark: SparkSession, path: str) -> DataFrame:
    """Amount billed less collected on closed claims, for repair and hire."""
    return margin_plans.abandoned_margin(_src(spark, path))


# ---------------------------------------------------------------- marts


def claim_summary(spark: SparkSession, path: str) -> DataFrame:
    """One wide row per current claim with attributes, 247 funnel counters and ledgers."""
    return marts.claim_summary(_src(spark, path))


def deployments(spark: SparkSession, path: str) -> DataFrame:
    """One row per current component with claim, provider, routing, milestones and actors."""
    return marts.deployments(_src(spark, path))


def payments_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per current payment allocation and invoiced component."""
    return marts.payments_report(_src(spark, path))


def invoice_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row per invoice, job, component and charge type with charges and settlement."""
    return marts.invoice_summary(_src(spark, path))


def recovery_demands(spark: SparkSession, path: str) -> DataFrame:
    """Invoice and negotiation recovery demands with credits and contacts."""
    return marts.recovery_demands(_src(spark, path))


def complaints_detail(spark: SparkSession, path: str) -> DataFrame:
    """The complaints report with parties, users, outcome and compensation."""
    return marts.complaints_detail(_src(spark, path))


def tasks_detail(spark: SparkSession, path: str) -> DataFrame:
    """Open and recent tasks with claim, handler, diary dates and history."""
    return details.tasks_detail(_src(spark, path))


def deployments_detail(spark: SparkSession, path: str) -> DataFrame:
    """Current job components with claim, vehicle, provider, users and milestones."""
    return details.deployments_detail(_src(spark, path))


def recovery_demands_detail(spark: SparkSession, path: str) -> DataFrame:
    """Recovery demands with claim, job, debtor, ledger and credit splits."""
    return details.recovery_demands_detail(_src(spark, path))


# ---------------------------------------------------------------- writing jobs
# These write below the session's shared work folder (``spark.checkpoint.dir``),
# in a fresh run folder per call, and return what they report.


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{storage.work_root(spark)}/{job}/{storage.run_id()}"


def financials(spark: SparkSession, path: str) -> DataFrame:
    """Writes the financials table and reads it back: ledgers, outlay, recovery status and claim state per job."""
    target = f"{_run_folder(spark, 'financials')}/financials"
    storage.materialize(details.financials(_src(spark, path)), target)
    return spark.read.parquet(target)


def ingest_landing(spark: SparkSession, path: str) -> DataFrame:
    """Full refresh of the landed copies; rows landed per table."""
    return landing.ingest_tables(spark, landing.parquet_reader(spark, path), _run_folder(spark, "landing"), tables=RAW_TABLES)


def validate_landed(spark: SparkSession, path: str) -> DataFrame:
    """Rule violations per table; quarantines key and flag failures."""
    return landing.validate_landed(spark, landing.landed_tables(spark, path), _run_folder(spark, "validation"))


def compact_landed(spark: SparkSession, path: str) -> DataFrame:
    """Job components rewritten into files near the target size."""
    target = f"{_run_folder(spark, 'compaction')}/job_components"
    compacted = landing.compact_table(spark, f"{path.rstrip('/')}/job_components.parquet", target)
    return compacted.select(
        "component_txn_key", "job_component_id", "job_id", "claim_id", "status_description",
        "transaction_date", "current_flag",
    )


def expire_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Writes the tables without personal data of claims closed long ago; rows cleared per claim."""
    read = landing.parquet_reader(spark, path)
    return retention.expire_personal_data({name: read(name) for name in retention.PERSONAL}, _run_folder(spark, "retention"))


def refresh_marts(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild and write every mart; rows written per mart."""
    return refresh.refresh_marts(_src(spark, path), _run_folder(spark, "marts"))


def snapshot_marts(spark: SparkSession, path: str) -> DataFrame:
    """Dated copies of the claim summary and complaints report; rows per date."""
    src = _src(spark, path)
    marts_today = {
        "claim_summary": marts.claim_summary(src),
        "complaints_report": operations.complaints_report(src),
    }
    return snapshots.snapshot_marts(spark, marts_today, _run_folder(spark, "snapshots"), DEFAULT_AS_OF.date())
