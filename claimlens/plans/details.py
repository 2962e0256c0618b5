"""The operational reports in full: one wide table each for financials,
deployments, recovery demands and tasks.

Each takes the rows of its narrow report and looks up everything else by a key
that occurs once on the other side, so no join adds or drops a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimlens.functions.columns import code, joined_text
from claimlens.operators.relational import lookup, top_per_key
from claimlens.plans import claims as C
from claimlens.plans import invoices as I
from claimlens.plans import ledgers as L
from claimlens.plans import operations as D
from claimlens.plans.funnels import current_components
from claimlens.sources.tables import Tables


def claim_state(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """State of each current claim, with both lines of business."""
    rows = C.current_claim_rows(src).join(C.current_insurer(src), "claim_id", "left")
    number, insurer = F.col("claim_number"), F.col("insurer")
    return rows.select(
        "claim_id", "claim_number", "notification_date", "incident_date", "subrogated", "tp_insurer",
        *(code(c).alias(c) for c in ("position_code", "status_code", "liability_decision")),
        C.workstream_rule(number, F.col("policy_number"), insurer, rules).alias("workstream"),
        C.finance_workstream_rule(number, insurer, rules).alias("finance_workstream"),
    )


def _users(src: Tables, key: str, name: str, team: str) -> DataFrame:
    return C.user_directory(src).select(F.col("user_party_id").alias(key), F.col("full_username").alias(name), F.col("team_description").alias(team))


def financials(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each first-party motor job's ledger amounts and recovery status, with the
    state of its claim and how the claim's outlay was demanded (repeated on each of its jobs)."""
    outlay = L.outlay_request(src, rules).select(
        "claim_id", F.col("channel").alias("outlay_channel"), F.col("amount").alias("outlay_amount"), F.col("requested_date").alias("outlay_requested_date")
    )
    money = [f"{measure}_{head}" for measure in ("pr", "rr", "pp", "rp") for head in ("repair", "hire", "tow", "storage")]
    return L.repair_debt(src, as_of, rules).join(claim_state(src, rules), "claim_id", "left").join(outlay, "claim_id", "left").select(
        "claim_id", "job_id", "claim_number", "notification_date", "position_code", "status_code", "subrogated", "liability_decision",
        "finance_workstream", "tp_insurer", *money, "rp_all", "recovered_date", "outlay_channel", "outlay_amount", "outlay_requested_date", "recovery_status",
    )


def tasks_detail(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each open or recently finished task with its claim, handler, diary dates and history."""
    claims = claim_state(src, rules).select("claim_id", "claim_number", "workstream", "subrogated", "notification_date", "incident_date")
    tasks = lookup(D.open_task_rows(src, as_of, rules), claims, "claim_id").join(_users(src, "user_party_id", "handler", "handler_team"), "user_party_id", "left")
    return tasks.join(D.task_history(src), "task_id", "left").select(
        "task_id", "claim_id", "claim_number", "task_name", "workgroup", "user_party_id", code("transaction_type").alias("transaction_type"), "due_date", "date_completed",
        "workstream", "subrogated", "notification_date", "incident_date", "handler", "handler_team", F.col("transaction_date").alias("last_worked"), *D.diary_columns(),
        "first_created", "last_deferred", "deferred_by",
    )


def deployments_detail(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each current job component with its claim, the claim that cites it, policyholder, vehicle,
    provider contacts, repairer team, users and their teams, milestones and hire vehicle."""
    provider = src.providers.select("serviceprovider_key", "company_name", F.col("network_approved").alias("_approved"), "postcode", "daytime_phone", "email")
    registration, category = D.hire_vehicle_columns()
    team = F.when(F.col("_has_provider"), D.repairer_team_rule(rules)).alias("team")
    components = D.components_with_provider(src).select(
        "job_component_id", "claim_id", "job_id", "vehicle_id", code("status_description").alias("component_status"), "transaction_date", "serviceprovider_key",
        team, *D.timeline_columns(rules), D.refuser_column(), registration, category,
    )
    claims = claim_state(src, rules).join(C.claim_creator(src, rules), "claim_id", "left")
    citing = (
        C.current_claim_rows(src).where(F.col("external_reference").isNotNull())
        .groupBy(code("external_reference").alias("_number")).agg(F.min_by("claim_number", "claim_id").alias("linked_claim_number"))
    )
    claims = claims.join(citing, code("claim_number") == F.col("_number"), "left")
    links = C.current_links(src)
    holder = top_per_key(links.where(code("nature") == "POLICYHOLDER"), ["claim_id"], [F.col("link_key").desc()]).select(
        "claim_id", F.col("party_id").alias("policyholder_id"), joined_text(["title", "forename", "surname"]).alias("policyholder")
    )
    vehicle = top_per_key(links.where("vehicle_id is not null"), ["vehicle_id"], [F.col("link_key").desc()]).select(
        "vehicle_id", "registration", "vehicle_make", "vehicle_model", "repairable", "total_loss"
    )
    df = lookup(components, claims.join(holder, "claim_id", "left"), "claim_id")
    df = lookup(df, vehicle, "vehicle_id").join(provider, "serviceprovider_key", "left").join(D.component_history(src), "job_component_id", "left")
    df = df.join(_users(src, "deployer_id", "deployer", "deployer_team"), "deployer_id", "left").join(_users(src, "refuser_id", "refuser", "refuser_team"), "refuser_id", "left")
    return df.select(
        "job_component_id", "claim_id", "job_id", "claim_number", "notification_date", "incident_date", "position_code", "status_code", "subrogated", "liability_decision",
        "workstream", "creator", "creator_team", "linked_claim_number", "policyholder_id", "policyholder", "vehicle_id", "registration", "vehicle_make", "vehicle_model",
        "repairable", "total_loss", "component_status", "transaction_date", "company_name", F.col("_approved").alias("network_approved"), "postcode", "daytime_phone", "email",
        "team", "deployer", "deployer_team", "date_added", "refuser", "refuser_team", "service_label", "deployed", "accepted", "work_started", "completed", "refused",
        "repair_days", "hire_days", "hire_registration", "hire_category",
    )


def recovery_demands_detail(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every invoice and negotiation demand with claim, job, debtor, ledger, credit splits and recovery handler.

    An invoice's debtor is its addressee; that of a negotiation is the other side's insurer.
    """
    money = "decimal(18,2)"
    party = C.party_by_id(src).select(
        F.col("party_id").alias("debtor_id"),
        I.addressee_name(*(F.col(c) for c in ("partytype_code", "organisation_name", "companyname", "forename", "surname"))).alias("debtor"),
        code("partytype_code").alias("debtor_type"),
    )
    splits = I.credit_split(F.col("invoice_type"), F.col("credit_note_reason"), F.col("gross_amt"))
    amounts = ("error_amt", "abandoned_amt", "cleansed_amt")
    invoices = I.demand_lines(src, rules).select(
        *I.demand_columns(), "job_id", F.lit("SALE").alias("ledger_type"), F.coalesce("credit_note_reason", F.lit("NA")).alias("credit_reason"),
        F.col("invoice_to_party_id").alias("debtor_id"), *(c.alias(n) for c, n in zip(splits, amounts)),
    )
    invoices = lookup(invoices, party, "debtor_id").withColumn("demand_id", F.col("invoice_line_key")).drop("invoice_line_key", "invoice_id", "invoice_number")

    kinds = current_components(src).groupBy("job_id").agg(code(F.min_by("component_type_code", "job_component_id")).alias("component_type"))
    negotiations = lookup(I.first_negotiations(src), kinds, "job_id").select(
        F.lit("Negotiation").alias("channel"), F.col("negotiation_id").alias("demand_id"), "claim_id", "job_id",
        *(F.lit("NEGOTIATION").alias(c) for c in ("category", "invoice_type", "ledger_type")), F.coalesce("component_type", F.lit("NA")).alias("charge_type"),
        F.lit("NA").alias("credit_reason"), F.col("demand_amt").alias("demanded"), F.col("transaction_date").alias("requested_date"), F.col("handler").alias("raised_by"),
        F.lit("INSURER").alias("debtor_type"), *(F.lit(0).cast(money).alias(n) for n in amounts),
    )
    claims = claim_state(src, rules).join(I.recovery_contacts(src), "claim_id", "left")
    df = invoices.unionByName(negotiations, allowMissingColumns=True).join(claims, "claim_id", "left")
    negotiated = F.col("channel") == "Negotiation"
    return df.select(
        "channel", "demand_id", "claim_id", "job_id", "claim_number", "notification_date", "position_code", "status_code", "subrogated", "liability_decision", "tp_insurer",
        "workstream", "category", "charge_type", "invoice_type", "ledger_type", "credit_reason", F.col("demanded").cast(money).alias("demanded"), "requested_date", "raised_by",
        F.when(negotiated, F.col("tp_insurer_party_id")).otherwise(F.col("debtor_id")).alias("debtor_id"),
        F.when(negotiated, F.coalesce("tp_insurer", F.lit("NA"))).otherwise(F.col("debtor")).alias("debtor"),
        "debtor_type", *amounts, "recovery_handler",
    )
