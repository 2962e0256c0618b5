"""Reporting marts: wide tables assembled from the claim, funnel, ledger,
invoice and operations plans.

Each mart joins one-row-per-key frames.  Lookups on other keys (users,
providers, parties) are resolved first; the claim-keyed frames are then
joined together on ``claim_id``, where they share one hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimlens.functions.columns import calendar_days, code, elapsed_years, is_current, joined_text, ntz_literal
from claimlens.operators.relational import classify, lookup, top_per_key
from claimlens.plans import claims as C
from claimlens.plans import funnels as S
from claimlens.plans import invoices as I
from claimlens.plans import ledgers as L
from claimlens.plans import operations as D
from claimlens.sources.tables import Tables


# ---------------------------------------------------------------- claim summary


def _version_profile(src: Tables, cols: list[str]) -> DataFrame:
    """One grouped pass over claim versions: the present version (as a
    struct of ``cols``) and the opener."""
    known = C.user_directory(src).select(F.col("user_party_id").alias("performed_by"), F.lit(True).alias("_known"))
    cv = src.claim_versions.join(known, "performed_by", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    return cv.groupBy("claim_id").agg(
        F.max(F.when(is_current(), F.struct("transaction_seq", "claim_key", *cols))).alias("cur"),
        F.min(F.when(is_known, F.struct("transaction_seq", "claim_key", "performed_by"))).alias("opener"),
    ).filter(F.col("cur").isNotNull())


def _party_profile(src: Tables) -> DataFrame:
    """Two-level pass over claim-party links: per claim and party, then per
    claim.  Top-1 picks are maxima over structs led by their order keys."""
    # Columns of their own, so that they are worked out once per link and not once per pick.
    cp = src.claim_parties.withColumns({"_current": is_current(), "_nature": code("nature")})
    cur, nature = F.col("_current"), F.col("_nature")
    phone = F.lit(False)
    for c in ("mobile", "daytime_phone", "evening_phone"):
        phone = phone | F.coalesce(F.trim(F.col(c)) != "", F.lit(False))
    role_ok = code("tp_role_description").isin("THIRD PARTY VEHICLE DRIVER", "THIRD PARTY VEHICLE OWNER")
    tp = cur & (nature == "THIRD_PARTY")
    # No pick below takes another link.
    used = (nature == "INSURER") | (cur & (nature.isin("POLICYHOLDER", "THIRD_PARTY") | F.col("vehicle_id").isNotNull()))
    per_party = cp.where(used).groupBy("claim_id", "party_id").agg(
        F.max(F.when(cur & (nature == "INSURER"), F.struct("link_key", "organisation_name"))).alias("ins"),
        F.min(F.when(nature == "INSURER", F.struct("eff_start", "link_key", "organisation_name"))).alias("orig"),
        F.max(
            F.when(cur & (nature == "POLICYHOLDER"),
                   F.struct("link_key", "title", "forename", "surname", "email", "mobile", "postcode", "dob"))
        ).alias("ph"),
        F.max(
            F.when(cur & F.col("vehicle_id").isNotNull() & (nature != "THIRD_PARTY"),
                   F.struct("vehicle_id", "link_key", "registration", "vehicle_make", "vehicle_model", "repairable", "total_loss"))
        ).alias("veh"),
        F.max(F.when(tp, 1)).alias("_tp"),
        F.max(F.when(tp & role_ok & phone, 1)).alias("_tpc"),
    )
    return per_party.groupBy("claim_id").agg(
        F.max("ins").alias("ins"), F.min("orig").alias("orig"), F.max("ph").alias("ph"), F.max("veh").alias("veh"),
        F.count("_tp").alias("_tp_n"), F.count("_tpc").alias("_tpc_n"),
    )


def _task_profile(src: Tables, rules: Rules) -> DataFrame:
    ct = C.current_tasks(src)
    handler = (code("transaction_type") == "COMPLETED") & code("task_name").contains(rules.intake_task_marker)
    return ct.groupBy("claim_id").agg(
        F.max(F.when(code("task_name").isin(*rules.intake_incomplete_tasks) & (F.col("completed_date_key") == 0), 1)).alias("_incomplete"),
        F.max(F.when(handler, F.struct("transaction_date", "task_txn_key", "performed_by"))).alias("handler"),
    )


SUMMARY_CLAIM_COLUMNS = [
    "claim_number", "external_reference", "status_code", "position_code", "transaction_date", "notification_method",
    "notification_date", "incident_date", "incident_cause_description", "liability_decision", "tp_insurer",
    "subrogated", "subro_reject_reason", "policy_number", "affinity_code", "closed_date", "reopened_date",
]


def profile_key(as_of: dt.datetime, rules: Rules) -> tuple:
    return ("claim_profile", as_of, repr(rules))


def claim_profile(
    src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, with_people: bool = True
) -> DataFrame:
    """One row per current claim with its attributes (see :func:`build_claim_profile`).

    When the full profile has already been built (or written and provided by
    a refresh run) for these tables, rules and date, it is reused.
    """
    key = profile_key(as_of, rules)
    if with_people or key in src._derived:
        return src.derived(key, lambda: build_claim_profile(src, as_of, rules, True))
    return build_claim_profile(src, as_of, rules, False)


def build_claim_profile(
    src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, with_people: bool = True
) -> DataFrame:
    """One row per current claim with its attributes: state and dates,
    intake, liability flags, affinity, workstreams, insurers, creator and
    intake completer, third parties, policyholder, own vehicle and timing
    flags.

    Built from four grouped passes keyed by claim — claim versions (present
    version, opener), claim parties (insurers, policyholder, own vehicle, third
    parties), tasks and handling sessions (intake completer) — with staff, a fixed reference
    table, joined by broadcast.  Marts select the columns they need; Spark
    prunes the rest from the aggregates.  ``with_people=False`` leaves out
    the task and session passes and the user lookups (creator, team, intake completer) for
    marts that need only the claim's state and line of business.
    """
    versions = _version_profile(src, SUMMARY_CLAIM_COLUMNS)
    users = C.user_directory(src)

    def user_cols(prefix: str) -> DataFrame:
        return users.select(
            F.col("user_party_id").alias(f"_{prefix}_id"),
            F.col("full_username").alias(f"_{prefix}_name"),
            F.col("team_description").alias(f"_{prefix}_team"),
        )

    df = versions.select(
        "claim_id", "cur.*",
        F.col("opener.performed_by").alias("_opener_id"),
    ).join(_party_profile(src), "claim_id", "left")
    if with_people:
        df = (
            df.join(_task_profile(src, rules), "claim_id", "left")
            .join(C.intake_sessions(src).select("claim_id", F.col("completer_id").alias("_completer_id")), "claim_id", "left")
            .withColumn("_handler_id", F.col("handler.performed_by"))
            .join(user_cols("opener"), "_opener_id", "left")
            .join(user_cols("handler"), "_handler_id", "left")
            .join(user_cols("completer"), "_completer_id", "left")
        )
    else:
        df = df.select(
            "*",
            F.lit(None).cast("int").alias("_incomplete"),
            F.lit(None).cast("bigint").alias("_completer_id"),
            *[F.lit(None).cast("string").alias(f"_{p}_{k}") for p in ("opener", "handler", "completer") for k in ("name", "team")],
        )
    number, method = F.col("claim_number"), code("notification_method")
    imported = F.coalesce(method == rules.import_method, F.lit(False))
    liability = code("liability_decision")
    has_opener = F.col("_opener_id").isNotNull()
    creator = classify(
        [(imported, F.coalesce(F.col("_handler_name"), F.lit("OTHER"))),
         (has_opener, F.coalesce(F.col("_opener_name"), F.lit("OTHER")))],
        None,
    )
    team = classify(
        [(imported & code("_handler_team").isin(*rules.intake_teams), F.col("_handler_team")),
         (has_opener, F.coalesce(F.col("_opener_team"), F.lit("OTHER")))],
        F.col("_handler_team"),
    )
    state, loss_flag = C.repairability_rule(F.col("veh.repairable"), F.col("veh.total_loss"), F.col("veh").isNotNull())
    panel, affinity, affinity_description = C.affinity_rule("policy_number", "affinity_code", rules)
    insurer = F.col("ins.organisation_name")
    ph = F.col("ph")
    return df.select(
        "claim_id", "claim_key", "claim_number", "external_reference",
        code("status_code").alias("status_code"), "position_code", "transaction_date", "notification_date",
        "incident_date", "incident_cause_description", "closed_date", "reopened_date", "policy_number",
        C.notification_method(F.col("notification_method")).alias("method"),
        F.when(imported, "YES").otherwise("NO").alias("imported"),
        F.when(imported, 1).otherwise(2).cast("int").alias("import_sort"),
        F.coalesce(F.col("_incomplete"), F.lit(0)).cast("int").alias("intake_incomplete"),
        liability.alias("liability_decision"), "tp_insurer", "subrogated",
        *[F.when(liability == v, 1).otherwise(0).cast("int").alias(n) for n, v in (("non_fault", "NONFAULT"), ("split", "SPLIT"), ("fault", "FAULT"))],
        F.when(F.coalesce(code("tp_insurer").startswith(rules.own_brand_prefix), F.lit(False)), 1).otherwise(0).cast("int").alias("own_tp_insurer"),
        F.when(F.col("subrogated") == F.lit(True), F.lit("N/A")).otherwise(F.col("subro_reject_reason")).alias("reject_reason"),
        panel.alias("panel_insurer"),
        affinity.alias("affinity_code"), affinity_description.alias("affinity_description"),
        C.workstream_rule(number, F.col("policy_number"), insurer, rules).alias("workstream"),
        C.finance_workstream_rule(number, insurer, rules).alias("finance_workstream"),
        F.col("orig.organisation_name").alias("original_insurer"),
        creator.alias("creator"), team.alias("creator_team"),
        F.col("_completer_id").alias("completer_id"), F.col("_completer_name").alias("completer"),
        F.col("_completer_team").alias("completer_team"),
        F.nullif(F.col("_tp_n"), F.lit(0)).cast("bigint").alias("tp_count"),
        F.nullif(F.col("_tpc_n"), F.lit(0)).cast("bigint").alias("tp_contactable"),
        joined_text([ph["title"], ph["forename"], ph["surname"]]).alias("policyholder_name"),
        ph["email"].alias("policyholder_email"), ph["mobile"].alias("policyholder_mobile"),
        ph["postcode"].alias("policyholder_postcode"),
        elapsed_years(ph["dob"], ntz_literal(as_of)).alias("policyholder_age"),
        calendar_days("incident_date", "notification_date").cast("int").alias("days_to_notify"),
        F.col("veh.vehicle_id").alias("vehicle_id"), F.col("veh.registration").alias("registration"),
        F.col("veh.vehicle_make").alias("vehicle_make"), F.col("veh.vehicle_model").alias("vehicle_model"),
        state.alias("repairability"), loss_flag.alias("total_loss_flag"),
        C.prestige_rule(F.col("veh.vehicle_make"), F.col("veh.vehicle_model"), rules).alias("prestige"),
        C.out_of_hours_rule(number, F.col("notification_date"), rules).alias("out_of_hours"),
        *C.period_flag_columns(F.col("notification_date"), as_of, rules),
    )


def claim_summary(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One wide row per current claim: the claim profile, uptake and tow
    flags, the 247 funnel counters (families, tow groups, listed hire
    suppliers and injury firms, the old at-fault process) and the claim
    ledger.

    Funnel counters are counted per claim from component columns alone, and
    the claim's liability gate is applied after the aggregate; the three
    ledgers are stacked and reduced in one aggregate.
    """
    profile = claim_profile(src, as_of, rules)
    specs = S.counter_parts(rules)
    df = profile.join(S.component_counts(src, rules, specs), "claim_id", "left").join(L.claim_ledger(src, rules), "claim_id", "left")
    return S.gated_counters(df, F.col("liability_decision"), F.col("claim_number"), rules, specs).select(
        *profile.columns,
        *S.uptake_flags(F.col("subrogated")),
        *S.tow_product_flags(F.col("subrogated"), F.col("claim_number"), rules),
        *[n for n, *_ in specs if n.startswith("cnt_")],
        *L.claim_ledger_columns(rules),
    )


# ---------------------------------------------------------------- deployments


def linked_claims(profile: DataFrame) -> DataFrame:
    """For each claim number, the lowest current claim that cites it as its
    external reference (reduced per reference before joining)."""
    return (
        profile.filter(F.col("external_reference").isNotNull())
        .groupBy(code("external_reference").alias("_ref"))
        .agg(F.min("claim_number").alias("linked_claim_number"))
    )


def deployments(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per current component with its claim, provider, status,
    routing, milestones, actors and hire vehicle.

    Component columns come from one pass over the current rows (providers
    broadcast); deployer and date added from one grouped pass over the
    history, which shares the components' partitioning by component id; claim
    columns from the shared claim profile.
    """
    comps = D.components_with_provider(src)
    reg, cat = D.hire_vehicle_columns()
    base = comps.select(
        "claim_id", "job_component_id", "job_id",
        code("job_type").alias("job_type"), code("job_party_type").alias("job_party_type"),
        code("component_type_code").alias("component_type_code"),
        code("status_description").alias("status"), code("tracking_only").alias("tracking_only"),
        code("contact_role").alias("contact_role"), "transaction_date",
        "provider_party_id", "network_approved", "provider_postcode", "provider_name", "service_type",
        D.repairer_team_rule(rules).alias("repairer_team"),
        *D.timeline_columns(rules),
        D.refuser_column(),
        reg, cat,
    )
    profile = claim_profile(src, as_of, rules)
    claims = profile.select(
        "claim_id", "claim_number", F.col("status_code").alias("claim_status"), "liability_decision",
        "notification_date", "workstream", "creator", "creator_team",
        F.col("registration").alias("insured_registration"), "vehicle_make", "vehicle_model", "policyholder_name",
    )
    df = (
        base.join(D.component_history(src), "job_component_id", "left")
        .join(C.user_names(src, "deployer_id", "deployer"), "deployer_id", "left")
        .join(C.user_names(src, "refuser_id", "refuser"), "refuser_id", "left")
        .join(claims, "claim_id", "left")
        .join(linked_claims(profile), code("claim_number") == F.col("_ref"), "left")
    )
    return df.select(
        "claim_id", "job_component_id", "job_id", "job_type", "job_party_type", "component_type_code", "status",
        "tracking_only", "contact_role", "transaction_date", "provider_party_id", "network_approved",
        "provider_postcode", "provider_name", "service_type", "repairer_team", "service_label", "deployed",
        "accepted", "work_started", "completed", "refused", "repair_days", "hire_days", "deployer_id", "deployer",
        "date_added", "refuser_id", "refuser", "hire_registration", "hire_category", "claim_number",
        "claim_status", "liability_decision", "notification_date", "workstream", "creator", "creator_team",
        "insured_registration", "vehicle_make", "vehicle_model", "policyholder_name", "linked_claim_number",
    )


# ---------------------------------------------------------------- payments


def payments_report(src: Tables, rules: Rules = DEFAULT_RULES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per current payment allocation and invoiced component.

    A payment repeats for each component on its invoice, so the money
    columns are not additive across components.
    """
    pay = L.current_payments(src)
    signed = L.signed_payments(src).select("payment_line_key", "signed_total", "signed_allocation")
    ded = L.payment_deductions(src).select("payment_line_key", "deduction")
    payee = L.payees(src).drop("payee_party_id")
    users = C.user_directory(src)
    req = users.select(F.col("user_party_id").alias("requested_by"), F.col("full_username").alias("requester"))
    appr = users.select(F.col("user_party_id").alias("approved_by"), F.col("full_username").alias("approver"))
    components = (
        I.current_lines(src)
        .filter(F.col("job_component_id").isNotNull())
        .select("invoice_id", "job_component_id")
        .distinct()
    )
    claims = claim_profile(src, as_of, rules, with_people=False).select("claim_id", "claim_number", "workstream")
    return (
        pay.select(
            "payment_line_key", "payment_id", "claim_id", "job_id", "invoice_id", "hod_id", "hod_description",
            "status_description", "payee_party_id", "requested_by", "approved_by", "payment_total",
            "allocation_amount", "requested_amount", "approved_amount", "requested_date", "approved_date",
            "issued_date", "payment_method", "payee_reference",
        )
        .join(claims, "claim_id", "inner")
        .join(signed, "payment_line_key", "left")
        .join(ded, "payment_line_key", "left")
        .join(payee, "payment_line_key", "left")
        .join(req, "requested_by", "left")
        .join(appr, "approved_by", "left")
        .join(components, "invoice_id", "left")
    )


# ---------------------------------------------------------------- invoices


def invoice_summary(src: Tables) -> DataFrame:
    """One row per invoice, job, component and charge type: header attributes,
    addressee, provider, raiser, charges by kind and settlement."""
    lines = I.current_lines(src).filter(F.col("line_effective") == F.lit(True))
    keys = ["invoice_id", "job_id", "job_component_id", "charge_type_code"]
    lines = lines.withColumn("charge_type_code", code("charge_type"))
    ct = F.col("charge_type_code")

    def split(*types: str) -> Column:
        return F.sum(F.when(ct.isin(*types), F.col("gross_amt"))).cast(I.MONEY)

    grouped = lines.groupBy(*keys).agg(
        F.max("claim_id").alias("claim_id"),
        F.max("invoice_number").alias("invoice_number"),
        F.max(code("ledger_type")).alias("ledger_type"),
        F.max(code("invoice_status")).alias("invoice_status"),
        F.max(code("invoice_type")).alias("invoice_type"),
        F.max(code("invoice_category")).alias("invoice_category"),
        F.max("invoice_to_party_id").alias("invoice_to_party_id"),
        F.max("serviceprovider_party_id").alias("serviceprovider_party_id"),
        F.max("performed_by").alias("performed_by"),
        F.max("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("nett_amt").cast(I.MONEY).alias("nett"),
        F.sum("vat_amt").cast(I.MONEY).alias("vat"),
        F.sum("gross_amt").cast(I.MONEY).alias("gross"),
        F.sum("invoice_total_due_amt").cast(I.MONEY).alias("due"),
        split("TOTAL_LOSS").alias("gross_total_loss"),
        split("REPAIR", "OTHERFEES").alias("gross_repair"),
        split("HIRE_CAR").alias("gross_hire"),
        split("TOW_FEE").alias("gross_tow"),
    )
    party = C.party_by_id(src).select(
        F.col("party_id").alias("invoice_to_party_id"),
        I.addressee_name(
            F.col("partytype_code"), F.col("organisation_name"), F.col("companyname"), F.col("forename"), F.col("surname")
        ).alias("addressee"),
    )
    prov = top_per_key(
        src.providers.filter(is_current()), ["serviceprovider_party_id"], [F.col("serviceprovider_key").desc()]
    ).select("serviceprovider_party_id", F.trim("company_name").alias("provider_name"))
    raiser = C.user_directory(src).select(F.col("user_party_id").alias("performed_by"), F.col("full_username").alias("raised_by"))
    settle = L.invoice_settlement(src)
    return (
        lookup(grouped, party, "invoice_to_party_id")
        .join(prov, "serviceprovider_party_id", "left")
        .join(raiser, "performed_by", "left")
        .join(settle, ["job_id", "invoice_id"], "left")
        .withColumnRenamed("charge_type_code", "charge_type")
    )


# ---------------------------------------------------------------- recovery demands


def recovery_demands(src: Tables, rules: Rules = DEFAULT_RULES, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Invoice demands (with their credit splits) stacked by name on
    negotiation demands, with debtor, claim state, workstream and recovery
    contacts.  Columns that only invoices have are NULL on negotiations."""
    error, abandoned, cleansed = I.credit_split(F.col("invoice_type"), F.col("credit_note_reason"), F.col("gross_amt"))
    party = C.party_by_id(src).select(
        F.col("party_id").alias("invoice_to_party_id"),
        I.addressee_name(
            F.col("partytype_code"), F.col("organisation_name"), F.col("companyname"), F.col("forename"), F.col("surname")
        ).alias("debtor"),
        code("partytype_code").alias("debtor_type"),
    )
    demands = (
        I.demand_lines(src, rules)
        .select(*I.demand_columns(), error.alias("error_amt"), abandoned.alias("abandoned_amt"),
                cleansed.alias("cleansed_amt"), "invoice_to_party_id", "job_id", code("ledger_type").alias("ledger_type"),
                "invoice_status", "credit_note_reason")
    )
    inv = (
        lookup(demands, party, "invoice_to_party_id")
        .withColumnRenamed("invoice_to_party_id", "debtor_id")
        .withColumn("negotiation_id", F.lit(None).cast("bigint"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    neg = (
        I.negotiation_demands(src)
        .withColumnRenamed("handler", "raised_by")
        .select(
            F.lit(None).cast("bigint").alias("invoice_line_key"), "claim_id",
            F.lit(None).cast("bigint").alias("invoice_id"), F.lit(None).cast("string").alias("invoice_number"),
            F.lit("NEGOTIATION").alias("category"), F.lit(None).cast("string").alias("charge_type"),
            F.lit(None).cast("string").alias("invoice_type"), "demanded", "requested_date", "raised_by", "channel",
            zero.alias("error_amt"), zero.alias("abandoned_amt"), zero.alias("cleansed_amt"),
            F.lit(None).cast("string").alias("debtor"), "negotiation_id",
        )
    )
    stacked = inv.unionByName(neg, allowMissingColumns=True)
    claims = claim_profile(src, as_of, rules, with_people=False).select(
        "claim_id", "claim_number", "tp_insurer", "workstream", "status_code", "position_code", "notification_date",
        "liability_decision", "subrogated",
    )
    return (
        stacked.join(claims, "claim_id", "inner")
        .join(I.recovery_contacts(src), "claim_id", "left")
        .withColumn("debtor", F.when(F.col("negotiation_id").isNotNull(), F.col("tp_insurer")).otherwise(F.col("debtor")))
    )


# ---------------------------------------------------------------- complaints


def complaints_detail(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The complaints report widened with the claim's line of business and
    policy, the complainant's name, the creating, resolving and handling
    users, and the complaint's origin, reason, type, outcome and
    compensation."""
    report = D.complaints_report(src, as_of)
    cur = top_per_key(src.complaints.filter(is_current()), ["complaint_id"], [F.col("complaint_key").desc()]).select(
        "complaint_id", "from_party_id", "created_by_id", "resolved_by_id", "handler_id", "justified", "origin",
        "complaint_reason", "type_description", "concluded_date", "compensation",
    )
    party = C.party_by_id(src).select(
        F.col("party_id").alias("from_party_id"),
        F.coalesce(
            F.col("organisation_name"), F.col("companyname"), joined_text([F.col("forename"), F.col("surname")])
        ).alias("complainant"),
    )
    claims = claim_profile(src, as_of, rules, with_people=False).select("claim_id", "workstream", "policy_number")
    return (
        report.join(cur, "complaint_id", "left")
        .join(party, "from_party_id", "left")
        .join(C.user_names(src, "created_by_id", "created_by"), "created_by_id", "left")
        .join(C.user_names(src, "resolved_by_id", "resolved_by"), "resolved_by_id", "left")
        .join(C.user_names(src, "handler_id", "complaint_handler"), "handler_id", "left")
        .join(claims, "claim_id", "left")
        .select(
            *report.columns, "workstream", "policy_number", "from_party_id", "complainant", "created_by_id",
            "created_by", "resolved_by_id", "resolved_by", "handler_id", "complaint_handler", "justified", "origin",
            "complaint_reason", "type_description", "concluded_date", "compensation",
        )
    )
