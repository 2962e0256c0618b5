"""Operational reports: component timelines and actors, complaints, handler
spells, witnesses, third parties, tasks and reserve lines."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, OPEN_END, Rules
from claimlens.functions.columns import calendar_days, code, is_current, ntz_literal, working_days
from claimlens.operators.relational import classify, lookup, number_within, top_per_key
from claimlens.plans.claims import current_claim_rows, current_links, current_tasks, user_names
from claimlens.plans.funnels import current_components
from claimlens.sources.tables import Tables



def months_before(t: dt.datetime, months: int) -> dt.datetime:
    """Same clock time ``months`` calendar months earlier (day clamped to the month's end)."""
    y, m = divmod(t.year * 12 + (t.month - 1) - months, 12)
    day = min(t.day, calendar.monthrange(y, m + 1)[1])
    return t.replace(year=y, month=m + 1, day=day)


def _claim_numbers(src: Tables) -> DataFrame:
    return current_claim_rows(src).select("claim_id", "claim_number")


# ---------------------------------------------------------------- components


def components_with_provider(src: Tables) -> DataFrame:
    """Each component's current row with its provider version (any version,
    left join: the provider table is a fixed reference table and is
    broadcast) and the team that lists the provider, the first by name if several do."""
    listed = src.repairer_teams.filter(is_current()).groupBy(code("company_name").alias("_listed")).agg(F.min(F.trim("team")).alias("listed_team"))
    prov = src.providers.join(listed, code("company_name") == F.col("_listed"), "left").select(
        "serviceprovider_key",
        F.lit(True).alias("_has_provider"),
        F.trim("company_name").alias("provider_name"),
        code("service_type").alias("service_type"),
        code("network_approved").alias("network_approved"),
        F.col("serviceprovider_party_id").alias("provider_party_id"),
        F.col("postcode").alias("provider_postcode"),
        "listed_team",
    )
    return current_components(src).join(prov, "serviceprovider_key", "left")


def repairer_team_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Repairs by listed providers go to their team; those by unlisted ones
    outside the approved network go to the unlisted team; other repairs are
    OTHER.  Jobs that are no repair get NULL."""
    return classify(
        [
            (~code("component_type_code").eqNullSafe("MOTOR_REPAIR"), None),
            (F.col("listed_team").isNotNull(), F.col("listed_team")),
            (F.col("network_approved") == "NO", rules.unlisted_team),
        ],
        "OTHER",
    )


def timeline_columns(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Service label, milestone dates and repair or hire duration in days."""
    ctype = code("component_type_code")
    repair = ctype == "MOTOR_REPAIR"
    credit = F.coalesce(F.upper(F.col("provider_name")).isin(*rules.credit_repair_providers), F.lit(False))
    label = F.when(repair & credit, F.lit("CREDIT REPAIR")).otherwise(code("component_type_description"))
    span = calendar_days("work_started_date", "completed_date").cast("int")
    return [
        label.alias("service_label"),
        F.to_date("deployed_date").alias("deployed"),
        F.to_date("accepted_date").alias("accepted"),
        F.to_date("work_started_date").alias("work_started"),
        F.to_date("completed_date").alias("completed"),
        F.to_date("refused_date").alias("refused"),
        F.when(repair, span).alias("repair_days"),
        F.when(ctype == "HIRE", span).alias("hire_days"),
    ]


def hire_vehicle_columns() -> list[Column]:
    """Registration (upper case, spaces removed) and category of a hire
    component's vehicle; NULL for other components or a blank registration."""
    reg = F.col("hire_vehicle_reg")
    has = (code("component_type_code") == "HIRE") & reg.isNotNull() & (F.trim(reg) != "")
    return [
        F.when(has, F.upper(F.regexp_replace(reg, " ", ""))).alias("hire_registration"),
        F.when(has, F.col("hire_category")).alias("hire_category"),
    ]


def refuser_column() -> Column:
    return F.when(F.col("refused_date").isNotNull(), F.col("performed_by")).alias("refuser_id")


def component_history(src: Tables) -> DataFrame:
    """Deployer (performer of the earliest transaction, known user or not) and
    date added (first transaction key) from one grouped pass over the full
    history: ``min`` over a struct takes the first row in the struct's order."""
    history = src.job_components.groupBy("job_component_id").agg(
        F.min(F.struct("transaction_seq", "component_txn_key", "performed_by")).alias("_first"),
        F.min(F.struct("component_txn_key", "transaction_date")).alias("_added"),
    )
    return history.select(
        "job_component_id",
        F.col("_first.performed_by").alias("deployer_id"),
        F.col("_added.transaction_date").alias("date_added"),
    )


def repairer_team(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Route each current component with a provider to a handling team."""
    return components_with_provider(src).filter(F.col("_has_provider")).select(
        "job_component_id", "claim_id", "provider_name", "service_type", repairer_team_rule(rules).alias("repairer_team")
    )


def service_timeline(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Service label, milestone dates and repair or hire days per current component."""
    return components_with_provider(src).select("job_component_id", "claim_id", *timeline_columns(rules))


def deployment_actors(src: Tables) -> DataFrame:
    """Deployer, date added and refuser of each current component."""
    df = (
        current_components(src)
        .select("job_component_id", refuser_column())
        .join(component_history(src), "job_component_id", "left")
        .join(user_names(src, "deployer_id", "deployer"), "deployer_id", "left")
        .join(user_names(src, "refuser_id", "refuser"), "refuser_id", "left")
    )
    return df.select("job_component_id", "deployer_id", "deployer", "date_added", "refuser_id", "refuser")


def hire_vehicles(src: Tables) -> DataFrame:
    reg, cat = hire_vehicle_columns()
    return (
        current_components(src)
        .select("job_component_id", "claim_id", reg.alias("registration"), cat)
        .filter(F.col("registration").isNotNull())
    )


# ---------------------------------------------------------------- complaints


def complaints_report(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per current complaint: timeliness flags, days open (plus one),
    sequence within the claim, and resolved and informal counters, in which a
    complaint without a reason doesn't count."""
    cur = top_per_key(src.complaints.filter(is_current()), ["complaint_id"], [F.col("complaint_key").desc()])
    created, received, resolved = F.col("created_date"), F.col("received_date"), F.col("resolution_date")

    def yn(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), "Y").otherwise("N")

    within3 = yn(working_days(received, resolved) <= 3)
    status, reason = code("status"), code("complaint_reason")
    df = cur.join(_claim_numbers(src), "claim_id", "left")
    df = number_within(df, ["claim_id"], "complaint_id", "complaint_seq")
    return df.select(
        "complaint_id",
        "claim_id",
        "claim_number",
        "status",
        "created_date",
        "received_date",
        "resolution_date",
        yn(calendar_days(created, resolved) <= 1).alias("resolved_1_day"),
        yn(calendar_days(created, resolved) <= 4).alias("resolved_4_days"),
        within3.alias("within_3_working_days"),
        (calendar_days(received, F.coalesce(resolved, ntz_literal(as_of))) + 1).cast("int").alias("days_open"),
        F.col("complaint_seq").cast("int"),
        F.when(status.isin("RESOLVED", "CONCLUDED") & (reason != "EOD"), 1).otherwise(0).cast("int").alias("resolved_count"),
        F.when((within3 == "Y") & F.coalesce(status != "ERRONEOUS", F.lit(True)) & ~reason.isin("EOD", "FEEDBACK"), 1)
        .otherwise(0)
        .cast("int")
        .alias("informal_count"),
    )


# ---------------------------------------------------------------- handlers


def handler_spells(src: Tables) -> DataFrame:
    """Handler assignment spells from the link history.  A spell ends at the
    smallest end of any link with the same claim, party and start; adjacent
    spells are not merged."""
    links = src.claim_parties.filter(F.col("claim_id").isNotNull())
    ends = links.groupBy("claim_id", "party_id", "eff_start").agg(F.min("eff_end").alias("_end"))
    spells = (
        links.filter(code("nature") == "CLAIM_HANDLER")
        .select("claim_id", "party_id", "eff_start", "handler_type")
        .distinct()
    )
    df = (
        spells.join(ends, ["claim_id", "party_id", "eff_start"], "left")
        .join(_claim_numbers(src), "claim_id", "left")
        .join(user_names(src, "party_id", "handler"), "party_id", "left")
    )
    open_end = F.col("_end") == ntz_literal(OPEN_END)
    return df.select(
        "claim_id",
        "claim_number",
        F.col("party_id").alias("handler_id"),
        "handler",
        F.col("handler_type").alias("team"),
        F.col("eff_start").alias("assigned"),
        F.when(open_end, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_end")).alias("removed"),
        F.when(open_end, "Current").otherwise("Replaced").alias("handler_status"),
    )


# ---------------------------------------------------------------- parties


def _parties_on_current_claims(src: Tables, nature: str) -> DataFrame:
    links = current_links(src, nature)
    if nature == "THIRD_PARTY":
        links = links.filter(F.coalesce(F.col("passenger_ind"), F.lit(False)) != F.lit(True))
    picked = top_per_key(links, ["claim_id", "party_id"], [F.col("link_key").desc()])
    return picked.join(current_claim_rows(src).select("claim_id", "claim_number", "tp_insurer"), "claim_id", "inner")


def _nth_party() -> Column:
    """Number of a party within its claim; a claim has few parties."""
    return F.row_number().over(Window.partitionBy("claim_id").orderBy("party_id"))


def witnesses(src: Tables) -> DataFrame:
    """Witnesses of each current claim numbered by party id, with contact details."""
    df = _parties_on_current_claims(src, "WITNESS").withColumn("witness_number", _nth_party())
    return df.select(
        F.col("witness_number").cast("int"),
        "claim_id", "claim_number", "party_id", "forename", "surname", "postal_address", "postcode",
        "email", "daytime_phone", "evening_phone", "mobile",
    )


def third_parties(src: Tables) -> DataFrame:
    """Third-party claimants who are not passengers, numbered by party id.

    The insurer is taken from the claim's newest third-party-insurer link
    when that link's parent is this party, else the claim's stated insurer of
    the other side, so at most one third party per claim gets a linked insurer.
    """
    tp = _parties_on_current_claims(src, "THIRD_PARTY").withColumn("tp_number", _nth_party())
    newest = top_per_key(
        current_links(src, "THIRD_PARTY_INSURER"),
        ["claim_id"],
        [F.col("eff_start").desc_nulls_last(), F.col("link_key").desc()],
    ).select("claim_id", F.col("parent_party_id").alias("_parent"), F.col("organisation_name").alias("_linked"))
    df = tp.join(newest, "claim_id", "left")
    insurer = F.when(F.col("_parent") == F.col("party_id"), F.col("_linked")).otherwise(F.col("tp_insurer"))
    return df.select(
        F.col("tp_number").cast("int"),
        "claim_id", "claim_number", "party_id", "forename", "surname", "registration", "vehicle_make",
        "vehicle_model", "liability_percentage", "mobile", "email", insurer.alias("insurer"),
    )


# ---------------------------------------------------------------- tasks


def open_task_rows(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current rows of tasks still open, or completed or cancelled within the
    recent months before the reporting date."""
    t = code("transaction_type")
    cutoff = ntz_literal(months_before(as_of, rules.task_recent_months))
    keep = F.coalesce(~t.isin("COMPLETED", "CANCELLED"), F.lit(False)) | F.coalesce(F.col("date_completed") >= cutoff, F.lit(False))
    return current_tasks(src).filter(keep)


def open_tasks(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tasks still open or recently finished (see :func:`open_task_rows`), with the claim's number."""
    return lookup(open_task_rows(src, as_of, rules), _claim_numbers(src), "claim_id").select(
        "task_id", "claim_id", "claim_number", "task_name", "workgroup", "user_party_id",
        code("transaction_type").alias("transaction_type"), "due_date", "date_completed",
    )


def diary_columns() -> list[Column]:
    """Diary date (due or deferral date) and activation time by the kind of the
    task's current transaction."""
    t = code("transaction_type")
    return [
        F.when(t.isin("CREATED", "UNASSIGNED"), F.col("due_date")).when(t == "DEFERRED", F.col("deferred_date")).alias("diary_date"),
        F.when(t.isin("CREATED", "DEFERRED"), F.col("activate_time")).alias("activation_date"),
    ]


def task_diary(src: Tables) -> DataFrame:
    """Diary and activation date of each current task."""
    return current_tasks(src).select("task_id", code("transaction_type").alias("transaction_type"), *diary_columns())


def task_history(src: Tables) -> DataFrame:
    """First creation, latest deferral and the deferring user per task.

    The deferring user is the greatest name among deferrers, not the latest
    deferrer, as the report has always shown it."""
    t = code("transaction_type")
    rows = src.tasks.select("task_id", "transaction_date", "performed_by", t.alias("_t"))
    rows = rows.join(user_names(src, "performed_by", "_name"), "performed_by", "left")
    return rows.groupBy("task_id").agg(
        F.min(F.when(F.col("_t") == "CREATED", F.col("transaction_date"))).alias("first_created"),
        F.max(F.when(F.col("_t") == "DEFERRED", F.col("transaction_date"))).alias("last_deferred"),
        F.max(F.when(F.col("_t") == "DEFERRED", F.col("_name"))).alias("deferred_by"),
    )


# ---------------------------------------------------------------- reserves


def sub_claim_type(party_type: Column, job_type: Column) -> Column:
    pt, jt = code(party_type), code(job_type)
    return classify(
        [
            ((pt == "FIRST PARTY") & (jt == "MOTOR"), "IVD"),
            ((pt == "THIRD PARTY") & (jt == "MOTOR"), "TPVD"),
            (jt == "PI", "PI"),
            (jt == "GENERIC", "TPPD"),
        ],
        None,
    )


def reserve_lines(src: Tables) -> DataFrame:
    """Current reserve lines on current claims with the job's sub-claim type."""
    res = src.reserves.filter(is_current())
    jobs = top_per_key(
        src.job_components.filter(is_current()), ["job_id"], [F.col("component_txn_key").desc()]
    ).select("job_id", sub_claim_type(F.col("job_party_type"), F.col("job_type")).alias("sub_claim_type"))
    df = res.join(_claim_numbers(src), "claim_id", "inner").join(jobs, "job_id", "left")
    return df.select(
        "reserve_line_key", "claim_id", "claim_number", "job_id", "hod_id", "hod_description",
        "sub_claim_type", "reserve_amount", "reserve_recovery_amount",
    )
