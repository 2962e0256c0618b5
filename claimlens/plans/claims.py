"""Claim-level attributes: one row per current claim.

Every function takes the raw tables (``src``), the rules and, where time
matters, the reporting date, and returns a DataFrame keyed by ``claim_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_POINT_IN_TIME, DEFAULT_RULES, Rules
from claimlens.functions.columns import (
    calendar_days,
    code,
    date_gap,
    elapsed_years,
    is_current,
    joined_text,
    minute_of_day,
    ntz_literal,
    starts_with_any,
)
from claimlens.operators.relational import classify, count_when, top_per_key
from claimlens.sources.tables import Tables



def literal_map(mapping: dict[str, str]) -> Column:
    items: list[Column] = []
    for k, v in mapping.items():
        items += [F.lit(k.upper()), F.lit(v)]
    return F.create_map(*items) if items else F.create_map().cast("map<string,string>")


# ---------------------------------------------------------------- versions


def current_claim_rows(src: Tables) -> DataFrame:
    """The present version of each claim: among its current rows the highest
    ``transaction_seq``, then ``claim_key``."""
    cv = src.claim_versions.filter(is_current())
    return top_per_key(cv, ["claim_id"], [F.col("transaction_seq").desc(), F.col("claim_key").desc()])


def current_claims(src: Tables) -> DataFrame:
    """Present version of each claim, with status and liability normalised."""
    return current_claim_rows(src).select(
        "claim_id",
        "claim_key",
        "claim_number",
        code("status_code").alias("status_code"),
        code("liability_decision").alias("liability_decision"),
        "notification_date",
        "subrogated",
    )


def claims_as_of(src: Tables, t: dt.datetime = DEFAULT_POINT_IN_TIME) -> DataFrame:
    """Each claim's version as it stood at ``t``, from type-2 validity ranges.

    Flags are ignored: history is read on purpose.
    """
    cv = src.claim_versions
    valid = cv.filter((F.col("eff_start") <= ntz_literal(t)) & (ntz_literal(t) <= F.col("eff_end")))
    picked = top_per_key(valid, ["claim_id"], [F.col("transaction_seq").desc(), F.col("claim_key").desc()])
    return picked.select(
        "claim_id",
        "claim_key",
        "transaction_seq",
        code("status_code").alias("status_code"),
        code("liability_decision").alias("liability_decision"),
    )


def user_directory(src: Tables) -> DataFrame:
    """One row per user: the current staff version, else the latest one."""
    staff = src.staff.withColumn("_cur", is_current().cast("int"))
    picked = top_per_key(
        staff,
        ["user_party_id"],
        [F.col("_cur").desc_nulls_last(), F.col("eff_start").desc(), F.col("user_key").desc()],
    )
    return picked.select("user_party_id", "username", "full_username", "team_description")


def user_names(src: Tables, key: str, name: str) -> DataFrame:
    """User id and display name under the given column names, for joining
    the fixed staff table onto any user-id column."""
    return user_directory(src).select(F.col("user_party_id").alias(key), F.col("full_username").alias(name))


def current_tasks(src: Tables) -> DataFrame:
    """Each task's current row: latest ``transaction_date``, then ``task_txn_key``."""
    t = src.tasks.filter(is_current())
    return top_per_key(t, ["task_id"], [F.col("transaction_date").desc(), F.col("task_txn_key").desc()])


PARTY_BY_ID = ("party_by_id",)


def party_by_id(src: Tables) -> DataFrame:
    """One current claim-party row per party id (highest link key)."""
    return src.shared(PARTY_BY_ID, lambda: top_per_key(current_links(src), ["party_id"], [F.col("link_key").desc()]))


def current_links(src: Tables, nature: str | None = None) -> DataFrame:
    cp = src.claim_parties.filter(is_current())
    return cp if nature is None else cp.filter(code("nature") == nature)


def _latest_link(links: DataFrame, keys: list[str]) -> DataFrame:
    return top_per_key(links, keys, [F.col("link_key").desc()])


# ---------------------------------------------------------------- intake


def notification_method(c: Column) -> Column:
    m = code(c)
    return classify([(m.isNull() | (m == ""), "VOICE"), (m == "WEB PORTAL", "ENOL")], m)


def intake_channel(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Notification method (blank is voice, the portal is ENOL, others upper-cased) and
    whether the claim was imported (YES sorts first)."""
    claims = current_claim_rows(src)
    imported = code("notification_method") == rules.import_method
    return claims.select(
        "claim_id",
        notification_method(F.col("notification_method")).alias("method"),
        F.when(imported, "YES").otherwise("NO").alias("imported"),
        F.when(imported, 1).otherwise(2).cast("int").alias("import_sort"),
    )


def intake_incomplete(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """1 when the claim has a task whose current row is an intake-incomplete task
    not yet completed (completion key 0), else 0."""
    tasks = current_tasks(src).filter(
        code("task_name").isin(*rules.intake_incomplete_tasks) & (F.col("completed_date_key") == 0)
    )
    hits = tasks.select("claim_id").distinct().withColumn("_hit", F.lit(1))
    return (
        current_claim_rows(src)
        .select("claim_id")
        .join(hits, "claim_id", "left")
        .select("claim_id", F.coalesce("_hit", F.lit(0)).cast("int").alias("intake_incomplete"))
    )


def original_insurer(src: Tables) -> DataFrame:
    """Insurer first linked to the claim over the whole link history."""
    ins = src.claim_parties.filter(code("nature") == "INSURER")
    first = top_per_key(ins, ["claim_id"], [F.col("eff_start").asc_nulls_last(), F.col("link_key").asc()])
    return (
        current_claim_rows(src)
        .select("claim_id")
        .join(first.select("claim_id", F.col("organisation_name").alias("original_insurer")), "claim_id", "left")
    )


def current_insurer(src: Tables) -> DataFrame:
    """Organisation name of the claim's current insurer link with the highest link key."""
    return _latest_link(current_links(src, "INSURER"), ["claim_id"]).select(
        "claim_id", F.col("organisation_name").alias("insurer")
    )


def _own_brand(name: Column, rules: Rules) -> Column:
    return F.coalesce(code(name).startswith(rules.own_brand_prefix), F.lit(False))


def claim_workstream(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Member claims are MEMBER; insured claims with a policy number are OWN for the
    own policy prefixes, else PANEL; without one, OWN for an own-brand current
    insurer, PANEL for any other named insurer; otherwise NULL."""
    claims = current_claim_rows(src).select("claim_id", "claim_number", "policy_number")
    df = claims.join(current_insurer(src), "claim_id", "left")
    return df.select("claim_id", workstream_rule(F.col("claim_number"), F.col("policy_number"), F.col("insurer"), rules).alias("workstream"))


def workstream_rule(claim_number: Column, policy_number: Column, insurer: Column, rules: Rules) -> Column:
    cn, pn = code(claim_number), code(policy_number)
    has_policy = pn.isNotNull() & (pn != "")
    insured = cn.startswith(rules.insured_prefix)
    return classify(
        [
            (cn.startswith(rules.member_prefix), "MEMBER"),
            (insured & has_policy & starts_with_any(pn, rules.own_policy_prefixes), "OWN"),
            (insured & has_policy, "PANEL"),
            (insured & _own_brand(insurer, rules), "OWN"),
            (insured & insurer.isNotNull(), "PANEL"),
        ],
        None,
    )


def finance_workstream_rule(claim_number: Column, insurer: Column, rules: Rules) -> Column:
    cn = code(claim_number)
    override = F.try_element_at(literal_map(rules.finance_overrides), cn)
    return classify(
        [
            (override.isNotNull(), override),
            (cn.startswith(rules.insured_prefix) & _own_brand(insurer, rules), "OWN"),
            (cn.startswith(rules.insured_prefix) & insurer.isNotNull(), "PANEL"),
        ],
        "MEMBER",
    )


def finance_workstream(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overrides first; insured claims are OWN or PANEL by the current insurer's
    name; everything else is MEMBER."""
    claims = current_claim_rows(src).select("claim_id", "claim_number")
    df = claims.join(current_insurer(src), "claim_id", "left")
    return df.select("claim_id", finance_workstream_rule(F.col("claim_number"), F.col("insurer"), rules).alias("finance_workstream"))


# ---------------------------------------------------------------- parties


def third_party_counts(src: Tables) -> DataFrame:
    """Distinct current third parties per claim, and those drivers or owners with a
    phone number; NULL instead of 0."""
    tp = current_links(src, "THIRD_PARTY")
    phone = F.lit(False)
    for c in ("mobile", "daytime_phone", "evening_phone"):
        phone = phone | F.coalesce(F.trim(F.col(c)) != "", F.lit(False))
    role_ok = code("tp_role_description").isin("THIRD PARTY VEHICLE DRIVER", "THIRD PARTY VEHICLE OWNER")
    per_party = tp.groupBy("claim_id", "party_id").agg(F.max((role_ok & phone).cast("int")).alias("_contact"))
    per_claim = per_party.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_n"), count_when(F.col("_contact") == 1).alias("_c")
    )
    return (
        current_claim_rows(src)
        .select("claim_id")
        .join(per_claim, "claim_id", "left")
        .select(
            "claim_id",
            F.nullif(F.col("_n"), F.lit(0)).cast("bigint").alias("tp_count"),
            F.nullif(F.col("_c"), F.lit(0)).cast("bigint").alias("tp_contactable"),
        )
    )


def liability_flags(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """0/1 flags for the normalised liability decision, own-brand other-side
    insurer, and the rejection reason (N/A when subrogated)."""
    claims = current_claim_rows(src)
    ld = code("liability_decision")

    def flag(v: str) -> Column:
        return F.when(ld == v, 1).otherwise(0).cast("int")

    return claims.select(
        "claim_id",
        flag("NONFAULT").alias("non_fault"),
        flag("SPLIT").alias("split"),
        flag("FAULT").alias("fault"),
        F.when(_own_brand(F.col("tp_insurer"), rules), 1).otherwise(0).cast("int").alias("own_tp_insurer"),
        F.when(F.col("subrogated") == F.lit(True), F.lit("N/A")).otherwise(F.col("subro_reject_reason")).alias("reject_reason"),
    )


def policyholder_profile(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Name, contacts and age (whole years at the reporting date) of the
    latest current policyholder link; days from incident to notification."""
    ph = _latest_link(current_links(src, "POLICYHOLDER"), ["claim_id"]).select(
        "claim_id",
        joined_text(["title", "forename", "surname"]).alias("name"),
        "email",
        "mobile",
        "postcode",
        elapsed_years(F.col("dob"), ntz_literal(as_of)).alias("age"),
    )
    claims = current_claim_rows(src).select(
        "claim_id", calendar_days("incident_date", "notification_date").cast("int").alias("days_to_notify")
    )
    return claims.join(ph, "claim_id", "left").select(
        "claim_id", "name", "email", "mobile", "postcode", "age", "days_to_notify"
    )


# ---------------------------------------------------------------- vehicle


def own_vehicle(src: Tables) -> DataFrame:
    """The claim's own vehicle: among current non-third-party links with a
    vehicle, the highest vehicle id, then link key."""
    cand = current_links(src).filter(F.col("vehicle_id").isNotNull() & (code("nature") != "THIRD_PARTY"))
    return top_per_key(cand, ["claim_id"], [F.col("vehicle_id").desc(), F.col("link_key").desc()])


def insured_vehicle(src: Tables) -> DataFrame:
    """The claim's own vehicle, for current claims that have one."""
    claims = current_claim_rows(src).select("claim_id")
    veh = own_vehicle(src).select(
        "claim_id", "vehicle_id", "registration", "vehicle_make", "vehicle_model", "repairable", "total_loss"
    )
    return claims.join(veh, "claim_id", "inner")


def repairability_rule(repairable: Column, total_loss: Column, has_vehicle: Column) -> tuple[Column, Column]:
    r, t = code(repairable), code(total_loss)
    state = classify(
        [
            (~has_vehicle, "UNKNOWN"),
            ((r.isNull() | (r == "YES")) & (t.isNull() | (t == "NO")), "REPAIRABLE"),
            (((r == "NO") & (t == "YES")) | ((r == "NO") & t.isNull()) | (r.isNull() & (t == "YES")), "TOTAL LOSS"),
        ],
        "UNKNOWN",
    )
    flag = F.when(has_vehicle & t.isNotNull(), t).otherwise(F.lit("NO"))
    return state, flag


def repairability(src: Tables) -> DataFrame:
    """REPAIRABLE, TOTAL LOSS or UNKNOWN from the own vehicle's condition fields,
    first matching rule wins; the total-loss flag defaults to NO."""
    veh = own_vehicle(src).select("claim_id", "repairable", "total_loss", F.lit(True).alias("_has"))
    df = current_claim_rows(src).select("claim_id").join(veh, "claim_id", "left")
    state, flag = repairability_rule(F.col("repairable"), F.col("total_loss"), F.coalesce(F.col("_has"), F.lit(False)))
    return df.select("claim_id", state.alias("repairability"), flag.alias("total_loss_flag"))


def prestige_rule(make: Column, model: Column, rules: Rules) -> Column:
    mk, md = code(make), code(model)
    model_hit = F.lit(False)
    for m, pattern in rules.prestige_models:
        model_hit = model_hit | ((mk == m) & F.coalesce(md.contains(pattern), F.lit(False)))
    return classify([(mk.isNull(), "N/A"), (mk.isin(*rules.prestige_makes), "YES"), (model_hit, "YES")], "NO")


def prestige_vehicle(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """YES for a prestige make, or a prestige model of another make; N/A when
    the make is unknown (including claims without an own vehicle); else NO."""
    veh = own_vehicle(src).select("claim_id", "vehicle_id", "vehicle_make", "vehicle_model")
    df = current_claim_rows(src).select("claim_id").join(veh, "claim_id", "left")
    return df.select(
        "claim_id", "vehicle_id", "vehicle_make", "vehicle_model",
        prestige_rule(F.col("vehicle_make"), F.col("vehicle_model"), rules).alias("prestige"),
    )


# ---------------------------------------------------------------- timing


def out_of_hours_rule(number: Column, notified: Column, rules: Rules) -> Column:
    m = minute_of_day(notified)
    cn = code(number)

    def within(windows):
        cond = F.lit(False)
        for lo, hi in windows:
            cond = cond | (m.between(lo, hi) if lo <= hi else (m >= lo) | (m <= hi))
        return F.coalesce(cond, F.lit(False))

    return classify(
        [
            (cn.startswith(rules.insured_prefix) & within(rules.insured_out_of_hours), "YES"),
            (cn.startswith(rules.member_prefix) & within(rules.member_out_of_hours), "YES"),
        ],
        "NO",
    )


def out_of_hours(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """YES when notified inside the insured or member out-of-hours windows."""
    return current_claim_rows(src).select(
        "claim_id", out_of_hours_rule(F.col("claim_number"), F.col("notification_date"), rules).alias("out_of_hours")
    )


def period_flag_columns(notified: Column, as_of: dt.datetime, rules: Rules) -> list[Column]:
    gap = lambda unit: date_gap(notified, ntz_literal(as_of), unit)
    bound = rules.week_to_date_bound[as_of.isoweekday() % 7]

    def flag(c: Column) -> Column:
        return F.when(F.coalesce(c, F.lit(False)), 1).otherwise(0).cast("int")

    return [
        flag(gap("day") == 1).alias("yesterday"),
        flag(gap("day").between(2, bound)).alias("week_to_date"),
        flag(gap("month") == 0).alias("month_to_date"),
        flag(gap("year") == 0).alias("year_to_date"),
    ]


def period_flags(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Yesterday, week-to-date (today and yesterday excluded), month- and
    year-to-date flags against the reporting date."""
    return current_claim_rows(src).select("claim_id", *period_flag_columns(F.col("notification_date"), as_of, rules))


# ---------------------------------------------------------------- people


def claim_creator(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Who opened the claim, and their team.

    The opener is the performer of the claim's earliest version performed by a
    known user.  On an imported claim the intake handler (performer of the
    latest completed intake task) takes precedence.
    """
    users = user_directory(src)
    known = users.select("user_party_id")
    versions = src.claim_versions.join(
        known.withColumnRenamed("user_party_id", "performed_by"), "performed_by", "left_semi"
    )
    opener = top_per_key(versions, ["claim_id"], [F.col("transaction_seq").asc(), F.col("claim_key").asc()]).select(
        "claim_id", F.col("performed_by").alias("opener_id")
    )
    handler_tasks = current_tasks(src).filter(
        (code("transaction_type") == "COMPLETED") & code("task_name").contains(rules.intake_task_marker)
    )
    handler = top_per_key(
        handler_tasks.filter(F.col("claim_id").isNotNull()),
        ["claim_id"],
        [F.col("transaction_date").desc(), F.col("task_txn_key").desc()],
    ).select("claim_id", F.col("performed_by").alias("handler_id"))
    u_open = users.select(
        F.col("user_party_id").alias("opener_id"),
        F.col("full_username").alias("opener_name"),
        F.col("team_description").alias("opener_team"),
    )
    u_hand = users.select(
        F.col("user_party_id").alias("handler_id"),
        F.col("full_username").alias("handler_name"),
        F.col("team_description").alias("handler_team"),
    )
    df = (
        current_claim_rows(src)
        .select("claim_id", (code("notification_method") == rules.import_method).alias("_imported"))
        .join(opener, "claim_id", "left")
        .join(handler, "claim_id", "left")
        .join(u_open, "opener_id", "left")
        .join(u_hand, "handler_id", "left")
    )
    imported = F.coalesce(F.col("_imported"), F.lit(False))
    has_opener = F.col("opener_id").isNotNull()
    creator = classify(
        [
            (imported, F.coalesce(F.col("handler_name"), F.lit("OTHER"))),
            (has_opener, F.coalesce(F.col("opener_name"), F.lit("OTHER"))),
        ],
        None,
    )
    team = classify(
        [
            (imported & code("handler_team").isin(*rules.intake_teams), F.col("handler_team")),
            (has_opener, F.coalesce(F.col("opener_team"), F.lit("OTHER"))),
        ],
        F.col("handler_team"),
    )
    return df.select("claim_id", creator.alias("creator"), team.alias("creator_team"))


def intake_sessions(src: Tables) -> DataFrame:
    """Per claim, the user of the earliest-ending handling session that left its intake complete.

    Only present rows of sessions by known users count; of sessions that end
    together, the one with the lowest id.
    """
    users = user_directory(src).select("user_party_id")
    done = src.handling_sessions.filter(is_current() & F.col("intake_complete") & F.col("claim_id").isNotNull())
    first = done.join(users, "user_party_id", "left_semi").groupBy("claim_id").agg(F.min(F.struct("end_time", "session_id", "user_party_id")).alias("first"))
    return first.select("claim_id", F.col("first.user_party_id").alias("completer_id"), F.col("first.end_time").alias("session_end"))


def intake_completer(src: Tables) -> DataFrame:
    """Who completed the intake of each current claim (see :func:`intake_sessions`), and their team."""
    users = user_directory(src).select(
        F.col("user_party_id").alias("completer_id"), F.col("full_username").alias("completer"), F.col("team_description").alias("completer_team")
    )
    named = intake_sessions(src).join(users, "completer_id", "left")
    return current_claim_rows(src).select("claim_id").join(named, "claim_id").select("claim_id", "completer_id", "completer", "completer_team", "session_end")


# ---------------------------------------------------------------- affinity


def affinity_rule(policy_number: str, affinity_code: str, rules: Rules) -> tuple[Column, Column, Column]:
    """Panel insurer, affinity code and its description.

    The code is settled first: the stored one or, where the claim has none, that
    of the policy-number prefix. Insurer and description then follow from it, so
    each code has one of each; codes without a description of their own are
    described by the insurer's name.
    """
    stored, policy = code(affinity_code), code(policy_number)
    derived = classify([(F.coalesce(policy.startswith(p), F.lit(False)), c) for p, c, _ in rules.affinity_prefixes], None)
    settled = F.coalesce(F.nullif(stored, F.lit("")), derived)
    descriptions = rules.affinity_insurers | {c: d for _, c, d in rules.affinity_prefixes}
    return (
        F.try_element_at(literal_map(rules.affinity_insurers), settled),
        settled,
        F.try_element_at(literal_map(descriptions), settled),
    )


def claim_affinity(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Panel insurer, affinity code and description per current claim (see :func:`affinity_rule`)."""
    insurer, settled, description = affinity_rule("policy_number", "affinity_code", rules)
    return current_claim_rows(src).select(
        "claim_id", insurer.alias("panel_insurer"), settled.alias("affinity_code"), description.alias("affinity_description")
    )
