"""Service funnels: counts of a claim's job components by present status.

A *component* is one service placed with one provider.  Its present state is
its current transaction row.  Every funnel family is a filter over the
service components plus a list of stage conditions; a stage counts the
components now in that state (stages are not cumulative).

All families are evaluated by one conditional aggregate over the components
grouped by claim (Spark computes partial counts before the shuffle, so the
shuffle carries one row per claim and map task, not one per component).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_RULES, Rules
from claimlens.functions.columns import code, is_current
from claimlens.operators.relational import count_when, top_per_key
from claimlens.plans.claims import current_claim_rows
from claimlens.sources.tables import Tables

DECLINED = ("REFUSED", "CANCELLED", "REPUDIATED")
CURRENT_COMPONENTS = ("current_components",)


def current_components(src: Tables) -> DataFrame:
    """Each component's current row: highest ``transaction_seq``, then
    ``component_txn_key``."""
    order = [F.col("transaction_seq").desc(), F.col("component_txn_key").desc()]
    return src.shared(
        CURRENT_COMPONENTS, lambda: top_per_key(src.job_components.filter(is_current()), ["job_component_id"], order)
    )


def service_components(
    src: Tables, rules: Rules = DEFAULT_RULES, with_claim_number: bool = False, with_claims: bool = True
) -> DataFrame:
    """Current components with a known provider (any provider version), minus
    excluded providers, with the claim's present liability decision (unless
    ``with_claims`` is off)."""
    comp = current_components(src).filter(F.col("claim_id").isNotNull())
    prov = src.providers.select(
        "serviceprovider_key",
        F.trim("company_name").alias("provider_name"),
        code("company_name").alias("provider_code"),
        code("service_type").alias("service_type"),
        code("network_approved").alias("network_approved"),
    )
    claims = current_claim_rows(src).select(
        "claim_id", code("liability_decision").alias("liability"), "claim_number"
    )
    df = comp.join(prov, "serviceprovider_key", "inner").filter(
        ~F.coalesce(F.col("provider_code").isin(*rules.excluded_providers), F.lit(False))
    )
    if with_claims:
        df = df.join(claims, "claim_id", "left")
    cols = [
        "job_component_id",
        "claim_id",
        "job_id",
        code("job_type").alias("job_type"),
        code("job_party_type").alias("job_party_type"),
        code("component_type_code").alias("component_type_code"),
        code("component_type_description").alias("component_type_description"),
        code("status_description").alias("status"),
        code("tracking_only").alias("tracking_only"),
        code("contact_role").alias("contact_role"),
        "provider_name",
        "service_type",
        "network_approved",
    ]
    if not with_claims:
        cols.append("provider_code")
    if with_claims:
        cols.append("liability")
    if with_claims and with_claim_number:
        cols.append("claim_number")
    return df.select(*cols)


# ---------------------------------------------------------------- families


@dataclass(frozen=True)
class Stage:
    """A counter: a condition on the component, optionally also requiring
    the claim to be not at fault."""

    name: str
    cond: Column
    needs_not_at_fault: bool = False


@dataclass(frozen=True)
class Family:
    """A funnel.

    ``component`` only reads component and provider columns; ``gate`` names
    the claim-level condition (``all``, ``not_at_fault`` or
    ``member_at_fault``).  Keeping the two apart lets the wide claim summary
    count components per claim first and apply the claim's liability after
    the aggregate, without joining claims onto every component.
    """

    name: str
    component: Column
    gate: str
    stages: tuple[Stage, ...]
    keys: tuple[str, ...] = ()


def _status(*values: str) -> Column:
    return F.coalesce(F.col("status").isin(*values), F.lit(False))


def _c(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _provider_code() -> Column:
    """Provider name, trimmed and upper-cased: a column of the counting input
    (computed once per row), else derived from ``provider_name``."""
    return F.upper(F.col("provider_name"))


def _predicates(rules: Rules, prov: Column | None = None) -> dict[str, Column]:
    """Component-level predicates (no claim columns)."""
    prov = _provider_code() if prov is None else prov
    return {
        "fpm": _c((F.col("job_party_type") == "FIRST PARTY") & (F.col("job_type") == "MOTOR")),
        "agreed": _c(F.col("status").isNotNull() & ~F.col("status").isin(*DECLINED)),
        "declined": _status(*DECLINED),
        "managed": _c(F.col("tracking_only").isNull() | (F.col("tracking_only") == "NO")),
        "credit": _c(prov.isin(*rules.credit_repair_providers)),
        "repair": _c(F.col("component_type_code") == "MOTOR_REPAIR"),
        "prov": prov,
    }


def claim_gate(gate: str, liability: Column, claim_number: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Claim-level condition of a family, from the claim's present liability
    decision (normalised) and claim number."""
    naf = _c(liability.isNotNull() & (liability != "FAULT"))
    if gate == "all":
        return F.lit(True)
    if gate == "not_at_fault":
        return naf
    if gate == "member_at_fault":
        return _c(F.upper(F.trim(claim_number)).startswith(rules.member_prefix)) & _c(liability == "FAULT")
    raise ValueError(gate)


def not_at_fault(liability: Column) -> Column:
    return _c(liability.isNotNull() & (liability != "FAULT"))


def _stage(name: str, needs_not_at_fault: bool = False) -> Stage:
    return Stage(name.lower().replace(" ", "_"), _status(name), needs_not_at_fault)


def families(rules: Rules = DEFAULT_RULES, prov: Column | None = None) -> dict[str, Family]:
    p = _predicates(rules, prov)
    fpm, agreed, declined = p["fpm"], p["agreed"], p["declined"]
    prov = p["prov"]
    total = Stage("total", F.lit(True))
    out: dict[str, Family] = {}

    managed_plain = p["managed"] & ~p["credit"]
    network = managed_plain & _c(F.col("network_approved") == "YES")
    non_network = managed_plain & _c(F.col("network_approved") == "NO")
    out["repair_network_funnel"] = Family(
        "repair_network_funnel",
        fpm & p["repair"],
        "not_at_fault",
        (
            Stage("repair_total", F.lit(True)),
            Stage("managed_total", p["managed"]),
            Stage("network_total", network),
            Stage("network_agreed", network & agreed),
            Stage("non_network_total", non_network),
            Stage("non_network_agreed", non_network & agreed),
        ),
    )
    out["at_fault_repair_funnel"] = Family(
        "at_fault_repair_funnel",
        fpm & _c(F.col("component_type_description") == "AT FAULT SCHEME"),
        "member_at_fault",
        (
            total,
            Stage("agreed", agreed),
            Stage("declined", declined),
            Stage("pending", _status("ASSIGNED", "ACCEPTED", "DEPLOYED")),
            Stage("accepted", _status("ESTIMATED", "ESTIMATE AUTHORISED", "IN PROGRESS")),
            Stage("complete", _status("INVOICE ENTERED", "INVOICED", "COMPLETE", "SETTLED")),
        ),
    )
    repair_stages = ("ASSIGNED", "REFUSED", "DEPLOYED", "ACCEPTED", "IN PROGRESS", "ESTIMATED", "ESTIMATE AUTHORISED")
    out["subrogated_repair_funnel"] = Family(
        "subrogated_repair_funnel",
        fpm & p["repair"] & ~p["credit"],
        "not_at_fault",
        (total, Stage("agreed", agreed), *(_stage(s) for s in repair_stages), _stage("COMPLETE")),
    )
    out["credit_repair_funnel"] = Family(
        "credit_repair_funnel",
        fpm & p["repair"] & p["credit"],
        "all",
        (
            Stage("total", F.lit(True), True),
            Stage("agreed", agreed, True),
            *(_stage(s, True) for s in repair_stages),
            _stage("COMPLETE"),
        ),
    )
    out["tow_funnel"] = Family(
        "tow_funnel",
        fpm & _c(F.col("service_type") == "RECOVERY AGENTS"),
        "all",
        (
            total,
            Stage("agreed", agreed),
            Stage("declined", declined),
            _stage("ASSIGNED"),
            _stage("DEPLOYED"),
            _stage("ACCEPTED"),
            _stage("IN PROGRESS"),
            _stage("COMPLETE"),
            Stage("refused", _status("REFUSED", "REPUDIATED")),
            _stage("CANCELLED"),
        ),
        ("provider_group",),
    )
    hire_stages = (
        total,
        Stage("agreed", agreed),
        *(_stage(s) for s in ("ASSIGNED", "DEPLOYED", "ACCEPTED", "IN PROGRESS", "REFUSED", "COMPLETE", "CANCELLED")),
    )
    out["hire_funnel"] = Family(
        "hire_funnel", fpm & _c(F.col("service_type") == "HIRE CAR"), "not_at_fault", hire_stages
    )
    out["credit_hire_funnel"] = Family(
        "credit_hire_funnel",
        fpm & _c(F.col("service_type") == "CREDIT HIRE"),
        "not_at_fault",
        (*hire_stages, _stage("REPUDIATED")),
    )
    out["hire_supplier_funnel"] = Family(
        "hire_supplier_funnel",
        fpm & _c(F.col("service_type").isin("HIRE CAR", "CREDIT HIRE")),
        "not_at_fault",
        (total, *(_stage(s) for s in ("ASSIGNED", "ACCEPTED", "REFUSED", "COMPLETE", "CANCELLED"))),
        ("supplier", "hire_kind"),
    )
    solicitor = fpm & _c(F.col("service_type") == "SOLICITORS")
    sol = solicitor & _c(F.col("component_type_code") == "GENERIC")
    rm = solicitor & _c(F.col("component_type_code") == "COM_SOLICITORS") & _c(prov == rules.recovery_manager)
    out["legal_funnel"] = Family(
        "legal_funnel",
        sol | rm,
        "all",
        (
            *(Stage(f"sol_{st.name}", sol & st.cond) for st in (_stage(s) for s in ("ASSIGNED", "DEPLOYED", "ACCEPTED", "COMPLETE", "REFUSED"))),
            *(Stage(f"rm_{st.name}", rm & st.cond) for st in (_stage(s) for s in ("DEPLOYED", "ACCEPTED", "COMPLETE", "REFUSED"))),
        ),
    )
    out["injury_funnel"] = Family(
        "injury_funnel",
        _c(F.col("job_type") == "PI")
        & _c(F.col("contact_role").isNull() | (F.col("contact_role") == "FIRST PARTY PASSENGER"))
        & _c(F.col("service_type") == "SOLICITORS"),
        "all",
        tuple(_stage(s) for s in ("ASSIGNED", "DEPLOYED", "ACCEPTED", "REFUSED", "COMPLETE")),
        ("firm",),
    )
    out["salvage_funnel"] = Family(
        "salvage_funnel",
        fpm & _c(prov == rules.salvage_agent) & _c(F.col("service_type") == "SALVAGE AGENT"),
        "all",
        (total, *(_stage(s) for s in ("ASSIGNED", "DEPLOYED", "ACCEPTED", "IN PROGRESS", "COMPLETE", "REFUSED", "CANCELLED"))),
    )
    return out


def tow_groups(rules: Rules = DEFAULT_RULES) -> tuple[tuple[str, tuple[str, ...]], ...]:
    a, b, c, p = rules.tow_a, rules.tow_b, rules.tow_c, rules.tow_prepaid
    return (
        ("all", (a, b, c, p)),
        ("standard", (a, b, c)),
        ("ab", (a, b)),
        ("a", (a,)),
        ("b", (b,)),
        ("c", (c,)),
        ("p", (p,)),
    )


def _with_keys(components: DataFrame, family: Family, rules: Rules) -> DataFrame:
    if family.name == "tow_funnel":
        # A tow belongs to every group that lists its provider: explode the
        # (small, fixed) group list per row.
        prov = F.upper(F.col("provider_name"))
        groups = F.array(*[F.when(prov.isin(*members), F.lit(g)) for g, members in tow_groups(rules)])
        return components.withColumn("provider_group", F.explode(groups)).filter(F.col("provider_group").isNotNull())
    if family.name == "hire_supplier_funnel":
        return components.withColumn("supplier", F.upper("provider_name")).withColumn("hire_kind", F.col("service_type"))
    if family.name == "injury_funnel":
        return components.withColumn("firm", F.col("provider_name"))
    return components


def funnel(components: DataFrame, family: Family, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per claim (and family keys) with a member component; one
    bigint counter per stage.  ``components`` carries ``liability`` and
    ``claim_number`` of the claim."""
    liability, number = F.col("liability"), F.col("claim_number")
    naf = not_at_fault(liability)
    members = _with_keys(
        components.filter(family.component & claim_gate(family.gate, liability, number, rules)), family, rules
    )
    return members.groupBy("claim_id", *family.keys).agg(
        *[count_when(st.cond & naf if st.needs_not_at_fault else st.cond).alias(st.name) for st in family.stages]
    )


def family_report(src: Tables, name: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return funnel(service_components(src, rules, with_claim_number=True), families(rules)[name], rules)


def component_status_matrix(src: Tables) -> DataFrame:
    """Components per claim, provider service type and present status."""
    comp = current_components(src).filter(F.col("claim_id").isNotNull())
    prov = src.providers.select("serviceprovider_key", code("service_type").alias("service_type"))
    return (
        comp.join(prov, "serviceprovider_key", "left")
        .groupBy("claim_id", "service_type", code("status_description").alias("status"))
        .agg(F.count("job_component_id").alias("components"))
    )


def service_progress(src: Tables) -> DataFrame:
    """Whether any first-party repair is complete, and the state of the latest
    accepted or completed tow."""
    comp = current_components(src).filter(F.col("claim_id").isNotNull())
    status = code("status_description")
    repair_done = (
        comp.filter(
            (code("job_party_type") == "FIRST PARTY")
            & (code("job_type") == "MOTOR")
            & (code("component_type_code") == "MOTOR_REPAIR")
            & (status == "COMPLETE")
        )
        .select("claim_id")
        .distinct()
        .withColumn("_done", F.lit(1))
    )
    towers = src.providers.filter(code("service_type") == "RECOVERY AGENTS").select("serviceprovider_key")
    tows = comp.join(towers, "serviceprovider_key", "left_semi").filter(status.isin("ACCEPTED", "COMPLETE"))
    last_tow = top_per_key(
        tows, ["claim_id"], [F.col("transaction_date").desc_nulls_last(), F.col("job_component_id").desc()]
    ).select("claim_id", code("status_description").alias("_tow"))
    claims = current_claim_rows(src).select("claim_id", code("status_code").alias("_claim_status"))
    df = claims.join(repair_done, "claim_id", "left").join(last_tow, "claim_id", "left")
    progress = (
        F.when(F.col("_tow") == "COMPLETE", F.lit("Completed"))
        .when((F.col("_tow") == "ACCEPTED") & F.col("_claim_status").isin("OPEN", "REOPENED"), F.lit("Deployed"))
    )
    return df.select(
        "claim_id",
        F.coalesce(F.col("_done"), F.lit(0)).cast("int").alias("repair_complete"),
        progress.alias("tow_progress"),
    )


# ---------------------------------------------------------------- claim counters


def _live(kind: str) -> Column:
    if kind == "repair":
        return _status("ASSIGNED", "DEPLOYED", "ACCEPTED", "IN PROGRESS", "COMPLETE", "ESTIMATED", "ESTIMATE AUTHORISED")
    return _status("ASSIGNED", "DEPLOYED", "ACCEPTED", "IN PROGRESS", "COMPLETE")


def uptake_counters(rules: Rules = DEFAULT_RULES, prov: Column | None = None) -> list[tuple[str, Column, Column, str]]:
    """(name, component condition, stage condition, claim gate) of the
    counters that the uptake and tow-product flags read."""
    p = _predicates(rules, prov)
    fpm, agreed, repair, credit = p["fpm"], p["agreed"], p["repair"], p["credit"]
    hire = fpm & _c(F.col("service_type") == "HIRE CAR")
    chire = fpm & _c(F.col("service_type") == "CREDIT HIRE")
    groups = dict(tow_groups(rules))
    tow = fpm & _c(F.col("service_type") == "RECOVERY AGENTS")
    standard = tow & _c(p["prov"].isin(*groups["standard"]))
    prepaid = tow & _c(p["prov"].isin(*groups["p"]))
    scheme = fpm & _c(F.col("component_type_description") == "AT FAULT SCHEME")
    offered = (fpm & repair) | hire | chire
    plain_repair = fpm & repair & ~credit
    credit_repair = fpm & repair & credit
    every = F.lit(True)
    live_repair, live_hire = _live("repair"), _live("hire")
    return [
        ("n_total", offered, every, "not_at_fault"),
        ("n_agreed", offered, agreed, "not_at_fault"),
        ("n_sub_live", plain_repair, live_repair, "not_at_fault"),
        ("n_hire_live", hire, live_hire, "not_at_fault"),
        ("n_credit_live", credit_repair, live_repair, "not_at_fault"),
        ("n_chire_live", chire, live_hire, "not_at_fault"),
        ("n_credit_total", credit_repair, every, "not_at_fault"),
        ("n_chire_total", chire, every, "not_at_fault"),
        ("n_credit_done", credit_repair, _status("COMPLETE"), "all"),
        ("n_std_total", standard, every, "all"),
        ("n_std_agreed", standard, agreed, "all"),
        ("n_pre_total", prepaid, every, "all"),
        ("n_pre_agreed", prepaid, agreed, "all"),
        ("n_scheme_total", scheme, every, "member_at_fault"),
        ("n_scheme_agreed", scheme, agreed, "member_at_fault"),
    ]


SUMMARY_FAMILIES = (
    "repair_network_funnel", "at_fault_repair_funnel", "subrogated_repair_funnel", "credit_repair_funnel",
    "hire_funnel", "credit_hire_funnel", "legal_funnel", "salvage_funnel",
)


CounterPart = tuple[str, Column, Column, str, bool]


def counter_parts(rules: Rules = DEFAULT_RULES) -> list[CounterPart]:
    """Every fixed-width claim counter as (column, component condition, stage
    condition, claim gate, also needs not-at-fault).

    Conditions read the normalised provider name from the ``provider_code``
    column of the counting input, so it is computed once per component.
    """
    prov = F.col("provider_code")
    fams = families(rules, prov)
    parts: list[CounterPart] = []
    for name in SUMMARY_FAMILIES:
        fam = fams[name]
        prefix = "cnt_" + name.replace("_funnel", "")
        for st in fam.stages:
            parts.append((f"{prefix}_{st.name}", fam.component, st.cond, fam.gate, st.needs_not_at_fault))
    tow = fams["tow_funnel"]
    for group, members in tow_groups(rules):
        in_group = tow.component & _c(prov.isin(*members))
        for st in tow.stages:
            parts.append((f"cnt_tow_{group}_{st.name}", in_group, st.cond, "all", False))
    hire = fams["hire_supplier_funnel"]
    for label, name in rules.hire_suppliers:
        for kind, slug in (("HIRE CAR", "hire"), ("CREDIT HIRE", "credit_hire")):
            own = hire.component & _c(prov == name) & _c(F.col("service_type") == kind)
            for st in hire.stages:
                parts.append((f"cnt_supplier_{label}_{slug}_{st.name}", own, st.cond, hire.gate, False))
    injury = fams["injury_funnel"]
    for label, name, by_prefix in rules.injury_firms:
        firm = injury.component & (_c(prov.startswith(name)) if by_prefix else _c(prov == name))
        for st in injury.stages:
            parts.append((f"cnt_injury_{label}_{st.name}", firm, st.cond, injury.gate, False))
    old = at_fault_old_process(rules, prov)
    for st in old.stages:
        parts.append((f"cnt_at_fault_old_{st.name}", old.component, st.cond, old.gate, False))
    parts += [(n, comp, stage, gate, False) for n, comp, stage, gate in uptake_counters(rules, prov)]
    return parts


def counter_specs(rules: Rules = DEFAULT_RULES) -> list[tuple[str, Column, str, bool]]:
    """Every claim counter as (column, condition, claim gate, also needs
    not-at-fault)."""
    return [(n, comp & stage, gate, naf) for n, comp, stage, gate, naf in counter_parts(rules)]


def at_fault_old_process(rules: Rules = DEFAULT_RULES, prov: Column | None = None) -> Family:
    """At-fault member repairs under the old process (repair or work-provider
    components): outcome and network counters.  Kept for the claim summary."""
    p = _predicates(rules, prov)
    managed_plain = p["managed"] & ~p["credit"]
    network = managed_plain & _c(F.col("network_approved") == "YES")
    non_network = managed_plain & _c(F.col("network_approved") == "NO")
    return Family(
        "at_fault_old_process",
        p["fpm"] & _c(F.col("component_type_code").isin("MOTOR_REPAIR", "WORK_PROVIDER")),
        "member_at_fault",
        (
            Stage("total", F.lit(True)),
            Stage("agreed", p["agreed"]),
            Stage("declined", p["declined"]),
            Stage("network_total", network),
            Stage("network_agreed", network & p["agreed"]),
            Stage("non_network_total", non_network),
            Stage("non_network_agreed", non_network & p["agreed"]),
        ),
    )


CounterSpec = tuple[str, Column, str, bool]


def component_counts(src: Tables, rules: Rules = DEFAULT_RULES, parts: list[CounterPart] | None = None) -> DataFrame:
    """Ungated counters per claim with a service component: one conditional
    aggregate over the components, which never touch the claims table.

    Each distinct component condition and stage condition is evaluated once
    per row into a boolean column (a narrow projection that stays within
    whole-stage code generation); each counter is then the count of rows
    where its two flags hold.
    """
    comps = service_components(src, rules, with_claims=False)
    flags: dict[str, tuple[str, Column]] = {}

    def flag(c: Column) -> str:
        key = str(c)
        if key not in flags:
            flags[key] = (f"_f{len(flags)}", c)
        return flags[key][0]

    parts = parts if parts is not None else counter_parts(rules)
    pairs = [(n, flag(comp), flag(stage)) for n, comp, stage, _, _ in parts]
    marked = comps.select("claim_id", *[c.alias(a) for a, c in flags.values()])
    return marked.groupBy("claim_id").agg(
        *[count_when(F.col(a) & F.col(b)).alias(n) for n, a, b in pairs]
    )


def gated_counters(
    df: DataFrame,
    liability: Column,
    claim_number: Column,
    rules: Rules = DEFAULT_RULES,
    specs: list[CounterPart] | list[CounterSpec] | None = None,
) -> DataFrame:
    """Apply each counter's claim gate on a frame holding the claim's
    liability and number next to :func:`component_counts`.  A claim without
    components keeps NULL counters; a failed gate gives 0.

    Gates are columns of their own first, so that each is evaluated once per
    claim and not once per counter."""
    specs = specs if specs is not None else counter_parts(rules)
    naf = not_at_fault(liability)
    gates: dict[tuple[str, bool], Column] = {}
    for *_, gate, needs_naf in specs:
        if (gate, needs_naf) not in gates:
            ok = claim_gate(gate, liability, claim_number, rules)
            gates[(gate, needs_naf)] = ok & naf if needs_naf else ok
    held = {key: f"_gate{k}" for k, key in enumerate(gates)}
    null_count, zero = F.lit(None).cast("bigint"), F.lit(0).cast("bigint")
    counters = {
        name: F.when(F.col(name).isNull(), null_count).when(F.col(held[gate, needs_naf]), F.col(name)).otherwise(zero)
        for name, *_, gate, needs_naf in specs
    }
    return df.withColumns({held[key]: c for key, c in gates.items()}).withColumns(counters).drop(*held.values())


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0).cast("int")


def uptake_flags(subrogated: Column, counter: Callable[[str], Column] = F.col) -> list[Column]:
    """Ten 0/1 service uptake flags from gated counters (``counter(name)``
    gives the gated counter column)."""

    def n(c: str) -> Column:
        return F.coalesce(counter(c), F.lit(0))

    # An unknown decision is neither subrogated nor not.
    sub, unsub = F.coalesce(subrogated, F.lit(False)), F.coalesce(~subrogated, F.lit(False))
    return [
        _flag(n("n_total") > 0).alias("services_offered"),
        _flag(n("n_agreed") > 0).alias("services_accepted"),
        _flag(sub & (n("n_sub_live") > 0)).alias("subrogated_repair"),
        _flag(sub & (n("n_hire_live") > 0)).alias("subrogated_hire"),
        _flag(sub & ((n("n_sub_live") > 0) | (n("n_hire_live") > 0))).alias("subrogated_either"),
        _flag(unsub & ((n("n_credit_live") > 0) | (n("n_credit_done") > 0))).alias("credit_repair_accepted"),
        _flag(n("n_chire_live") > 0).alias("credit_hire_accepted"),
        _flag((n("n_credit_total") > 0) | (n("n_chire_total") > 0)).alias("any_credit"),
        _flag(n("n_std_agreed") > 0).alias("standard_tow_agreed"),
        _flag(n("n_pre_agreed") > 0).alias("prepaid_tow_agreed"),
    ]


def tow_product_flags(
    subrogated: Column, claim_number: Column, rules: Rules = DEFAULT_RULES, counter: Callable[[str], Column] = F.col
) -> list[Column]:
    """Offered and accepted flags for the four tow products and roll-ups."""

    def n(c: str) -> Column:
        return F.coalesce(counter(c), F.lit(0))

    # An unknown decision is neither subrogated nor not.
    sub, unsub = F.coalesce(subrogated, F.lit(False)), F.coalesce(~subrogated, F.lit(False))
    member = _c(F.upper(F.trim(claim_number)).startswith(rules.member_prefix))
    out = []
    for kind, std, pre, scheme in (
        ("offered", "n_std_total", "n_pre_total", "n_scheme_total"),
        ("accepted", "n_std_agreed", "n_pre_agreed", "n_scheme_agreed"),
    ):
        at_fault = member & (n(scheme) > 0) & (n(std) > 0)
        prepaid = member & (n(pre) > 0)
        subrogated_tow = sub & (n(std) > 0) & (n(pre) == 0)
        free = unsub & (n(std) > 0) & (n(scheme) == 0)
        out += [
            _flag(at_fault).alias(f"at_fault_tow_{kind}"),
            _flag(prepaid).alias(f"prepaid_tow_{kind}"),
            _flag(subrogated_tow).alias(f"subrogated_tow_{kind}"),
            _flag(free).alias(f"free_tow_{kind}"),
            _flag(at_fault | prepaid | subrogated_tow | free).alias(f"any_tow_{kind}"),
        ]
    out += [
        _flag(member & sub & (n("n_std_agreed") == 1)).alias("member_subrogated_tow"),
        F.when((n("n_std_total") + n("n_pre_total")) > 0, "Y").otherwise("N").alias("tow_on_claim"),
        F.when((n("n_std_agreed") + n("n_pre_agreed")) > 0, "Y").otherwise("N").alias("tow_agreed"),
    ]
    return out


def _claims_with_counters(src: Tables, rules: Rules) -> DataFrame:
    specs = counter_parts(rules)
    claims = current_claim_rows(src).select(
        "claim_id", "subrogated", "claim_number", code("liability_decision").alias("liability")
    )
    df = claims.join(component_counts(src, rules, specs), "claim_id", "left")
    return gated_counters(df, F.col("liability"), F.col("claim_number"), rules, specs)


def service_uptake(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ten 0/1 flags per current claim for services offered and taken up."""
    return _claims_with_counters(src, rules).select("claim_id", *uptake_flags(F.col("subrogated")))


def tow_products(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Offered and accepted flags for the four tow products and roll-ups."""
    return _claims_with_counters(src, rules).select(
        "claim_id", *tow_product_flags(F.col("subrogated"), F.col("claim_number"), rules)
    )
