"""Invoices and recovery demands.

Invoice lines arrive with their header repeated on each line, and about one
line in a hundred is delivered twice; copies share ``invoice_line_key`` and
are removed once, on the narrow key, before any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_RULES, Rules
from claimlens.functions.columns import code, is_current, joined_text
from claimlens.operators.relational import classify, lookup, top_per_key
from claimlens.plans.claims import current_claim_rows, current_links, party_by_id, user_names
from claimlens.sources.tables import Tables

MONEY = "decimal(28,2)"
CURRENT_LINES = ("current_lines",)


def current_lines(src: Tables) -> DataFrame:
    """Current invoice lines, each delivered copy counted once."""
    key = "invoice_line_key"
    # Copies are alike, so any will do. Picking a row costs less than an aggregate over all columns.
    return src.shared(CURRENT_LINES, lambda: top_per_key(src.invoice_lines.filter(is_current()), [key], [F.col(key)]))


def addressee_name(partytype: Column, organisation: Column, company: Column, forename: Column, surname: Column) -> Column:
    t = code(partytype)
    return classify(
        [
            (t.isin("INSURER", "ORGANISATION"), organisation),
            (t == "COMPANY", company),
            (t.isin("DRIVER", "PERSON"), joined_text([forename, surname])),
        ],
        None,
    )


def invoice_addressees(src: Tables) -> DataFrame:
    """Display name of each current line's addressee by its party type."""
    party = party_by_id(src).select(
        F.col("party_id").alias("invoice_to_party_id"),
        addressee_name(
            F.col("partytype_code"), F.col("organisation_name"), F.col("companyname"), F.col("forename"), F.col("surname")
        ).alias("addressee"),
    )
    lines = current_lines(src).select("invoice_line_key", "invoice_to_party_id")
    return lookup(lines, party, "invoice_to_party_id").select("invoice_line_key", "invoice_to_party_id", "addressee")


def invoice_charges(src: Tables, keys: tuple[str, ...] = ("invoice_id",)) -> DataFrame:
    """Net, VAT, gross and due totals over current, effective lines, gross
    split by charge type (an empty split is NULL)."""
    lines = current_lines(src).filter(F.col("line_effective") == F.lit(True))
    ct = code("charge_type")

    def split(*types: str) -> Column:
        return F.sum(F.when(ct.isin(*types), F.col("gross_amt"))).cast(MONEY)

    return lines.groupBy(*keys).agg(
        F.sum("nett_amt").cast(MONEY).alias("nett"),
        F.sum("vat_amt").cast(MONEY).alias("vat"),
        F.sum("gross_amt").cast(MONEY).alias("gross"),
        F.sum("invoice_total_due_amt").cast(MONEY).alias("due"),
        split("TOTAL_LOSS").alias("gross_total_loss"),
        split("REPAIR", "OTHERFEES").alias("gross_repair"),
        split("HIRE_CAR").alias("gross_hire"),
        split("TOW_FEE").alias("gross_tow"),
    )


def demand_lines(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current, effective lines of authorised sale invoices in the outlay
    categories, on current claims, raised by a known user, with the raiser's
    name and every column the demand reports read."""
    lines = current_lines(src).filter(
        (F.col("line_effective") == F.lit(True))
        & (code("ledger_type") == "SALE")
        & (code("invoice_status") == "AUTHORISED")
        & F.col("charge_type").isNotNull()
        & code("invoice_category").isin(*rules.outlay_categories)
    )
    claims = current_claim_rows(src).select("claim_id")
    users = user_names(src, "performed_by", "raised_by")
    return lines.join(claims, "claim_id", "left_semi").join(users, "performed_by", "inner")


def demand_columns() -> list[Column]:
    return [
        F.col("invoice_line_key"),
        F.col("claim_id"),
        F.col("invoice_id"),
        F.col("invoice_number"),
        code("invoice_category").alias("category"),
        code("charge_type").alias("charge_type"),
        F.col("invoice_type"),
        F.col("gross_amt").alias("demanded"),
        F.col("invoice_date").alias("requested_date"),
        F.col("raised_by"),
        F.lit("Invoice").alias("channel"),
    ]


def invoice_demands(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recovery demands raised by authorised sale invoices in the outlay
    categories, on current claims, raised by a known user."""
    return demand_lines(src, rules).select(*demand_columns())


def first_negotiations(src: Tables) -> DataFrame:
    """Each claim's earliest live, non-zero recovery negotiation with a known handler."""
    neg = src.negotiations.filter(
        is_current()
        & (code("negotiation_type_code") == "RECOVERY")
        & code("status").isNotNull()
        & (code("status") != "REJECTED")
        & F.col("demand_amt").isNotNull()
        & (F.col("demand_amt") != 0)
    )
    claims = current_claim_rows(src).select("claim_id")
    users = user_names(src, "handler_id", "handler")
    cand = neg.join(claims, "claim_id", "left_semi").join(users, "handler_id", "inner")
    return top_per_key(
        cand, ["claim_id"], [F.col("transaction_date").asc_nulls_first(), F.col("negotiation_txn_key").asc()]
    )


def negotiation_demands(src: Tables) -> DataFrame:
    """The :func:`first_negotiations`, shaped as demands."""
    return first_negotiations(src).select(
        "claim_id",
        "negotiation_id",
        F.col("demand_amt").alias("demanded"),
        F.col("transaction_date").alias("requested_date"),
        "handler",
        F.lit("Negotiation").alias("channel"),
    )


def credit_split(invoice_type: Column, reason: Column, gross: Column) -> tuple[Column, Column, Column]:
    """(error, abandoned, cleansed) credit amounts of one demand line."""
    credit = code(invoice_type) == "CREDIT"
    r = code(reason)
    g = F.coalesce(gross, F.lit(0).cast("decimal(18,2)"))
    zero = F.lit(0).cast("decimal(18,2)")
    is_error = r.isin("OUTLAY_AMENDMENT", "OUTLAY_REDIRECTION")
    error = F.when(credit & is_error, g).otherwise(zero)
    abandoned = F.when(credit & r.isNotNull() & ~is_error, g).otherwise(zero)
    cleansed = error + F.when(credit & r.isin("DISCOUNT", "COMSETTLEMENT"), g).otherwise(zero)
    return error.cast("decimal(18,2)"), abandoned.cast("decimal(18,2)"), cleansed.cast("decimal(18,2)")


def credit_notes(src: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit splits of each invoice demand line (zero for non-credit lines)."""
    error, abandoned, cleansed = credit_split(F.col("invoice_type"), F.col("credit_note_reason"), F.col("gross_amt"))
    return demand_lines(src, rules).select(
        "invoice_line_key", error.alias("error_amt"), abandoned.alias("abandoned_amt"), cleansed.alias("cleansed_amt")
    )


def recovery_contacts(src: Tables) -> DataFrame:
    """Newest recovery handler of the claim, and the party id of the other
    side's insurer matched by name across all claims."""
    handlers = current_links(src, "CLAIM_HANDLER").filter(code("handler_type") == "RECOVERY HANDLER")
    newest = top_per_key(
        handlers,
        ["claim_id"],
        [F.col("eff_start").desc_nulls_last(), F.col("eff_end").desc_nulls_last(), F.col("link_key").desc()],
    ).select("claim_id", F.col("party_id").alias("_handler_id"))
    names = user_names(src, "_handler_id", "_handler_name")
    # One row per insurer name: the highest audit key wins.  Reducing before
    # the join keeps a popular insurer (many links) from skewing it.
    insurers = top_per_key(
        src.claim_parties.filter(code("partytype_code") == "INSURER").withColumn("_name", code("organisation_name")),
        ["_name"],
        [F.col("audit_key").desc(), F.col("link_key").desc()],
    ).select("_name", F.col("party_id").alias("tp_insurer_party_id"))
    claims = current_claim_rows(src).select("claim_id", code("tp_insurer").alias("_name"))
    df = lookup(claims.join(newest, "claim_id", "left").join(names, "_handler_id", "left"), insurers, "_name")
    return df.select(
        "claim_id",
        F.coalesce(F.col("_handler_name"), F.lit("NA")).alias("recovery_handler"),
        "tp_insurer_party_id",
    )


# ---------------------------------------------------------------- positions

REPAIR_CATS = ("REPAIR COST",)
HIRE_CATS = ("HIRE COST",)
TOW_CATS = ("SERVICE PROVISION FEE", "RECOVERY", "TOW OUTLAY")
LINE_COUNTED = ("tow_active", "tow_raised")


def invoice_slice() -> Column:
    """Which invoice slice a line belongs to, or NULL."""
    cat = code("invoice_category")
    ledger, status = code("ledger_type"), code("invoice_status")
    purchase = (ledger == "PURCHASE") & (status != "REJECTED")
    active = (ledger == "SALE") & (status == "ACTIVE")
    raised = (ledger == "SALE") & (status == "AUTHORISED")
    repair = cat.isNull() | cat.isin(*REPAIR_CATS)
    return classify(
        [
            (repair & purchase, "repair_purchase"),
            (repair & active, "repair_active"),
            ((repair | (cat == "OUTLAY")) & raised, "repair_raised"),
            (cat.isin(*HIRE_CATS) & active, "hire_active"),
            (cat.isin(*HIRE_CATS) & raised, "hire_raised"),
            (cat.isin(*TOW_CATS) & purchase, "tow_purchase"),
            (cat.isin(*TOW_CATS) & active, "tow_active"),
            (cat.isin(*TOW_CATS) & raised, "tow_raised"),
        ],
        None,
    )


def invoice_positions(src: Tables) -> DataFrame:
    """Per claim and slice: invoices, gross and last invoice date.

    One scan of the lines, reduced first per (claim, slice, invoice) and then
    per (claim, slice): the distinct invoice count falls out of the first
    level without a separate distinct aggregate.
    """
    lines = (
        current_lines(src)
        .filter(F.col("claim_id").isNotNull())
        .withColumn("slice", invoice_slice())
        .filter(F.col("slice").isNotNull())
    )
    repair_gross = code("charge_type").isin("REPAIR", "OTHERFEES")
    gross = F.when((F.col("slice") != "repair_raised") | repair_gross, F.col("gross_amt"))
    per_invoice = lines.groupBy("claim_id", "slice", "invoice_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(gross).alias("_gross"), F.max("invoice_date").alias("_last")
    )
    return per_invoice.groupBy("claim_id", "slice").agg(
        F.when(F.col("slice").isin(*LINE_COUNTED), F.sum("_lines"))
        .otherwise(F.count("invoice_id"))
        .cast("bigint")
        .alias("invoices"),
        F.sum("_gross").cast(MONEY).alias("gross"),
        F.max("_last").alias("last_date"),
    )
