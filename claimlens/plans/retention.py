"""Clears personal data of claims closed long ago from the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF
from claimlens.functions.columns import code, ntz_literal
from claimlens.operators.relational import lookup
from claimlens.plans.claims import current_claim_rows
from claimlens.plans.operations import months_before
from claimlens.sources import storage
from claimlens.sources.tables import Tables

YEARS_KEPT = 3
#: Personal columns per table.
PERSONAL = {
    "claim_parties": ("title", "forename", "surname", "dob", "email", "mobile", "daytime_phone", "evening_phone", "postal_address", "postcode", "registration"),
    "claim_versions": ("event_circumstances",),
    "complaints": ("description",),
}


def expired_claims(claim_versions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, years: int = YEARS_KEPT) -> DataFrame:
    """Current claims closed more than so many years before ``as_of``, with their closing date."""
    closed = current_claim_rows(Tables(claim_versions.sparkSession, frames={"claim_versions": claim_versions}))
    return closed.where((code("status_code") == "CLOSED") & (F.col("closed_date") < ntz_literal(months_before(as_of, 12 * years)))).select("claim_id", "closed_date")


def _cleared(table: DataFrame, name: str) -> DataFrame:
    """Nulls in the personal columns of the rows marked ``_clear``."""
    kind = {f.name: f.dataType for f in table.schema.fields}
    clear = lambda c: F.when(~F.col("_clear"), F.col(c)).cast(kind[c]).alias(c) if c in PERSONAL[name] else F.col(c)
    return table.select(*(clear(c) for c in table.columns if not c.startswith("_")))


def expire_personal_data(tables: dict[str, DataFrame], target: str, as_of: dt.datetime = DEFAULT_AS_OF, years: int = YEARS_KEPT) -> DataFrame:
    """Write cleared copies of the tables in :data:`PERSONAL` below ``target``; returns a row per expired claim with the rows cleared and kept.

    All rows of an expired claim are cleared, history included. A party that also
    has a row on a claim that hasn't expired keeps its data. The rows of a table
    stay as many as they were, and clearing the copies again changes nothing.
    """
    target = target.rstrip("/")
    expired = storage.written(expired_claims(tables["claim_versions"], as_of, years), "expired")
    marks = expired.select("claim_id", F.lit(True).alias("_expired"))
    marked = {name: lookup(tables[name], marks, "claim_id").withColumn("_expired", F.coalesce("_expired", F.lit(False))) for name in PERSONAL}
    still_needed = marked["claim_parties"].where(~F.col("_expired") & F.col("claim_id").isNotNull()).select("party_id", F.lit(True).alias("_needed")).distinct()
    marked["claim_parties"] = lookup(marked["claim_parties"], still_needed, "party_id")
    reports = []
    for name, table in marked.items():
        needed = F.coalesce("_needed", F.lit(False)) if name == "claim_parties" else F.lit(False)
        table = table.withColumn("_clear", F.col("_expired") & ~needed)
        storage.materialize(_cleared(table, name), f"{target}/{name}")
        reports.append(table.where("_expired").select("claim_id", F.lit(name == "claim_parties").alias("party"), "_clear"))
    rows = reports[0].unionByName(reports[1]).unionByName(reports[2])
    count = lambda cond, name: F.count(F.when(cond, 1)).alias(name)
    counts = rows.groupBy("claim_id").agg(
        count(F.col("party") & F.col("_clear"), "party_rows"), count(F.col("party") & ~F.col("_clear"), "kept_rows"), count(~F.col("party"), "text_rows")
    )
    return expired.join(counts, "claim_id")
