"""How the cost of claims develops after the quarter of the incident, and what it will come to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF
from claimlens.functions.columns import is_current
from claimlens.plans.claims import current_claim_rows
from claimlens.sources.tables import Tables

MONEY = "decimal(28,2)"


def _quarter(c: str | Column) -> Column:
    """Quarters since year 0."""
    return F.year(c) * 4 + F.quarter(c) - 1


def _reserve_changes(src: Tables) -> DataFrame:
    """Per claim and quarter, by how much its reserves changed.

    Each reserve counts with its last version of a quarter, less that of the
    quarter before in which it had one; so the changes up to any quarter add up
    to the versions in force at its end.
    """
    latest = src.reserves.groupBy("claim_id", "reserve_id", _quarter("transaction_date").alias("quarter")).agg(
        F.max(F.struct("transaction_date", "reserve_line_key", "reserve_amount")).alias("last")
    )
    amount = F.coalesce(F.col("last.reserve_amount"), F.lit(0))
    before = F.lag(amount, 1, 0).over(Window.partitionBy("claim_id", "reserve_id").orderBy("quarter"))
    return latest.select("claim_id", "quarter", F.lit(0).cast(MONEY).alias("paid"), (amount - before).cast(MONEY).alias("reserved"))


def _payments_issued(src: Tables) -> DataFrame:
    live = is_current() & F.col("cancelled_yyyymm").isNull() & F.col("stopped_yyyymm").isNull() & F.col("rejected_yyyymm").isNull()
    return src.payments.where(live & F.col("issued_date").isNotNull()).select(
        "claim_id", _quarter("issued_date").alias("quarter"), F.col("allocation_amount").cast(MONEY).alias("paid"), F.lit(0).cast(MONEY).alias("reserved")
    )


def loss_triangle(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Paid, reserved and incurred amounts of the claims of each incident quarter,
    at the end of that quarter (development 0) and of each later one until ``as_of``.

    Raw rows become dated changes, which are summed per incident quarter and
    development first; the running totals are taken over those few sums.
    """
    happened = F.coalesce("incident_date", "notification_date")
    claims = current_claim_rows(src).select("claim_id", _quarter(happened).alias("origin")).where("origin is not null")
    ended = as_of.year * 4 + (as_of.month - 1) // 3 - 1
    changes = (
        _payments_issued(src).unionByName(_reserve_changes(src)).where(F.col("quarter") <= ended)
        .groupBy("claim_id", "quarter").agg(F.sum("paid").alias("paid"), F.sum("reserved").alias("reserved"))
        .join(claims, "claim_id")
        .groupBy("origin", F.greatest(F.col("quarter") - F.col("origin"), F.lit(0)).alias("development"))
        .agg(F.sum("paid").alias("paid"), F.sum("reserved").alias("reserved"))
    )
    quarters = claims.where(F.col("origin") <= ended).groupBy("origin").agg(F.count(F.lit(1)).alias("claims"))
    cells = quarters.withColumn("development", F.explode(F.sequence(F.lit(0), F.lit(ended) - F.col("origin"))))
    so_far = Window.partitionBy("origin").orderBy("development")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(MONEY).alias(c)
    return (
        cells.join(changes, ["origin", "development"], "left")
        .select("origin", "development", "claims", total("paid"), total("reserved"))
        .select(
            F.make_date(F.floor(F.col("origin") / 4).cast("int"), (F.col("origin") % 4 * 3 + 1).cast("int"), F.lit(1)).alias("incident_quarter"),
            F.col("development").cast("int"), "claims", "paid", "reserved", (F.col("paid") + F.col("reserved")).cast(MONEY).alias("incurred"),
        )
    )


def ultimate_losses(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What each incident quarter's claims are expected to cost in the end.

    A quarter's incurred amount is carried on by the average growth that earlier
    quarters showed from its development to the next, and so on (chain ladder).
    """
    triangle = loss_triangle(src, as_of).select("incident_quarter", "development", "claims", "incurred")
    later = F.lead("incurred").over(Window.partitionBy("incident_quarter").orderBy("development"))
    growth = triangle.withColumn("later", later)
    factor = F.when(F.sum("incurred") == 0, 1.0).otherwise(F.sum("later").cast("double") / F.sum("incurred").cast("double"))
    factors = growth.where("later is not null").groupBy("development").agg(factor.alias("factor"))
    # A row for each development: few enough for one task.
    onwards = factors.select("development", F.product("factor").over(Window.orderBy(F.desc("development"))).alias("to_ultimate"))
    latest = growth.where("later is null").drop("later")
    ultimate = F.col("incurred").cast("double") * F.col("to_ultimate")
    return (
        latest.join(onwards, "development", "left").withColumn("to_ultimate", F.coalesce("to_ultimate", F.lit(1.0)))
        .select("incident_quarter", "development", "claims", "incurred", "to_ultimate", ultimate.alias("ultimate"), (ultimate - F.col("incurred").cast("double")).alias("outstanding"))
    )
