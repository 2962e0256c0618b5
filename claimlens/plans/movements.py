"""How claims and services move from state to state over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF
from claimlens.functions.columns import code, ntz_literal
from claimlens.operators.relational import median_per_group
from claimlens.sources.tables import Tables

OPEN_STATES = ("OPEN", "REOPENED")


def _month(c: str | Column) -> Column:
    """Months since year 0."""
    return F.year(c) * 12 + F.month(c) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def claims_movement(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open claims at the start and end of each month per claim-number prefix,
    and what came in between: new, reopened and closed claims.

    A claim's status at a month's end is that of its version valid then, the
    latest if several are. It can only change where a version begins or ends, so
    each claim is looked at in those months alone, not in all of them, and the
    balance is the running total of the changes.
    """
    edge = as_of + dt.timedelta(microseconds=1)
    ended = edge.year * 12 + edge.month - 2
    versions = src.claim_versions.select(
        "claim_id", "claim_key", "claim_number", "eff_start",
        F.struct("transaction_seq", "claim_key", code("status_code").isin(*OPEN_STATES).alias("open")).alias("version"),
        _month("eff_start").alias("first"),
        # The last month whose final microsecond the version still covers.
        (_month(F.least(F.col("eff_end"), ntz_literal(as_of)) + F.expr("interval 1 microsecond")) - 1).alias("last"),
    )
    prefix = F.upper(F.trim(F.substring(F.max_by("claim_number", "claim_key"), 1, 2)))
    prefixes = versions.groupBy("claim_id").agg(prefix.alias("prefix"), F.min("eff_start").alias("eff_start"))

    # Of versions valid over the same months the latest counts, so a claim keeps few however often it was rewritten.
    spans = versions.where("first <= last").groupBy("claim_id", "first", "last").agg(F.max("version").alias("version"))
    held = spans.groupBy("claim_id").agg(F.collect_list(F.struct("first", "last", "version")).alias("spans"))
    months = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.array(s["first"], s["last"] + 1)))))

    def state(month: Column) -> Column:
        """Whether the claim is open then; null without a version."""
        valid = F.filter("spans", lambda s: (s["first"] <= month) & (month <= s["last"]))
        latest = F.array_max(F.transform(valid, lambda s: s["version"]))
        return F.when(latest.isNotNull(), F.coalesce(latest["open"], F.lit(False)))

    states = held.select("claim_id", F.transform(months, lambda m: F.struct(m.alias("month"), state(m).alias("open"))).alias("states"))
    before = F.when(F.col("place") > 0, F.get("states", F.col("place") - 1)["open"])
    changes = states.select("claim_id", "states", F.posexplode("states").alias("place", "now")).select("claim_id", "now.month", F.col("now.open").alias("open"), before.alias("was"))
    count = lambda cond, name: F.count(F.when(cond, 1)).alias(name)
    opened, was_open = F.coalesce("open", F.lit(False)), F.coalesce("was", F.lit(False))
    moved = changes.where(F.col("month") <= ended).join(prefixes, "claim_id").groupBy("month", "prefix").agg(
        count(opened & F.col("was").isNull(), "new"), count(opened & ~F.col("was"), "reopened"), count(was_open & ~opened, "closed")
    )

    starts = prefixes.groupBy("prefix").agg(F.min("eff_start").alias("eff_start"))
    first = F.min(_month("eff_start")).over(Window.partitionBy())  # over a row for each prefix
    grid = starts.select("prefix", first.alias("first")).where(F.col("first") <= ended).select("prefix", F.explode(F.sequence("first", F.lit(ended))).alias("month"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    rows = grid.join(moved, (grid["month"] == moved["month"]) & grid["prefix"].eqNullSafe(moved["prefix"]), "left").select(
        grid["month"], grid["prefix"], *(number(F.col(c)).alias(c) for c in ("new", "reopened", "closed"))
    )
    net = F.col("new") + F.col("reopened") - F.col("closed")
    balance = rows.withColumn("open_end", F.sum(net).over(Window.partitionBy("prefix").orderBy("month")))
    return balance.select(_first_day(F.col("month")).alias("month"), "prefix", (F.col("open_end") - net).alias("open_start"), "new", "reopened", "closed", "open_end")


def service_flow(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stays of job components in each status, by what came next: how many, and
    their mean and median length in hours.

    Neighbouring transactions with the same status are one stay; a component's
    last stay lasts until ``as_of``. Medians are exact.
    """
    of_component = Window.partitionBy("job_component_id")
    in_order = of_component.orderBy("transaction_seq", "component_txn_key")
    rows = src.job_components.select("job_component_id", "component_type_code", "transaction_seq", "component_txn_key", "transaction_date", F.nullif(code("status_description"), F.lit("")).alias("status"))
    kind = code(F.last("component_type_code").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    typed = rows.withColumn("component_type", kind).where("status is not null")
    stays = typed.withColumn("before", F.lag("status").over(in_order)).where("before is null or before != status")
    until = F.coalesce(F.lead("transaction_date").over(in_order), ntz_literal(as_of))
    lengths = stays.select(
        "component_type", "status", F.lead("status").over(in_order).alias("next_status"),
        F.greatest(F.timestamp_diff("MICROSECOND", F.col("transaction_date"), until), F.lit(0)).alias("length"),
    )
    hour = 3_600_000_000
    keys = ["component_type", "status", "next_status"]
    counted = lengths.groupBy(*keys).agg(F.count(F.lit(1)).alias("stays"), (F.avg("length") / hour).alias("avg_hours"))
    medians = median_per_group(lengths, keys, "length", hour)
    same = [counted[k].eqNullSafe(medians[k]) for k in keys]
    return counted.join(medians, same, "left").select(*(counted[k] for k in keys), "stays", "avg_hours", (F.col("median") / hour).alias("median_hours"))
