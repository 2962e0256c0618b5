"""Claims that belong together: those that cite each other, and those that look like one accident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import code
from claimlens.operators.graph import components
from claimlens.plans.claims import current_claim_rows, current_links
from claimlens.sources.tables import Tables


def linked_claims(src: Tables) -> DataFrame:
    """Group of each current claim: the claims it cites or is cited by as external
    reference, directly or through others, named by the lowest claim id.

    All claims that cite a number and all that carry it are joined to the lowest
    of them, so a number shared by many claims costs a row each, not a row per pair.
    """
    claims = current_claim_rows(src).select("claim_id", "claim_number", "external_reference")
    mentions = claims.select(
        "claim_id",
        F.explode(F.array(
            F.struct(code("claim_number").alias("number"), F.lit(True).alias("carries")),
            F.struct(code("external_reference").alias("number"), F.lit(False).alias("carries")),
        )).alias("m"),
    ).select("claim_id", "m.*").where("number != ''")
    cited = (
        mentions.groupBy("number")
        .agg(F.min("claim_id").alias("lowest"), F.bool_or("carries").alias("carried"), F.bool_or(~F.col("carries")).alias("cited"))
        .where("carried and cited")
    )
    edges = mentions.join(cited, "number").select(F.col("claim_id").alias("a"), F.col("lowest").alias("b"))
    groups = components(edges).select(F.col("node").alias("claim_id"), F.col("root").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return claims.select("claim_id").join(groups.join(sizes, "group_id"), "claim_id", "left").select(
        "claim_id", F.coalesce("group_id", "claim_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")
    )


def same_accident_claims(src: Tables) -> DataFrame:
    """Pairs of current claims that share a vehicle and happened at most a day
    apart, and whether :func:`linked_claims` already puts them together.

    Claims meet by registration and day, so a vehicle seen often only pairs
    claims of neighbouring days.
    """
    day = F.coalesce(F.to_date("incident_date"), F.to_date("notification_date"))
    days = current_claim_rows(src).select("claim_id", day.alias("day")).where("day is not null")
    vehicles = current_links(src).select("claim_id", F.regexp_replace(F.upper("registration"), r"(?U)\s", "").alias("vehicle")).where("vehicle != ''").distinct()
    seen = vehicles.join(days, "claim_id")
    early = seen.select(F.col("claim_id").alias("one"), "vehicle", F.posexplode(F.array("day", F.date_add("day", 1))).alias("days_apart", "day"))
    pairs = (
        early.join(seen, ["vehicle", "day"])
        .where("days_apart = 1 or one < claim_id")
        .groupBy(F.least("one", "claim_id").alias("first_claim_id"), F.greatest("one", "claim_id").alias("second_claim_id"), "days_apart")
        .agg(F.count(F.lit(1)).alias("shared_vehicles"))
    )
    groups = linked_claims(src)
    of = lambda which: groups.select(F.col("claim_id").alias(f"{which}_claim_id"), F.col("group_id").alias(f"_{which}"))
    return pairs.join(of("first"), "first_claim_id").join(of("second"), "second_claim_id").select(
        "first_claim_id", "second_claim_id", "shared_vehicles", F.col("days_apart").cast("int"), (F.col("_first") == F.col("_second")).alias("already_linked")
    )
