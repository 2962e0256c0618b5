"""Summary analytics over the claims data: intake volumes, debt ageing,
handler workload and approximate provider statistics.

The approximate reports use Spark's mergeable sketches
(``approx_count_distinct`` and ``percentile_approx``), which aggregate
partially on each map task, so a provider holding a large share of the rows
does not concentrate raw rows on one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from claimlens.functions.columns import calendar_days, code, is_current, ntz_literal
from claimlens.plans.claims import current_claim_rows, current_tasks, finance_workstream, notification_method
from claimlens.plans.funnels import current_components
from claimlens.plans.ledgers import repair_debt
from claimlens.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch.  0.01 keeps the
# estimate well inside 5% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000



def daily_intake_counts(src: Tables) -> DataFrame:
    """Current claims per notification day, channel and claim-number prefix."""
    claims = current_claim_rows(src)
    return claims.groupBy(
        F.to_date("notification_date").alias("notified"),
        notification_method(F.col("notification_method")).alias("method"),
        F.upper(F.trim(F.substring("claim_number", 1, 2))).alias("prefix"),
    ).agg(F.count(F.lit(1)).alias("claims"))


def debt_ageing_summary(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Repair-debt jobs and recovery reserve per status band and finance workstream."""
    debt = repair_debt(src, as_of, rules).select("claim_id", "recovery_status", "rr_repair")
    df = debt.join(finance_workstream(src, rules), "claim_id", "left")
    return df.groupBy("recovery_status", "finance_workstream").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("rr_repair").cast("decimal(38,2)").alias("rr_repair"),
    )


def handler_workload(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open and overdue tasks per user and workgroup at the reporting date."""
    t = code("transaction_type")
    open_rows = current_tasks(src).filter(~t.isin("COMPLETED", "CANCELLED"))
    return open_rows.groupBy("user_party_id", "workgroup").agg(
        F.count(F.lit(1)).alias("open_tasks"),
        F.count(F.when(F.col("due_date") < ntz_literal(as_of), 1)).alias("overdue"),
    )


def provider_claims_approx(src: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and an approximate distinct-claim count per provider and month
    (mergeable sketch, partially aggregated)."""
    rows = src.job_components.filter(F.col("claim_id").isNotNull() & F.col("serviceprovider_key").isNotNull())
    return rows.groupBy(
        "serviceprovider_key", F.trunc(F.to_date("transaction_date"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("claim_id", rsd).alias("approx_claims"),
    )


def repair_days_quantiles(src: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Repairs and approximate median and 90th-percentile repair days per
    provider."""
    comp = current_components(src).filter(
        (code("component_type_code") == "MOTOR_REPAIR")
        & F.col("work_started_date").isNotNull()
        & F.col("completed_date").isNotNull()
    )
    prov = src.providers.select("serviceprovider_key", F.trim("company_name").alias("provider_name"))
    df = comp.join(prov, "serviceprovider_key", "left").withColumn(
        "_d", calendar_days("work_started_date", "completed_date").cast("int")
    )
    return df.groupBy("provider_name").agg(
        F.count(F.lit(1)).alias("repairs"),
        F.percentile_approx("_d", 0.5, accuracy).cast("int").alias("median_days"),
        F.percentile_approx("_d", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def claim_lifecycle(src: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cycle time of each current claim: versions written, times reopened, and
    calendar days from notification to closing (or to the reporting date
    while the claim is not closed).

    One grouped pass over the version history: the present version is the
    maximum of a struct led by sequence and version key.
    """
    cv = src.claim_versions
    status = code("status_code")
    per_claim = cv.groupBy("claim_id").agg(
        F.max(
            F.when(
                is_current(),
                F.struct("transaction_seq", "claim_key", "claim_number", status.alias("status_code"),
                         "notification_date", "closed_date"),
            )
        ).alias("cur"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(status == "REOPENED", 1)).alias("reopened"),
    ).filter(F.col("cur").isNotNull())
    closed = F.col("cur.status_code") == "CLOSED"
    end = F.when(closed, F.col("cur.closed_date")).otherwise(ntz_literal(as_of))
    return per_claim.select(
        "claim_id",
        F.col("cur.claim_number").alias("claim_number"),
        F.col("cur.status_code").alias("status_code"),
        F.col("cur.notification_date").alias("notification_date"),
        F.col("cur.closed_date").alias("closed_date"),
        "versions",
        "reopened",
        calendar_days(F.col("cur.notification_date"), end).cast("int").alias("days_open"),
    )


ACCEPTED_STATES = ("ACCEPTED", "ESTIMATED", "ESTIMATE AUTHORISED", "IN PROGRESS", "INVOICE ENTERED", "INVOICED", "COMPLETE", "SETTLED")


def provider_scorecard(src: Tables) -> DataFrame:
    """Per provider and service type, over current components: placements,
    how many were accepted (now in an accepted or later state), refused,
    cancelled and completed, the acceptance rate and the average calendar
    days from deployment to acceptance."""
    comp = current_components(src)
    prov = src.providers.select(
        "serviceprovider_key", F.trim("company_name").alias("provider_name"), code("service_type").alias("service_type")
    )
    status = code("status_description")
    days = calendar_days("deployed_date", "accepted_date")
    df = comp.join(prov, "serviceprovider_key", "left")
    agg = df.groupBy("provider_name", "service_type").agg(
        F.count(F.lit(1)).alias("components"),
        F.count(F.when(status.isin(*ACCEPTED_STATES), 1)).alias("accepted"),
        F.count(F.when(status.isin("REFUSED", "REPUDIATED"), 1)).alias("refused"),
        F.count(F.when(status == "CANCELLED", 1)).alias("cancelled"),
        F.count(F.when(status.isin("COMPLETE", "SETTLED"), 1)).alias("completed"),
        F.avg(days).alias("_days"),
    )
    return agg.select(
        "provider_name", "service_type", "components", "accepted", "refused", "cancelled", "completed",
        F.round(F.col("accepted") / F.col("components"), 4).alias("acceptance_rate"),
        F.round("_days", 2).alias("avg_days_to_accept"),
    )
