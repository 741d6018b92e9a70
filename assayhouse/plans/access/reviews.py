"""The access review cycle: scheduling reviews, tracking owner response times and applying decisions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import is_true
from assayhouse.functions.times import (
    day_of,
    timestamp_literal,
    is_unexpired,
    quarter_of,
)
from assayhouse.operators.joins import salted_join
from assayhouse.operators.merge import append_missing_rows
from assayhouse.plans.access.grants import is_active, get_last_access_times
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table


def build_review_schedule(
    grants: DataFrame, log: DataFrame, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Return each active grant with its dataset owner, last access time and next review date."""
    last_reviewed = day_of(F.coalesce(F.array_max("reviews.decided_at"), "granted_at"))
    months = F.when(F.col("privileged"), policy.PRIVILEGED_REVIEW_MONTHS).otherwise(
        policy.GENERAL_REVIEW_MONTHS
    )
    due_on = F.add_months(last_reviewed, months)
    state = (
        F.when(due_on < day_of(timestamp_literal(now)), "overdue")
        .when(due_on <= day_of(timestamp_literal(now + policy.REVIEW_NOTICE)), "due")
        .otherwise("current")
    )
    active_grants = grants.filter(is_active(now)).withColumns(
        {"last_reviewed": last_reviewed, "due_on": due_on, "state": state}
    )
    owners = catalog.select("dataset", F.col("owner_id").alias("reviewer_id"))
    access_key = ["principal_id", "dataset"]
    with_owner = salted_join(
        active_grants, owners, ["dataset"], "left", spread_by=["grant_id"]
    )
    schedule = salted_join(
        with_owner,
        get_last_access_times(log, now),
        access_key,
        "left",
        spread_by=["grant_id"],
        salts=1,
    )
    return schedule.select(
        "grant_id",
        *access_key,
        "reviewer_id",
        "last_reviewed",
        "due_on",
        "state",
        "last_used_at"
    )


def publish_due_reviews(schedule: DataFrame, report: Table) -> DataFrame:
    """Overwrite the report of due and overdue grants, sorted so that each owner's rows span few files."""
    due_reviews = schedule.filter(F.col("state") != "current")
    return report.replace(due_reviews.orderBy("reviewer_id", "due_on", "grant_id"))


def summarize_review_responses(
    grants: DataFrame, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Count answered (``on_time``, ``late``) and open (``overdue``, ``pending``) reviews per owner and quarter."""
    reviews = grants.select("dataset", F.inline("reviews")).filter(
        F.col("notified_at") <= timestamp_literal(now)
    )
    deadline = F.col("notified_at") + F.lit(policy.REVIEW_RESPONSE_DEADLINE)
    is_answered = is_true(F.col("decided_at") <= timestamp_literal(now))
    metrics = {
        "reviews": F.lit(True),
        "on_time": is_answered & (F.col("decided_at") <= deadline),
        "late": is_answered & (F.col("decided_at") > deadline),
        "overdue": ~is_answered & (deadline < timestamp_literal(now)),
        "pending": ~is_answered & (deadline >= timestamp_literal(now)),
    }
    return (
        reviews.groupBy("dataset", quarter_of(F.col("notified_at")).alias("quarter"))
        .agg(
            *(
                F.count_if(condition).alias(metric)
                for metric, condition in metrics.items()
            )
        )
        .join(catalog.select("dataset", "owner_id").dropna(), "dataset")
        .groupBy("owner_id", "quarter")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )


def get_latest_decision(now: datetime) -> Column:
    """Return a grant's latest ``decision`` and ``decided_at`` as of ``now``. ``revoke`` sorts last, so it wins ties."""

    def extract_decision(review: Column) -> Column:
        is_decided = review["decision"].isin("revoke", "reauthorize") & (
            review["decided_at"] <= timestamp_literal(now)
        )
        return F.when(
            is_decided,
            F.struct(
                review["decided_at"].alias("decided_at"),
                review["decision"].alias("decision"),
            ),
        )

    return F.array_max(F.transform("reviews", extract_decision))


def apply_revocations(grants: Table, audit_table: Table, now: datetime) -> DataFrame:
    """Revoke the unrevoked grants whose latest decision is ``revoke``, and return this run's audit records.

    Audit records are written first and once per decision, so rerunning an interrupted job never loses or duplicates any.
    """
    grants_df = grants.read()
    should_revoke = is_true(
        get_latest_decision(now)["decision"] == "revoke"
    ) & is_unexpired(F.col("revoked_at"), now)
    revocations = materialize(
        grants_df.filter(should_revoke).select(
            "grant_id",
            "principal_id",
            "dataset",
            F.lit("revoke").alias("action"),
            get_latest_decision(now)["decided_at"].alias("decided_at"),
            timestamp_literal(now).alias("ts"),
        )
    )
    if not revocations.isEmpty():
        append_missing_rows(audit_table, revocations, ["grant_id", "decided_at"])
        grants.replace(
            grants_df.withColumn(
                "revoked_at",
                F.when(should_revoke, timestamp_literal(now)).otherwise(
                    F.col("revoked_at")
                ),
            )
        )
    return revocations
