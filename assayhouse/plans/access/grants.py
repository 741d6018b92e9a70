"""Detect grants that should have been revoked: expired policy exceptions and access retained by leavers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import all_of, is_true, null_to_zero
from assayhouse.functions.times import day_of, timestamp_literal, is_unexpired
from assayhouse.operators.joins import salted_join
from assayhouse.plans.audit.requests import (
    allowed,
    filter_dataset_accesses,
    deduplicate_requests,
)


def is_active(now: datetime) -> Column:
    """Return whether a grant has been issued and not revoked as of ``now``."""
    return (F.col("granted_at") <= timestamp_literal(now)) & is_unexpired(
        F.col("revoked_at"), now
    )


def is_exception() -> Column:
    """Return whether a grant was issued as a policy exception."""
    return F.col("exception_start").isNotNull() | F.col("exception_end").isNotNull()


def is_expired_exception(now: datetime) -> Column:
    """Return whether a grant's exception has expired without the grant being revoked."""
    return is_true(
        F.col("exception_end") < day_of(timestamp_literal(now))
    ) & is_unexpired(F.col("revoked_at"), now)


def is_account() -> Column:
    """Return whether a principal is a user or service account rather than a role."""
    return F.col("kind") != "role"


def get_last_access_times(log: DataFrame, now: datetime) -> DataFrame:
    """Return the time of the latest allowed access per ``principal_id`` and ``dataset``."""
    accesses = filter_dataset_accesses(log).filter(
        F.col("ts") <= timestamp_literal(now)
    )
    return accesses.groupBy(F.col("user_id").alias("principal_id"), "dataset").agg(
        F.max("ts").alias("last_used_at")
    )


def check_exceptions(grants: DataFrame, log: DataFrame, now: datetime) -> DataFrame:
    """Check whether each exception is time-bound, approved and lapsed, and count its uses after expiry."""
    exceptions = grants.filter(is_exception())
    access_key = ["principal_id", "dataset"]
    expiry_key = ["principal_id", "dataset", "exception_end"]
    expiries = exceptions.select(*expiry_key).dropna().distinct()
    principal_id = F.col("user_id").alias("principal_id")
    day = day_of(F.col("ts")).alias("day")
    accesses = deduplicate_requests(
        filter_dataset_accesses(log), principal_id, "dataset", day
    )
    matched = salted_join(
        accesses,
        expiries.select(*access_key).distinct(),
        access_key,
        "left_semi",
        spread_by=["request_id"],
    )
    # Both sides have at most one row per join key and date, regardless of the number of requests and grants.
    daily_counts = matched.groupBy(*access_key, "day").count()
    post_expiry_counts = (
        daily_counts.join(expiries, access_key)
        .filter(F.col("day") > F.col("exception_end"))
        .groupBy(*expiry_key)
        .agg(F.sum("count").alias("uses"))
    )

    length_days = F.datediff("exception_end", "exception_start")
    approvals = (
        F.array_contains("exception_approvers", approver)
        for approver in policy.EXCEPTION_APPROVERS
    )
    return salted_join(
        exceptions,
        post_expiry_counts,
        expiry_key,
        "left",
        spread_by=["grant_id"],
        salts=1,
    ).select(
        "grant_id",
        length_days.alias("length_days"),
        is_true(length_days.between(0, policy.MAX_EXCEPTION_DAYS)).alias("time_bound"),
        is_true(all_of(approvals)).alias("approved"),
        is_expired_exception(now).alias("lapsed"),
        null_to_zero("uses").alias("uses_after_end"),
    )


def find_leaver_access(
    principals: DataFrame, grants: DataFrame, log: DataFrame, now: datetime
) -> DataFrame:
    """Find disabled accounts that still hold grants or roles, or that had requests allowed after being disabled."""
    leavers = principals.filter(
        is_account() & (F.col("disabled_at") <= timestamp_literal(now))
    )
    grant_counts = (
        grants.filter(is_active(now))
        .groupBy("principal_id")
        .agg(F.count("*").alias("live_grants"))
    )
    allowed_requests = deduplicate_requests(
        log.filter(allowed()), F.col("user_id").alias("principal_id"), "ts"
    )
    disable_times = leavers.select("principal_id", "disabled_at")
    was_disabled = F.col("ts") > F.col("disabled_at")
    post_disable_usage = (
        salted_join(
            allowed_requests,
            disable_times,
            ["principal_id"],
            "left_semi",
            spread_by=["request_id"],
            where=was_disabled,
        )
        .groupBy("principal_id")
        .agg(F.count("*").alias("later_requests"), F.max("ts").alias("last_request_at"))
    )
    return (
        leavers.join(grant_counts, "principal_id", "left")
        .join(post_disable_usage, "principal_id", "left")
        .select(
            "principal_id",
            "login",
            "disabled_at",
            null_to_zero("live_grants").alias("live_grants"),
            null_to_zero(
                F.array_size(F.array_distinct(F.array_compact("member_of")))
            ).alias("roles_held"),
            null_to_zero("later_requests").alias("later_requests"),
            "last_request_at",
        )
        .filter(F.greatest("live_grants", "roles_held", "later_requests") > 0)
    )
