"""Data stewardship: catalog compliance checks, owner scorecards, escalations and quality tags."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import is_true, null_to_zero
from assayhouse.functions.times import day_of, timestamp_literal, is_unexpired
from assayhouse.operators.joins import salted_join
from assayhouse.operators.merge import append_missing_rows
from assayhouse.plans.access.grants import is_expired_exception
from assayhouse.plans.quality.runs import find_incidents, get_latest_check_results
from assayhouse.plans.quality.timeliness import check_freshness
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table


def check_compliance(
    catalog: DataFrame, principals: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per dataset and finding: no active owner or steward, classification, lawful basis or review."""
    active_df = principals.filter(is_unexpired(F.col("disabled_at"), now))
    owners = active_df.select(
        F.col("principal_id").alias("owner_id"), F.lit(True).alias("owned")
    )
    stewards = catalog.select("dataset", F.explode("stewards").alias("login"))
    datasets_with_steward = (
        salted_join(
            stewards,
            active_df.select("login"),
            ["login"],
            "left_semi",
            spread_by=["dataset"],
            salts=1,
        )
        .select("dataset", F.lit(True).alias("stewarded"))
        .distinct()
    )
    checks = {
        "no_owner": F.col("owned").isNull(),
        "no_steward": F.col("stewarded").isNull(),
        "unclassified": ~is_true(F.col("classification").isin(*policy.CLASSIFICATIONS)),
        "no_lawful_basis": (F.col("classification") == "pii")
        & ~is_true(F.trim("lawful_basis") != ""),
        "unreviewed_change": F.exists("changes", _is_pending_review),
    }
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        salted_join(
            catalog, owners, ["owner_id"], "left", spread_by=["dataset"], salts=1
        )
        .join(datasets_with_steward, "dataset", "left")
        .select("dataset", F.explode(findings).alias("finding"), "owner_id")
    )


def build_owner_scorecard(
    catalog: DataFrame, runs: DataFrame, grants: DataFrame, now: datetime
) -> DataFrame:
    """Count each owner's total, PII, stale and failed datasets, and the expired access exceptions on them."""
    owned_df = catalog.filter(F.col("owner_id").isNotNull()).select(
        "dataset", "layer", "classification", "owner_id"
    )
    check_results = get_latest_check_results(
        runs.filter(F.col("finished_at") <= timestamp_literal(now))
    ).select("dataset", "failed")
    expired_counts = (
        grants.filter(is_expired_exception(now))
        .groupBy("dataset")
        .agg(F.count("*").alias("lapsed"))
    )
    return (
        check_freshness(owned_df, runs, now)
        .join(check_results, "dataset", "left")
        .join(expired_counts, "dataset", "left")
        .groupBy("owner_id")
        .agg(
            F.count("*").alias("datasets"),
            F.count_if(F.col("classification") == "pii").alias("pii_datasets"),
            F.count_if(
                F.col("limit_seconds").isNotNull() & (F.col("state") != "fresh")
            ).alias("stale_datasets"),
            F.count_if("failed").alias("failed_datasets"),
            F.sum(null_to_zero("lapsed")).alias("lapsed_exceptions"),
        )
    )


def find_escalations(
    catalog: DataFrame,
    runs: DataFrame,
    grants: DataFrame,
    now: datetime,
    min_incidents: int = 3,
    lookback: timedelta = timedelta(days=90),
) -> DataFrame:
    """Return the violations to escalate to the governance council, per dataset and ``reason``.

    Escalation is triggered by a quality incident open past its deadline, at least ``min_incidents`` opened within
    ``lookback``, or an expired access exception whose grant was not revoked. ``since`` is the earliest violation date.
    """
    opened_at = F.col("opened_at")
    reasons = F.array(
        F.when(
            F.col("breached") & F.col("resolved_at").isNull(), "unresolved_incident"
        ),
        F.when(opened_at >= timestamp_literal(now - lookback), "recurring_incidents"),
    )
    quality_df = find_incidents(runs, now).select(
        "dataset", F.explode(F.array_compact(reasons)), day_of(opened_at)
    )
    access_df = grants.filter(is_expired_exception(now)).select(
        "dataset", F.lit("lapsed_exception"), "exception_end"
    )
    return (
        quality_df.union(access_df)
        .toDF("dataset", "reason", "day")
        .groupBy("dataset", "reason")
        .agg(F.count("*").alias("violations"), F.min("day").alias("since"))
        .filter(
            (F.col("reason") != "recurring_incidents")
            | (F.col("violations") >= min_incidents)
        )
        .join(catalog.select("dataset", "owner_id"), "dataset", "left")
    )


def sync_failed_tags(
    catalog: Table, runs: DataFrame, notifications: Table
) -> DataFrame:
    """Idempotently set or clear each dataset's DQ-failed tag based on its latest checked run.

    The owner and stewards of a newly tagged dataset are written to ``notifications`` before the catalog is updated,
    so a crash in between cannot lose a notification. Returns each dataset's ``deciding_run_id`` and ``change``.
    """
    catalog_df = catalog.read()
    has_tag = is_true(F.array_contains("tags", policy.DQ_FAILED))
    change = (
        F.when(F.col("failed") & ~has_tag, "tagged")
        .when(~F.col("failed") & has_tag, "cleared")
        .otherwise("none")
    )
    changes = materialize(
        catalog_df.join(get_latest_check_results(runs), "dataset", "left").select(
            *catalog_df.columns,
            F.col("run_id").alias("deciding_run_id"),
            change.alias("change")
        )
    )
    to_notify = changes.filter(F.col("change") == "tagged").select(
        "dataset", "deciding_run_id", "owner_id", "stewards"
    )
    new_tags = (
        F.when(
            F.col("change") == "tagged",
            F.array_append(F.coalesce("tags", F.array()), policy.DQ_FAILED),
        )
        .when(F.col("change") == "cleared", F.array_remove("tags", policy.DQ_FAILED))
        .otherwise(F.col("tags"))
    )
    if not changes.filter(F.col("change") != "none").isEmpty():
        append_missing_rows(notifications, to_notify, ["dataset", "deciding_run_id"])
        catalog.replace(
            changes.withColumn("tags", new_tags).select(*catalog_df.columns)
        )
    return changes.select("dataset", "deciding_run_id", "change")


def _is_pending_review(change: Column) -> Column:
    return (
        change["field"].isin("owner", "classification") & change["reviewed_at"].isNull()
    )
