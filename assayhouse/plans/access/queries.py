"""Entry points that run the access jobs on the tables in an input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.plans import REPORT_TIME
from assayhouse.plans.access import grants, reviews, roles
from assayhouse.sources.inputs import get_input_path, read_inputs
from assayhouse.storage.warehouse import Warehouse


def access_review(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the access report: each active grant with its last use and next quarterly or annual review."""
    warehouse = warehouse or Warehouse.temporary(spark)
    inputs = read_inputs(spark, folder, "access_grants", "audit_log", "dataset_catalog")
    schedule = reviews.build_review_schedule(*inputs, now)
    report = warehouse.table("governance.access_report").replace(schedule)
    reviews.publish_due_reviews(report, warehouse.table("governance.due_reviews"))
    return report


def access_review_response(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count the reviews answered within seven days, per owner and quarter."""
    return reviews.summarize_review_responses(
        *read_inputs(spark, folder, "access_grants", "dataset_catalog"), now
    )


def access_review_apply(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply pending revocations and return the updated grants table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.table("governance.access_grants").adopt(
        get_input_path(folder, "access_grants")
    )
    revocations = reviews.apply_revocations(
        table, warehouse.table("audit.revocations"), now
    )
    latest_decision = reviews.get_latest_decision(now)
    return (
        table.read()
        .withColumns(
            {
                "decision": latest_decision["decision"],
                "decided_at": latest_decision["decided_at"],
            }
        )
        .select(
            "grant_id",
            "principal_id",
            "dataset",
            "revoked_at",
            "decision",
            "decided_at",
        )
        .join(
            revocations.select("grant_id", F.lit(True).alias("applied")),
            "grant_id",
            "left",
        )
        .fillna({"applied": False})
    )


def access_exceptions(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Check whether each access exception is limited to 90 days, approved, and revoked after expiry."""
    return grants.check_exceptions(
        *read_inputs(spark, folder, "access_grants", "audit_log"), now
    )


def access_of_leavers(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find disabled accounts that still hold grants or roles, or that had requests allowed after being disabled."""
    return grants.find_leaver_access(
        *read_inputs(spark, folder, "iam_principals", "access_grants", "audit_log"), now
    )


def access_effective(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the datasets that each enabled account can access, directly or through nested roles."""
    return roles.resolve_effective_access(
        *read_inputs(spark, folder, "iam_principals", "access_grants"), now
    )


def access_without_grant(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests that were allowed although no grant was active at the time."""
    return roles.find_ungranted_requests(
        *read_inputs(spark, folder, "audit_log", "access_grants", "iam_principals")
    )


def access_without_privilege(spark: SparkSession, folder: str) -> DataFrame:
    """Find admin and DDL requests that were allowed although no privileged grant was active at the time."""
    log, all_grants, principals = read_inputs(
        spark, folder, "audit_log", "access_grants", "iam_principals"
    )
    return roles.find_unprivileged_admin_requests(log, all_grants, principals)


def access_role_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Find roles used in the database but not assigned in the identity system, and unused memberships."""
    return roles.find_role_mismatches(
        *read_inputs(spark, folder, "iam_principals", "audit_log")
    )


def access_unused_grants(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find active grants that no entitled principal has used for three months."""
    return roles.find_unused_grants(
        *read_inputs(spark, folder, "access_grants", "iam_principals", "audit_log"), now
    )


def access_redundant_grants(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find active account grants that are already covered by another direct or role-inherited grant."""
    return roles.find_redundant_grants(
        *read_inputs(spark, folder, "access_grants", "iam_principals"), now
    )
