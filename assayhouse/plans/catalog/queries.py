"""Entry points that run the catalog jobs on the tables in an input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.plans import REPORT_TIME
from assayhouse.plans.catalog import lineage, stewardship
from assayhouse.sources.inputs import get_input_path, read_input, read_inputs
from assayhouse.storage.warehouse import Warehouse


def catalog_compliance(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find catalog entries missing an active owner or steward, a classification, a lawful basis or a change review."""
    return stewardship.check_compliance(
        *read_inputs(spark, folder, "dataset_catalog", "iam_principals"), now
    )


def governance_scorecard(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count stale datasets, failed datasets and expired access exceptions per data owner."""
    catalog, runs, grants = read_inputs(
        spark, folder, "dataset_catalog", "dataset_runs", "access_grants"
    )
    return stewardship.build_owner_scorecard(catalog, runs, grants, now)


def policy_escalations(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """List unresolved or recurring policy violations to escalate to the governance council, with dataset owners."""
    catalog, runs, grants = read_inputs(
        spark, folder, "dataset_catalog", "dataset_runs", "access_grants"
    )
    return stewardship.find_escalations(catalog, runs, grants, now)


def dq_failed_tags(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync the catalog with the latest quality check results and return each dataset's stored tags."""
    warehouse = warehouse or Warehouse.temporary(spark)
    catalog = warehouse.table("governance.dataset_catalog").adopt(
        get_input_path(folder, "dataset_catalog")
    )
    runs = read_input(spark, folder, "dataset_runs")
    changes = stewardship.sync_failed_tags(
        catalog, runs, warehouse.table("governance.quality_notifications")
    )
    tag_list = F.concat_ws(",", F.sort_array(F.array_distinct("tags")))
    tagged_df = catalog.read().join(changes, "dataset")
    return tagged_df.select(
        "dataset", "deciding_run_id", tag_list.alias("tag_list"), "change"
    )


def lineage_failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find all datasets downstream of a failed quality check, with the owner to notify."""
    return lineage.analyze_failure_impact(
        *read_inputs(spark, folder, "dataset_catalog", "dataset_runs")
    )


def lineage_pii_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Find datasets that are derived from PII but not classified as PII."""
    return lineage.trace_pii_propagation(read_input(spark, folder, "dataset_catalog"))


def lineage_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topological rebuild order of all datasets, treating each dependency cycle as one unit."""
    return lineage.compute_rebuild_order(read_input(spark, folder, "dataset_catalog"))
