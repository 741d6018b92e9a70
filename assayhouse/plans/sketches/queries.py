"""Approximate queries over the tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from assayhouse.plans.sketches import estimates
from assayhouse.sources.inputs import read_input


def approx_feed_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-load and cumulative number of distinct emails."""
    return estimates.estimate_feed_cardinality(
        read_input(spark, folder, "customer_feed")
    )


def approx_dataset_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct users and IP addresses accessing each dataset per month and per quarter."""
    return estimates.estimate_dataset_audience(read_input(spark, folder, "audit_log"))


def approx_log_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly p50, p95 and p99 of audit log ingestion delay."""
    return estimates.estimate_log_delay(read_input(spark, folder, "audit_log"))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the users, roles, datasets and IP addresses that account for at least 1% of audit traffic."""
    return estimates.find_heavy_hitters(
        read_input(spark, folder, "audit_log"),
        ["user_id", "role", "dataset", "source_ip"],
    )
