"""Entry points that run each streaming job until it has processed all available data in its input table.

Rerunning a query with the same warehouse resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from assayhouse.plans.audit.retention import ARCHIVE_TABLE
from assayhouse.plans.layers.bronze import LANDED_TABLE
from assayhouse.plans.layers.silver import FEED_QUARANTINE_TABLE, SILVER_TABLE
from assayhouse.sources.inputs import (
    get_input_path,
    prepare_landing_folder,
    stream_input,
)
from assayhouse.storage.warehouse import Warehouse
from assayhouse.streaming import layers, quality, security
from assayhouse.streaming.batches import stream_settings_for


def stream_bronze_ingest(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest landed CSV files, keeping the first record per email, and return the bronze table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    bronze = warehouse.table(LANDED_TABLE)
    landing_dir = prepare_landing_folder(warehouse, folder)
    layers.ingest_landed_files(
        landing_dir, bronze, stream_settings_for(bronze), files_per_batch
    ).awaitTermination()
    return bronze.read().drop("path")


def stream_silver_insert(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert new customers from the customer feed and return the silver table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    silver = warehouse.table(SILVER_TABLE).adopt(
        get_input_path(folder, "customers_clean")
    )
    quarantine = warehouse.table(FEED_QUARANTINE_TABLE)
    feed_df = stream_input(spark, folder, "customer_feed", all_arrived=True)
    layers.insert_customers(
        feed_df, silver, quarantine, stream_settings_for(silver)
    ).awaitTermination()
    return silver.read()


def stream_null_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return P1 alerts for hours in which a source's null rate for name, email or phone exceeded 5%."""
    warehouse = warehouse or Warehouse.temporary(spark)
    alerts = warehouse.table("alerts.null_rates", dated_by="hour_start")
    feed_df = stream_input(spark, folder, "customer_feed")
    quality.alert_on_nulls(
        feed_df, ["name", "email", "phone"], alerts, stream_settings_for(alerts)
    ).awaitTermination()
    return alerts.read()


def stream_dataset_status(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the status table, which shows whether each dataset's latest load passed its quality gate."""
    warehouse = warehouse or Warehouse.temporary(spark)
    status = warehouse.table("governance.dataset_status")
    runs_df = stream_input(spark, folder, "dataset_runs")
    quality.track_dataset_status(
        runs_df, status, stream_settings_for(status)
    ).awaitTermination()
    return status.read()


def stream_audit_archive(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Archive each request in the audit stream exactly once and return the append-only archive."""
    warehouse = warehouse or Warehouse.temporary(spark)
    archive = warehouse.table(ARCHIVE_TABLE, dated_by="ts")
    detail_columns = [
        "ts",
        "received_at",
        "user_id",
        "role",
        "dataset",
        "action",
        "outcome",
        "source_ip",
    ]
    log_df = stream_input(spark, folder, "audit_log").select(
        "request_id", *detail_columns
    )
    security.archive_requests(
        log_df, archive, stream_settings_for(archive)
    ).awaitTermination()
    return archive.read().select("request_id", "log_date", *detail_columns)


def stream_denial_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return alerts for users with at least five denied requests in a ten-minute window."""
    warehouse = warehouse or Warehouse.temporary(spark)
    state_table = warehouse.table("audit.denials", dated_by="ts")
    alerts = warehouse.table("alerts.denials", dated_by="window_start")
    log_df = stream_input(spark, folder, "audit_log")
    security.alert_on_denials(
        log_df, state_table, alerts, stream_settings_for(alerts)
    ).awaitTermination()
    return alerts.read()


def stream_admin_then_export(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return alerts for users who exported a dataset within an hour of performing an admin action on it."""
    warehouse = warehouse or Warehouse.temporary(spark)
    state_table = warehouse.table("audit.privileged_requests", dated_by="ts")
    alerts = warehouse.table("alerts.admin_then_export", dated_by="admin_at")
    log_df = stream_input(spark, folder, "audit_log")
    security.alert_on_admin_then_export(
        log_df, state_table, alerts, stream_settings_for(alerts)
    ).awaitTermination()
    return alerts.read()
