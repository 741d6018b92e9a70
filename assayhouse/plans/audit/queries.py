"""Entry points for the audit jobs, which read their tables from an input directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.plans import REPORT_TIME
from assayhouse.plans.audit import (
    exports,
    integrity,
    migrations,
    parsing,
    reports,
    retention,
    search,
)
from assayhouse.sources.inputs import read_input, read_inputs
from assayhouse.storage.warehouse import Warehouse

CUSTOMER_DATA_CASE = search.AuditFilter(
    since=datetime(2024, 10, 1),
    until=REPORT_TIME,
    datasets=("silver.customers_clean",),
    actions=("read", "export"),
)
CUSTOMER_DIMENSION_CASE = search.AuditFilter(
    since=datetime(2024, 7, 15),
    until=datetime(2025, 3, 15),
    datasets=("silver.customers_clean",),
)


def audit_centralize(
    spark: SparkSession, input_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse raw lines into the central log, quarantine rejected lines, and return the rows of both tables."""
    warehouse = warehouse or Warehouse.temporary(spark)
    central = warehouse.table(retention.CENTRAL_LOG_TABLE, dated_by="ts")
    quarantine = warehouse.table("quarantine.log_lines")
    parsing.centralize(read_input(spark, input_dir, "log_lines"), central, quarantine)
    accepted = central.read().select(
        "line_id", F.lit(True).alias("accepted"), "ts", *parsing.TEXT_FIELDS
    )
    rejected = quarantine.read().select("line_id", F.lit(False).alias("accepted"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def audit_search(
    spark: SparkSession,
    input_dir: str,
    criteria: search.AuditFilter = CUSTOMER_DATA_CASE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export and return forensic search hits. Defaults to six months of reads of the customer dimension."""
    warehouse = warehouse or Warehouse.temporary(spark)
    hits = search.search(read_input(spark, input_dir, "audit_log"), criteria)
    return exports.export_hits(hits, warehouse.new_folder("exports.audit"))


def audit_central_search(
    spark: SparkSession,
    input_dir: str,
    criteria: search.AuditFilter = CUSTOMER_DIMENSION_CASE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Search the combined log of parsed lines and audit requests, then export, verify and return the hits."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.table(retention.COMBINED_LOG_TABLE, dated_by="ts")
    export_dir = warehouse.new_folder("exports.audit")
    parsing.combine_logs(
        *read_inputs(spark, input_dir, "log_lines", "audit_log", "iam_principals"),
        table
    )
    hits = exports.export_hits(search.search_stored(table, criteria), export_dir)
    exports.require_valid_export(spark, export_dir)
    return hits


def audit_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find raw log lines that were changed, removed or added after the log was sealed."""
    return integrity.verify_lines(
        *read_inputs(spark, input_dir, "log_lines", "log_manifest")
    )


def audit_seal_chain(
    spark: SparkSession, input_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update and return the hash chain of daily digests that external auditors can use to verify the raw log."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return integrity.extend_seals(
        read_input(spark, input_dir, "log_lines"),
        warehouse.table("seals.daily_digests"),
    )


def audit_seal_verify(spark: SparkSession, input_dir: str) -> DataFrame:
    """Verify the raw log's hash chains against the stored seals and flag each chain's first mismatched day."""
    return integrity.verify_seals(
        *read_inputs(spark, input_dir, "log_lines", "log_seals")
    )


def audit_text_masking(
    spark: SparkSession, input_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a copy of the log with quoted email addresses masked, and return the masked query texts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    masked_table = warehouse.table("audit.masked_log")
    stored = masked_table.replace(
        retention.masked_log(read_input(spark, input_dir, "audit_log"))
    )
    return stored.filter(F.col("masked_text").isNotNull()).select(
        "request_id", "masked_text", "masked_literals"
    )


def apply_retention(
    spark: SparkSession,
    input_dir: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Purge expired requests from a stored copy of the log and return daily expired and retained counts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    log, catalog = read_inputs(spark, input_dir, "audit_log", "dataset_catalog")
    table = warehouse.table(retention.REQUESTS_TABLE, dated_by="ts")
    if not table.exists():
        table.replace(table.write(log.distinct(), gather_days=False))
    return retention.purge_expired(table, catalog, now)


def audit_quarterly_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize access by quarter, data classification and action, with subtotals."""
    return reports.build_quarterly_summary(
        *read_inputs(spark, input_dir, "audit_log", "dataset_catalog")
    )


def audit_metadata_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count audit records missing a user, role, dataset or source IP, by month and action."""
    return reports.count_metadata_gaps(read_input(spark, input_dir, "audit_log"))


def audit_schema_migrations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List load runs that changed a dataset's schema and whether a DDL request was logged in the preceding week."""
    return migrations.trace_migrations(
        *read_inputs(spark, input_dir, "dataset_runs", "audit_log")
    )


def audit_review_sample(
    spark: SparkSession, input_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of requests for manual review, stratified by quarter and action."""
    return reports.sample_requests_for_review(
        read_input(spark, input_dir, "audit_log"), size, seed
    )


def audit_top_pii_readers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each month's top ten users by PII rows read."""
    return reports.rank_pii_readers(
        *read_inputs(spark, input_dir, "audit_log", "dataset_catalog")
    )


def cross_border_access(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report cross-region PII reads and whether an approved transfer mechanism covers them."""
    return reports.find_cross_border_transfers(
        *read_inputs(spark, input_dir, "audit_log", "iam_principals", "dataset_catalog")
    )


def access_consumer_register(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the departments that process each restricted dataset and whether they are approved consumers."""
    return reports.build_consumer_register(
        *read_inputs(spark, input_dir, "audit_log", "iam_principals", "dataset_catalog")
    )
