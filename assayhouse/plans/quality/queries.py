"""Entry points for the data quality jobs, which read their tables from an input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.plans import REPORT_TIME
from assayhouse.plans.layers.bronze import CUSTOMER_FIELDS
from assayhouse.plans.quality import checks, drift, gate, runs, timeliness
from assayhouse.sources.inputs import read_with_stored_schema, read_input, read_inputs
from assayhouse.storage.warehouse import Warehouse

FEED_TEXT_COLUMNS = (
    "name",
    "email",
    "phone",
    "birth_date",
    "country",
    "postal_code",
    "annual_spend",
    "consent",
)
FEED_DECLARED_TYPES = {
    "birth_date": "date",
    "annual_spend": "decimal",
    "consent": "boolean",
    "loyalty_tier": "text",
}
FOREIGN_KEYS = {
    "customers_clean.customer_id": "customers_raw.id",
    "access_grants.principal_id": "iam_principals.principal_id",
    "dataset_catalog.owner_id": "iam_principals.principal_id",
    "audit_log.user_id": "iam_principals.principal_id",
    "access_grants.dataset": "dataset_catalog.dataset",
    "dataset_runs.dataset": "dataset_catalog.dataset",
    "audit_log.dataset": "dataset_catalog.dataset",
}


def dq_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each load against the declared schema, reporting missing columns and type mismatches."""
    return checks.check_schema(
        read_with_stored_schema(spark, folder, "customer_feed"),
        "load_id",
        FEED_DECLARED_TYPES,
    )


def dq_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Check landed files for missing content, missing columns and records with the wrong field count."""
    return checks.check_file_layout(
        read_input(spark, folder, "customer_files"), CUSTOMER_FIELDS
    )


def dq_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null rate of each source column per load, flagging rates above 5% as P1."""
    feed = read_input(spark, folder, "customer_feed")
    return checks.check_completeness(
        feed, "load_id", [*FEED_TEXT_COLUMNS, "updated_at"]
    )


def dq_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate emails within each load and count their distinct spellings and names."""
    return checks.find_duplicate_keys(
        read_input(spark, folder, "customer_feed").withColumn(
            "email_key", F.lower("email")
        ),
        ["load_id", "email_key"],
        "record_id",
        F.count_distinct("email").alias("spellings"),
        F.count_distinct("name").alias("names"),
        F.min("record_id").alias("first_record_id"),
    )


def dq_referential(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys in silver, grants, the catalog, the run history and the audit log."""
    table_names = {
        column.partition(".")[0] for pair in FOREIGN_KEYS.items() for column in pair
    }
    return checks.find_orphan_keys(
        {name: read_input(spark, folder, name) for name in table_names}, FOREIGN_KEYS
    )


def dq_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each string column per load: counts, length statistics and the most frequent value."""
    return checks.profile_columns(
        read_input(spark, folder, "customer_feed"), "load_id", FEED_TEXT_COLUMNS
    )


def dq_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each load's annual spend distribution, using the first load as the baseline."""
    feed = read_input(spark, folder, "customer_feed")
    return drift.compute_population_stability(
        feed, "load_id", "annual_spend", low=0, high=1000, bins=10
    )


def dq_drift_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Measure categorical drift in source, country and consent between consecutive loads."""
    return drift.measure_category_drift(
        read_input(spark, folder, "customer_feed"), ["source", "country", "consent"]
    )


def dq_gate(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each load or tag it DQ-failed, and return the status table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    status_table = warehouse.table(gate.STATUS_TABLE)
    published_table = warehouse.table(gate.PUBLISHED_FEED_TABLE)
    feed = read_input(spark, folder, "customer_feed")
    return gate.run_gate(
        feed,
        "load_id",
        "record_id",
        gate.get_customer_rules(),
        status_table,
        published_table,
    )


def dq_freshness(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Check the age of each dataset's latest data against its layer's freshness threshold."""
    catalog, run_history = read_inputs(spark, folder, "dataset_catalog", "dataset_runs")
    return timeliness.check_freshness(
        catalog.select("dataset", "layer"), run_history, now
    )


def dq_freshness_history(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Summarize how often and for how long each dataset exceeded its layer's freshness threshold."""
    return timeliness.summarize_freshness_history(
        *read_inputs(spark, folder, "dataset_catalog", "dataset_runs"), now
    )


def dq_frequency(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find ranges of consecutive scheduled periods in which a dataset received no data."""
    return timeliness.missed_periods(
        *read_inputs(spark, folder, "dataset_catalog", "dataset_runs"), now
    )


def dq_sla_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each critical dataset met the 99.5% quality SLA in each month."""
    return runs.build_sla_report(
        *read_inputs(spark, folder, "dataset_runs", "dataset_catalog")
    )


def dq_incidents(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Group consecutive failing runs into incidents and check each against the 72-hour resolution target."""
    return runs.find_incidents(read_input(spark, folder, "dataset_runs"), now)


def dq_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each streak of crashed loads recovered on retry, and after what delay, or needs an incident."""
    return runs.find_recoveries(read_input(spark, folder, "dataset_runs"))


def dq_failed_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Find consumers who read a dataset while its latest load had failed the quality threshold."""
    return runs.find_reads_of_failed_loads(
        *read_inputs(spark, folder, "audit_log", "dataset_runs")
    )


def dq_hold_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find loads that were not blocked even though an upstream dataset had failed the quality threshold."""
    return runs.find_builds_on_failed_loads(
        *read_inputs(spark, folder, "dataset_runs", "dataset_catalog")
    )


def dq_volume_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that wrote less than half or more than twice the median volume of the previous seven runs."""
    return runs.detect_volume_regressions(read_input(spark, folder, "dataset_runs"))


def dq_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes in each load run."""
    return runs.detect_schema_changes(read_input(spark, folder, "dataset_runs"))
