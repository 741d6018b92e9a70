"""Entry points that run the layer jobs on the tables in an input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.text import is_valid_email
from assayhouse.functions.times import timestamp_literal
from assayhouse.operators.dedup import deduplicate_keep_first, deduplicate_keep_latest
from assayhouse.operators.merge import last_key
from assayhouse.operators.ordering import number_rows
from assayhouse.plans import REPORT_TIME
from assayhouse.plans.layers import (
    bronze,
    end_to_end,
    gold,
    history,
    profiles,
    reconciliation,
    silver,
)
from assayhouse.plans.layers.bronze import BRONZE_TABLE, CUSTOMER_FIELDS, SEED_CUSTOMERS
from assayhouse.plans.layers.silver import QUARANTINE_TABLE, SILVER_TABLE
from assayhouse.sources import landing
from assayhouse.sources.inputs import (
    get_input_path,
    prepare_landing_folder,
    read_input,
    read_inputs,
)
from assayhouse.storage.tables import Table
from assayhouse.storage.warehouse import Warehouse


def csv_ingest(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse each landed CSV file using its own header, and return every record with its file id and position."""
    warehouse = warehouse or Warehouse.temporary(spark)
    records = landing.read_csv(
        spark, prepare_landing_folder(warehouse, folder), CUSTOMER_FIELDS
    )
    return records.select("file_id", "position", *CUSTOMER_FIELDS)


def seed_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a separate load of each listed file, falling back to the seed customers if it is missing or empty."""
    return bronze.preview_file_loads(
        read_input(spark, folder, "customer_files"), SEED_CUSTOMERS
    )


def validate_email(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each source record has a well-formed email."""
    feed = read_input(spark, folder, "customer_feed")
    return feed.select(
        "record_id", "email", is_valid_email(F.col("email")).alias("is_valid")
    )


def load_timestamp(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Add the same ingestion timestamp to every source record."""
    feed = read_input(spark, folder, "customer_feed")
    return bronze.add_load_timestamp(
        feed.select("record_id", *CUSTOMER_FIELDS), "ingestion_timestamp", now
    )


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each export, keeping the first record per email and all records with a null email."""
    records = read_input(spark, folder, "customer_feed").select(
        "load_id", "record_id", *CUSTOMER_FIELDS
    )
    return deduplicate_keep_first(records, "email", ["record_id"], within=["load_id"])


def surrogate_keys(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each source record a sequential id, continuing from the highest id in bronze."""
    warehouse = warehouse or Warehouse.temporary(spark)
    order_by = ["load_id", "record_id"]
    last_id = last_key(_get_bronze_table(warehouse, folder), "id")
    return number_rows(
        read_input(spark, folder, "customer_feed").select(*order_by),
        order_by,
        "id",
        after=last_id,
    )


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bronze row for each email."""
    return deduplicate_keep_latest(
        read_input(spark, folder, "customers_raw"),
        ["email"],
        "ingestion_timestamp",
        "id",
    )


def normalize_columns(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Map bronze rows to the silver columns, lowercasing name and email."""
    return silver.normalize_customers(
        read_input(spark, folder, "customers_raw"), "id", timestamp_literal(now)
    )


def insert_if_absent(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Insert one complete source record per new email, leaving existing customers unchanged, and return silver."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = _get_silver_table(warehouse, folder)
    complete_df = read_input(spark, folder, "customer_feed").dropna(
        subset=CUSTOMER_FIELDS
    )
    silver.insert_if_absent(
        silver.deduplicate_by_email(
            silver.normalize_customers(complete_df, "record_id", timestamp_literal(now))
        ),
        target,
    )
    return target.read()


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Report which exports violate silver's NOT NULL constraints, with the first offending record."""
    return reconciliation.check_required_columns(
        read_input(spark, folder, "customer_feed")
    )


def bronze_load(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite bronze with the landed files and return its contents."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = _get_bronze_table(warehouse, folder)
    bronze.load_bronze(
        prepare_landing_folder(warehouse, folder), target, now, SEED_CUSTOMERS
    )
    return target.read()


def bronze_full_refresh(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full refresh for each export in order, without resetting the id sequence, and return bronze."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = warehouse.table(BRONZE_TABLE)
    bronze.refresh_per_export(read_input(spark, folder, "customer_feed"), target)
    return target.read()


def snapshot_disposal(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh bronze and count each export's rows left in storage after superseded snapshots are deleted."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = read_input(spark, folder, "customer_feed")
    target = warehouse.table(BRONZE_TABLE)
    bronze.refresh_per_export(feed, target)
    return bronze.count_residual_snapshot_rows(feed, target)


def silver_incremental(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Insert new customers from bronze, quarantine candidates with nulls, and return silver."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = _get_silver_table(warehouse, folder)
    silver.load_silver(
        _get_bronze_table(warehouse, folder),
        target,
        now,
        warehouse.table(QUARANTINE_TABLE),
    )
    return target.read()


def silver_validated_load(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load silver with email validation and return the outcome for each bronze row."""
    warehouse = warehouse or Warehouse.temporary(spark)
    source = _get_bronze_table(warehouse, folder)
    target = _get_silver_table(warehouse, folder)
    return silver.load_validated(source, target, warehouse.table(QUARANTINE_TABLE), now)


def silver_upsert(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert the latest source names into silver and return each row with its change type."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = _get_silver_table(warehouse, folder)
    changes = silver.merge_latest(
        read_input(spark, folder, "customer_feed"), target, now
    )
    return (
        target.read()
        .drop("customer_id")
        .join(changes, "customer_key", "left")
        .fillna({"change": "unchanged"})
    )


def customer_files_to_silver(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_TIME,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run an initial load of the landed files through bronze and silver, and return silver."""
    warehouse = warehouse or Warehouse.temporary(spark)
    end_to_end.load_files(prepare_landing_folder(warehouse, folder), warehouse, now)
    return warehouse.table(SILVER_TABLE).read()


def silver_load_replay(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill every export, rejecting any load with a null name or email, and return silver."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = _get_silver_table(warehouse, folder)
    end_to_end.replay_exports(
        read_input(spark, folder, "customer_feed"),
        warehouse.table(BRONZE_TABLE),
        target,
    )
    return target.read()


def silver_governed_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the exports that pass the quality gate, exclude subjects who requested erasure, and return silver."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = _get_silver_table(warehouse, folder)
    end_to_end.load_governed(
        *read_inputs(spark, folder, "customer_feed", "subject_requests"), warehouse
    )
    return target.read().select(
        "customer_key", "customer_name", "customer_email", "load_id"
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each export's records as duplicates, null rows, case variants, existing customers or new customers."""
    return reconciliation.reconcile_loads(
        *read_inputs(spark, folder, "customer_feed", "customers_clean")
    )


def customer_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails one edit apart that share a customer name, which exact deduplication by email misses."""
    return reconciliation.near_duplicates(read_input(spark, folder, "customer_feed"))


def bronze_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers added, removed or renamed by each full refresh."""
    return history.diff_snapshots(read_input(spark, folder, "customer_feed"))


def silver_stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver customers that are renamed in or missing from the latest export."""
    return history.find_stale_customers(
        *read_inputs(spark, folder, "customers_clean", "customer_feed")
    )


def customer_name_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the customer name history, with the range of loads each name was valid for."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = warehouse.table(history.NAME_HISTORY_TABLE)
    return target.replace(
        history.build_name_history(read_input(spark, folder, "customer_feed"))
    )


def gold_customer_growth(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild and return the gold table of new and cumulative customers per month and email domain."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return gold.publish_growth(
        _get_silver_table(warehouse, folder), warehouse.table(gold.GROWTH_TABLE)
    )


def gold_customer_profile(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update and return the gold profile table: one typed row of latest valid attributes per silver customer."""
    warehouse = warehouse or Warehouse.temporary(spark)
    target = warehouse.table(profiles.PROFILE_TABLE)
    profiles.merge_profiles(
        _get_silver_table(warehouse, folder).read(),
        read_input(spark, folder, "customer_feed"),
        target,
    )
    return target.read().drop(*profiles.METADATA_COLUMNS)


def _get_bronze_table(warehouse: Warehouse, folder: str) -> Table:
    return warehouse.table(BRONZE_TABLE).adopt(get_input_path(folder, "customers_raw"))


def _get_silver_table(warehouse: Warehouse, folder: str) -> Table:
    return warehouse.table(SILVER_TABLE).adopt(
        get_input_path(folder, "customers_clean")
    )
