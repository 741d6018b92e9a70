"""Entry points for the privacy jobs, which read their tables from an input folder."""

import logging
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.joins import union_all
from assayhouse.plans import REPORT_TIME
from assayhouse.plans.layers.bronze import BRONZE_TABLE
from assayhouse.plans.layers.silver import FEED_QUARANTINE_TABLE, SILVER_TABLE
from assayhouse.plans.privacy import (
    assessments,
    casework,
    erasure,
    inventory,
    minimization,
    subjects,
)
from assayhouse.plans.privacy.personal_tables import (
    BRONZE,
    PERSONAL_TABLES,
    SILVER,
    STORED_FEED_TABLE,
)
from assayhouse.plans.quality import gate
from assayhouse.sources import landing
from assayhouse.sources.inputs import (
    get_input_path,
    prepare_landing_folder,
    read_with_stored_schema,
    read_input,
    read_inputs,
)
from assayhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

SECRET_ENV_VAR = "ASSAYHOUSE_TOKEN_SECRET"
QUASI_IDENTIFIERS = ("birth_date", "country", "postal_code")

# Prefix lengths of (birth date, postal code, country) at each generalization step.
GENERALIZATION_STEPS = (
    (7, 5, 2),
    (4, 3, 2),
    (4, 2, 2),
    (3, 2, 2),
    (3, 0, 2),
    (3, 0, 0),
)


def pseudonymize(
    spark: SparkSession,
    folder: str,
    secret: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write copies of bronze and silver with names and emails replaced by HMAC tokens, and return the tokens per row."""
    warehouse = warehouse or Warehouse.temporary(spark)
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"pass a secret or set {SECRET_ENV_VAR}")
    pseudonymized_dfs = []
    for source in (BRONZE, SILVER):
        token_columns = {source.name: "name_token", source.email: "email_token"}
        tokenized = minimization.tokenize(
            read_input(spark, folder, source.table), token_columns, secret
        )
        stored = warehouse.table(f"pseudonymized.{source.table}").replace(tokenized)
        pseudonymized_dfs.append(
            stored.select(
                F.lit(source.table).alias("source_table"),
                F.col(source.key).alias("row_key"),
                *token_columns.values(),
                F.col(source.loaded_at).alias("loaded_at"),
            )
        )
    return union_all(pseudonymized_dfs)


def anonymize(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer attributes without direct identifiers, generalized and suppressed for k-anonymity (k=5)."""
    feed = read_input(spark, folder, "customer_feed")
    customers = minimization.get_latest_per_subject(
        feed, [*QUASI_IDENTIFIERS, "consent"]
    )
    generalized_columns = {
        "birth_decade": F.regexp_extract("birth_date", r"\A(\d{3})\d-", 1).try_cast(
            "int"
        )
        * 10,
        "country": F.upper("country"),
        "postal_area": F.substring("postal_code", 1, 2),
    }
    result = minimization.k_anonymize(
        customers, "record_id", generalized_columns, ["consent"]
    )
    logger.info("anonymization suppressed %d subjects", result.suppressed)
    return result.rows


def anonymize_stepwise(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of at least five customers, each generalized only as far as needed to reach that size."""
    customers = minimization.get_latest_per_subject(
        read_input(spark, folder, "customer_feed"), QUASI_IDENTIFIERS
    )
    attributes = customers.select(
        F.col("birth_date").alias("birth_prefix"),
        F.col("postal_code").alias("postal_prefix"),
        F.upper("country").alias("country_prefix"),
    )
    return minimization.generalize_stepwise(attributes, GENERALIZATION_STEPS)


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers uniquely identified by each combination of birth date, country and postal code."""
    customers = minimization.get_latest_per_subject(
        read_input(spark, folder, "customer_feed"), QUASI_IDENTIFIERS
    )
    return minimization.measure_reidentification_risk(customers, QUASI_IDENTIFIERS)


def impact_assessment_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Report risk indicators for datasets with personal data, and whether each needs an impact assessment."""
    return assessments.screen_processing(
        *read_inputs(spark, folder, "dataset_catalog", "audit_log", "iam_principals")
    )


def subject_request_deadlines(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Check each data subject request against the 30-day deadline."""
    return subjects.check_request_deadlines(
        read_input(spark, folder, "subject_requests"), now
    )


def subject_export(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export and return the feed, bronze and silver records of all subjects with an open export request."""
    warehouse = warehouse or Warehouse.temporary(spark)
    requests = subjects.filter_open_requests(
        read_input(spark, folder, "subject_requests"), "export"
    )
    tables = {
        source: read_with_stored_schema(spark, folder, source.table)
        for source in PERSONAL_TABLES
    }
    return subjects.export_records(
        requests, tables, warehouse.new_folder("exports.subjects")
    )


def subject_access_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Report which users queried the emails of subjects with an open export request."""
    requests = subjects.filter_open_requests(
        read_input(spark, folder, "subject_requests"), "export"
    )
    return subjects.build_access_trail(requests, read_input(spark, folder, "audit_log"))


def subject_identity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve emails linked by shared phone numbers to a single subject."""
    return subjects.resolve_identities(read_input(spark, folder, "customer_feed"))


def subject_erase(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply open erasure requests to stored copies of the feed, bronze and silver, and return the remaining rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    tables = {
        source: warehouse.table(f"copies.{source.table}") for source in PERSONAL_TABLES
    }
    for source, table in tables.items():
        table.adopt(get_input_path(folder, source.table))
    requests = subjects.filter_open_requests(
        read_input(spark, folder, "subject_requests"), "erase"
    )
    erasure.erase_subjects(
        requests,
        tables,
        warehouse.suppression,
        warehouse.table(erasure.ERASURE_REPORT_TABLE),
    )
    return union_all(
        table.read().select(*subjects.get_identifying_columns(source))
        for source, table in tables.items()
    )


def subject_erase_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply erasure requests to a copy of the landing folder and return the rewritten files with their contents."""
    warehouse = warehouse or Warehouse.temporary(spark)
    requests = read_input(spark, folder, "subject_requests").filter(
        F.col("kind") == "erase"
    )
    cleaned_folder = warehouse.new_folder("landing.cleaned_customers")
    rewritten_files = erasure.erase_from_files(
        requests, prepare_landing_folder(warehouse, folder), cleaned_folder
    )
    contents = landing.read_contents(
        spark,
        cleaned_folder,
        landing.build_path_filter(rewritten_files, cleaned_folder),
    )
    return rewritten_files.join(contents.select("path", "content"), "path").drop("path")


def subject_erasure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed erasure requests whose subjects were not fully erased or have been re-ingested."""
    tables = {
        source: read_input(spark, folder, source.table) for source in PERSONAL_TABLES
    }
    return erasure.verify_erasures(
        read_input(spark, folder, "subject_requests"), tables
    )


def subject_request_run(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process open requests and report rows found, exported and remaining after erasure, per request and table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feed = read_with_stored_schema(spark, folder, "customer_feed")
    rules = gate.get_customer_rules()
    status_table_name = gate.STATUS_TABLE
    validated = feed.withColumn("reason", gate.get_first_failed_rule(rules))
    seed_data = {
        STORED_FEED_TABLE: feed,
        BRONZE_TABLE: read_with_stored_schema(spark, folder, "customers_raw"),
        SILVER_TABLE: read_with_stored_schema(spark, folder, "customers_clean"),
        FEED_QUARANTINE_TABLE: validated.filter(F.col("reason").isNotNull()),
    }
    for name, df in seed_data.items():
        if not warehouse.table(name).exists():
            warehouse.table(name).replace(df)
    if not (published_table := warehouse.table(gate.PUBLISHED_FEED_TABLE)).exists():
        gate.run_gate(
            feed,
            "load_id",
            "record_id",
            rules,
            warehouse.table(status_table_name),
            published_table,
        )

    outcomes = casework.process_open_requests(
        read_input(spark, folder, "subject_requests"), warehouse
    )
    layer, table = (F.substring_index("source_table", ".", index) for index in (1, -1))
    is_derived = F.col("source_table").isin(
        FEED_QUARANTINE_TABLE, gate.PUBLISHED_FEED_TABLE
    )
    return outcomes.withColumn(
        "source_table", F.when(is_derived, layer).otherwise(table)
    )


def personal_data_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count the email addresses in each string column, including free text and raw file contents."""
    table_names = [
        "customer_files",
        *(source.table for source in PERSONAL_TABLES),
        "subject_requests",
        "audit_log",
        "log_lines",
    ]
    tables = dict(zip(table_names, read_inputs(spark, folder, *table_names)))
    return inventory.build_email_inventory(tables, tables[SILVER.table])
