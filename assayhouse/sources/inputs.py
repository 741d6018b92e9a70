"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet`` in one input folder."""

from pyspark.sql import DataFrame, SparkSession

from assayhouse.sources import landing
from assayhouse.storage.warehouse import Warehouse

SCHEMAS = {
    "customer_files": "file_id bigint, path string, landed_at timestamp_ntz, content string",
    "customer_feed": """
        record_id bigint, load_id bigint, received_at timestamp_ntz, source string, name string, email string,
        phone string, birth_date string, country string, postal_code string, annual_spend string,
        consent string, updated_at timestamp_ntz""",
    "customers_raw": "id bigint, name string, email string, ingestion_timestamp timestamp_ntz",
    "customers_clean": """
        customer_key bigint, customer_id bigint, customer_name string, customer_email string,
        created_at timestamp_ntz""",
    "subject_requests": """
        case_id bigint, email string, kind string, received_at timestamp_ntz, closed_at timestamp_ntz,
        delay_reason string""",
    "iam_principals": """
        principal_id bigint, login string, kind string, department string, region string,
        member_of array<string>, disabled_at timestamp_ntz""",
    "dataset_catalog": """
        dataset string, layer string, classification string, critical boolean, owner_id bigint,
        stewards array<string>, consumers array<string>, lawful_basis string, region string,
        transfer_mechanism string, retention_days int, period_minutes int, upstream array<string>,
        tags array<string>,
        changes array<struct<changed_at timestamp_ntz, field string, old_value string, new_value string,
                             reviewed_at timestamp_ntz>>""",
    "dataset_runs": """
        run_id bigint, dataset string, started_at timestamp_ntz, finished_at timestamp_ntz, status string,
        rows_written bigint, rows_failed bigint, schema_fields array<struct<name string, data_type string>>""",
    "access_grants": """
        grant_id bigint, principal_id bigint, dataset string, privileged boolean, granted_at timestamp_ntz,
        revoked_at timestamp_ntz, exception_start date, exception_end date, exception_approvers array<string>,
        reviews array<struct<notified_at timestamp_ntz, decided_at timestamp_ntz, decision string>>""",
    "audit_log": """
        request_id bigint, ts timestamp_ntz, received_at timestamp_ntz, user_id bigint, role string,
        dataset string, action string, outcome string, source_ip string, row_count bigint, query_text string,
        verdict string""",
    "log_lines": "line_id bigint, source string, received_at timestamp_ntz, line string",
    "log_manifest": "line_id bigint, sealed_at timestamp_ntz, digest string",
    "log_seals": """
        seal_id bigint, log_date date, first_line_id bigint, line_count bigint, day_digest string,
        chain_digest string""",
}


def get_input_path(folder: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_input_path(folder, table))


def read_inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables, returning them in the order given."""
    return [read_input(spark, folder, table) for table in tables]


def read_with_stored_schema(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate or preserve all columns."""
    return spark.read.parquet(get_input_path(folder, table))


def prepare_landing_folder(warehouse: Warehouse, folder: str) -> str:
    """Unpack any missing ``customer_files`` into the warehouse's landing folder and return its path."""
    landing_path = warehouse.path("landing.customers")
    landing.unpack_files(
        read_input(warehouse.spark, folder, "customer_files"), landing_path
    )
    return landing_path


def stream_input(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    all_arrived: bool = False,
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    Files are read oldest first. If ``all_arrived`` is set, all available files are read at once.
    """
    reader = landing.create_file_stream_reader(
        spark, files_per_batch, all_arrived
    ).schema(SCHEMAS[table])
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(get_input_path(folder, "{" + table + "}"))
