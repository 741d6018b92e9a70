"""Silver layer: the customer dimension, with one lowercased row per email and stable surrogate keys."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import any_null
from assayhouse.functions.text import is_valid_email
from assayhouse.functions.times import timestamp_literal
from assayhouse.operators.constraints import NullViolation, require_not_null
from assayhouse.operators.dedup import (
    first_per_key,
    deduplicate_keep_latest,
    last_per_key,
)
from assayhouse.operators.merge import find_missing_rows, append_missing_rows, last_key
from assayhouse.operators.ordering import number_rows
from assayhouse.plans.layers.bronze import CUSTOMER_FIELDS
from assayhouse.sources.inputs import SCHEMAS
from assayhouse.storage.clustering import Clustering
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.tables import DataFiles, Table

logger = logging.getLogger(__name__)

SILVER_TABLE = "silver.customers_clean"
QUARANTINE_TABLE = "quarantine.customers_raw"
FEED_QUARANTINE_TABLE = "quarantine.customer_feed"
SILVER_SCHEMA = SCHEMAS["customers_clean"]


def normalize_customers(
    df: DataFrame, id_column: str, created_at: Column, *extra_columns: str
) -> DataFrame:
    """Source rows in silver's columns. Names and emails are lower-cased, but neither trimmed nor validated."""
    return df.select(
        F.col(id_column).alias("customer_id"),
        F.lower("name").alias("customer_name"),
        F.lower("email").alias("customer_email"),
        created_at.alias("created_at"),
        *extra_columns,
    )


def deduplicate_by_email(customers: DataFrame) -> DataFrame:
    """Deduplicate normalized customers by email, keeping the first in arrival order."""
    return first_per_key(customers, ["customer_email"], _get_arrival_order(customers))


def assign_surrogate_keys(customers: DataFrame, last_issued_key: int) -> DataFrame:
    """Assign consecutive surrogate keys in arrival order, starting after ``last_issued_key``."""
    keyed = number_rows(
        customers, _get_arrival_order(customers), "customer_key", last_issued_key
    )
    return keyed.select("customer_key", *customers.columns)


@scratch_scope()
def insert_if_absent(
    customers: DataFrame, silver: Table, clustering: Clustering | None = None
) -> int:
    """Insert customers missing from silver and return the inserted count. Expects one row per email."""
    new_customers = silver.admit(
        find_missing_rows(silver, customers, ["customer_email"], clustering=clustering)
    )
    # Key assignment reads its input twice, so materialize to run the join against all of silver only once.
    return _append_customers(
        materialize(new_customers) if silver.has_files() else new_customers, silver
    )


@scratch_scope()
def load_silver(
    bronze: Table, silver: Table, run_time: datetime, quarantine: Table | None = None
) -> int:
    """Load new customers from bronze into silver and return the inserted count. The load is idempotent.

    The candidates are the latest bronze row per email. A candidate with a null name or email fails the load before
    anything is written, even if its email is already in silver. If a ``quarantine`` table is given, those rows are
    quarantined and the load is retried with the rest. Subjects on the suppression list are always excluded.
    """

    def load_batch(batch: DataFrame) -> int:
        require_not_null(batch, CUSTOMER_FIELDS)
        return insert_if_absent(
            deduplicate_by_email(
                normalize_customers(batch, "id", timestamp_literal(run_time))
            ),
            silver,
        )

    candidates = materialize(
        deduplicate_keep_latest(
            silver.admit(bronze.read()), ["email"], "ingestion_timestamp", "id"
        )
    )
    try:
        return load_batch(candidates)
    except NullViolation as violation:
        if quarantine is None:
            raise
        logger.info(
            "repeating the rejected silver load without the offending rows: %s",
            violation,
        )
    return load_batch(quarantine_nulls(candidates, quarantine, "id"))


def quarantine_nulls(
    df: DataFrame,
    quarantine: Table,
    id_column: str,
    clustering: Clustering | None = None,
) -> DataFrame:
    """Quarantine rows with a null name or email, unless already quarantined, and return the valid rows."""
    has_null_field = any_null(CUSTOMER_FIELDS)
    rejected = df.filter(has_null_field).withColumn("reason", F.lit("null_field"))
    append_missing_rows(quarantine, rejected, [id_column], clustering=clustering)
    return df.filter(~has_null_field)


@scratch_scope()
def load_validated(
    bronze: Table, silver: Table, quarantine: Table, run_time: datetime
) -> DataFrame:
    """Load silver with email validation and return the outcome of each bronze row.

    ``null_field`` and ``invalid_email`` rows are quarantined. Among valid rows, the latest per lowercased email
    is ``inserted``, or ``known`` if the customer already exists, and the rest are ``superseded``. Rows of
    suppressed subjects are excluded.
    """
    silver.create(SILVER_SCHEMA)
    reason = F.when(any_null(CUSTOMER_FIELDS), "null_field").when(
        ~is_valid_email(F.col("email")), "invalid_email"
    )
    checked = silver.admit(bronze.read()).withColumn("reason", reason)
    append_missing_rows(quarantine, checked.filter(F.col("reason").isNotNull()), ["id"])

    valid = normalize_customers(
        checked.filter(F.col("reason").isNull()),
        "id",
        timestamp_literal(run_time),
        "ingestion_timestamp",
    )
    latest = deduplicate_keep_latest(
        valid, ["customer_email"], "ingestion_timestamp", "customer_id"
    ).drop("ingestion_timestamp")
    existing = (
        silver.read()
        .select("customer_email")
        .distinct()
        .withColumn("outcome", F.lit("known"))
    )
    classified = materialize(
        latest.join(existing, "customer_email", "left")
        .select(*latest.columns, "outcome")
        .fillna({"outcome": "inserted"})
    )
    _append_customers(
        classified.filter(F.col("outcome") == "inserted").drop("outcome"), silver
    )

    # This scratch data outlives the call, so it must not contain names or emails.
    outcomes = materialize(
        classified.select(F.col("customer_id").alias("id"), "outcome"), scoped=False
    )
    return checked.join(outcomes, "id", "left").select(
        "id",
        F.lower("email").alias("customer_email"),
        F.coalesce("reason", "outcome", F.lit("superseded")).alias("outcome"),
    )


@scratch_scope()
def merge_latest(feed: DataFrame, silver: Table, run_time: datetime) -> DataFrame:
    """Upsert the latest source values into silver and return the ``change`` per affected ``customer_key``.

    Name updates and inserts are applied in one write. Keys and creation times are preserved, and nothing is deleted.
    """
    silver.create(SILVER_SCHEMA)
    target = silver.read()
    last_issued_key = last_key(silver, "customer_key")
    source = normalize_customers(
        feed.dropna(subset=CUSTOMER_FIELDS),
        "record_id",
        timestamp_literal(run_time),
        "updated_at",
    )
    latest = last_per_key(
        source, ["customer_email"], ["updated_at", "customer_id"]
    ).drop("updated_at")
    existing = target.select(
        "customer_email", "customer_key", F.col("customer_name").alias("stored_name")
    )
    changes = materialize(
        silver.admit(latest)
        .join(existing, "customer_email", "left")
        .filter(~F.col("customer_name").eqNullSafe(F.col("stored_name")))
        .drop("stored_name")
    )
    updates = changes.filter(F.col("customer_key").isNotNull())
    inserts = assign_surrogate_keys(
        changes.filter(F.col("customer_key").isNull()).drop("customer_key"),
        last_issued_key,
    )
    if not changes.isEmpty():
        new_names = updates.select(
            "customer_key", F.col("customer_name").alias("new_name")
        )
        updated_target = (
            target.join(new_names, "customer_key", "left")
            .withColumn("customer_name", F.coalesce("new_name", "customer_name"))
            .select(*target.columns)
        )
        silver.replace(
            updated_target.unionByName(inserts, allowMissingColumns=True),
            last_key=last_issued_key + inserts.count(),
        )
    updated_keys = updates.select("customer_key", F.lit("updated").alias("change"))
    return materialize(
        updated_keys.union(inserts.select("customer_key", F.lit("inserted"))),
        scoped=False,
    )


def _get_arrival_order(customers: DataFrame) -> list[str]:
    """Return the sort columns that define arrival order: ``load_id`` if present, then ``customer_id``."""
    return [name for name in ("load_id", "customer_id") if name in customers.columns]


def _append_customers(customers: DataFrame, silver: Table) -> int:
    last_issued_key = last_key(silver, "customer_key")
    keyed = assign_surrogate_keys(customers, last_issued_key)
    inserted_count = keyed.count()
    silver.append(
        keyed if inserted_count else DataFiles(keyed.schema, []),
        last_key=last_issued_key + inserted_count,
    )
    logger.info("silver gained %d customers", inserted_count)
    return inserted_count
