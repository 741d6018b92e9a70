"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from assayhouse.operators.dedup import deduplicate_keep_first
from assayhouse.operators.merge import find_matching_rows, upsert_clustered
from assayhouse.plans.layers.bronze import CUSTOMER_FIELDS
from assayhouse.plans.layers.silver import (
    SILVER_SCHEMA,
    normalize_customers,
    deduplicate_by_email,
    insert_if_absent,
    quarantine_nulls,
)
from assayhouse.sources import landing
from assayhouse.storage.clustering import Clustering
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table
from assayhouse.streaming.batches import StreamSettings, for_each_batch

LANDED_SCHEMA = """
    path string, file_id bigint, position bigint, name string, email string, ingestion_timestamp timestamp_ntz"""


def ingest_landed_files(
    landing_dir: str,
    bronze: Table,
    settings: StreamSettings,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest CSV files as they land, keeping the first record per email and all records with a null email.

    Records are ordered by landing time and file ID. Spark may discover files out of order, so a record from an earlier
    file replaces an existing record from a later file. An unreadable file fails the stream before its batch is
    written; restart the stream to resume once the file is fixed.
    """
    bronze.create(LANDED_SCHEMA)
    columns = StructType.fromDDL(LANDED_SCHEMA).names
    order_by = ["ingestion_timestamp", "file_id", "path", "position"]
    # Key records by email, falling back to file path and position when the email is null.
    merge_key = F.struct(
        "email",
        F.when(F.col("email").isNull(), F.struct("path", "position")).alias("place"),
    )
    clustering = Clustering("identity", merge_key, settings.bucket_bytes)

    def ingest_batch(batch_df: DataFrame) -> None:
        records_df = landing.read_csv_batch(batch_df, landing_dir, CUSTOMER_FIELDS)
        incoming_df = records_df.withColumnRenamed(
            "landed_at", "ingestion_timestamp"
        ).select(*columns)
        deduped_df = deduplicate_keep_first(incoming_df, "email", order_by)
        if bronze.has_files():
            deduped_df = materialize(deduped_df)
            existing_df = find_matching_rows(bronze, deduped_df, clustering)
            existing_keys_df = existing_df.select(
                merge_key.alias("rival"), F.struct(*order_by).alias("rank")
            )
            is_duplicate = (F.col("rival") == merge_key) & (
                F.col("rank") <= F.struct(*order_by)
            )
            deduped_df = materialize(
                deduped_df.join(existing_keys_df, is_duplicate, "left_anti")
            )
        upsert_clustered(bronze, deduped_df, clustering)

    paths_df = landing.stream_paths(bronze.spark, landing_dir, files_per_batch)
    return for_each_batch(
        paths_df, ingest_batch, [], settings, clustered={bronze: clustering}
    )


def insert_customers(
    feed: DataFrame, silver: Table, quarantine: Table, settings: StreamSettings
) -> StreamingQuery:
    """Insert new customers as their records arrive, quarantining records with a null name or email.

    Each batch is processed in ``record_id`` order, so the valid record with the lowest ID is kept. Existing rows are
    never updated, so read the feed with ``all_arrived`` unless its files arrive in ``record_id`` order.
    """
    silver.create(SILVER_SCHEMA)
    by_email, by_id = (
        Clustering(key, F.col(key), settings.bucket_bytes)
        for key in ("customer_email", "record_id")
    )

    def insert_batch(batch_df: DataFrame) -> None:
        valid_df = quarantine_nulls(batch_df, quarantine, "record_id", by_id)
        insert_if_absent(
            deduplicate_by_email(
                normalize_customers(valid_df, "record_id", F.col("received_at"))
            ),
            silver,
            by_email,
        )

    records_df = feed.select("record_id", "load_id", "received_at", *CUSTOMER_FIELDS)
    clustered = {silver: by_email, quarantine: by_id}
    return for_each_batch(
        records_df,
        insert_batch,
        [],
        settings,
        clustered=clustered,
        ordered_by="record_id",
    )
