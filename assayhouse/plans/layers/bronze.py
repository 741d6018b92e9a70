"""Bronze layer: the latest raw customer export, deduplicated by email."""

import logging
from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from assayhouse.functions.logic import any_null, null_to_zero
from assayhouse.functions.times import timestamp_literal
from assayhouse.operators.csv_records import split_contents, with_fields
from assayhouse.operators.dedup import deduplicate_keep_first
from assayhouse.operators.merge import last_key
from assayhouse.operators.ordering import number_rows_across_groups, number_row_subset
from assayhouse.sources.inputs import SCHEMAS
from assayhouse.sources.landing import read_csv
from assayhouse.storage import filesystem
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.tables import FILE_COLUMN, DataFiles, Table, with_file_column

logger = logging.getLogger(__name__)

BRONZE_TABLE = "bronze.customers_raw"
LANDED_TABLE = "bronze.customers_landed"
CUSTOMER_FIELDS = ("name", "email")
RECORDS_PER_PASS = 1_000_000_000

# Seed data for development environments.
SEED_CUSTOMERS = (
    ("Alice Example", "alice@example.com"),
    ("Bob Example", "bob@example.com"),
)

Seed = Sequence[tuple[str, str]]


class Snapshot(NamedTuple):
    """A staged bronze snapshot of one export, written but not yet published."""

    load_id: int
    files: DataFiles
    rows: int
    null_rows: int
    last_id: int


def add_load_timestamp(df: DataFrame, column: str, run_time: datetime) -> DataFrame:
    """Add ``run_time`` as a constant column. Unlike the current time, it is stable across task and job retries."""
    return df.withColumn(column, timestamp_literal(run_time))


@scratch_scope()
def load_bronze(
    source_folder: str, bronze: Table, run_time: datetime, seed: Seed = ()
) -> int:
    """Overwrite bronze with a landing folder's CSV files, in file id order, and return the inserted row count.

    The first record per email is kept, unless its subject is on the suppression list. Every record consumes
    an id, even if it is dropped, and ids continue from the previous load.

    If the folder is missing or has no records, the ``seed`` customers are loaded. Without a seed, a missing folder
    raises an error, so that a mistyped path cannot empty the table. An unreadable file always raises an error.
    """
    if not seed and not filesystem.exists(bronze.spark, source_folder):
        raise FileNotFoundError(source_folder)
    last_id = last_key(bronze, "id")
    records = materialize(
        read_csv(bronze.spark, source_folder, CUSTOMER_FIELDS).drop("landed_at")
    )
    numbered_df, input_count = number_rows_across_groups(
        records, "path", ["file_id"], "position", "id", after=last_id
    )
    numbered_df = numbered_df.select("id", *CUSTOMER_FIELDS)
    if seed and not input_count:
        seed_rows = [
            (row_id, *customer)
            for row_id, customer in enumerate(seed, start=last_id + 1)
        ]
        numbered_df = bronze.spark.createDataFrame(seed_rows, numbered_df.schema)
        input_count = len(seed)
    deduped_df = deduplicate_keep_first(numbered_df, "email", ["id"])
    checkpoint = {
        "last_key": last_id + input_count,
        "unfinished_run": run_time.isoformat(),
    }
    insert_count = bronze.replace(
        add_load_timestamp(deduped_df, "ingestion_timestamp", run_time), **checkpoint
    ).count()
    logger.info(
        "bronze now holds %d of the %d records offered", insert_count, input_count
    )
    return insert_count


def refresh_per_export(
    feed: DataFrame, bronze: Table, records_per_pass: int = RECORDS_PER_PASS
) -> dict[int, int]:
    """Overwrite bronze with each pending export in order, and return the inserted row count per load.

    Small exports are batched, up to ``records_per_pass`` records, so a failure loses at most one batch or one
    larger export. Snapshots superseded during this run are deleted.
    """
    bronze.create(SCHEMAS["customers_raw"])
    insert_counts, pending = {}, get_pending_exports(feed, bronze.notes.get("load_id"))
    while pending:
        batch_size = max(
            1,
            bisect_right(
                list(accumulate(export.records for export in pending)), records_per_pass
            ),
        )
        for snapshot in write_snapshots(
            feed, bronze, pending[:batch_size], last_key(bronze, "id")
        )[1]:
            publish_snapshot(bronze, snapshot)
            insert_counts[snapshot.load_id] = snapshot.rows
        bronze.discard_superseded()
        pending = pending[batch_size:]
    return insert_counts


def get_pending_exports(feed: DataFrame, after_load_id: int | None) -> list[Row]:
    """Return each pending export's ``load_id``, record count and latest arrival time (as a string), in load order."""
    pending_df = (
        feed if after_load_id is None else feed.filter(F.col("load_id") > after_load_id)
    )
    received_at = F.max("received_at").cast("string").alias("received")
    return sorted(
        pending_df.groupBy("load_id")
        .agg(F.count("*").alias("records"), received_at)
        .collect()
    )


@scratch_scope()
def write_snapshots(
    feed: DataFrame, bronze: Table, exports: Sequence[Row], after_id: int
) -> tuple[DataFrame, list[Snapshot]]:
    """Stage exports from ``get_pending_exports`` in one pass, and return their rows and snapshots in load order."""
    load_ids = [export.load_id for export in exports]
    records = feed.filter(F.col("load_id").isin(load_ids)).select(
        "load_id", "record_id", *CUSTOMER_FIELDS
    )
    deduped_df = deduplicate_keep_first(
        records, "email", ["record_id"], within=["load_id"]
    )
    numbered_df = number_row_subset(
        deduped_df, records, "load_id", "record_id", "id", after=after_id
    )
    received_by_load = F.map_from_arrays(
        F.lit(load_ids).cast("array<bigint>"),
        F.lit([export.received for export in exports]),
    )
    received_at = (
        received_by_load[F.col("load_id")]
        .cast("timestamp_ntz")
        .alias("ingestion_timestamp")
    )
    staged_df, files_by_load = bronze.write_parts(
        numbered_df.select("load_id", "id", *CUSTOMER_FIELDS, received_at), "load_id"
    )

    counts_df = staged_df.groupBy("load_id").agg(
        F.count("*"), F.count_if(any_null(CUSTOMER_FIELDS))
    )
    counts_by_load = {load_id: counts for load_id, *counts in counts_df.collect()}
    snapshots = []
    no_files = DataFiles(staged_df.drop("load_id").schema, [])
    for load_id, export in zip(load_ids, exports):
        after_id += export.records
        snapshots.append(
            Snapshot(
                load_id,
                files_by_load.get(load_id, no_files),
                *counts_by_load.get(load_id, (0, 0)),
                after_id,
            )
        )
    return staged_df, snapshots


def publish_snapshot(bronze: Table, snapshot: Snapshot) -> None:
    """Overwrite bronze with a staged snapshot and checkpoint the load id and last key."""
    bronze.replace(snapshot.files, load_id=snapshot.load_id, last_key=snapshot.last_id)
    logger.info("load %d put %d rows into bronze", snapshot.load_id, snapshot.rows)


def count_residual_snapshot_rows(feed: DataFrame, bronze: Table) -> DataFrame:
    """Count each export's snapshot rows, its rows remaining in any bronze file, and its emails no longer stored."""
    written_df = with_file_column(bronze.read_all_written())
    load_id = (
        F.regexp_extract(FILE_COLUMN, r"/load_id=(-?\d+)/", 1)
        .try_cast("bigint")
        .alias("load_id")
    )
    residual_counts = written_df.groupBy(load_id).agg(F.count("*").alias("rows_left"))
    stored_emails = (
        written_df.select("email").distinct().withColumn("stored", F.lit(True))
    )
    has_email = F.col("email").isNotNull()
    snapshots = (
        feed.groupBy("load_id", "email")
        .count()
        .join(stored_emails, "email", "left")
        .groupBy("load_id")
        .agg(
            F.sum(F.when(has_email, 1).otherwise(F.col("count"))).alias(
                "snapshot_rows"
            ),
            F.count_if(has_email & F.col("stored").isNull()).alias("emails_gone"),
        )
    )
    return snapshots.join(residual_counts, "load_id", "left").select(
        "load_id",
        F.col("load_id").eqNullSafe(bronze.notes.get("load_id")).alias("is_current"),
        "snapshot_rows",
        null_to_zero("rows_left").alias("rows_left"),
        "emails_gone",
    )


def preview_file_loads(files: DataFrame, seed: Seed) -> DataFrame:
    """Dry-run a separate load of each file, falling back to the seed for a missing or empty file."""
    records = with_fields(
        split_contents(files.select("file_id", "content"), CUSTOMER_FIELDS),
        CUSTOMER_FIELDS,
    )
    is_record = F.col("position") > 0
    per_email = records.groupBy(
        "file_id", F.when(is_record, F.col("email")).alias("key")
    ).agg(
        F.count_if(is_record).alias("records"),
        F.min(F.when(is_record, F.struct("position", *CUSTOMER_FIELDS))).alias("first"),
    )
    per_file = per_email.groupBy("file_id").agg(
        F.sum("records").alias("rows_offered"),
        F.sum(F.when(F.col("key").isNull(), F.col("records")).otherwise(1)).alias(
            "rows_inserted"
        ),
        F.min("first")["name"].alias("first_name"),
        F.min("first")["email"].alias("first_email"),
    )
    used_seed = F.col("rows_offered") == 0
    seed_summary = {
        "rows_offered": len(seed),
        "rows_inserted": len({email for _, email in seed}),
        "first_name": seed[0][0],
        "first_email": seed[0][1],
    }
    return per_file.select(
        "file_id",
        used_seed.alias("used_seed"),
        *(
            F.when(used_seed, value).otherwise(F.col(name)).alias(name)
            for name, value in seed_summary.items()
        ),
    )
