"""End-to-end loads from source to silver that can resume after an interruption."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.times import timestamp_literal
from assayhouse.operators.merge import find_missing_rows, append_missing_rows, last_key
from assayhouse.plans.layers.bronze import (
    BRONZE_TABLE,
    Seed,
    load_bronze,
    get_pending_exports,
    publish_snapshot,
    write_snapshots,
)
from assayhouse.plans.layers.silver import (
    FEED_QUARANTINE_TABLE,
    QUARANTINE_TABLE,
    SILVER_SCHEMA,
    SILVER_TABLE,
    normalize_customers,
    deduplicate_by_email,
    insert_if_absent,
    quarantine_nulls,
    assign_surrogate_keys,
)
from assayhouse.plans.quality.gate import (
    STATUS_TABLE,
    get_first_failed_rule,
    get_customer_rules,
    filter_passing_loads,
    record_verdicts,
)
from assayhouse.storage.scratch import scratch_scope
from assayhouse.storage.suppression import select_suppressed, suppress_subjects
from assayhouse.storage.tables import Table, with_file_column
from assayhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class InsertCounts(NamedTuple):
    """Number of rows inserted into each layer by one run."""

    bronze: int
    silver: int


def load_files(
    source_folder: str, warehouse: Warehouse, run_time: datetime, seed: Seed = ()
) -> InsertCounts:
    """Load landed CSV files into bronze and then silver, quarantining rows with a null name or email.

    ``run_time`` identifies the run. A run interrupted between the stages reuses its bronze load when
    restarted. Once a run has finished, the next call starts a new load of the folder's current contents.
    """
    bronze = warehouse.table(BRONZE_TABLE)
    silver = warehouse.table(SILVER_TABLE)
    is_resuming = bronze.notes.get("unfinished_run") == run_time.isoformat()
    bronze_count = (
        0 if is_resuming else load_bronze(source_folder, bronze, run_time, seed)
    )
    valid_df = quarantine_nulls(bronze.read(), warehouse.table(QUARANTINE_TABLE), "id")
    silver_count = insert_if_absent(
        deduplicate_by_email(
            normalize_customers(valid_df, "id", timestamp_literal(run_time))
        ),
        silver,
    )
    bronze.note(unfinished_run=None)
    return InsertCounts(bronze_count, silver_count)


@scratch_scope()
def replay_exports(
    feed: DataFrame, bronze: Table, silver: Table
) -> dict[int, int | None]:
    """Backfill bronze and silver with each export silver has not processed. Any null name or email rejects its load.

    Returns the inserted customer count per load, or ``None`` for a rejected load. Customers are attributed to the
    first accepted load containing them, so all loads are computed in one pass and then published sequentially.
    """
    silver.create(SILVER_SCHEMA)
    last_customer_key = last_key(silver, "customer_key")
    if "replayed_ids" not in silver.notes:
        silver.note(replayed_ids=last_key(bronze, "id"))
    exports = get_pending_exports(feed, silver.notes.get("load_id"))
    bronze_df, snapshots = write_snapshots(
        feed, bronze, exports, silver.notes["replayed_ids"]
    )

    accepted_df = bronze_df.filter(
        F.col("load_id").isin(
            [snapshot.load_id for snapshot in snapshots if not snapshot.null_rows]
        )
    )
    candidates = deduplicate_by_email(
        normalize_customers(accepted_df, "id", F.col("ingestion_timestamp"), "load_id")
    )
    new_customers = assign_surrogate_keys(
        find_missing_rows(silver, candidates, ["customer_email"]), last_customer_key
    )
    staged_df, files_by_load = silver.write_parts(new_customers, "load_id")
    insert_counts = dict(staged_df.groupBy("load_id").count().collect())

    for snapshot in snapshots:
        publish_snapshot(bronze, snapshot)
        last_customer_key += insert_counts.get(snapshot.load_id, 0)
        checkpoint = {
            "load_id": snapshot.load_id,
            "replayed_ids": snapshot.last_id,
            "last_key": last_customer_key,
        }
        if snapshot.load_id in files_by_load:
            silver.append(files_by_load[snapshot.load_id], **checkpoint)
        else:
            silver.note(**checkpoint)
        if snapshot.null_rows:
            logger.warning(
                "silver rejected load %d: %d rows hold nulls",
                snapshot.load_id,
                snapshot.null_rows,
            )
    bronze.discard_superseded()
    return {
        snapshot.load_id: (
            None if snapshot.null_rows else insert_counts.get(snapshot.load_id, 0)
        )
        for snapshot in snapshots
    }


@scratch_scope()
def load_governed(feed: DataFrame, requests: DataFrame, warehouse: Warehouse) -> int:
    """Load silver with the full governance policy enforced, and return the number of customers inserted.

    Only valid records from exports that pass the quality gate are loaded. Subjects who have ever requested erasure
    are added to the suppression list, deleted from silver and excluded from future silver and quarantine writes.
    An export with late-arriving records is revalidated before any of them are loaded.
    """
    silver = warehouse.table(SILVER_TABLE)
    status = warehouse.table(STATUS_TABLE)
    suppression = warehouse.suppression
    rules = get_customer_rules()
    record_verdicts(feed, "load_id", rules, status)
    suppress_subjects(requests.filter(F.col("kind") == "erase"), suppression)
    _drop_suppressed(silver, suppression)

    records = feed.select(
        "record_id",
        "load_id",
        "received_at",
        "name",
        "email",
        get_first_failed_rule(rules).alias("reason"),
    )
    accepted_df = filter_passing_loads(records, "load_id", status)
    append_missing_rows(
        warehouse.table(FEED_QUARANTINE_TABLE),
        accepted_df.filter(F.col("reason").isNotNull()),
        ["record_id"],
    )
    candidates = normalize_customers(
        accepted_df.filter(F.col("reason").isNull()),
        "record_id",
        F.col("received_at"),
        "load_id",
    )
    return insert_if_absent(deduplicate_by_email(candidates), silver)


def _drop_suppressed(silver: Table, suppression: Table) -> None:
    """Rewrite the files that contain suppressed subjects. The table filters out those rows on write."""
    if not silver.exists():
        return
    if files := silver.files_of(
        select_suppressed(
            with_file_column(silver.read()), "customer_email", suppression
        )
    ):
        silver.replace_parts(
            silver.read_parts(files), files, last_key=last_key(silver, "customer_key")
        )
        silver.discard_superseded()
