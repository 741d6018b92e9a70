"""Streaming audit archival and security alerts. Request tables must be date-partitioned on ``ts``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayhouse.functions.times import day_of, time_bucket
from assayhouse.operators.joins import prefilter_by_keys, salted_join
from assayhouse.operators.merge import append_missing_rows, get_affected_dates, upsert
from assayhouse.plans.audit.requests import filter_dataset_accesses, denied
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table
from assayhouse.streaming.batches import StreamSettings, for_each_batch


def archive_requests(
    log: DataFrame, archive: Table, settings: StreamSettings
) -> StreamingQuery:
    """Append each request to the archive exactly once, even with late or duplicate delivery."""
    dated_df = log.withColumn("log_date", day_of(F.col("ts")))
    archive.create(dated_df.schema)

    def append_batch(batch_df: DataFrame) -> None:
        append_missing_rows(
            archive, batch_df.distinct(), ["request_id"], micro_batch=True
        )

    return for_each_batch(dated_df, append_batch, [archive], settings)


def alert_on_denials(
    log: DataFrame,
    seen: Table,
    alerts: Table,
    settings: StreamSettings,
    min_denials: int = 5,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Maintain one alert per user and sliding window with at least ``min_denials``. ``seen`` stores past denials."""
    keys = ["user_id", "window_start"]
    window = F.window(
        "ts", f"{length.total_seconds()} seconds", f"{slide.total_seconds()} seconds"
    )

    def count_by_window(requests_df: DataFrame) -> DataFrame:
        return (
            requests_df.withColumn("window_start", window["start"])
            .groupBy(*keys)
            .agg(
                F.count("*").alias("denials"),
                F.count_if(F.col("action") == "login").alias("login_denials"),
                F.max("ts").alias("last_denied_at"),
            )
        )

    def upsert_alerts(batch_df: DataFrame) -> None:
        incoming_df = _store_new_requests(batch_df, seen)
        flagged_df = count_by_window(
            _get_nearby_requests(incoming_df, seen, ["user_id"], length)
        ).filter(F.col("denials") >= min_denials)
        upsert(
            alerts,
            materialize(
                flagged_df.join(count_by_window(incoming_df), keys, "left_semi")
            ),
            keys,
        )

    denials_df = log.filter(denied() & F.col("user_id").isNotNull()).select(
        "request_id", "ts", "user_id", "action"
    )
    alerts.create(count_by_window(denials_df).schema)
    return for_each_batch(denials_df, upsert_alerts, [seen, alerts], settings)


def alert_on_admin_then_export(
    log: DataFrame,
    seen: Table,
    alerts: Table,
    settings: StreamSettings,
    within: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append an alert for each export made at most ``within`` after the same user's admin action on the dataset.

    ``seen`` stores past admin and export requests, so a pair is detected once both have arrived, in either order.
    """

    def append_alerts(batch_df: DataFrame) -> None:
        incoming_df = _store_new_requests(batch_df, seen)
        incoming_ids_df = incoming_df.select("request_id", F.lit(True).alias("arrived"))
        candidates_df = _get_nearby_requests(
            incoming_df, seen, ["user_id", "dataset"], within
        ).join(incoming_ids_df, "request_id", "left")
        append_missing_rows(
            alerts,
            materialize(_find_new_pairs(candidates_df, within)),
            ["admin_request_id", "export_request_id"],
        )

    privileged_df = filter_dataset_accesses(log).filter(
        F.col("action").isin("admin", "export")
    )
    requests_df = privileged_df.select(
        "request_id", "ts", "user_id", "dataset", "action", "row_count"
    )
    alerts.create(
        _find_new_pairs(requests_df.withColumn("arrived", F.lit(True)), within).schema
    )
    return for_each_batch(requests_df, append_alerts, [seen, alerts], settings)


def _store_new_requests(batch_df: DataFrame, state_table: Table) -> DataFrame:
    """Store unseen requests. Return the whole deduplicated batch so that a replay also recomputes its alerts."""
    incoming_df = materialize(batch_df.distinct(), state_table.spark)
    append_missing_rows(state_table, incoming_df, ["request_id"], micro_batch=True)
    return incoming_df


def _get_nearby_requests(
    batch_df: DataFrame, state_table: Table, keys: list[str], margin: timedelta
) -> DataFrame:
    """Return a superset of the stored requests that match a batch request on ``keys`` within ``margin`` of its time."""
    return prefilter_by_keys(
        state_table.read_days(get_affected_dates(batch_df, "ts", margin)),
        batch_df,
        keys,
    )


def _find_new_pairs(requests_df: DataFrame, within: timedelta) -> DataFrame:
    """Return admin/export pairs with either request flagged ``arrived``, joining only equal or adjacent time buckets."""
    bucket = time_bucket(F.col("ts"), within)

    def select_by_action(action: str, *extra_columns: Column | str) -> DataFrame:
        return requests_df.filter(F.col("action") == action).select(
            "user_id",
            "dataset",
            F.col("request_id").alias(f"{action}_request_id"),
            F.col("ts").alias(f"{action}_at"),
            F.col("arrived").alias(f"{action}_arrived"),
            *extra_columns,
        )

    admin_df = select_by_action(
        "admin", F.explode(F.array(bucket, bucket + 1)).alias("slot")
    )
    export_df = select_by_action("export", bucket.alias("slot"), "row_count")
    return (
        salted_join(
            export_df,
            admin_df,
            ["user_id", "dataset", "slot"],
            spread_by=["export_request_id"],
        )
        .filter(
            F.col("export_at").between(
                F.col("admin_at"), F.col("admin_at") + F.lit(within)
            )
        )
        .filter(F.col("admin_arrived") | F.col("export_arrived"))
        .select(
            "admin_request_id",
            "export_request_id",
            "user_id",
            "dataset",
            "admin_at",
            "export_at",
            "row_count",
        )
    )
