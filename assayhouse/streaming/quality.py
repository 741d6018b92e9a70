"""Streaming data quality monitoring. Aggregation state is one row per hour and source, or per dataset."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayhouse import policy
from assayhouse.functions.times import from_epoch, time_bucket
from assayhouse.operators.merge import upsert, upsert_clustered
from assayhouse.plans.quality.checks import count_nulls, add_null_rates
from assayhouse.plans.quality.runs import RUN_ORDER, checked_runs
from assayhouse.storage.clustering import Clustering
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table
from assayhouse.streaming.batches import StreamSettings, for_each_batch

_HOUR = timedelta(hours=1)


def alert_on_nulls(
    feed: DataFrame,
    columns: Sequence[str],
    alerts: Table,
    settings: StreamSettings,
    max_null_rate: Decimal = policy.MAX_NULL_RATE,
) -> StreamingQuery:
    """Maintain one alert per hour, source and column above ``max_null_rate``. Late records can raise or clear alerts."""
    hour_start = from_epoch(time_bucket(F.col("received_at"), _HOUR), _HOUR).alias(
        "hour_start"
    )
    counts_df = feed.groupBy(hour_start, "source").agg(
        F.array(*map(count_nulls, columns)).alias("columns")
    )
    rates_df = add_null_rates(
        counts_df.select("hour_start", "source", F.inline("columns")), max_null_rate
    )
    alerts.create(rates_df.drop("p1").schema)

    def upsert_alerts(updates_df: DataFrame) -> None:
        upsert(
            alerts,
            materialize(updates_df, alerts.spark),
            ["hour_start", "source", "column_name"],
            keep_if="p1",
        )

    return for_each_batch(rates_df, upsert_alerts, [alerts], settings, "update")


def track_dataset_status(
    runs: DataFrame, status: Table, settings: StreamSettings
) -> StreamingQuery:
    """Maintain one row per dataset with the status of its latest checked run, even if runs arrive out of order."""
    latest_run = F.max(F.struct(*RUN_ORDER, "failed"))
    status_df = (
        checked_runs(runs)
        .groupBy("dataset")
        .agg(
            latest_run["run_id"].alias("last_run_id"),
            latest_run["finished_at"].alias("last_finished_at"),
            F.when(latest_run["failed"], policy.DQ_FAILED)
            .otherwise(policy.PUBLISHED)
            .alias("status"),
            F.max(F.when(~F.col("failed"), F.col("finished_at"))).alias("last_good_at"),
            F.count("*").alias("checked_runs"),
            F.count_if("failed").alias("failing_runs"),
        )
    )
    status.create(status_df.schema)
    by_dataset = Clustering("dataset", F.col("dataset"), settings.bucket_bytes)

    def upsert_status(updates_df: DataFrame) -> None:
        upsert_clustered(status, materialize(updates_df, status.spark), by_dataset)

    return for_each_batch(
        status_df, upsert_status, [], settings, "update", clustered={status: by_dataset}
    )
