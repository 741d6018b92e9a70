"""Checks of data freshness and load frequency against their SLAs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.times import (
    SECOND,
    epoch_seconds,
    floor_div,
    from_epoch,
    timestamp_literal,
    time_bucket,
    whole_seconds,
)
from assayhouse.operators.joins import salted_join
from assayhouse.plans.quality.runs import filter_successful_runs


def check_freshness(catalog: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Return the catalog with the age of each dataset's latest load, checked against its layer's freshness limit."""
    loads = filter_successful_runs(runs).filter(
        F.col("finished_at") <= timestamp_literal(now)
    )
    latest_loads = loads.groupBy("dataset").agg(
        F.max("finished_at").alias("last_loaded_at")
    )
    age = F.col("age_seconds")
    limit = F.col("limit_seconds")
    state = (
        F.when(age.isNull(), "never_loaded")
        .when(limit.isNull(), "no_limit")
        .when(age < limit, "fresh")
        .otherwise("stale")
    )
    return (
        catalog.join(latest_loads, "dataset", "left")
        .withColumn(
            "age_seconds",
            whole_seconds(timestamp_literal(now) - F.col("last_loaded_at")),
        )
        .withColumn("limit_seconds", _freshness_limit_seconds())
        .withColumn("state", state)
    )


def summarize_freshness_history(
    catalog: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Summarize the count and duration of each dataset's freshness breaches since its first load."""
    finished_at = F.col("finished_at")
    now_epoch = epoch_seconds(timestamp_literal(now))
    loads = (
        filter_successful_runs(runs)
        .withColumn("second", epoch_seconds(finished_at))
        .filter(F.col("second") < now_epoch)
    )
    # Hourly buckets cap each array at 3,600 distinct seconds and each window partition at one row per hour.
    hourly_loads = loads.groupBy(
        "dataset", time_bucket(finished_at, timedelta(hours=1)).alias("hour")
    ).agg(F.sort_array(F.collect_set("second")).alias("seconds"))
    next_load = F.coalesce(
        F.lead(F.get("seconds", 0)).over(Window.partitionBy("dataset").orderBy("hour")),
        now_epoch,
    )
    gaps = F.transform(
        "seconds",
        lambda second, index: F.coalesce(F.get("seconds", index + 1), "following")
        - second,
    )
    limits = catalog.select(
        "dataset", _freshness_limit_seconds().alias("limit")
    ).dropna()
    stale_seconds = F.greatest(F.col("wait") - F.col("limit"), F.lit(0))
    return (
        hourly_loads.withColumn("following", next_load)
        .join(limits, "dataset")
        .select("dataset", "limit", F.explode(gaps).alias("wait"))
        .groupBy("dataset")
        .agg(
            F.sum("wait").alias("observed_seconds"),
            F.count_if(stale_seconds > 0).alias("breaches"),
            F.sum(stale_seconds).alias("stale_seconds"),
            F.max("wait").alias("longest_wait_seconds"),
            ((F.sum("wait") - F.sum(stale_seconds)) / F.sum("wait")).alias(
                "fresh_share"
            ),
        )
    )


def missed_periods(catalog: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Return ranges of complete scheduled periods with no load, between a dataset's first load and ``now``."""
    period_seconds = F.col("period_seconds")
    schedules = catalog.filter(F.col("period_minutes") > 0).select(
        "dataset", (F.col("period_minutes").cast("bigint") * 60).alias("period_seconds")
    )
    # Deduplicate so each window partition has one row per period, regardless of the number of runs.
    loaded_periods = (
        salted_join(
            filter_successful_runs(runs), schedules, ["dataset"], spread_by=["run_id"]
        )
        .select(
            "dataset",
            period_seconds,
            floor_div(epoch_seconds(F.col("finished_at")), period_seconds).alias(
                "period"
            ),
        )
        .distinct()
    )
    next_loaded = F.lead("period").over(Window.partitionBy("dataset").orderBy("period"))
    gap_start = F.col("period") + 1
    gap_end = F.col("end")
    return (
        loaded_periods.withColumn(
            "end",
            F.least(
                next_loaded,
                floor_div(epoch_seconds(timestamp_literal(now)), period_seconds),
            ),
        )
        .filter(gap_end > gap_start)
        .select(
            "dataset",
            from_epoch(gap_start * period_seconds).alias("gap_start"),
            from_epoch(gap_end * period_seconds).alias("gap_end"),
            (gap_end - gap_start).alias("missed_periods"),
        )
    )


def _freshness_limit_seconds() -> Column:
    limits = (
        F.when(F.col("layer") == layer, limit // SECOND)
        for layer, limit in policy.FRESHNESS_LIMITS.items()
    )
    return F.coalesce(*limits).cast("bigint")
