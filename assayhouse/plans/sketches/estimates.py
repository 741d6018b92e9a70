"""Approximate distinct counts, quantiles and heavy hitters with known error bounds."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.times import exact_seconds, month_of, quarter_of
from assayhouse.plans.audit.requests import allowed, deduplicate_requests

# 2^14 registers give a standard error of 0.8%. Small sets are stored exactly and use far less memory.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 10_000


def estimate_feed_cardinality(feed: DataFrame) -> DataFrame:
    """Estimate the per-load and cumulative number of distinct emails."""
    email_sketch = _build_hll_sketch(F.lower("email")).alias("emails")
    load_sketches = feed.groupBy("load_id").agg(
        F.count("email").alias("email_count"), email_sketch
    )
    # The unpartitioned window holds only one sketch per load.
    return load_sketches.select(
        "load_id",
        "email_count",
        F.hll_sketch_estimate("emails").alias("distinct_emails"),
        F.hll_sketch_estimate(
            F.hll_union_agg("emails").over(Window.orderBy("load_id"))
        ).alias("distinct_so_far"),
    )


def estimate_dataset_audience(audit_log: DataFrame) -> DataFrame:
    """Estimate each dataset's distinct users and IPs per month, and per quarter by merging monthly sketches."""
    monthly_sketches = (
        audit_log.filter(allowed() & F.col("dataset").isNotNull())
        .groupBy("dataset", month_of(F.col("ts")).alias("month"))
        .agg(
            _build_hll_sketch(F.col("user_id")).alias("users"),
            _build_hll_sketch(F.col("source_ip")).alias("addresses"),
            F.max("ts").alias("last_at"),
        )
    )
    periods = F.create_map(
        F.lit("month"), F.col("month"), F.lit("quarter"), quarter_of(F.col("month"))
    )
    return (
        monthly_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("dataset", "grain", "period_start")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("users", "addresses")
            ),
            F.max("last_at").alias("last_at"),
        )
    )


def estimate_log_delay(audit_log: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of log ingestion delay in seconds, with a rank error of at most 0.01%."""
    delay = exact_seconds(F.col("received_at") - F.col("ts"))
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_requests(
            audit_log, month_of(F.col("ts")).alias("month"), delay.alias("delay")
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("requests"),
            F.max("delay").alias("max_delay"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the values in each column that occur in at least a ``min_support`` fraction of rows.

    The first pass finds candidates with a fixed number of counters per column and has no false negatives.
    The second pass counts only those candidates, so the shuffle stays small regardless of cardinality.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    candidates = string_df.freqItems(list(columns), float(min_support) / 2).first()
    candidate_df = string_df.select(
        *(
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, candidates)
        )
    )
    return (
        candidate_df.unpivot([], list(columns), "dimension", "item")
        .groupBy("dimension", "item")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("dimension"))
        )
        .filter(
            F.col("item").isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * F.lit(min_support))
        )
    )


def _build_hll_sketch(value: Column) -> Column:
    # Hash values first, because the sketch would otherwise skip empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )
