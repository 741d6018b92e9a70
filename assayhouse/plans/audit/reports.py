"""Compliance reports on data access by user and data classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import any_of, is_true, null_to_zero
from assayhouse.functions.times import month_of, quarter_of
from assayhouse.operators.dedup import top_per_key
from assayhouse.operators.joins import salted_join
from assayhouse.plans.audit.requests import (
    allowed,
    denied,
    deduplicate_requests,
    is_data_read,
)


def build_quarterly_summary(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up access by quarter (``level`` 0), then classification (1), then action (2)."""
    quarter = quarter_of(F.col("ts")).alias("quarter")
    requests = deduplicate_requests(
        log,
        quarter,
        "dataset",
        "action",
        "user_id",
        denied().alias("denied"),
        "row_count",
    )
    usage = requests.groupBy("quarter", "dataset", "action", "user_id").agg(
        F.count("*").alias("requests"),
        F.count_if("denied").alias("denied"),
        F.sum(null_to_zero("row_count")).alias("total_rows"),
    )
    classifications = catalog.select("dataset", "classification")
    classified = salted_join(
        usage, classifications, ["dataset"], "left", spread_by=["user_id"]
    )
    levels = ["quarter", "classification", "action"]
    return (
        classified.fillna({"classification": "(none)"})
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            (2 - F.grouping("classification") - F.grouping("action"))
            .cast("int")
            .alias("level"),
            F.sum("requests").alias("requests"),
            F.sum("denied").alias("denied"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("dataset").alias("datasets"),
            F.sum("total_rows").alias("total_rows"),
        )
        .fillna("(all)", levels[1:])
        .select(
            "quarter",
            "level",
            "classification",
            "action",
            "requests",
            "denied",
            "users",
            "datasets",
            "total_rows",
        )
    )


def count_metadata_gaps(log: DataFrame) -> DataFrame:
    """Count requests missing required audit fields, by month and action. Logins do not require a role or dataset."""
    is_not_login = F.col("action") != "login"
    null_checks = {
        "no_user": F.isnull("user_id"),
        "no_role": is_not_login & F.isnull("role"),
        "no_dataset": is_not_login & F.isnull("dataset"),
        "no_source_ip": F.isnull("source_ip"),
    }
    flags = (check.alias(name) for name, check in null_checks.items())
    return (
        deduplicate_requests(
            log, month_of(F.col("ts")).alias("month"), "action", *flags
        )
        .groupBy("month", "action")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(name).alias(name) for name in null_checks),
            F.count_if(any_of(map(F.col, null_checks))).alias("incomplete"),
        )
    )


def sample_requests_for_review(log: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a simple random sample of ``size`` requests per quarter and action.

    Requests are ranked by a seeded hash of their IDs, so the sample is independent of row order and duplicate
    deliveries.
    """
    strata = ["quarter", "action"]
    requests = deduplicate_requests(
        log, quarter_of(F.col("ts")).alias("quarter"), "action"
    )
    hashed = requests.withColumn(
        "ticket", F.xxhash64(F.lit(seed).cast("bigint"), "request_id")
    )
    sampled = top_per_key(hashed, strata, ["ticket", "request_id"], size, "draw")
    populations = requests.groupBy(*strata).agg(F.count("*").alias("population"))
    return sampled.join(populations, strata).select(
        *strata, "draw", "population", "request_id"
    )


def rank_pii_readers(log: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top users by rows read from datasets classified as PII at the time of the read."""
    reads = deduplicate_requests(
        log.filter(is_data_read() & F.col("user_id").isNotNull()),
        "ts",
        "user_id",
        "dataset",
        "row_count",
    )
    pii_periods = _get_classification_periods(catalog, "pii")
    ts = F.col("ts")
    in_period = ~is_true(ts < F.col("since")) & ~is_true(ts >= F.col("until"))
    readers = (
        salted_join(
            reads,
            pii_periods,
            ["dataset"],
            "left_semi",
            spread_by=["request_id"],
            where=in_period,
        )
        .groupBy(month_of(ts).alias("month"), "user_id")
        .agg(
            F.sum(null_to_zero("row_count")).alias("rows_read"),
            F.count("*").alias("requests"),
            F.count_distinct("dataset").alias("datasets"),
        )
    )
    ranked = top_per_key(
        readers, ["month"], [F.desc("rows_read"), "user_id"], top_n, "place"
    )
    return ranked.select(
        "month", "place", "user_id", "rows_read", "requests", "datasets"
    )


def find_cross_border_transfers(
    log: DataFrame, principals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Summarize cross-region PII reads and flag whether an approved transfer mechanism covers them."""
    is_covered = is_true(
        F.col("transfer_mechanism").isin(*policy.APPROVED_TRANSFER_MECHANISMS)
    )
    pii_datasets = catalog.filter(F.col("classification") == "pii").select(
        "dataset", F.col("region").alias("from_region"), is_covered.alias("covered")
    )
    regions = principals.select(
        F.col("principal_id").alias("user_id"), F.col("region").alias("to_region")
    )
    return (
        salted_join(
            _aggregate_usage(log.filter(is_data_read()), pii_datasets),
            regions,
            ["user_id"],
            spread_by=["dataset"],
        )
        .groupBy("dataset", "to_region")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("users"),
            F.sum("rows").alias("rows_moved"),
        )
        .join(pii_datasets, "dataset")
        .filter(F.col("to_region") != F.col("from_region"))
        .select(
            "dataset",
            "to_region",
            "from_region",
            "requests",
            "users",
            "rows_moved",
            "covered",
        )
    )


def build_consumer_register(
    log: DataFrame, principals: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the record of processing: the departments using each restricted dataset and their approval status."""
    restricted = catalog.filter(
        F.col("classification").isin(*policy.RESTRICTED_CLASSIFICATIONS)
    )
    usage = _aggregate_usage(
        log.filter(allowed() & F.col("action").isin("read", "write", "export")),
        restricted,
    )
    departments = principals.select(
        F.col("principal_id").alias("user_id"), "department"
    )
    register = (
        salted_join(usage, departments, ["user_id"], "left", spread_by=["dataset"])
        .fillna({"department": "(unknown)"})
        .groupBy("dataset", "department")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("user_id").alias("users"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    approved = is_true(F.array_contains("consumers", F.col("department")))
    return register.join(restricted, "dataset").select(
        "dataset",
        "department",
        "lawful_basis",
        approved.alias("approved"),
        "requests",
        "users",
        "first_at",
        "last_at",
    )


def _aggregate_usage(log: DataFrame, datasets: DataFrame) -> DataFrame:
    """Aggregate requests on the given datasets by dataset and user."""
    requests = deduplicate_requests(log, "dataset", "user_id", "ts", "row_count")
    return (
        salted_join(
            requests, datasets, ["dataset"], "left_semi", spread_by=["request_id"]
        )
        .groupBy("dataset", "user_id")
        .agg(
            F.count("*").alias("requests"),
            F.sum(null_to_zero("row_count")).alias("rows"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def _get_classification_periods(catalog: DataFrame, classification: str) -> DataFrame:
    """Return the ``[since, until)`` intervals during which each dataset had the given classification.

    A null bound is open-ended. Each change records the value in effect before it. When changes share a timestamp,
    all but the first listed produce an empty interval.
    """

    def to_period_end(change: Column, index: Column) -> Column:
        is_reclassification = (change["field"] == "classification") & change[
            "changed_at"
        ].isNotNull()
        until = change["changed_at"].alias("until")
        value = change["old_value"].alias("value")
        return F.when(
            is_reclassification, F.struct(until, index.alias("listed"), value)
        )

    period_ends = F.sort_array(
        F.array_compact(F.transform(F.coalesce("changes", F.array()), to_period_end))
    )
    current = F.get("endings", F.col("period"))
    previous = F.get("endings", F.col("period") - 1)
    return (
        catalog.withColumn("endings", period_ends)
        .withColumn("period", F.explode(F.sequence(F.lit(0), F.size("endings"))))
        .filter(
            F.when(current.isNull(), F.col("classification")).otherwise(
                current["value"]
            )
            == classification
        )
        .select(
            "dataset", previous["until"].alias("since"), current["until"].alias("until")
        )
    )
