"""Tests for behavior the jobs rely on at scale: selective scans and spreading skewed keys across tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayhouse.operators.dedup import top_per_key
from assayhouse.operators.joins import prefilter_by_keys, salted_join, skew_join
from assayhouse.operators.ordering import number_rows, preceding, running
from assayhouse.plans.audit import queries, search
from assayhouse.sources.inputs import read_input
from tests.support import get_physical_plan, collect_rows, spark_settings

SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which half of the rows share one hot key."""
    with spark_settings(spark, SMALL_CLUSTER_CONF):
        yield spark.range(0, 60_000, 1, 8).selectExpr(
            "id", "if(id % 2 = 0, -1, id % 5000) AS key"
        )


def test_search_filters_are_pushed_down(spark, sample_inputs):
    plan = get_physical_plan(
        search.search(
            read_input(spark, sample_inputs, "audit_log"), queries.CUSTOMER_DATA_CASE
        )
    )
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(ts",
            "LessThan(ts",
            "EqualTo(dataset",
            "In(action",
        )
    )


@pytest.mark.parametrize(
    "broadcast_bytes, first_step",
    [("10m", "BroadcastHashJoin"), ("-1", "HashAggregate")],
)
def test_requests_are_deduplicated_before_shuffle_join(
    spark, sample_inputs, broadcast_bytes, first_step
):
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        plan = get_physical_plan(queries.access_consumer_register(spark, sample_inputs))
    assert re.search(r"(?m)^\(\d+\) (\w+Join|HashAggregate)", plan)[1] == first_step


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: number_rows(df, ["key", "id"], "result"),
        lambda df: running(df, ["key"], ["id"], F.sum, F.col("id"), "result"),
        lambda df: preceding(df, ["key"], ["id"], "id", 3, "result", block_rows=500),
    ],
    ids=["number_rows", "running", "preceding"],
)
def test_ordering_operators_spread_hot_key_across_tasks(skewed, operator):
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            operator(skewed), F.spark_partition_id(), "result"
        )
    )
    assert max(partition_sizes.values()) < 0.15 * partition_sizes.total()


def test_skew_join_replicates_large_lookup_only_for_hot_key(spark, skewed, monkeypatch):
    monkeypatch.setattr("assayhouse.operators.joins.SMALL_LOOKUP_BYTES", 0)
    lookup_df = spark.range(-1, 2500).selectExpr("int(id) AS key", "id AS found")
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = collect_rows(
            skew_join(skewed, lookup_df, ["key"], "left", spread_by=["id"]),
            F.spark_partition_id(),
            "*",
        )
    assert (
        max(Counter(row[0] for row in joined_rows).values()) < 0.2 * len(joined_rows)
        and len(joined_rows) == 60_000
    )
    assert all(
        lookup_value == (key if key < 2500 else None)
        for _, _, key, lookup_value in joined_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations_on_join_key(skewed, how):
    totals_df = (
        skewed.groupBy("key").agg(F.sum("id").alias("total")).filter("total > 400000")
    )
    joined_df = salted_join(skewed, totals_df, ["key"], how, spread_by=["id"], salts=1)
    result_df = joined_df.groupBy("key").agg(F.max(F.xxhash64("*")))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_prefilter_reduces_rows_without_collecting_batch_keys(spark):
    filtered_df = prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    assert not re.search("LocalTableScan|ExistingRDD", get_physical_plan(filtered_df))
    candidate_keys = {key for (key,) in collect_rows(filtered_df)}
    assert candidate_keys >= set(range(0, 100_000, 10)) and len(candidate_keys) < 12_000


def test_top_per_key_applies_limit_before_shuffle(skewed):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(top_per_key(skewed, ["key"], ["id"], 10, "place")),
    )
