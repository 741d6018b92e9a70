"""Gold customer profiles: each silver customer's latest valid attributes as typed columns, without name or email.

The table also stores the source record of each attribute and the ids behind the load count. Merging therefore
needs only max and set union, which makes it idempotent and independent of load order.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.text import matches_type, is_full_match
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.tables import Table

PROFILE_TABLE = "gold.customer_profile"
METADATA_COLUMNS = ("load_ids", "origins")

_ATTRIBUTES = ("birth_date", "country", "annual_spend", "consent")


@scratch_scope()
def merge_profiles(customers: DataFrame, feed: DataFrame, gold: Table) -> list[int]:
    """Sync gold with silver's ``customers``, then merge each load that is new or has new records in its own commit.

    Returns the merged load ids. Customers new to gold are also backfilled from previously merged loads.
    """
    merged_counts = {
        int(load_id): count
        for load_id, count in gold.notes.get("merged_loads", {}).items()
    }
    feed_counts = dict(feed.groupBy("load_id").count().collect())
    pending_loads = sorted(
        load_id
        for load_id, count in feed_counts.items()
        if merged_counts.get(load_id) != count
    )
    is_pending = F.col("load_id").isin(pending_loads)

    keys = customers.select("customer_key", "customer_email")
    new_customers = (
        keys.join(gold.read(), "customer_key", "left_anti") if gold.exists() else keys
    )
    base_df = _get_attributes_per_load(
        new_customers,
        feed.filter(~is_pending) if merged_counts else feed.limit(0),
        "left",
    )
    if gold.exists():
        base_df = base_df.unionByName(
            gold.read().join(keys, "customer_key", "left_semi").select(*base_df.columns)
        )
    gold.replace(_merge_profiles(base_df, merged_counts))

    updates = materialize(
        _get_attributes_per_load(keys, feed.filter(is_pending), "inner")
    )
    for load_id in pending_loads:
        merged_counts[load_id] = feed_counts[load_id]
        combined_df = (
            gold.read()
            .select(*updates.columns)
            .union(updates.filter(F.col("load_ids")[0] == load_id))
        )
        gold.replace(
            _merge_profiles(combined_df, merged_counts),
            merged_loads=dict(merged_counts),
        )
    gold.discard_superseded()
    return pending_loads


def _parse_attributes() -> dict[str, Column]:
    birth_date, country, spend, consent = map(F.col, _ATTRIBUTES)
    return {
        "birth_date": F.when(
            matches_type(birth_date, "date"), birth_date.try_cast("date")
        ),
        "country": F.when(is_full_match(country, "[A-Za-z]{2}"), F.upper(country)),
        "annual_spend": F.when(
            matches_type(spend, "decimal"), spend.try_cast("decimal(12,2)")
        ),
        "consent": F.when(matches_type(consent, "boolean"), F.lower(consent) == "true"),
    }


def _get_attributes_per_load(keys: DataFrame, feed: DataFrame, how: str) -> DataFrame:
    """Return each customer's latest valid attributes per load, aggregating by email and load before the join."""
    latest_attributes = (
        F.max(
            F.when(
                value.isNotNull(),
                F.struct("load_id", "record_id", value.alias("value")),
            )
        ).alias(name)
        for name, value in _parse_attributes().items()
    )
    per_load = feed.groupBy(F.lower("email").alias("customer_email"), "load_id").agg(
        F.struct(*latest_attributes).alias("origins"),
        F.max("received_at").alias("last_seen_at"),
    )
    joined_df = keys.join(
        per_load.withColumn("load_ids", F.array("load_id")), "customer_email", how
    )
    return joined_df.select("customer_key", "last_seen_at", *METADATA_COLUMNS)


def _merge_profiles(df: DataFrame, merged_loads: Collection[int]) -> DataFrame:
    profiles = df.groupBy("customer_key").agg(
        F.max("last_seen_at").alias("last_seen_at"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("load_ids")))).alias(
            "load_ids"
        ),
        F.struct(*(F.max(f"origins.{name}").alias(name) for name in _ATTRIBUTES)).alias(
            "origins"
        ),
    )
    return profiles.select(
        "customer_key",
        *(F.col(f"origins.{name}.value").alias(name) for name in _ATTRIBUTES),
        F.size("load_ids").cast("bigint").alias("loads"),
        "last_seen_at",
        F.array_contains("load_ids", max(merged_loads, default=0)).alias("active"),
        *METADATA_COLUMNS,
    )
