"""Change tracking between exports, which neither full-refresh bronze nor insert-only silver provides.

Each job first deduplicates to one row per email and export, so the size of a window partitioned by email is
bounded by the number of exports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.logic import is_true
from assayhouse.operators.dedup import first_per_key
from assayhouse.operators.joins import broadcast_if_small

NAME_HISTORY_TABLE = "silver.customer_name_history"


def build_load_sequence(feed: DataFrame) -> DataFrame:
    """Return one row per ``load_id`` with its number of ``records``, ``previous_load`` and ``next_load``."""
    # An unpartitioned window is safe here because there is only one row per export.
    load_window = Window.orderBy("load_id")
    loads = feed.groupBy("load_id").agg(F.count("*").alias("records"))
    adjacent_loads = {
        "previous_load": F.lag("load_id").over(load_window),
        "next_load": F.lead("load_id").over(load_window),
    }
    return broadcast_if_small(loads.withColumns(adjacent_loads))


def diff_snapshots(feed: DataFrame) -> DataFrame:
    """Return the customers ``added``, ``removed`` or ``renamed`` between consecutive exports, matched by email."""
    email_window = Window.partitionBy("email").orderBy("load_id")
    snapshot_rows = _get_first_name_per_load(feed, F.col("email"), F.col("name")).join(
        build_load_sequence(feed), "load_id"
    )
    comparison_df = snapshot_rows.withColumns(
        {
            "stayed": F.lag("load_id")
            .over(email_window)
            .eqNullSafe(F.col("previous_load")),
            "stays": F.lead("load_id")
            .over(email_window)
            .eqNullSafe(F.col("next_load")),
            "earlier_name": F.lag("name").over(email_window),
        }
    )

    def build_change(
        load_column: str, change_type: str, old_name: Column, new_name: Column
    ) -> Column:
        return F.struct(
            F.col(load_column).alias("load_id"),
            "email",
            F.lit(change_type).alias("change"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )

    name = F.col("name")
    previous_name = F.col("earlier_name")
    null_name = F.lit(None).cast("string")
    is_renamed = F.col("previous_load").isNotNull() & ~name.eqNullSafe(previous_name)
    upsert_event = F.when(
        ~F.col("stayed"), build_change("load_id", "added", null_name, name)
    ).when(is_renamed, build_change("load_id", "renamed", previous_name, name))
    delete_event = F.when(
        ~F.col("stays"), build_change("next_load", "removed", name, null_name)
    )
    return comparison_df.select(F.inline(F.array(upsert_event, delete_event))).filter(
        F.col("change").isNotNull()
    )


def build_name_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per customer and run of consecutive exports with the same name."""
    email_window = Window.partitionBy("email").orderBy("load_id")
    is_same_version = (
        F.lag("load_id").over(email_window) == F.col("previous_load")
    ) & (F.lag("name").over(email_window).eqNullSafe(F.col("name")))
    return (
        _get_first_name_per_load(feed, F.lower("email"), F.lower("name"))
        .join(build_load_sequence(feed), "load_id")
        .withColumn("starts", ~is_true(is_same_version))
        .withColumn("version", F.count_if("starts").over(email_window).cast("int"))
        .groupBy(
            F.col("email").alias("customer_email"),
            "version",
            F.col("name").alias("customer_name"),
        )
        .agg(
            F.min("load_id").alias("from_load_id"),
            F.max_by("next_load", "load_id").alias("until_load_id"),
        )
    )


def find_stale_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return silver customers that are missing (``gone``) or ``renamed`` in the latest export."""
    latest_export = feed.filter(F.col("load_id") == feed.agg(F.max("load_id")).scalar())
    source_df = _get_first_name_per_load(
        latest_export, F.lower("email"), F.lower("name")
    )
    state = F.when(F.col("email").isNull(), "gone").when(
        F.col("name") != F.col("customer_name"), "renamed"
    )
    return (
        customers.join(source_df, F.col("customer_email") == F.col("email"), "left")
        .withColumns({"state": state, "source_name": F.col("name")})
        .select(
            "customer_key", "customer_email", "customer_name", "state", "source_name"
        )
        .filter(F.col("state").isNotNull())
    )


def _get_first_name_per_load(feed: DataFrame, email: Column, name: Column) -> DataFrame:
    with_email_df = feed.filter(F.col("email").isNotNull())
    records = with_email_df.select(
        "load_id", "record_id", email.alias("email"), name.alias("name")
    )
    return first_per_key(records, ["email", "load_id"], ["record_id"]).drop("record_id")
