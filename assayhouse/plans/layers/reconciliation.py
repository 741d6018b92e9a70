"""Read-only reconciliation of each export's records across the layers, computed from the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.logic import is_true
from assayhouse.functions.text import normalize_match_key
from assayhouse.operators.similarity import find_one_edit_pairs


def check_required_columns(feed: DataFrame) -> DataFrame:
    """Check each export's bronze rows against silver's NOT NULL constraints and report the first invalid record."""
    return (
        _count_retained_per_email(feed)
        .groupBy("load_id")
        .agg(
            F.sum("kept").alias("batch_rows"),
            F.sum("null_names").alias("null_names"),
            F.sum("null_emails").alias("null_emails"),
            F.min(F.when(~F.col("usable"), F.col("first_record"))).alias(
                "first_bad_record_id"
            ),
            F.every("usable").alias("accepted"),
        )
    )


def reconcile_loads(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Break down each export's record count into duplicates, null rows, case variants, existing and new customers."""
    email_counts = _count_retained_per_email(feed)
    customer_counts = email_counts.groupBy(
        "load_id", F.lower("email").alias("customer_email")
    ).agg(
        F.sum("records").alias("records"),
        F.sum("kept").alias("kept"),
        F.count_if("usable").alias("spellings"),
    )
    silver_emails = (
        customers.select("customer_email")
        .distinct()
        .withColumn("in_silver", F.lit(True))
    )
    has_valid_record = F.col("spellings") > 0
    first_load = F.min(F.when(has_valid_record, F.col("load_id"))).over(
        Window.partitionBy("customer_email")
    )
    return (
        customer_counts.withColumn("first_load", first_load)
        .join(silver_emails, "customer_email", "left")
        .withColumn(
            "new",
            is_true(
                F.col("in_silver").isNull() & (F.col("load_id") == F.col("first_load"))
            ),
        )
        .groupBy("load_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("kept").alias("bronze_rows"),
            F.sum(F.col("records") - F.col("kept")).alias("repeats"),
            F.sum(F.col("kept") - F.col("spellings")).alias("null_rows"),
            (F.sum("spellings") - F.count_if(has_valid_record)).alias("case_variants"),
            F.count_if(has_valid_record & ~F.col("new")).alias("known_customers"),
            F.count_if("new").alias("new_customers"),
        )
    )


def near_duplicates(feed: DataFrame) -> DataFrame:
    """Return pairs of emails that are one edit apart and were registered under the same name."""
    normalized = feed.select(
        normalize_match_key(F.col("name")).alias("name"),
        normalize_match_key(F.col("email")).alias("email"),
    )
    return (
        find_one_edit_pairs(normalized, "name", "email")
        .groupBy(F.col("a").alias("email_a"), F.col("b").alias("email_b"))
        .agg(F.min("name").alias("shared_name"))
    )


def _count_retained_per_email(feed: DataFrame) -> DataFrame:
    """Count the records that bronze retains per export and exact email, including null emails."""
    name_is_null = F.col("name").isNull()
    email_is_null = F.col("email").isNull()
    first_has_null_name = F.min_by(name_is_null, "record_id")
    return feed.groupBy("load_id", "email").agg(
        F.count("*").alias("records"),
        F.min("record_id").alias("first_record"),
        F.when(email_is_null, F.count("*")).otherwise(1).alias("kept"),
        F.when(email_is_null, F.count_if(name_is_null))
        .otherwise(first_has_null_name.cast("bigint"))
        .alias("null_names"),
        F.when(email_is_null, F.count("*")).otherwise(0).alias("null_emails"),
        (~email_is_null & ~first_has_null_name).alias("usable"),
    )
