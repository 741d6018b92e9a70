"""Scan string columns for email addresses, including addresses embedded in free text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.text import is_valid_email, normalize_match_key
from assayhouse.operators.joins import union_all

_COLUMN_KEYS = ["source_table", "column_name"]


def build_email_inventory(
    tables: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Count non-null values, values containing an email, distinct emails and known customer emails per string column.

    Each table is scanned once, and the result contains no email addresses.
    """
    value = F.col("value")
    tokens = F.when(
        value.contains("@"), F.regexp_extract_all(value, F.lit("[A-Za-z0-9._%+@-]+"), 0)
    )
    values = union_all(_unpivot_text_columns(name, df) for name, df in tables.items())
    matches = values.select(
        "*",
        F.posexplode_outer(F.filter(tokens, is_valid_email)).alias("place", "address"),
    )
    # Count each value once: under its first address, or under null if it has none.
    address_counts = matches.groupBy(
        *_COLUMN_KEYS, F.lower("address").alias("address")
    ).agg(
        F.count_if(value.isNotNull() & (F.coalesce("place", F.lit(0)) == 0)).alias(
            "values"
        )
    )
    known_emails = customers.select(
        normalize_match_key(F.col("customer_email")).alias("address"),
        F.lit(1).alias("known"),
    ).distinct()
    return (
        address_counts.join(known_emails, "address", "left")
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum("values").alias("values_scanned"),
            F.sum(
                F.when(F.col("address").isNull(), 0).otherwise(F.col("values"))
            ).alias("values_with_email"),
            F.count("address").alias("distinct_emails"),
            F.count("known").alias("known_customers"),
        )
    )


def _unpivot_text_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot string columns to one row per value, adding an all-null row so that empty tables are still reported."""
    columns = [column for column, dtype in df.dtypes if dtype == "string"]
    padded = df.select(*columns).unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return padded.unpivot([], columns, "column_name", "value").withColumn(
        "source_table", F.lit(table_name)
    )
