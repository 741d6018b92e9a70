"""Gold layer: curated tables for analysts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.text import normalize_match_key
from assayhouse.functions.times import month_of
from assayhouse.storage.tables import Table

GROWTH_TABLE = "gold.customer_growth"


def customer_growth(customers: DataFrame) -> DataFrame:
    """Count new and cumulative customers per email domain and month, with each domain's share of new customers."""
    email = F.col("customer_email")
    domain = F.coalesce(
        F.when(
            email.contains("@"), normalize_match_key(F.substring_index(email, "@", -1))
        ),
        F.lit("(none)"),
    )
    dated_df = customers.filter(F.col("created_at").isNotNull()).withColumn(
        "month", month_of(F.col("created_at"))
    )
    counts = dated_df.groupBy(domain.alias("domain"), "month").agg(
        F.count("*").alias("new_customers")
    )
    # The broadcast table and each domain's window partition stay small: at most one row per month.
    month_totals = F.broadcast(
        dated_df.groupBy("month").agg(F.count("*").alias("month_total"))
    )
    return counts.join(month_totals, "month").select(
        "domain",
        "month",
        "new_customers",
        F.sum("new_customers")
        .over(Window.partitionBy("domain").orderBy("month"))
        .alias("total_customers"),
        (F.col("new_customers") / F.col("month_total")).alias("month_share"),
    )


def publish_growth(silver: Table, gold: Table) -> DataFrame:
    """Rebuild the growth table from silver and return the stored rows."""
    return gold.replace(customer_growth(silver.read()))
