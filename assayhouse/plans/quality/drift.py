"""Drift checks that compare each load's value distributions with those of earlier loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import null_to_zero
from assayhouse.functions.text import matches_type
from assayhouse.plans.layers.history import build_load_sequence
from assayhouse.storage.scratch import materialize


def compute_population_stability(
    df: DataFrame,
    by: str,
    column: str,
    low: float,
    high: float,
    bins: int,
    threshold: float = 0.2,
) -> DataFrame:
    """Compute each load's population stability index (PSI) against the first load, for a column of decimal strings.

    Uses ``bins`` equal-width bins from ``low`` to ``high``, plus underflow and overflow bins. A pseudocount of 0.5
    is added to each bin to keep the index finite when a bin is empty.
    """
    numeric_value = F.when(
        matches_type(F.col(column), "decimal"), F.col(column).try_cast("double")
    )
    binned = df.select(
        by, F.width_bucket(numeric_value, F.lit(low), F.lit(high), bins).alias("bin")
    )
    bin_ids = range(bins + 2)
    proportions = [
        (F.count_if(F.col("bin") == bin_id) + 0.5) / (F.count("bin") + len(bin_ids) / 2)
        for bin_id in bin_ids
    ]
    histograms = materialize(
        binned.groupBy(by).agg(
            F.count("bin").alias("value_count"), F.array(*proportions).alias("shares")
        )
    )

    baseline = histograms.agg(F.min(F.struct(by, "shares"))).scalar()
    psi_terms = F.zip_with(
        "shares",
        F.col("baseline")["shares"],
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    return (
        histograms.withColumn("baseline", baseline)
        .filter(F.col(by) != F.col("baseline")[by])
        .select(
            by,
            "value_count",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "psi"
            ),
        )
        .withColumn("drifted", F.col("psi") > threshold)
    )


def measure_category_drift(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each load with the previous one per column: new and lost categories, and total variation distance."""
    unpivoted = feed.unpivot("load_id", list(columns), "column_name", "category")
    counts = unpivoted.groupBy("load_id", "column_name", "category").count()
    proportion = F.col("count") / F.col("records")
    null_double = F.lit(None).cast("double")
    # Emit each category's proportion twice: as "now" for its own load and as "before" for the next.
    current_load = F.when(F.col("previous_load").isNotNull(), F.col("load_id"))
    comparison_rows = F.array(
        F.struct(
            current_load.alias("load_id"),
            proportion.alias("now"),
            null_double.alias("before"),
        ),
        F.struct(
            F.col("next_load").alias("load_id"),
            null_double.alias("now"),
            proportion.alias("before"),
        ),
    )
    return (
        counts.join(build_load_sequence(feed), "load_id")
        .select("column_name", "category", F.inline(comparison_rows))
        .filter(F.col("load_id").isNotNull())
        .groupBy("load_id", "column_name", "category")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy("load_id", "column_name")
        .agg(
            F.count_if(F.isnull("before")).alias("new_categories"),
            F.count_if(F.isnull("now")).alias("lost_categories"),
            F.least(
                F.sum(F.abs(null_to_zero("now") - null_to_zero("before"))) / 2,
                F.lit(1.0),
            ).alias("distance"),
        )
    )
