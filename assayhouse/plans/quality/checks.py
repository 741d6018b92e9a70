"""Generic schema, completeness, uniqueness and referential integrity checks. ``by`` names the load ID column."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.csv_text import csv_fields
from assayhouse.functions.logic import all_of, exceeds_fraction, null_to_zero
from assayhouse.functions.text import matches_type
from assayhouse.operators.csv_records import split_contents
from assayhouse.operators.joins import skew_join, union_all


def check_schema(
    df: DataFrame, by: str, declared_types: Mapping[str, str]
) -> DataFrame:
    """Report whether each declared column exists and count its type mismatches per load."""

    def build_metrics(name: str, declared_type: str) -> Column:
        is_present = name in df.columns
        value = (F.col(name) if is_present else F.lit(None)).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(is_present).alias("present"),
            F.count(value).alias("checked"),
            F.count_if(~matches_type(value, declared_type)).alias("misfits"),
        )

    metrics = _aggregate_per_column(
        df, by, (build_metrics(*column) for column in declared_types.items())
    )
    return metrics.withColumn("misfit_rate", F.try_divide("misfits", "checked"))


def check_completeness(
    df: DataFrame,
    by: str,
    columns: Sequence[str],
    max_null_rate: Decimal = policy.MAX_NULL_RATE,
) -> DataFrame:
    """Compute the null rate per load and column, flagging rates above ``max_null_rate`` for a ``p1`` ticket."""
    return add_null_rates(
        _aggregate_per_column(df, by, map(count_nulls, columns)), max_null_rate
    )


def count_nulls(column: str) -> Column:
    """Return an aggregate struct with the column's name, ``records`` and ``null_count``."""
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("records"),
        F.count_if(F.isnull(column)).alias("null_count"),
    )


def add_null_rates(counts: DataFrame, max_null_rate: Decimal) -> DataFrame:
    """Add ``null_rate`` and ``p1`` to the results of ``count_nulls``."""
    null_count = F.col("null_count")
    record_count = F.col("records")
    return counts.withColumns(
        {
            "null_rate": null_count / record_count,
            "p1": exceeds_fraction(null_count, record_count, max_null_rate),
        }
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with ``copies``, ``surplus`` and any extra aggregates. Null keys are never duplicates.

    Most keys are unique, so a plain count finds the duplicates first and ``extra_aggs`` are computed only for those.
    """
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    duplicate_rows = skew_join(
        df, duplicate_keys, keys, "left_semi", spread_by=[row_id]
    )
    return duplicate_rows.groupBy(*keys).agg(
        F.count("*").alias("copies"), (F.count("*") - 1).alias("surplus"), *extra_aggs
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Return the non-null values of each ``child.column`` missing from its ``parent.column``, with row counts."""

    def check_foreign_key(child_column: str, parent_column: str) -> DataFrame:
        (child, child_key), (parent, parent_key) = child_column.split(
            "."
        ), parent_column.split(".")
        key_counts = (
            tables[child]
            .groupBy(F.col(child_key).alias("value"))
            .agg(F.count("*").alias("child_rows"))
            .dropna()
        )
        orphans = key_counts.join(
            tables[parent].select(F.col(parent_key).alias("value")),
            "value",
            "left_anti",
        )
        return orphans.select(
            F.lit(child_column).alias("child_column"),
            F.col("value").cast("string").alias("orphan_value"),
            "child_rows",
        )

    return union_all(check_foreign_key(*pair) for pair in foreign_keys.items())


def profile_columns(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Compute counts, length statistics and the most frequent value per load and string column, ignoring nulls."""
    value = F.col("value")
    occurrences = F.col("occurrences")
    length = F.length("value")
    frequencies = (
        df.unpivot(by, list(columns), "column_name", "value")
        .groupBy(by, "column_name", "value")
        .agg(F.count(value).alias("occurrences"))
    )
    return frequencies.groupBy(by, "column_name").agg(
        F.sum(occurrences).alias("value_count"),
        F.sum(F.when(value == "", occurrences).otherwise(0)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.try_divide(F.sum(length * occurrences), F.sum(occurrences)).alias(
            "mean_length"
        ),
        F.min(F.struct(-occurrences, value))["value"].alias("top_value"),
        F.max(occurrences).alias("top_count"),
    )


def check_file_layout(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that each CSV file exists, has the expected columns, and has as many fields per record as its header."""
    contents = files.select(
        "file_id", F.col("content").isNull().alias("missing"), "content"
    )
    records = split_contents(contents, columns).withColumn(
        "width", F.array_size(csv_fields(F.col("record")))
    )
    header_width = F.col("layout")["width"]
    flags = [f"has_{name}" for name in columns]
    metrics = records.groupBy("file_id", "missing").agg(
        *(
            F.some(F.col("layout")["places"][name].isNotNull()).alias(flag)
            for name, flag in zip(columns, flags)
        ),
        null_to_zero(F.max(F.col("layout")["unwanted"])).alias("extra_columns"),
        F.count_if(F.col("position") > 0).alias("records"),
        F.count_if(F.col("width") < header_width).alias("short_records"),
        F.count_if(F.col("width") > header_width).alias("long_records"),
    )
    state = (
        F.when(F.col("missing"), "missing")
        .when(F.col("records") == 0, "no_records")
        .when(~all_of(map(F.col, flags)), "bad_header")
        .when(F.col("short_records") + F.col("long_records") > 0, "ragged")
        .otherwise("ok")
    )
    return metrics.select(
        "file_id",
        state.alias("state"),
        *flags,
        "extra_columns",
        "records",
        "short_records",
        "long_records",
    )


def _aggregate_per_column(
    df: DataFrame, by: str, metrics: Iterable[Column]
) -> DataFrame:
    """Aggregate the metrics for all columns in one pass, then explode them to one row per load and column."""
    return (
        df.groupBy(by)
        .agg(F.array(*metrics).alias("measures"))
        .select(by, F.inline("measures"))
    )
