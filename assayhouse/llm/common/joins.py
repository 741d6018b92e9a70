"""Broadcast and salted joins that attach materialized results to a corpus while minimizing text shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import temp_column_name

MAX_BROADCAST_BYTES = 16 << 20
_MAX_HOT_KEYS = 10_000
_MIN_ROWS_PER_SALT = 500


def broadcast_if_fits(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough. Otherwise leave it to a shuffle join."""
    size_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def join_group_results(
    df: DataFrame,
    results_df: DataFrame,
    key: str,
    *,
    group_rows: str,
    row_bytes: Column | int,
    spread_by: str,
) -> DataFrame:
    """Left-join ``df`` to materialized results that have one row per ``key`` and its row count in ``group_rows``.

    ``results_df`` is broadcast if it fits. Otherwise only hot keys are salted, each in proportion to its row count.
    A hot key accounts for more than 1/10,000 of all rows, which bounds the number of hot keys.
    """
    size_bytes, total_rows = results_df.agg(
        F.sum(F.lit(row_bytes)), F.sum(group_rows)
    ).first()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(results_df), key, "left")

    salt_column = temp_column_name("salt")
    num_salts = F.ceil(
        F.col(group_rows) / max(_MIN_ROWS_PER_SALT, total_rows / _MAX_HOT_KEYS)
    )
    hot_keys_df = results_df.filter(num_salts > 1).select(
        key, num_salts.alias(salt_column)
    )
    row_salt = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col(salt_column)), F.lit(0))
    salted_df = df.join(F.broadcast(hot_keys_df), key, "left").withColumn(
        salt_column, row_salt
    )
    replicated_df = results_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_column], "left").drop(salt_column)
