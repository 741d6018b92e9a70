"""Deduplication and top-N selection per key.

Deduplication uses aggregation, so each task reduces a hot key to one row before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKING_SALTS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Nulls sort first, and null keys form their own group."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def deduplicate_keep_first(
    df: DataFrame, key: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per ``key`` and all rows with a null key, as a unique constraint would.

    ``order_by`` must uniquely identify each row. Each ``within`` group is deduplicated separately.
    """
    # Spark uses a sort aggregate here. A leading hash resolves most comparisons early, even if keys share a prefix.
    temp_cols = {
        "_hash": F.hash(key, *within),
        "_own": F.when(F.col(key).isNull(), F.struct(*order_by)),
    }
    return first_per_key(
        df.withColumns(temp_cols), ["_hash", key, *within, "_own"], order_by
    ).drop(*temp_cols)


def deduplicate_keep_latest(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, id_col: str
) -> DataFrame:
    """Return the latest row per key. A null timestamp counts as latest, and ties are broken by the lowest id."""
    return last_per_key(
        df, keys, [F.col(timestamp_col).isNull(), timestamp_col, F.bitwise_not(id_col)]
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by ``order_by``, with their 1-based rank in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, but only for small limits. For larger
    ones, a salted pre-ranking pass has the same effect.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, [*keys, F.pmod(F.xxhash64(*df.columns), F.lit(_RANKING_SALTS))]
        )
    return rank_and_limit(df, keys)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*df.columns)
