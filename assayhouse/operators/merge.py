"""Idempotent appends and upserts to stored tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.times import day_of
from assayhouse.operators.joins import prefilter_by_keys
from assayhouse.storage.clustering import Clustering
from assayhouse.storage.tables import Table, with_file_column


def get_affected_dates(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> list[date]:
    """Collect the distinct dates within ``margin`` of any row's timestamp. The date range bounds the result size."""
    start = day_of(F.col(time_col) - F.lit(margin))
    end = day_of(F.col(time_col) + F.lit(margin))
    return [
        row.day
        for row in df.select(F.explode(F.sequence(start, end)).alias("day"))
        .distinct()
        .collect()
    ]


def find_missing_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    micro_batch: bool = False,
    clustering: Clustering | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in the table.

    In a date-partitioned table the key must determine the timestamp, because only the dates in ``df`` are read.
    For a ``micro_batch``, which is usually much smaller than the table, the table is prefiltered before the shuffle.
    With a ``clustering`` on the keys, the read is also pruned to the batch's buckets.
    """
    if not table.has_files():
        return df
    if clustering:
        existing = find_matching_rows(table, df, clustering)
    else:
        stored = (
            table.read_days(get_affected_dates(df, table.dated_by))
            if table.dated_by
            else table.read()
        )
        existing = prefilter_by_keys(stored, df, keys) if micro_batch else stored
    return df.join(existing.select(*keys), list(keys), "left_anti").select(*df.columns)


def append_missing_rows(
    table: Table, df: DataFrame, keys: Sequence[str], **pruning_options
) -> DataFrame:
    """Append the rows found by ``find_missing_rows`` and return them as stored."""
    return table.append(find_missing_rows(table, df, keys, **pruning_options))


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], keep_if: str | None = None
) -> None:
    """Upsert rows by key. In a date-partitioned table, only the affected months are rewritten.

    ``keep_if`` names a boolean column that is not stored. A row where it is false acts as a tombstone for its key.
    """
    new_rows = df.filter(F.col(keep_if)).drop(keep_if) if keep_if else df
    if not table.has_files():
        table.replace(new_rows)
    elif table.dated_by:
        dates = get_affected_dates(df, table.dated_by)
        table.replace_months(
            new_rows.unionByName(
                table.read_months(dates).join(df, list(keys), "left_anti")
            ),
            dates,
        )
    else:
        table.replace(
            new_rows.unionByName(table.read().join(df, list(keys), "left_anti"))
        )


def find_matching_rows(
    table: Table, batch: DataFrame, clustering: Clustering
) -> DataFrame:
    """Return the stored rows matching a small batch's keys, with their file column. Reads only the batch's buckets."""
    keys = batch.select(clustering.key.alias("_key"))
    candidates = with_file_column(clustering.candidates(table, batch)).withColumn(
        "_key", clustering.key
    )
    return (
        prefilter_by_keys(candidates, keys, ["_key"])
        .join(keys, "_key", "left_semi")
        .drop("_key")
    )


def upsert_clustered(table: Table, batch: DataFrame, clustering: Clustering) -> None:
    """Upsert a small batch into a clustered table, rewriting only the files that contain a matching key."""
    stale_files = (
        table.files_of(find_matching_rows(table, batch, clustering))
        if table.has_files()
        else []
    )
    if stale_files:
        keys = batch.select(clustering.key.alias("_key"))
        batch = batch.unionByName(
            table.read_parts(stale_files).join(
                keys, clustering.key == F.col("_key"), "left_anti"
            )
        )
    table.replace_parts(batch, stale_files)


def last_key(table: Table, column: str) -> int:
    """Return the highest surrogate key ever issued for the table, including deleted rows, or 0 if there is none."""
    if "last_key" in table.notes:
        return table.notes["last_key"]
    return (table.read().agg(F.max(column)).first()[0] or 0) if table.has_files() else 0
