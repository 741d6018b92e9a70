"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayhouse.sources import landing
from assayhouse.storage import filesystem
from assayhouse.storage.clustering import BUCKET_BYTES, Clustering
from assayhouse.storage.scratch import new_folder, scratch_scope
from assayhouse.storage.tables import Table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger interval and table maintenance settings for a stream.

    Without an ``interval``, the stream processes all available data and stops. Each batch adds a directory to its
    output tables, so small directories are compacted every ``compact_every`` batches. Tables used for key
    lookups are instead clustered into buckets of about ``bucket_bytes``.
    """

    checkpoint: str
    interval: timedelta | None = None
    compact_every: int = 100
    bucket_bytes: int = BUCKET_BYTES


def stream_settings_for(
    table: Table, interval: timedelta | None = None
) -> StreamSettings:
    """Return settings that store the stream's checkpoint under the target table's directory."""
    return StreamSettings(f"{table.path}/stream", interval)


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    tables: Sequence[Table],
    settings: StreamSettings,
    output_mode: str = "append",
    clustered: Mapping[Table, Clustering] | None = None,
    ordered_by: str | None = None,
) -> StreamingQuery:
    """Start a streaming query whose ``batch_handler`` writes to ``tables`` and the ``clustered`` tables.

    Tables are refreshed before each batch, and scratch data is cleaned up afterwards. Superseded files are
    retained for a full ``compact_every`` period so that concurrent readers have time to finish.

    If ``ordered_by`` is set, each batch is split into ranges of that column, run as separate batches in ascending order.
    """
    superseded_by_table: dict[Table, set[str]] = {}

    def run_handler(df: DataFrame) -> None:
        for table in tables:
            table.refresh()
        for table, clustering in (clustered or {}).items():
            table.refresh()
            clustering.maintain(table)
        with scratch_scope():
            batch_handler(df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            for chunk_df in (
                _split_into_ranges(batch_df, ordered_by) if ordered_by else [batch_df]
            ):
                run_handler(chunk_df)
        if (batch_id + 1) % settings.compact_every == 0:
            for table in tables:
                table.compact()
            for table in [*tables, *(clustered or {})]:
                table.discard_superseded(among=superseded_by_table.get(table, ()))
                superseded_by_table[table] = set(table.superseded())

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", settings.checkpoint)
    if settings.interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{settings.interval.total_seconds()} seconds"
    ).start()


def _split_into_ranges(batch_df: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield ascending ranges of ``column``, each with as many partitions as fit in ``MAX_BATCH_BYTES`` (at least one)."""
    spark = batch_df.sparkSession
    staging_dir = new_folder(spark, "ranges")
    batch_df.repartitionByRange(column).write.parquet(staging_dir)
    files_by_partition: dict[int, list[str]] = {}
    for file_name in filesystem.list_names(spark, staging_dir):
        # Spark names output files ``part-<partition>-...``.
        files_by_partition.setdefault(int(file_name.split("-")[1]), []).append(
            f"{staging_dir}/{file_name}"
        )

    chunk_paths, chunk_bytes = [], 0
    for _, files in sorted(files_by_partition.items()):
        partition_bytes = sum(filesystem.size(spark, file) for file in files)
        if chunk_paths and chunk_bytes + partition_bytes > landing.MAX_BATCH_BYTES:
            yield spark.read.schema(batch_df.schema).parquet(*chunk_paths)
            chunk_paths, chunk_bytes = [], 0
        chunk_paths += files
        chunk_bytes += partition_bytes
    yield spark.read.schema(batch_df.schema).parquet(*chunk_paths)
