"""Assemble records from the physical lines of CSV files that are too large for one task.

The tasks that scan a file's blocks concatenate their lines into chunks, but cannot tell whether a chunk begins
inside a quoted field. Stats are therefore computed for both cases, and the quote state is propagated through
the file to determine which applies. Only fragments of records that cross a chunk boundary are shuffled and merged.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayhouse.functions.csv_text import (
    csv_records,
    ends_in_quotes,
    first_record,
    header_layout,
)
from assayhouse.functions.text import concat_ordered
from assayhouse.operators.joins import broadcast_if_small
from assayhouse.storage.scratch import materialize

_CHUNK_BYTES = 512 * 1024


def assemble_records(
    lines: DataFrame, columns: Sequence[str], file_cols: Sequence[Column]
) -> DataFrame:
    """Assemble ``lines`` (``file``, ``block_start``, ``line``) into records in ``csv_records.split_contents`` format.

    The lines must come directly from the scan, so that each block's lines are still contiguous and in order. The
    file-level metadata in ``file_cols`` is computed once per ``file``, from its header row.
    """
    chunks = materialize(_add_chunk_stats(_concat_lines_into_chunks(lines)))
    states = materialize(_propagate_quote_state(chunks))
    chunk_texts = chunks.select("chunk", "text")
    text = _chunk_text_with_open_quote(F.col("begins_inside"))

    header_chunks = chunk_texts.join(
        broadcast_if_small(states.filter(F.col("first_position") == 0)), "chunk"
    )
    headers = _merge_partial_records(
        _explode_chunks(header_chunks, F.array_compact(F.array(first_record(text)))),
        ["file"],
    )
    files = headers.select(
        "file", *file_cols, header_layout(F.col("record"), columns).alias("layout")
    )

    enriched_chunks = chunk_texts.join(
        broadcast_if_small(states.join(files, "file").drop("file")), "chunk"
    )
    boundary_chunks = enriched_chunks.filter(
        F.col("begins_inside") | F.col("ends_inside")
    )
    merged = _merge_partial_records(
        _explode_chunks(boundary_chunks, csv_records(text)).filter("partial"),
        files.drop("file").columns,
    )
    return (
        _explode_chunks(enriched_chunks, csv_records(text))
        .filter(~F.col("partial"))
        .select(*merged.columns)
        .union(merged)
    )


def _concat_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate adjacent lines into each ``chunk``'s ``text``. A groupBy would shuffle already ordered rows."""
    key_cols = ["file", "block_start", "chunk"]

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            line = batch["line"]
            size_buckets = np.cumsum(pc.binary_length(line)) // _CHUNK_BYTES
            starts = np.flatnonzero(
                np.append(
                    True, np.logical_or(np.diff(batch["block"]), np.diff(size_buckets))
                )
            )
            grouped = pa.ListArray.from_arrays(np.append(starts, len(batch)), line)
            text = pc.binary_join(grouped, pa.scalar("\n", line.type))
            yield batch.select(key_cols).take(starts).append_column("text", text)

    with_ids = lines.withColumns(
        {
            "chunk": F.monotonically_increasing_id(),
            "block": F.xxhash64("file", "block_start"),
        }
    )
    return with_ids.mapInArrow(
        concat_lines,
        StructType([with_ids.schema[name] for name in key_cols]).add("text", "string"),
    )


def _chunk_text_with_open_quote(begins_in_quotes: Column) -> Column:
    """Return the chunk's text, prefixed with an opening quote if it continues a quoted field."""
    return F.when(begins_in_quotes, F.concat(F.lit('"'), "text")).otherwise(
        F.col("text")
    )


def _add_chunk_stats(chunks: DataFrame) -> DataFrame:
    """Add each chunk's fragment count (``pieces``) and final quote state (``ends_inside``) for both initial states."""
    cases = {"if_outside": False, "if_inside": True}

    def build_stats(fragments_col: str) -> Column:
        ends_inside = ends_in_quotes(F.try_element_at(fragments_col, F.lit(-1)))
        return F.struct(
            F.size(fragments_col).alias("pieces"), ends_inside.alias("ends_inside")
        )

    split_chunks = chunks.withColumns(
        {
            case: csv_records(_chunk_text_with_open_quote(F.lit(in_quotes)))
            for case, in_quotes in cases.items()
        }
    )
    return split_chunks.withColumns({case: build_stats(case) for case in cases})


def _propagate_quote_state(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (``begins_inside``, ``ends_inside``) and first and last record positions.

    A chunk preserves the quote state, flips it, or resets it to a fixed value. The current state is therefore the
    last reset value, inverted once for each flip since. The per-file window holds only one narrow row per chunk.
    """
    file_window = Window.partitionBy("file").orderBy("block_start", "chunk")
    end_if_outside = F.col("if_outside.ends_inside")
    end_if_inside = F.col("if_inside.ends_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside != flipped),
        ignorenulls=True,
    ).over(file_window)
    fragment_count = F.when(
        F.col("begins_inside"), F.col("if_inside.pieces")
    ).otherwise(F.col("if_outside.pieces"))
    cumulative_records = F.sum(
        fragment_count - F.col("begins_inside").cast("int")
    ).over(file_window)
    return (
        chunks.withColumn(
            "flipped",
            F.count_if(end_if_outside & ~end_if_inside).over(file_window) % 2 == 1,
        )
        .withColumn("ends_inside", F.coalesce(last_reset, F.lit(False)) != flipped)
        .withColumn("begins_inside", F.lag("ends_inside", 1, False).over(file_window))
        .withColumn("first_position", cumulative_records - fragment_count)
        .withColumn("last_position", cumulative_records - 1)
        .select(
            "chunk",
            "file",
            "block_start",
            "begins_inside",
            "ends_inside",
            "first_position",
            "last_position",
        )
    )


def _explode_chunks(chunks: DataFrame, fragments: Column) -> DataFrame:
    """Explode chunks into one row per fragment, with its ``position``, ``record`` text and ``partial`` flag."""
    continues_previous = F.col("begins_inside") & (F.col("index") == 0)
    continues_in_next = F.col("ends_inside") & (
        F.col("position") == F.col("last_position")
    )
    return (
        chunks.select(
            *chunks.drop("text").columns,
            F.posexplode(fragments).alias("index", "piece")
        )
        .withColumn("position", F.col("first_position") + F.col("index"))
        .withColumn(
            "record",
            F.when(continues_previous, F.substr("piece", F.lit(2))).otherwise(
                F.col("piece")
            ),
        )
        .withColumn("partial", continues_previous | continues_in_next)
    )


def _merge_partial_records(fragments: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    record = concat_ordered("record", ["block_start", "chunk"], "\n")
    return fragments.groupBy(*file_cols, "position").agg(record.alias("record"))
