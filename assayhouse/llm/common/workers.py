"""Helpers for running the package's Arrow code on executors in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from assayhouse.llm.common.arrays import changes, iter_chunk_slices
from assayhouse.llm.common.columns import text_or_empty
from assayhouse.llm.common.words import get_bytes_and_offsets
from assayhouse.shipping import ship_library

CHUNK_BYTES = 2 << 20


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: DataType | str,
    text_col: Column | str,
    *extra_cols: Column | str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF to chunks of about ``portion_bytes`` of text.

    Null texts are passed as empty strings.
    """
    ship_library(spark)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if extra_cols else (batch,)
            for row_slice in iter_chunk_slices(
                get_bytes_and_offsets(columns[0])[1], portion_bytes
            ):
                yield func(*(column[row_slice] for column in columns))
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)(text_or_empty(text_col), *extra_cols)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: DataType | str,
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in a string or binary column, or only one row."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            get_bytes_and_offsets(batch[column])[1], max_bytes
        ):
            yield batch[row_slice]


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets delimiting runs of rows with equal values in the numeric ``keys`` columns."""
    return np.append(
        np.flatnonzero(changes(*(batch[key].to_numpy() for key in keys))), len(batch)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(find_group_offsets(combined, keys)[-2])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
