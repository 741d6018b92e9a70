"""Row numbering, running aggregates, lookbacks and as-of joins that stay parallel under heavy key skew.

A plain window sorts each key in a single task. These operators range-partition the rows evenly by the sort
order instead, so a hot key spans many partitions, and carry a small aggregate from one partition to the next.
The partitions are materialized first, because their bounds are sampled and every later step must see the same ones.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.operators.joins import salted_join
from assayhouse.storage.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID above them.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``. ``order_by`` must uniquely order the rows."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _INDEX_BITS).cast("int")
    row_index = F.col("_place").bitwiseAND((1 << _INDEX_BITS) - 1)
    partition_offset, _ = _compute_partition_offsets(indexed, partition_id, F.lit(1))
    return indexed.withColumn(name, partition_offset + row_index + (after + 1)).drop(
        "_place"
    )


def number_rows_across_groups(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    position_col: str,
    name: str,
    after: int = 0,
) -> tuple[DataFrame, int]:
    """Like ``number_rows``, for rows whose 1-based position within their group is already in ``position_col``.

    Groups are ordered by ``order_by``, which must be constant within a group, and then by ``group_col``. Only
    the per-group counts are sorted, never the rows. Returns the numbered rows and the total row count.
    """
    sizes = df.groupBy(*order_by, group_col).agg(F.count("*").alias("_size"))
    partitioned = materialize(
        sizes.repartitionByRange(*order_by, group_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_offset, total = _compute_partition_offsets(
        partitioned, F.col("_slice"), F.col("_size")
    )
    local_offset = F.sum("_size").over(
        Window.partitionBy("_slice").orderBy(*order_by, group_col)
    ) - F.col("_size")
    offsets = partitioned.select(
        group_col, (partition_offset + local_offset + after).alias("_offset")
    )
    numbered = salted_join(df, offsets, [group_col], spread_by=[position_col])
    return (
        numbered.withColumn(name, F.col("_offset") + F.col(position_col)).drop(
            "_offset"
        ),
        total,
    )


def number_row_subset(
    df: DataFrame,
    full_df: DataFrame,
    group_col: str,
    id_col: str,
    name: str,
    after: int = 0,
) -> DataFrame:
    """Number a subset of ``full_df`` as ``number_rows`` would number it all by ``group_col`` and integer ``id_col``.

    Each range of 64 consecutive IDs is packed into one bitmap. Only the bitmaps are sorted and materialized.
    """
    word_index = F.shiftright(id_col, 6)
    bit_position = F.col(id_col).bitwiseAND(63).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position))
    bitmaps = full_df.groupBy(
        F.lit(0).alias("_all"), group_col, word_index.alias("_word")
    ).agg(bits.alias("_bits"))
    end_offsets = running(
        bitmaps,
        ["_all"],
        [group_col, "_word"],
        F.sum,
        F.bit_count("_bits").cast("bigint"),
        "_end",
    ).drop("_all")
    remaining_in_word = F.bit_count(
        F.call_function("shiftrightunsigned", F.col("_bits"), bit_position)
    )
    joined = df.withColumn("_word", word_index).join(end_offsets, [group_col, "_word"])
    return joined.select(
        *df.columns, (F.col("_end") - remaining_in_word + after + 1).alias(name)
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add a running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` per key, up to and including the current row."""
    range_partitioned = df.withColumn(name, value).repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )

    # When a key spans partitions, seed each later one with a leading row that carries the aggregate so far.
    across_partitions = Window.partitionBy(*keys).orderBy("_slice")
    prior_aggregate = agg_func(name).over(
        across_partitions.rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_func(name).alias(name))
        .withColumns(
            {
                name: prior_aggregate,
                "_carried": F.row_number().over(across_partitions) > 1,
            }
        )
        .filter("_carried")
    )

    within_partition = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_carried"), *order_by
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            name,
            agg_func(name).over(
                within_partition.rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
        )
        .filter(F.col("_carried").isNull())
        .drop("_slice", "_carried")
    )


def preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    count: int,
    name: str,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add an array of the non-null ``value`` entries from the key's previous ``count`` rows, oldest first.

    Rows are numbered and processed in overlapping blocks, each including the last rows of the previous block.
    """
    block_size = max(block_rows, count)
    own_block, overlap_block = (
        F.expr(f"(_number + {offset}) div {block_size}") for offset in (0, count)
    )
    lookback_window = (
        Window.partitionBy(*keys, "_block").orderBy("_number").rowsBetween(-count, -1)
    )
    return (
        number_rows(df, [*keys, *order_by], "_number")
        .withColumn("_block", F.explode(F.sequence(own_block, overlap_block)))
        .withColumn(name, F.collect_list(value).over(lookback_window))
        .filter(F.col("_block") == own_block)
        .drop("_number", "_block")
    )


def asof_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add to each event the maximum ``value`` among its key's history rows with ``since`` at or before ``at``.

    To get the latest row, pass a struct whose first field is its timestamp. Both sides are unioned into one sorted
    timeline, so the cost scales with the sum of their sizes rather than the product.
    """

    def with_sort_columns(df: DataFrame, is_event: bool) -> DataFrame:
        # History sorts first on ties. The hash lets many rows with the same timestamp span several partitions.
        return df.withColumns(
            {"_is_event": F.lit(is_event), "_spread": F.xxhash64(*df.columns)}
        )

    changes = history.dropna(subset=[*keys, since]).select(
        *keys, F.col(since).alias(at), value.alias(name)
    )
    timeline = with_sort_columns(events, True).unionByName(
        with_sort_columns(changes, False), allowMissingColumns=True
    )
    matched = running(
        timeline, keys, [at, "_is_event", "_spread"], F.max, F.col(name), name
    )
    return matched.filter("_is_event").drop("_is_event", "_spread")


def _compute_partition_offsets(
    materialized_df: DataFrame, partition_id: Column, size: Column
) -> tuple[Column, int]:
    """Return a column with the total ``size`` of all preceding partitions, and the grand total.

    Collects one value per shuffle partition to the driver.
    """
    sizes = dict(materialized_df.groupBy(partition_id).agg(F.sum(size)).collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ], sum(sizes.values())
