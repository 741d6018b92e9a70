"""Join operators for data with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.storage.scratch import materialize

DEFAULT_SALTS = 8
MAX_BROADCAST_ROWS = 100_000
MAX_BATCH_KEYS = 1_000_000
SMALL_LOOKUP_BYTES = 16 * 1024 * 1024

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_KEYS_PER_WORD = 4
_MAX_SCREEN_WORDS = 1 << 20


class KeyScreen:
    """A Bloom filter over a lookup's join keys, used to prefilter a large table without shuffling it.

    The filter is built on the executors as rows of 64-bit words, and only those are broadcast. Its size is capped, so
    millions of keys raise the false positive rate, but there are no false negatives. Key types must match on both sides.

    A filter built ``within`` a parent filter inherits its size and contains only keys that pass the parent. Its bits
    are therefore a subset of the parent's, and so are its candidates.
    """

    def __init__(
        self, lookup: DataFrame, on: Sequence[str], within: "KeyScreen | None" = None
    ):
        key_hash = F.xxhash64(*on)
        if within:
            self.estimated_keys = within.estimated_keys
            lookup = within.candidates(lookup)
        else:
            self.estimated_keys = lookup.agg(F.approx_count_distinct(key_hash)).first()[
                0
            ]
        word_index = F.pmod(
            key_hash,
            F.lit(min(self.estimated_keys // _KEYS_PER_WORD + 1, _MAX_SCREEN_WORDS)),
        )
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        self._words = lookup.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )

    def store(self) -> "KeyScreen":
        """Materialize the filter so that multiple jobs can reuse it without recomputing it."""
        self._words = materialize(self._words, scoped=False)
        return self

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the lookup, plus false positives at a rate of about 1%."""
        return rows.join(F.broadcast(self._words), self._passes, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, the complement of ``candidates``."""
        return rows.join(F.broadcast(self._words), self._passes, "left_anti")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: int = DEFAULT_SALTS,
    where: Column | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join that distributes the hot keys of ``rows`` across tasks.

    ``spread_by`` names columns that vary within a key. Their hash is the salt, which keeps partitioning
    deterministic across task retries. The lookup is replicated once per salt. ``where`` is an extra join condition.

    Salting also gives the join its own shuffles. Adaptive query execution (AQE) can then split any remaining skewed
    partitions, which it will not do for a join that shares its partitioning with an upstream or downstream
    aggregation. ``salts=1`` has only this second effect and suits a lookup that is about as large as ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if how in ("left_semi", "left_anti") and where is None:
        lookup = lookup.select(*on)
    lookup_keys = {key: f"_lookup_{key}" for key in on}
    replicated_lookup = _replicate_per_salt(
        lookup.withColumnsRenamed(lookup_keys), salts
    )
    conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    conditions.append(F.pmod(F.xxhash64(*spread_by), F.lit(salts)) == F.col("_salt"))
    if where is not None:
        conditions.append(where)
    return rows.join(replicated_lookup, conditions, how).drop(
        "_salt", *lookup_keys.values()
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Like ``salted_join``, for a lookup that grows with the data and so must not be fully replicated.

    Unless the lookup is known to be small, ``rows`` is sampled to find hot keys that would exceed one shuffle partition.
    Only those are salted, in proportion to their frequency. Sampling affects the plan but never the result.
    """
    if (
        int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= SMALL_LOOKUP_BYTES
    ):
        return salted_join(rows, lookup, on, how, spread_by=spread_by)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Keys are counted in a fixed number of hash buckets, so the few that collide with a hot key are salted too.
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in on)),
        F.lit(16 * num_partitions),
    )
    sample_counts = dict(
        rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(bucket).count().collect()
    )
    rows_per_task = max(
        _MIN_SAMPLED_ROWS, sum(sample_counts.values()) // num_partitions
    )
    hot_salts = {
        index: count // rows_per_task + 1
        for index, count in sample_counts.items()
        if count > rows_per_task
    }
    salts = F.coalesce(
        F.map_from_arrays(F.lit([-1, *hot_salts]), F.lit([1, *hot_salts.values()]))[
            bucket
        ],
        F.lit(1),
    )

    salted_rows = rows.withColumn("_share", F.pmod(F.xxhash64(*spread_by), salts))
    replicated_lookup = lookup.withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("bigint"), salts - 1))
    )
    return salted_join(
        salted_rows,
        replicated_lookup,
        [*on, "_share"],
        how,
        spread_by=spread_by,
        salts=1,
    ).drop("_share")


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow summary of at most ``max_rows`` rows. Leave a larger one to a shuffle join."""
    broadcast_df = _try_broadcast(summary, max_rows)
    return summary if broadcast_df is None else broadcast_df


def prefilter_by_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BATCH_KEYS,
) -> DataFrame:
    """Filter a large table, without shuffling it, to the rows whose keys may occur in a small batch.

    Only a Bloom filter is broadcast, so false positives may remain. Filtering is skipped if the batch has too many keys.
    """
    bloom_filter = KeyScreen(batch, keys)
    return (
        bloom_filter.candidates(table)
        if bloom_filter.estimated_keys <= max_keys
        else table
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def _replicate_per_salt(lookup: DataFrame, salts: int) -> DataFrame:
    """Replicate each row once per salt using unpivot, since Spark's broadcast size estimate ignores exploded copies."""
    salt_columns = [F.lit(salt).alias(f"_salt_{salt}") for salt in range(salts)]
    return lookup.unpivot(lookup.columns, salt_columns, "_salt_name", "_salt").drop(
        "_salt_name"
    )


def _try_broadcast(rows: DataFrame, max_rows: int) -> DataFrame | None:
    head = rows.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))
        if head.num_rows <= max_rows
        else None
    )
