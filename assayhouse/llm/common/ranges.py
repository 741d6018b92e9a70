"""Range partitioning with explicit bounds, so rows can be replicated across partition boundaries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import evaluate_once

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Ranges:
    """Ascending key ranges. ``bounds[i]`` is the inclusive upper bound of range ``i``; the last range is unbounded."""

    bounds: list

    @classmethod
    def even(cls, df: DataFrame, key: str) -> "Ranges":
        """Build similarly sized ranges, about one per shuffle partition, from a bounded sample of keys."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample_df = (
            df.select(key)
            .dropna()
            .orderBy(F.xxhash64(key))
            .limit(num_partitions * _SAMPLES_PER_RANGE)
        )
        keys = sorted({row[0] for row in sample_df.collect()})
        return cls(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])

    def number(self, key: Column) -> Column:
        """Find a key's range index by binary search. Null keys map to range 0."""
        if not self.bounds:
            return F.lit(0)
        bounds = F.array(*map(F.lit, self.bounds))
        strides = F.lit(
            [1 << power for power in reversed(range(len(self.bounds).bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return F.when(
                    F.get(bounds, index + stride - 1) < target, index + stride
                ).otherwise(index)

            return F.aggregate(strides, F.lit(0), advance)

        return evaluate_once(key, binary_search)

    def partition(self, df: DataFrame, range_column: str) -> DataFrame:
        """Repartition ``df`` into one partition per range."""
        return df.repartitionById(len(self.bounds) + 1, range_column)
