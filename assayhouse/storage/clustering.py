"""Hash bucketing for tables, so that a small batch reads only the buckets that can contain its keys.

Appends are initially unclustered. Once they exceed the bucket size, they are rewritten as a level with a power-of-two
bucket count, merged with any existing levels that have no more buckets than that. A table therefore has at most one
level per doubling of its size, a key maps to one bucket per level, and a row is rewritten once per doubling.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.storage import filesystem
from assayhouse.storage.tables import DataFiles, Table

BUCKET_BYTES = 32 * 1024 * 1024

_MAX_UNCLUSTERED_PARTS = 100


@dataclass(frozen=True)
class Clustering:
    """A clustering ``key`` and the ``name`` used in its bucket folders. A name must always refer to the same key."""

    name: str
    key: Column
    bucket_bytes: int = BUCKET_BYTES

    def candidates(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that share a key with the batch, using bucket pruning."""
        bucket_ids = {part: self._number_of(part) for part in table.parts}
        max_buckets = max(map(_floor_power_of_two, bucket_ids.values()), default=1)
        if max_buckets == 1:
            return table.read()
        remainders = [
            row[0]
            for row in batch_df.select(self._remainder(max_buckets))
            .distinct()
            .collect()
        ]
        candidate_ids = {
            num_buckets + remainder % num_buckets
            for num_buckets in set(map(_floor_power_of_two, bucket_ids.values()))
            for remainder in remainders
        }
        return table.read_parts(
            [
                part
                for part, bucket_id in bucket_ids.items()
                if bucket_id in candidate_ids
            ]
        )

    def maintain(self, table: Table) -> None:
        """Compact unclustered parts into buckets once they exceed the size or count threshold. Rows are unchanged."""
        parts_by_bucket_count = defaultdict(list)
        for part in table.parts:
            parts_by_bucket_count[_floor_power_of_two(self._number_of(part))].append(
                part
            )

        def get_total_bytes(parts: list[str]) -> int:
            return sum(filesystem.size(table.spark, part) for part in parts)

        parts_to_rewrite = parts_by_bucket_count.pop(1, [])
        total_bytes = get_total_bytes(parts_to_rewrite)
        if (
            total_bytes <= self.bucket_bytes
            and len(parts_to_rewrite) <= _MAX_UNCLUSTERED_PARTS
        ):
            return
        for num_buckets, parts in sorted(parts_by_bucket_count.items()):
            if num_buckets <= self._buckets_for(total_bytes):
                parts_to_rewrite = parts_to_rewrite + parts
                total_bytes = total_bytes + get_total_bytes(parts)

        num_buckets = self._buckets_for(total_bytes)
        bucket_column = f"by_{self.name}"
        df = table.read_parts(parts_to_rewrite)
        bucketed_df = df.withColumn(
            bucket_column, num_buckets + self._remainder(num_buckets)
        ).hint("rebalance", bucket_column)
        bucket_files = table.write_parts(bucketed_df, bucket_column)[1].values()
        table.replace_parts(
            DataFiles(
                df.schema, [path for files in bucket_files for path in files.paths]
            ),
            parts_to_rewrite,
        )

    def _remainder(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(num_buckets))

    def _buckets_for(self, total_bytes: int) -> int:
        return 1 << (total_bytes // self.bucket_bytes).bit_length()

    def _number_of(self, part: str) -> int:
        """Return the part's bucket ID: its level's bucket count plus its hash remainder, or 1 if unclustered."""
        match = re.search(rf"/by_{self.name}=(\d+)", part)
        return int(match[1]) if match else 1


def _floor_power_of_two(number: int) -> int:
    return 1 << number.bit_length() - 1
