"""A persisted language model: its vocabulary, shard files and n-gram partitioning scheme."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from assayhouse.llm.common.arrays import changes, rank_rows, splitmix64
from assayhouse.llm.language_model.trie import Shard
from assayhouse.llm.language_model.vocabulary import (
    MAX_BROADCAST_WORDS,
    Vocabulary,
    WordCounts,
)
from assayhouse.storage import filesystem

_PIECES_PER_SHARD = 16


@dataclass(frozen=True)
class RoutedNgrams:
    """A block's distinct n-grams, sorted by shard and then by word. ``places[i]`` indexes the n-gram of token ``i``."""

    ngrams: list[np.ndarray]
    places: np.ndarray
    shards: np.ndarray
    bounds: np.ndarray

    def per_shard(self, *extra_columns: np.ndarray) -> list[list[np.ndarray]]:
        """Return each shard's slice of the n-gram columns, followed by its slice of ``extra_columns``."""
        ranges = zip(self.bounds[:-1], self.bounds[1:])
        return [
            [column[start:end] for column in (*self.ngrams, *extra_columns)]
            for start, end in ranges
        ]


@dataclass(frozen=True)
class Sharding:
    """Hash-partitions n-grams by first word. Frequent first words are split by the second word to reduce skew."""

    folder: str
    order: int
    counts: WordCounts
    ngrams_per_shard: int

    @cached_property
    def split_words(self) -> int:
        """The exclusive upper bound on the ids of words that are split across shards."""
        return 1 + int(
            self.counts.last_ids[self._pieces(self.counts.counts) > 1].max(initial=0)
        )

    def route(self, ngrams: Sequence[np.ndarray]) -> RoutedNgrams:
        """Deduplicate the n-grams and sort them by shard. The result is deterministic, so it can be recomputed."""
        unique_indices, ranks = rank_rows(ngrams)
        first_words = ngrams[0][unique_indices]
        second_words = ngrams[1][unique_indices]
        salts = second_words % self._pieces(self.counts.of(first_words))
        shard_count = max(1, ceil(self.counts.tokens / self.ngrams_per_shard))
        hashes = (splitmix64(first_words) >> 2).astype(np.int64)
        shards = ((hashes + salts) % shard_count).astype(
            np.min_scalar_type(shard_count)
        )

        sort_order = np.argsort(shards, kind="stable")
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        unique_indices, shards = unique_indices[sort_order], shards[sort_order].astype(
            np.int64
        )
        starts = np.flatnonzero(changes(shards))
        return RoutedNgrams(
            [column[unique_indices] for column in ngrams],
            inverse_order[ranks],
            shards[starts],
            np.append(starts, len(sort_order)),
        )

    def write_shard(self, shard_id: int, content: bytes) -> None:
        """Write a shard atomically. This is idempotent, since a retried task writes the same bytes."""
        arrow_fs, path = self._locate(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        arrow_fs.move(temp_path, path)

    def open_shard(self, shard_id: int) -> Shard:
        """Memory-map a shard, or read it into memory if its filesystem is not mounted locally."""
        arrow_fs, path = self._locate(shard_id)
        with arrow_fs.open_input_file(path) as stream:
            return Shard(stream.read_buffer())

    def _pieces(self, counts: np.ndarray) -> np.ndarray:
        return counts * _PIECES_PER_SHARD // self.ngrams_per_shard + 1

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        uri = f"{self.folder}/{shard_id:07d}.trie"
        return (
            (fs.LocalFileSystem(use_mmap=True), uri)
            if uri.startswith("/")
            else fs.FileSystem.from_uri(uri)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram model. ``filled_shards`` lists the shards that have a file. ``split_backoffs`` holds the
    quantised backoff weights of split words, because no single shard has all of their successors.
    """

    vocabulary: Vocabulary
    sharding: Sharding
    filled_shards: np.ndarray
    split_backoffs: np.ndarray

    def describe(self) -> str:
        """Serialize the model's metadata for ``model.json``."""
        params = {
            "order": self.sharding.order,
            "ngrams_per_shard": self.sharding.ngrams_per_shard,
        }
        arrays = {
            "filled_shards": self.filled_shards.tolist(),
            "split_backoffs": self.split_backoffs.tolist(),
        }
        return json.dumps(params | arrays)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "LanguageModel":
        """Load the model that ``train_language_model`` saved to ``path``."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        vocabulary = Vocabulary(
            spark.read.parquet(f"{path}/vocabulary"), max_broadcast_words
        )
        folder = filesystem.to_arrow_uri(spark, f"{path}/shards")
        sharding = Sharding(
            folder, metadata["order"], vocabulary.counts, metadata["ngrams_per_shard"]
        )
        filled_shards = metadata["filled_shards"]
        backoffs = metadata["split_backoffs"]
        return cls(
            vocabulary,
            sharding,
            np.array(filled_shards, np.int64),
            np.array(backoffs, np.uint8),
        )
