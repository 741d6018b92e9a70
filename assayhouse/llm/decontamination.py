"""Detect benchmark contamination in documents using Wu-Manber (1994) multi-pattern search.

The search operates on words rather than characters. A shift table gives the distance that can be skipped after each
block of words, so most positions in a clean document are never examined. Where the shift is zero, the block's hash
bucket lists the candidate windows (word n-grams) ending in that block, which are then verified word by word.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.arrays import (
    sizes_to_offsets,
    distinct_pairs,
    build_list_array,
    ranges,
    rank_rows,
)
from assayhouse.llm.common.columns import row_key, text_or_empty, temp_column_name
from assayhouse.llm.common.words import ALPHANUMERIC, split_words
from assayhouse.llm.common.workers import CHUNK_BYTES, map_texts
from assayhouse.operators.joins import union_all
from assayhouse.storage.scratch import materialize

WINDOW_WORDS = 13
MAX_INDEX_BYTES = 16 << 20

_BLOCK_WORDS = 3
_LANE_WORDS = 256
_MAX_TABLE_BITS = 25
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HITS_SCHEMA = "struct<n_words bigint, hit_words array<bigint>, item_ids array<string>>"


class WuManber:
    """Matcher for distinct patterns of equal ``length``. Pattern ``i`` ends at position ``ends[i]`` of ``words``."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, length: int):
        self.length = length
        self._words, self._ends = words, ends
        self._block = min(_BLOCK_WORDS, length)
        self._table_bits = min(_MAX_TABLE_BITS, (8 * length * len(ends)).bit_length())

        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(words, ends - shift)] = shift

        keys = self._bucket_keys(words, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and pattern index of every match."""
        candidate_ends = self.stops(words)
        keys = self._bucket_keys(words, candidate_ends)
        key_starts = np.searchsorted(self._keys, keys)
        key_counts = np.searchsorted(self._keys, keys, "right") - key_starts
        ends = np.repeat(candidate_ends, key_counts)
        pattern_ids = self._by_bucket[ranges(key_starts, key_counts)]
        for offset in range(self.length):
            is_match = (
                words[ends - offset] == self._words[self._ends[pattern_ids] - offset]
            )
            ends = ends[is_match]
            pattern_ids = pattern_ids[is_match]
        return ends, pattern_ids

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return candidate end positions (zero shift). The scan is vectorized, with one cursor per lane."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _block_hash(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_words(words, ends, self._block) >> (64 - self._table_bits)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket and a prefix hash into one key, so that large buckets can be binary searched."""
        prefix_hashes = _hash_words(
            words, ends - self._block, self.length - self._block
        )
        return self._block_hash(words, ends) << 32 | prefix_hashes >> 32


class BenchmarkIndex:
    """Index of the word windows in benchmark items, with one matcher per window length."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = split_words(texts, ALPHANUMERIC)
        self.vocabulary = words.distinct
        self._item_ids = item_ids
        self._searches: list[tuple[WuManber, np.ndarray, np.ndarray]] = []

        word_counts = np.diff(words.bounds)
        window_lengths = np.minimum(word_counts, window_words)
        for length in sorted(set(window_lengths.tolist()) - {0}):
            item_indices = np.flatnonzero(window_lengths == length)
            windows_per_item = word_counts[item_indices] - length + 1
            ends = ranges(words.bounds[item_indices] + length - 1, windows_per_item)
            unique_indices, pattern_ids = rank_rows(
                [words.codes[ends - offset] for offset in range(length)]
            )
            pattern_ids, source_items = distinct_pairs(
                pattern_ids, np.repeat(item_indices, windows_per_item)
            )
            matcher = WuManber(words.codes, ends[unique_indices], length)
            self._searches.append(
                (matcher, source_items, sizes_to_offsets(np.bincount(pattern_ids)))
            )

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched benchmark item ids for each text."""
        words = split_words(texts, ALPHANUMERIC)
        codes = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        is_hit = np.zeros(len(codes), bool)
        matched_docs = [np.zeros(0, np.int64)]
        matched_items = [np.zeros(0, np.int64)]
        for matcher, source_items, source_offsets in self._searches:
            ends, pattern_ids = matcher.search(codes)
            doc_indices = np.searchsorted(words.bounds, ends, "right") - 1
            is_within_doc = ends - matcher.length + 1 >= words.bounds[doc_indices]
            for offset in range(matcher.length):
                is_hit[ends[is_within_doc] - offset] = True
            doc_indices, pattern_ids = distinct_pairs(
                doc_indices[is_within_doc], pattern_ids[is_within_doc]
            )
            source_counts = (
                source_offsets[pattern_ids + 1] - source_offsets[pattern_ids]
            )
            matched_docs.append(np.repeat(doc_indices, source_counts))
            matched_items.append(
                source_items[ranges(source_offsets[pattern_ids], source_counts)]
            )

        hit_positions = np.flatnonzero(is_hit)
        hit_doc_indices = np.searchsorted(words.bounds, hit_positions, "right") - 1
        doc_indices, item_indices = distinct_pairs(
            np.concatenate(matched_docs), np.concatenate(matched_items)
        )
        fields = {
            "n_words": np.diff(words.bounds),
            "hit_words": build_list_array(
                hit_positions - words.bounds[hit_doc_indices],
                hit_doc_indices,
                len(texts),
            ),
            "item_ids": build_list_array(
                self._item_ids.take(item_indices), doc_indices, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    max_index_bytes: int = MAX_INDEX_BYTES,
    name: str = "contamination",
) -> DataFrame:
    """Add a struct column ``name`` to ``docs`` (doc_id, text) describing overlap with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is any
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The struct has ``n_words``,
    ``hit_words`` (zero-based positions of the words covered by any matching window), ``item_ids`` (the matched
    items, as sorted distinct strings) and ``contaminated`` (true if there is a match and the matched words make up
    at least ``min_hit_percent`` of the document's words).

    Null text is treated as empty. Items with a null id still match but are omitted from ``item_ids``. All rows and
    columns of ``docs`` are preserved, except that an existing ``name`` column is replaced.

    At most about ``max_index_bytes`` of benchmark text is indexed and broadcast at once. If the benchmark fits, the
    corpus is scanned once with no shuffle. A larger benchmark takes one scan per shard, with the same result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    *prior_shards, last_shard = _split_benchmark(benchmark, max_index_bytes)
    key_col = temp_column_name("key")
    hits_col = temp_column_name("hits")
    prior_hits_col = temp_column_name("earlier")

    def materialize_hits(shard: DataFrame) -> DataFrame:
        index = _broadcast_index(shard, window_words)
        hits_df = docs.select(
            row_key("doc_id", "text").alias(key_col),
            F.inline(F.array(_find_hits(docs, index))),
        )
        materialized_df = materialize(
            hits_df.filter(F.size("hit_words") > 0).dropDuplicates([key_col])
        )
        index.destroy()
        return materialized_df

    shard_hits = [materialize_hits(shard) for shard in prior_shards]
    marked_df = docs.withColumn(
        hits_col, _find_hits(docs, _broadcast_index(last_shard, window_words))
    )
    hit_words, item_ids, n_words = (
        F.col(hits_col)[field] for field in ("hit_words", "item_ids", "n_words")
    )
    if shard_hits:
        prior_hits_df = (
            union_all(shard_hits)
            .groupBy(key_col)
            .agg(
                F.collect_list(F.struct("hit_words", "item_ids")).alias(prior_hits_col)
            )
        )
        marked_df = marked_df.join(
            prior_hits_df, row_key("doc_id", "text") == F.col(key_col), "left"
        )
        prior_words, prior_items = (
            F.flatten(F.col(prior_hits_col)[field])
            for field in ("hit_words", "item_ids")
        )
        hit_words = F.coalesce(
            F.sort_array(F.array_union(hit_words, prior_words)), hit_words
        )
        item_ids = F.coalesce(F.concat(item_ids, prior_items), item_ids)

    hit_count = F.size(hit_words).cast("bigint")
    result = F.struct(
        n_words.alias("n_words"),
        hit_words.alias("hit_words"),
        F.sort_array(F.array_distinct(F.array_compact(item_ids))).alias("item_ids"),
        ((hit_count > 0) & (100 * hit_count >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )
    return marked_df.withColumn(name, result).drop(key_col, hits_col, prior_hits_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags as contaminated with the same options."""
    temp_col = temp_column_name("contamination")
    return (
        mark_contamination(docs, benchmark, name=temp_col, **options)
        .filter(~F.col(temp_col).contaminated)
        .drop(temp_col)
    )


def _hash_words(words: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(n_words):
        hashes = (hashes + words[ends - offset].astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    n_shards = ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / max_bytes
    )
    return (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard)
        for shard in range(n_shards)
    )


def _broadcast_index(shard: DataFrame, window_words: int) -> Broadcast:
    item_ids, texts = (column.combine_chunks() for column in shard.toArrow().columns)
    return shard.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(item_ids, texts, window_words)
    )


def _find_hits(docs: DataFrame, index: Broadcast) -> Column:
    # The benchmark vocabulary is rehashed for every chunk, so chunks must be larger than it to amortize the cost.
    chunk_bytes = max(CHUNK_BYTES, 2 * index.value.vocabulary.nbytes)
    return map_texts(
        docs.sparkSession,
        lambda texts: index.value.hits(texts),
        _HITS_SCHEMA,
        "text",
        portion_bytes=chunk_bytes,
    )
