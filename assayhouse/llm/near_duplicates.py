"""Near-duplicate detection: a Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Deduplicate identical texts and compute a banded MinHash signature for each distinct text.
2. Group texts that match in a band into an LSH bucket. Split large buckets into blocks; each pair of blocks forms a
   tile of bounded size. A text pair is assigned to the tile of its first matching band, so it is evaluated once.
3. Within a tile, compare each pair's MinHash values incrementally. Prune the pair as soon as the posterior
   probability that it meets the threshold falls below the tolerance (Satuluri and Parthasarathy, "Bayesian
   Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. Re-read only the texts of the remaining candidate pairs and verify them on their full shingle sets.
   In large groups of near duplicates, shingles common to most texts are counted once instead of once per pair.

Pairs are never materialized as rows: each tile emits a link count per text and a spanning forest of its links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.arrays import (
    sizes_to_offsets,
    changes,
    distinct_pairs,
    offsets_to_row_indices,
    iter_chunk_slices,
    ranges,
    splitmix64,
)
from assayhouse.llm.common.columns import text_digest, text_or_empty, temp_column_name
from assayhouse.llm.common.joins import broadcast_if_fits, join_group_results
from assayhouse.llm.common.words import NON_SPACE, get_bytes_and_offsets, split_words
from assayhouse.llm.common.workers import (
    CHUNK_BYTES,
    find_group_offsets,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from assayhouse.operators.graph import connected_components
from assayhouse.storage.scratch import materialize, scratch_scope

BLOCK_TEXTS = 1024
BLOCK_BYTES = 4 << 20

# Each band packs five 12-bit MinHash values into one 64-bit integer.
_BAND_VALUES, _VALUE_BITS = 5, 12
_TOP_BITS = sum(1 << (i + 1) * _VALUE_BITS - 1 for i in range(_BAND_VALUES))
_OTHER_BITS = (1 << _BAND_VALUES * _VALUE_BITS) - 1 - _TOP_BITS
_BANDS_PER_PRUNING_STEP = 4
_PAIRS_PER_BATCH = 1 << 17
# Minimum tile size for delta encoding. Below it, finding the common shingles costs more than comparing full sets.
_CROWD_TEXTS = 32
_SIGNATURE_BATCH_BYTES = 1 << 19
_TILE_KEYS = ["band", "bucket", "low_block", "high_block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets (``shingle_words``-grams) meet the Jaccard ``threshold``.

    ``tolerance`` is the posterior probability below which a candidate is pruned. It also sets the number of bands,
    so that LSH misses a pair exactly at the threshold with at most this probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word"
            )

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        return ceil(log(self.tolerance) / log(1 - self.threshold**_BAND_VALUES))

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each possible match count among ``num_compared`` MinHash values.

        Under a uniform prior the similarity has a beta distribution, whose tail is a binomial sum.
        """
        matches = np.arange(num_compared + 1)
        log_binomials = np.append(
            0, np.cumsum(np.log((num_compared + 1 - matches[:-1]) / matches[1:]))
        )
        log_probs = (
            log_binomials
            + matches * log(self.threshold)
            + (num_compared + 1 - matches) * log(1 - self.threshold)
        )
        return np.cumsum(np.exp(log_probs))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes and per-text offsets. Short texts are padded to one shingle."""
        words = split_words(texts, NON_SPACE)
        word_counts = np.diff(words.bounds)
        padded_offsets = sizes_to_offsets(np.maximum(word_counts, self.shingle_words))
        padded = np.zeros(padded_offsets[-1], np.int64)
        padded[ranges(padded_offsets[:-1], word_counts)] = words.distinct_hashes()[
            words.codes
        ]

        hashes = np.zeros(len(padded) - self.shingle_words + 1, np.int64)
        for i in range(self.shingle_words):
            hashes = hashes * 0x2545F4914F6CDD1D + padded[i : i + len(hashes)]
        shingle_counts = np.diff(padded_offsets) - self.shingle_words + 1
        return hashes[ranges(padded_offsets[:-1], shingle_counts)], sizes_to_offsets(
            shingle_counts
        )

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Compute each text's MinHash signature as a list of packed bands."""
        hashes, offsets = self.shingles(texts)
        values = splitmix64(hashes).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        multipliers = (
            splitmix64(np.arange(1, self.bands * _BAND_VALUES + 1)).astype(np.uint32)
            | 1
        )
        minhashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in multipliers
        ]

        truncated = (
            splitmix64(np.stack(minhashes, axis=1)) >> 64 - _VALUE_BITS
        ).astype(np.int64)
        bands = (
            truncated.reshape(-1, _BAND_VALUES) << _VALUE_BITS * np.arange(_BAND_VALUES)
        ).sum(axis=1)
        return pa.ListArray.from_arrays(
            np.arange(0, len(bands) + 1, self.bands, dtype=np.int32), bands
        )

    def prune(
        self, bands: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out pairs that are unlikely to meet the threshold. ``bands`` has one column per text."""
        mismatches = np.zeros(len(left), np.int32)
        for num_bands, band in enumerate(bands, start=1):
            diff_bits = band[left] ^ band[right]
            # The addition carries into the top bit of each packed value that differs in a lower bit.
            mismatches += np.bitwise_count(
                (((diff_bits & _OTHER_BITS) + _OTHER_BITS) | diff_bits) & _TOP_BITS
            )
            if num_bands in self._most_mismatches:
                keep_mask = mismatches <= self._most_mismatches[num_bands]
                left = left[keep_mask]
                right = right[keep_mask]
                mismatches = mismatches[keep_mask]
        return left, right

    @cached_property
    def _most_mismatches(self) -> dict[int, int]:
        """The maximum mismatches allowed at each pruning step, keyed by the number of bands compared so far."""
        steps = [
            *range(_BANDS_PER_PRUNING_STEP, self.bands, _BANDS_PER_PRUNING_STEP),
            self.bands,
        ]
        return {
            bands: int((self.posterior(bands * _BAND_VALUES) >= self.tolerance).sum())
            - 1
            for bands in steps
        }


def jaccard_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return doc_id, class_id, n_links and copy_of for each row of ``docs`` (doc_id, text).

    ``n_links`` counts the other rows linked to this one, including exact duplicates. ``class_id`` is the lowest id
    in the row's connected component, and ``copy_of`` is the lowest id among rows with identical text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms one shingle, so
    null, empty and blank texts link only to each other. Repeated rows count as exact duplicates. ``class_id`` is null
    only if all ids in the class are. Other columns are not read. ``block_texts`` affects task size, not the result.
    """
    return _assign_classes(docs, similarity, block_texts).select(
        "doc_id", "class_id", "n_links", "copy_of"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_classes`` class, preserving all columns.

    If that row is duplicated, only one copy is kept.
    """
    key_col = temp_column_name("key")
    keep_col = temp_column_name("stays")
    linked = _assign_classes(docs, similarity, block_texts).filter(F.col("n_links") > 0)
    key_counts = linked.groupBy(
        F.struct("doc_id", "digest").alias(key_col), F.col("leads").alias(keep_col)
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )

    join_condition = F.struct("doc_id", text_digest("text").alias("digest")) == F.col(
        key_col
    )
    unique_docs = docs.join(
        broadcast_if_fits(duplicate_keys, 64), join_condition, "left_anti"
    )
    if (canonical_keys := duplicate_keys.filter(keep_col)).isEmpty():
        return unique_docs
    deduplicated = (
        docs.join(broadcast_if_fits(canonical_keys, 64), join_condition)
        .dropDuplicates([key_col])
        .drop(key_col, keep_col)
    )
    return unique_docs.union(deduplicated)


@scratch_scope()
def _assign_classes(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the ``jaccard_classes`` columns, the text ``digest``, and a ``leads`` flag for canonical rows."""
    spark = docs.sparkSession
    signature = map_texts(
        spark,
        similarity.signatures,
        "array<bigint>",
        "text",
        portion_bytes=_SIGNATURE_BATCH_BYTES,
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    hashed_docs = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        size,
        signature.alias("signature"),
    )
    hashed_docs = materialize(hashed_docs, scoped=False)
    distinct_texts = hashed_docs.groupBy("digest", "bytes", "signature").agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")
    )
    texts = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    tiles = _repartition_by_tile(_assign_tiles(texts, block_texts))
    candidates = materialize(
        map_batches(
            tiles,
            partial(_filter_candidates, similarity),
            tiles.drop("signature").schema,
        )
    )
    links = materialize(_verify_candidates(docs, texts, candidates, similarity))

    components = connected_components(
        links.select(F.col("text").alias("a"), F.col("root").alias("b"))
    )
    node_stats = (
        links.select("text.node", "linked_rows")
        .unionByName(
            components.select("node.node", "component"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.sum("linked_rows").alias("linked_rows"),
            F.min("component").alias("leader"),
        )
    )
    text_classes = texts.join(node_stats, "node", "left").select(
        "digest",
        "copies",
        "copy_of",
        F.coalesce("leader.copy_of", "copy_of").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("linked_rows", F.lit(0))).alias("n_links"),
        (F.coalesce("leader.node", "node") == F.col("node")).alias("leads"),
    )
    doc_classes = join_group_results(
        hashed_docs.select("doc_id", "digest"),
        materialize(text_classes.filter(F.col("n_links") > 0), scoped=False),
        "digest",
        group_rows="copies",
        row_bytes=96,
        spread_by="doc_id",
    )
    copy_of = F.coalesce("copy_of", "doc_id")
    return doc_classes.select(
        "doc_id",
        "digest",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        copy_of.alias("copy_of"),
        (F.coalesce("leads", F.lit(True)) & copy_of.eqNullSafe(F.col("doc_id"))).alias(
            "leads"
        ),
    )


def _assign_tiles(texts: DataFrame, block_texts: int) -> DataFrame:
    """Return one row per text and tile, with the text's signature. Singleton buckets are skipped."""
    entries = texts.select(
        "node", "bytes", F.posexplode("signature").alias("band", "bucket")
    )
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_texts, F.sum("bytes") / BLOCK_BYTES)
    ).cast("int")
    buckets = entries.groupBy("band", "bucket").agg(
        F.count("*").alias("texts"), num_blocks.alias("blocks")
    )
    # Materializing drops the buckets' partitioning, which lets adaptive execution split a skewed bucket in the join.
    shared_buckets = broadcast_if_fits(
        materialize(buckets.filter("texts > 1").drop("texts")), 48
    )

    members = (
        entries.drop("bytes")
        .join(shared_buckets, ["band", "bucket"])
        .join(texts.select("node", "signature"), "node")
    )
    paired = members.withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    paired = paired.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_cols = F.least("block", "other").alias("low_block"), F.greatest(
        "block", "other"
    ).alias("high_block")
    return paired.select("band", "bucket", *block_cols, "block", "node", "signature")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    # Cost scales with the number of pairs rather than bytes, so small partitions must not be coalesced.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block"
    )


def _iter_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the pairs assigned to these tiles that survive pruning, in chunks sorted by left row."""
    tile_band, block, low, high = (
        tiles[name].to_numpy() for name in ("band", "block", "low_block", "high_block")
    )
    bands = np.ascontiguousarray(
        tiles["signature"].flatten().to_numpy().reshape(len(tiles), -1).T
    )
    rows = np.arange(len(tiles))
    tile_offsets = find_group_offsets(tiles, _TILE_KEYS)
    block_offsets = find_group_offsets(tiles, [*_TILE_KEYS, "block"])
    right_starts = np.where(
        low == high, rows + 1, block_offsets[offsets_to_row_indices(block_offsets) + 1]
    )
    pair_counts = np.where(
        block == low,
        tile_offsets[offsets_to_row_indices(tile_offsets) + 1] - right_starts,
        0,
    )

    for chunk in iter_chunk_slices(sizes_to_offsets(pair_counts), _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = ranges(right_starts[chunk], pair_counts[chunk])
        for earlier_band in range(tile_band[chunk].max()):
            keep_mask = (bands[earlier_band][left] != bands[earlier_band][right]) | (
                tile_band[left] <= earlier_band
            )
            left, right = left[keep_mask], right[keep_mask]
        yield similarity.prune(bands, left, right)


def _filter_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, _TILE_KEYS):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(similarity, tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.drop_columns("signature").filter(is_candidate)


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``linked_rows`` and the spanning tree ``root`` for each ``text`` and tile with verified links."""
    # Rank texts by their lowest id, nulls last, so that the minimum of each component carries the class id.
    rank = F.struct(
        F.col("copy_of").isNull().alias("unnamed"), "copy_of", "node"
    ).alias("rank")
    ranked_texts = texts.select("node", "digest", "signature", "copies", rank)
    candidate_texts = materialize(ranked_texts.join(candidates, "node", "left_semi"))
    contents = docs.select(
        text_digest("text").alias("digest"), text_or_empty("text").alias("content")
    )
    contents = contents.join(
        broadcast_if_fits(candidate_texts.select("digest"), 48), "digest", "left_semi"
    ).distinct()
    tiles = _repartition_by_tile(
        candidates.join(candidate_texts.join(contents, "digest"), "node").drop(
            "digest", "node"
        )
    )
    rank_type = candidate_texts.schema["rank"].dataType.simpleString()
    return map_batches(
        tiles,
        partial(_link_similar_texts, similarity),
        f"text {rank_type}, root {rank_type}, linked_rows bigint",
    )


def _link_similar_texts(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        tile_offsets = find_group_offsets(batch, _TILE_KEYS)
        for chunk in iter_chunk_slices(
            get_bytes_and_offsets(batch["content"])[1][tile_offsets], CHUNK_BYTES
        ):
            tiles = batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            copies = tiles["copies"].to_numpy()
            linked_rows = np.zeros(len(tiles), np.int64)
            roots = np.arange(len(tiles))
            for row, matches in _iter_verified_matches(similarity, tiles):
                linked_rows[row] += copies[matches].sum()
                linked_rows[matches] += copies[row]
                if (roots[matches] != roots[row]).any():
                    roots[np.isin(roots, roots[matches], kind="table")] = roots[row]
            links = {
                "text": tiles["rank"],
                "root": tiles["rank"].take(roots),
                "linked_rows": linked_rows,
            }
            yield pa.record_batch(links).filter(linked_rows > 0)


def _iter_verified_matches(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the candidates whose exact Jaccard similarity to it meets the threshold."""
    hashes, offsets = similarity.shingles(tiles["content"])
    encoded = pa.array(hashes).dictionary_encode()
    row_indices, shingles = distinct_pairs(
        offsets_to_row_indices(offsets), encoded.indices.to_numpy()
    )
    set_sizes = np.bincount(row_indices)
    row_indices, shingles = _delta_encode_shingles(
        row_indices, shingles, find_group_offsets(tiles, _TILE_KEYS)
    )
    delta_sizes = np.bincount(row_indices, minlength=len(tiles))
    deltas = np.fromiter(
        np.split(shingles, np.cumsum(delta_sizes)[:-1]), object, len(delta_sizes)
    )

    in_row_delta = np.zeros(len(encoded.dictionary), bool)
    for left, right in _iter_candidate_pairs(similarity, tiles):
        group_starts = np.flatnonzero(changes(left))
        for row, candidates in zip(
            left[group_starts], np.split(right, group_starts[1:])
        ):
            in_row_delta[deltas[row]] = True
            hits = np.flatnonzero(in_row_delta[np.concatenate(deltas[candidates])])
            in_row_delta[deltas[row]] = False
            delta_overlap = np.diff(
                np.searchsorted(hits, sizes_to_offsets(delta_sizes[candidates]))
            )
            symmetric_diff = (
                delta_sizes[row] + delta_sizes[candidates] - 2 * delta_overlap
            )
            intersection = (
                set_sizes[row] + set_sizes[candidates] - symmetric_diff
            ) // 2
            yield row, candidates[
                intersection / (intersection + symmetric_diff) >= similarity.threshold
            ]


def _delta_encode_shingles(
    row_indices: np.ndarray, shingles: np.ndarray, tile_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text in a large tile as its symmetric difference from the tile's majority shingles.

    Two texts have the same symmetric difference as their deltas, so comparing near duplicates stays exact and its
    cost scales with their edits rather than their length. Input and output (row, shingle) pairs are both sorted.
    """
    pairs = row_indices << 32 | shingles
    chunks = []
    prev_end = 0
    for tile in np.flatnonzero(np.diff(tile_offsets) >= _CROWD_TEXTS):
        rows = np.arange(*tile_offsets[tile : tile + 2])
        start, end = np.searchsorted(row_indices, tile_offsets[tile : tile + 2])
        distinct_shingles, doc_freqs = np.unique(
            shingles[start:end], return_counts=True
        )
        majority_pairs = (
            rows[:, None] << 32 | distinct_shingles[2 * doc_freqs > len(rows)]
        )
        chunks += pairs[prev_end:start], np.setxor1d(
            pairs[start:end], majority_pairs.ravel(), assume_unique=True
        )
        prev_end = end
    pairs = np.concatenate([*chunks, pairs[prev_end:]])
    return pairs >> 32, pairs & 0xFFFFFFFF
