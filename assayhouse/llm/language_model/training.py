"""Count all n-grams in a corpus and build each trie shard in its own task."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assayhouse.llm.common.arrays import rank_rows
from assayhouse.llm.language_model.model import LanguageModel, Sharding
from assayhouse.llm.language_model.packing import pack_sorted, unpack_sorted
from assayhouse.llm.language_model.trie import CERTAIN, build_shard, quantise
from assayhouse.llm.language_model.vocabulary import (
    MAX_BROADCAST_WORDS,
    TokenBlock,
    Vocabulary,
    count_words,
)
from assayhouse.storage import filesystem
from assayhouse.storage.scratch import new_folder, scratch_scope

ORDER = 3
NGRAMS_PER_SHARD = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    *,
    order: int = ORDER,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Train an interpolated absolute discounting model on ``docs`` (doc_id, text) and save it to ``path``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. No words or n-grams are
    pruned. Null text is treated as empty, and rows are not deduplicated.

    ``path`` must not exist yet, and executors must be able to access it through ``pyarrow.fs``. If it is omitted,
    the model only lasts for the lifetime of the application. ``ngrams_per_shard`` and ``max_broadcast_words``
    control task and broadcast sizes and do not affect scores.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    path = path or new_folder(spark, "language-model")
    with _enable_shuffle_cleanup(spark):
        with scratch_scope():
            count_words(docs).write.parquet(f"{path}/vocabulary")
        vocabulary = Vocabulary(
            spark.read.parquet(f"{path}/vocabulary"), max_broadcast_words
        )
        filesystem.make_folder(spark, f"{path}/shards")
        sharding = Sharding(
            filesystem.to_arrow_uri(spark, f"{path}/shards"),
            order,
            vocabulary.counts,
            ngrams_per_shard,
        )
        # Small enough to collect: each shard only reports the split words it contains, about sixteen.
        summaries = _build_shards(docs, vocabulary, sharding).toArrow().sort_by("shard")

    words, discounts = (
        summaries[name].combine_chunks().flatten().to_numpy()
        for name in ("split_words", "discounts")
    )
    totals = vocabulary.counts.of(np.arange(sharding.split_words))
    backoff_weights = np.bincount(words, discounts, len(totals)) / np.maximum(totals, 1)
    backoff_codes = np.where(totals > 0, quantise(backoff_weights), CERTAIN).astype(
        np.uint8
    )
    model = LanguageModel(
        vocabulary, sharding, summaries["shard"].to_numpy(), backoff_codes
    )
    filesystem.write_new_text(spark, f"{path}/model.json", model.describe())
    return model


def _build_shards(
    docs: DataFrame, vocabulary: Vocabulary, sharding: Sharding
) -> DataFrame:
    def count_ngrams(block: TokenBlock) -> pa.RecordBatch:
        routed = sharding.route(block.ngrams(sharding.order))
        packed_counts = [
            pack_sorted(columns)
            for columns in routed.per_shard(np.bincount(routed.places))
        ]
        return pa.record_batch({"shard": routed.shards, "counted": packed_counts})

    def build_and_write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            unpack_sorted(packed.as_py())
            for batch in batches
            for packed in batch["counted"]
        )
        *ngrams, counts = _sum_ngram_counts(chunks, 2 * sharding.ngrams_per_shard)
        content, first_words, discounts = build_shard(
            ngrams, counts, sharding.counts.of
        )
        sharding.write_shard(key[0].as_py(), content)
        is_split = first_words < sharding.split_words
        summary = {
            "shard": key,
            "split_words": [first_words[is_split]],
            "discounts": [discounts[is_split]],
        }
        yield pa.record_batch(summary)

    partial_counts = vocabulary.map_blocks(
        docs, count_ngrams, "shard bigint, counted binary"
    )
    schema = "shard bigint, split_words array<bigint>, discounts array<double>"
    return partial_counts.groupBy("shard").applyInArrow(build_and_write_shard, schema)


def _sum_ngram_counts(chunks: Iterator[np.ndarray], max_pending: int) -> np.ndarray:
    """Sum the counts (last row) by n-gram. Incremental aggregation bounds memory by the number of distinct n-grams."""

    def aggregate(matrices: list[np.ndarray]) -> np.ndarray:
        combined = np.concatenate(matrices, axis=1)
        matrices.clear()
        unique_indices, ranks = rank_rows(combined[:-1])
        totals = combined.take(unique_indices, axis=1)
        totals[-1] = np.bincount(ranks, combined[-1])
        return totals

    buffer, num_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_pending += chunk.shape[1]
        if num_pending > max(max_pending, buffer[0].shape[1]):
            buffer, num_pending = [aggregate(buffer)], 0
    return aggregate(buffer)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
