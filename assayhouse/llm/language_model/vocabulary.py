"""Build the training vocabulary, with ids assigned from 1 by descending count, and encode text as token ids."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.arrays import (
    distinct_pairs,
    build_list_array,
    offsets_to_row_indices,
)
from assayhouse.llm.common.columns import row_key, text_or_empty
from assayhouse.llm.common.words import NON_SPACE, split_words
from assayhouse.llm.common.workers import split_batches, map_batches, map_texts
from assayhouse.operators.joins import salted_join
from assayhouse.operators.ordering import number_rows

MAX_BROADCAST_WORDS = 4_000_000
BLOCK_BYTES = 4 << 20

# Serves as the start token before a document, and as padding after the end token.
NO_WORD = 0
_END_HASH = 0
_COUNT_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts: run ``i`` ends at ``last_ids[i]``, and each id in it has count ``counts[i]``.

    N tokens yield at most sqrt(2N) distinct counts, so this stays small regardless of vocabulary size.
    """

    last_ids: np.ndarray
    counts: np.ndarray
    texts: int

    @property
    def distinct(self) -> int:
        """The number of distinct tokens."""
        return int(self.last_ids.max(initial=0))

    @property
    def tokens(self) -> int:
        """The total number of tokens, including one end token per document."""
        return int(np.diff(self.last_ids, prepend=0) @ self.counts)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's count. The start token counts once per document, and out-of-vocabulary ids return 0."""
        run_ids = np.searchsorted(np.append(NO_WORD, self.last_ids), ids)
        return np.concatenate([[self.texts], self.counts, [0]])[run_ids]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for these counts, with add-0.5 smoothing that includes the unknown word."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


@dataclass(frozen=True)
class TokenBlock:
    """Token ids for a batch of complete documents, each terminated by the end token."""

    doc_ids: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return one n-gram per token, as columns: the previous, current and following tokens within its document."""
        prev_tokens = np.roll(self.tokens, 1)
        prev_tokens[self.bounds[:-1]] = NO_WORD
        columns = [prev_tokens, self.tokens]
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][self.bounds[1:] - 1] = NO_WORD
        return columns


def count_words(docs: DataFrame) -> DataFrame:
    """Return word_hash, count and word_id for each distinct token in ``docs``."""
    partial_counts = map_batches(
        docs.select(text_or_empty("text").alias("text")),
        _count_words_in_batches,
        "word_hash bigint, count bigint",
    )
    totals = partial_counts.groupBy("word_hash").agg(F.sum("count").alias("count"))
    return number_rows(totals, [F.desc("count"), "word_hash"], "word_id")


class Vocabulary:
    """Maps words to ids using the persisted output of ``count_words``.

    The ``max_broadcast_words`` most frequent words are broadcast. Any remaining words are resolved with a join, so
    the limit affects the query plan but never the ids.
    """

    def __init__(
        self, words: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ):
        doc_count = F.max(
            F.when(F.col("word_hash") == _END_HASH, F.col("count")).otherwise(0)
        )
        count_runs = words.groupBy("count").agg(
            F.max("word_id").alias("last_id"), doc_count.alias("texts")
        )
        counts, last_ids, doc_counts = (
            column.to_numpy()
            for column in count_runs.toArrow().sort_by("last_id").columns
        )
        self.counts = WordCounts(last_ids, counts, int(doc_counts.max(initial=0)))

        ids = words.select("word_hash", "word_id")
        is_frequent = F.col("word_id") <= max_broadcast_words
        self._rare = (
            ids.filter(~is_frequent)
            if self.counts.distinct > max_broadcast_words
            else None
        )
        frequent = (
            ids.filter(is_frequent)
            .withColumn("word_id", F.col("word_id").cast("int"))
            .toArrow()
        )
        lookup = _WordIdLookup(
            frequent["word_hash"].to_numpy(), frequent["word_id"].to_numpy()
        )
        self._frequent = words.sparkSession.sparkContext.broadcast(lookup)

    def map_blocks(
        self, docs: DataFrame, func: Callable[[TokenBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Tokenize ``docs`` (doc_id, text) into blocks and apply ``func`` to each block."""
        frequent = self._frequent
        unknown_id = self.counts.distinct + 1

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", BLOCK_BYTES):
                words = split_words(batch["text"], NON_SPACE)
                hashes = np.append(words.distinct_hashes(), _END_HASH)
                rare = _WordIdLookup(
                    *(field.to_numpy() for field in batch["rare"].flatten().flatten())
                )
                ids = frequent.value.of(hashes) + rare.of(hashes)
                ids[ids == NO_WORD] = unknown_id
                tokens = np.insert(ids[words.codes], words.bounds[1:], ids[-1])
                yield func(
                    TokenBlock(
                        batch["doc_id"],
                        tokens,
                        words.bounds + np.arange(len(words.bounds)),
                    )
                )

        return map_batches(self._with_rare_words(docs), process_batches, schema)

    def _with_rare_words(self, docs: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", text_or_empty("text").alias("text"))
        if self._rare is None:
            return texts.withColumn(
                "rare",
                F.array().cast("array<struct<word_hash bigint, word_id bigint>>"),
            )
        frequent = self._frequent

        def find_rare_hashes(text_batch: pa.Array) -> pa.ListArray:
            words = split_words(text_batch, NON_SPACE)
            hashes = words.distinct_hashes()
            is_rare = (frequent.value.of(hashes) == NO_WORD)[words.codes]
            row_indices, codes = distinct_pairs(
                offsets_to_row_indices(words.bounds)[is_rare], words.codes[is_rare]
            )
            return build_list_array(hashes[codes], row_indices, len(text_batch))

        keyed_docs = texts.withColumn("row", row_key("doc_id", "text"))
        rare_hashes = keyed_docs.select(
            "row",
            map_texts(
                docs.sparkSession, find_rare_hashes, "array<bigint>", "text"
            ).alias("hashes"),
        )
        exploded = rare_hashes.select(
            "row", F.explode_outer("hashes").alias("word_hash")
        )
        joined = salted_join(
            exploded, self._rare, ["word_hash"], spread_by=["row"], salts=1
        )
        rare_words = joined.groupBy("row").agg(
            F.collect_set(F.struct("word_hash", "word_id")).alias("rare")
        )
        return keyed_docs.join(rare_words, "row", "left").drop("row")


class _WordIdLookup:
    """Lookup table from word hash to word id."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray):
        sort_order = np.argsort(hashes)
        self._hashes = hashes[sort_order]
        self._ids = ids[sort_order]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        ids = np.full(len(hashes), NO_WORD, np.int64)
        if len(self._ids):
            sort_order = np.argsort(hashes)
            positions = np.searchsorted(self._hashes[:-1], hashes[sort_order])
            ids[sort_order] = np.where(
                self._hashes[positions] == hashes[sort_order],
                self._ids[positions],
                NO_WORD,
            )
        return ids


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        words = split_words(batch["text"], NON_SPACE)
        hashes = np.append(words.distinct_hashes(), _END_HASH)
        counts = np.append(np.bincount(words.codes), len(batch))
        yield pa.record_batch({"word_hash": hashes, "count": counts})
