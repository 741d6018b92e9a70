"""Score a corpus without loading the whole model on any one machine.

Lookups are shuffled to the shards, as in Brants et al., "Large Language Models in Machine Translation" (2007). Each
block of documents emits one packed request per shard, a task serves it from the memory-mapped shard, and the
responses are cogrouped with their block. Any task can open any shard, so a hot shard is served by several tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.workers import find_group_offsets, split_batches, map_batches
from assayhouse.llm.language_model.model import LanguageModel, Sharding
from assayhouse.llm.language_model.packing import (
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from assayhouse.llm.language_model.trie import CERTAIN, IMPOSSIBLE, PROBABILITIES
from assayhouse.llm.language_model.vocabulary import NO_WORD, TokenBlock
from assayhouse.storage.scratch import materialize

_REQUEST_BATCH_BYTES = 1 << 17
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double"


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, unigram_score and score for each row of ``docs`` (doc_id, text).

    ``score`` is the log10 probability of the text including its end token, and ``unigram_score`` is the same using
    only unigrams. ``n_known`` counts in-vocabulary tokens. Null text is treated as empty, so it has one token.
    Duplicate rows and ids are scored independently, and other columns are ignored.
    """
    sharding = model.sharding
    filled = model.filled_shards
    id_type = docs.schema["doc_id"].dataType.simpleString()
    serialized = model.vocabulary.map_blocks(
        docs,
        _serialize_block,
        f"doc_ids array<{id_type}>, bounds array<bigint>, tokens binary",
    )
    # Materialize to keep block ids and contents stable, since a recomputed task could split its input differently.
    blocks = materialize(
        serialized.withColumn("block", F.monotonically_increasing_id())
    )

    requests = map_batches(
        blocks,
        partial(_build_shard_requests, sharding, filled),
        "block bigint, shard bigint, ngrams binary",
    )
    by_shard = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    responses = map_batches(
        by_shard,
        partial(_serve_shard_requests, sharding),
        "block bigint, shard bigint, codes binary",
    )
    split_backoffs = model.split_backoffs

    def score_group(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _score_block(sharding, split_backoffs, block, block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_group, f"doc_id {id_type}, {_SCORES_SCHEMA}")
    )


def _serialize_block(block: TokenBlock) -> pa.RecordBatch:
    doc_ids = pa.ListArray.from_arrays([0, len(block.doc_ids)], block.doc_ids)
    return pa.record_batch(
        {"doc_ids": doc_ids, "bounds": [block.bounds], "tokens": [pack([block.tokens])]}
    )


def _deserialize_block(rows: pa.RecordBatch | pa.Table, row_index: int) -> TokenBlock:
    tokens = unpack(rows["tokens"][row_index].as_py())[0]
    return TokenBlock(
        rows["doc_ids"][row_index].values,
        tokens,
        rows["bounds"][row_index].values.to_numpy(),
    )


def _build_shard_requests(
    sharding: Sharding, filled: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            routed = sharding.route(
                _deserialize_block(batch, row_index).ngrams(sharding.order)
            )
            requests = {
                "block": np.full(len(routed.shards), block_id),
                "shard": routed.shards,
                "ngrams": [pack_sorted(columns) for columns in routed.per_shard()],
            }
            yield pa.record_batch(requests).filter(np.isin(routed.shards, filled))


def _serve_shard_requests(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard_id, shard = None, None
    for batch in split_batches(batches, "ngrams", _REQUEST_BATCH_BYTES):
        offsets = find_group_offsets(batch, ["shard"])
        for requests in (
            batch[start:end] for start, end in zip(offsets[:-1], offsets[1:])
        ):
            if (shard_id := requests["shard"][0].as_py()) != current_shard_id:
                current_shard_id = shard_id
                shard = sharding.open_shard(shard_id)
            queries = [
                unpack_sorted(packed) for packed in requests["ngrams"].to_pylist()
            ]
            codes = np.stack(shard.look_up(np.concatenate(queries, axis=1)))
            responses = np.split(
                codes, np.cumsum([ngrams.shape[1] for ngrams in queries])[:-1], axis=1
            )
            yield requests.drop_columns("ngrams").append_column(
                "codes", pa.array(map(pack, responses))
            )


def _score_block(
    sharding: Sharding,
    split_backoffs: np.ndarray,
    serialized: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    block = _deserialize_block(serialized, 0)
    ngrams = block.ngrams(sharding.order)
    routed = sharding.route(ngrams)
    codes = np.empty((2 * sharding.order - 2, routed.bounds[-1]), np.uint8)
    codes[0::2], codes[1::2] = CERTAIN, IMPOSSIBLE
    for i, packed in zip(
        np.searchsorted(routed.shards, responses["shard"].to_numpy()),
        responses["codes"].to_pylist(),
    ):
        codes[:, routed.bounds[i] : routed.bounds[i + 1]] = unpack(packed)
    is_split = routed.ngrams[0] < len(split_backoffs)
    codes[0, is_split] = split_backoffs[routed.ngrams[0][is_split]]

    counts = sharding.counts.of(block.tokens)
    unigram_probs = sharding.counts.probability(counts)
    token_probs = unigram_probs.copy()
    for offset, (backoff_codes, prob_codes) in enumerate(zip(codes[0::2], codes[1::2])):
        token_indices = np.flatnonzero(ngrams[offset + 1] != NO_WORD)
        ngram_indices = routed.places[token_indices]
        target_indices = token_indices + offset
        backoff_probs = (
            PROBABILITIES[backoff_codes[ngram_indices]] * token_probs[target_indices]
        )
        token_probs[target_indices] = (
            PROBABILITIES[prob_codes[ngram_indices]] + backoff_probs
        )

    doc_starts = block.bounds[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.bounds),
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(token_probs), doc_starts),
        }
    )
