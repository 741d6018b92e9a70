import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayhouse.llm import queries
from assayhouse.llm.language_model import (
    LanguageModel,
    elias_fano,
    score_documents,
    train_language_model,
)
from assayhouse.llm.language_model.packing import pack_sorted, unpack_sorted
from assayhouse.llm.language_model.trie import DISCOUNTS, PROBABILITIES, quantise
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

BEGIN, END = " begin", " end"
TRAINING_TEXTS = (
    [generate_text(random.Random(seed), seed % 60, 300) for seed in range(150)]
    + EDGE_CASE_TEXTS[:5]
    + ["W1 w1 " * 500]
)
HELD_OUT_TEXTS = [
    generate_text(random.Random(-seed), 40, 600) + " new" for seed in range(200, 220)
] + EDGE_CASE_TEXTS


def as_stored(probability):
    return probability and PROBABILITIES[quantise(np.array(probability))]


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order, round_fn=as_stored):
        self.order, self.rounded = order, round_fn
        sequences = [(BEGIN, *split_on_whitespace(text), END) for text in texts]
        self.words = Counter(word for tokens in sequences for word in tokens[1:])
        ngram_sizes = range(2, order + 1)
        self.ngrams = Counter(
            tokens[i : i + n]
            for tokens in sequences
            for n in ngram_sizes
            for i in range(len(tokens) - n + 1)
        )
        self.totals, self.left_over = Counter(), Counter()
        for ngram, count in self.ngrams.items():
            self.totals[ngram[:-1]] += count
            self.left_over[ngram[:-1]] += DISCOUNTS[min(count, 3) - 1]

    def probability(self, context, word):
        if not context:
            return (self.words[word] + 0.5) / (
                self.words.total() + 0.5 * (len(self.words) + 1)
            )
        lower_order_prob = self.probability(context[1:], word)
        total = self.totals[context]
        count = self.ngrams[*context, word]
        if not total:
            return lower_order_prob
        discounted_prob = count and (count - DISCOUNTS[min(count, 3) - 1]) / total
        return (
            self.rounded(discounted_prob)
            + self.rounded(self.left_over[context] / total) * lower_order_prob
        )

    def scores(self, text):
        tokens = (BEGIN, *split_on_whitespace(text), END)
        ngram_counts = Counter(
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return (
            ngram_counts.total(),
            sum(word in self.words for word in tokens),
            sum(
                count * math.log10(self.probability((), word))
                for (_, word), count in ngram_counts.items()
            ),
            sum(
                count * math.log10(self.probability(*ngram))
                for ngram, count in ngram_counts.items()
            ),
        )


def assert_scores(spark, model, reference_model, texts):
    actual = sorted(
        collect_rows(
            score_documents(with_conflicting_columns(documents(spark, texts)), model)
        )
    )
    assert actual == [
        pytest.approx((doc_id, *reference_model.scores(text)))
        for doc_id, text in enumerate(texts)
    ]


sorted_int_lists = st.lists(
    st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=200
).map(sorted)


@settings(deadline=None, database=None)
@given(sorted_int_lists)
def test_elias_fano_supports_random_access_and_search(values):
    encoded = elias_fano.EliasFano(
        np.frombuffer(elias_fano.encode(np.array(values)), np.uint8)
    )
    assert encoded[np.arange(len(values))].tolist() == values
    targets = np.array([*values, *(value + 1 for value in values), 0, 2**55])
    begin, end = len(values) // 3, len(values) - 1
    indices = encoded.find(
        targets, np.full(len(targets), begin), np.full(len(targets), end)
    )
    for target, index in zip(targets, indices):
        assert (
            begin <= index < end and values[index] == target
            if target in values[begin:end]
            else index == -1
        )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 24, 1 << 16))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 10.1


@settings(deadline=None, database=None)
@given(sorted_int_lists)
def test_packed_columns_round_trip(values):
    columns = np.array([values, values[::-1], [0] * len(values)])
    assert (unpack_sorted(pack_sorted(columns)) == columns).all()


def test_conditional_probabilities_sum_to_one():
    for round_fn, tolerance in ((float, 1e-9), (as_stored, 0.05)):
        reference_model = ReferenceModel(TRAINING_TEXTS, 3, round_fn)
        for context in [
            (BEGIN,),
            ("w1", "w2"),
            ("w1", "w1"),
            ("new", "w3"),
            ("w1", "new"),
        ]:
            total = sum(
                reference_model.probability(context, word)
                for word in [*reference_model.words, "unknown"]
            )
            assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize(
    "order, bounds",
    [
        (3, {}),
        (2, {"ngrams_per_shard": 300}),
        (4, {"ngrams_per_shard": 500, "max_broadcast_words": 10}),
    ],
)
def test_scores_match_reference_model_regardless_of_sharding(spark, order, bounds):
    model = train_language_model(
        documents(spark, TRAINING_TEXTS).repartition(3), order=order, **bounds
    )
    assert_scores(
        spark,
        model,
        ReferenceModel(TRAINING_TEXTS, order),
        TRAINING_TEXTS + HELD_OUT_TEXTS,
    )


def test_reloaded_model_scores_rows_with_duplicate_ids_independently(spark, tmp_path):
    train_language_model(
        documents(spark, TRAINING_TEXTS),
        str(tmp_path / "a model"),
        ngrams_per_shard=1000,
    )
    model = LanguageModel.load(spark, str(tmp_path / "a model"))
    reference_model = ReferenceModel(TRAINING_TEXTS, 3)
    rows = [(None, "w1"), (1, "w2 w1"), (1, "w2 w1"), (1, "w3 w3 w3")]
    actual = sorted(
        collect_rows(score_documents(make_df(spark, DOCS_SCHEMA, rows), model)),
        key=lambda row: row[1],
    )
    assert actual == [
        pytest.approx((doc_id, *reference_model.scores(text))) for doc_id, text in rows
    ]
    assert score_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("training", [[], [None]])
def test_scores_match_reference_model_with_empty_vocabulary(spark, training):
    assert_scores(
        spark,
        train_language_model(documents(spark, training)),
        ReferenceModel(training, 3),
        [None, "a b"],
    )


def test_held_out_log_likelihood_exceeds_baseline(spark, sample_inputs):
    scores_df = queries.language_model_scores(spark, sample_inputs)
    totals = {
        row[0]: row[1:]
        for row in collect_rows(
            scores_df.groupBy("held_out").sum("n_tokens", "base_score", "score")
        )
    }
    assert totals[True][2] > 0.9 * totals[True][1]
    assert scores_df.first().train_tokens == totals[False][0]
