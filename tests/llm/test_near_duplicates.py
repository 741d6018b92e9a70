import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayhouse.llm import near_duplicates, queries
from assayhouse.llm.common import joins
from assayhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_classes,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import bag, make_df, read_input_rows, collect_rows


def brute_force_near_duplicates(rows, threshold=Fraction(4, 5), shingle_size=5):
    def get_shingles(words):
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        }

    shingle_sets = {
        doc_id: set(map(hash, get_shingles(split_on_whitespace(text))))
        for doc_id, text in rows
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap * threshold.denominator >= threshold.numerator * (
            len(left) + len(right) - overlap
        )

    neighbors = {
        doc_id: [
            other_id
            for other_id in shingle_sets
            if is_similar(shingles, shingle_sets[other_id])
        ]
        for doc_id, shingles in shingle_sets.items()
    }
    labels, previous_labels = {doc_id: doc_id for doc_id in shingle_sets}, None
    while labels != previous_labels:
        previous_labels, labels = labels, {
            doc_id: min(labels[other_id] for other_id in neighbors[doc_id])
            for doc_id in shingle_sets
        }
    min_id_by_text = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    return sorted(
        (doc_id, labels[doc_id], len(neighbors[doc_id]) - 1, min_id_by_text[text or ""])
        for doc_id, text in rows
    )


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return " ".join(words)


def corpus():
    """Return test texts for near-duplicate detection.

    Includes exact duplicates, variants on both sides of the threshold, a transitive chain,
    texts that share a passage, and a pair with a Jaccard similarity of exactly 0.8.
    """
    rng = random.Random(4)
    base_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 60)
    chain_words = [f"u{i}" for i in range(400)]
    return [
        *[base_text] * 40,
        *(edited(rng, base_text, rng.randint(1, 4)) for _ in range(120)),
        *(
            " ".join(chain_words[start : start + 104])
            for start in reversed(range(0, 290, 10))
        ),
        *(f"{generate_text(rng, 30)} {shared_passage}" for _ in range(60)),
        "a b c d e f g h i",
        "A b  c d e f g h",
        "a b c d e f g",
        *EDGE_CASE_TEXTS,
    ]


def test_clusters_and_neighbor_counts_match_brute_force(spark):
    texts = corpus()
    assert sorted(
        collect_rows(jaccard_classes(documents(spark, texts)))
    ) == brute_force_near_duplicates(list(enumerate(texts)))


def test_matches_brute_force_with_small_tiles_shuffle_joins_and_custom_config(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    texts = corpus()
    result_df = jaccard_classes(
        documents(spark, texts), SimilarityConfig(0.9, shingle_words=3), block_texts=16
    )
    assert sorted(collect_rows(result_df)) == brute_force_near_duplicates(
        list(enumerate(texts)), Fraction(9, 10), 3
    )


def test_sample_document_clusters_match_brute_force(spark, sample_inputs):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(sample_inputs, "documents")
    ]
    assert sorted(
        collect_rows(queries.near_duplicate_classes(spark, sample_inputs))
    ) == brute_force_near_duplicates(rows)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (0, 10, 16, 20):
        density = grid**matches * (1 - grid) ** (20 - matches)
        assert SimilarityConfig().posterior(20)[matches] == pytest.approx(
            density[grid > 0.8].sum() / density.sum(), rel=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    rng, config = random.Random(5), SimilarityConfig()
    base_text = generate_text(rng, 500)
    texts = pa.array(
        [
            base_text,
            *(edited(rng, base_text, n_edits) for n_edits in [10] * 50 + [70] * 50),
        ]
    )
    bands = config.signatures(texts).flatten().to_numpy().reshape(len(texts), -1).T
    assert config.prune(bands, np.zeros(100, int), np.arange(1, 101))[
        1
    ].tolist() == list(range(1, 51))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sets(st.integers(0, 5), min_size=1), min_size=1, max_size=7),
        min_size=1,
        max_size=4,
    )
)
def test_delta_encoding_preserves_symmetric_differences_within_tile(tiles):
    shingle_sets = [shingle_set for tile in tiles for shingle_set in tile]
    tile_offsets = np.cumsum([0, *map(len, tiles)])
    row_indices, shingles = np.array(
        [
            (row, shingle)
            for row, shingle_set in enumerate(shingle_sets)
            for shingle in sorted(shingle_set)
        ]
    ).T
    with patch.object(near_duplicates, "_CROWD_TEXTS", 3):
        delta_rows, deltas = near_duplicates._delta_encode_shingles(
            row_indices, shingles, tile_offsets
        )
    assert len(delta_rows) <= len(row_indices) and delta_rows.tolist() == sorted(
        delta_rows
    )
    for start, end in zip(tile_offsets, tile_offsets[1:]):
        for left, right in combinations(range(start, end), 2):
            assert (
                set(deltas[delta_rows == left]) ^ set(deltas[delta_rows == right])
                == shingle_sets[left] ^ shingle_sets[right]
            )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (
        generate_text(random.Random(seed), 100) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (None, text_d),
    ]
    rows += [(9, None), (10, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    )
    expected = [
        (3, text_a + " more"),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (9, None),
    ]
    assert bag(collect_rows(deduplicated_df)) == bag(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    )
