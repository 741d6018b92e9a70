import random
import re

import numpy as np
import pytest

from assayhouse.llm.decontamination import (
    MAX_INDEX_BYTES,
    WuManber,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, make_df, get_physical_plan, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text)))


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    item_ids_by_ngram = {}
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        for start in range(max(1, len(item_words) - 12)):
            item_ids_by_ngram.setdefault(item_words[start : start + 13], set()).add(
                item_id
            )
    for width in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if words[start : start + width] in item_ids_by_ngram:
                matched_positions.update(range(start, start + width))
                matched_item_ids.update(
                    item_ids_by_ngram[words[start : start + width]] - {None}
                )
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids)),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 1500])
def test_contamination_matches_brute_force(spark, max_index_bytes):
    rng = random.Random(9)
    items = [
        (item_id, generate_text(rng, size, 50))
        for item_id, size in enumerate([2, 3, 4, 7, 12, 13, 14, *[40] * 14])
    ]
    items += [
        (100, items[8][1]),
        (8, items[9][1]),
        items[9],
        (None, "Only"),
        (5, None),
        (6, "?!"),
        (7, "ab " * 20),
    ]

    def sample_benchmark_excerpt():
        words = (rng.choice(items)[1] or "").upper().split()
        return rng.choice([" ", ",\n", "_"]).join(
            words[rng.choice([0, 0, 5]) : rng.choice([12, 18, 99])]
        )

    def generate_passage():
        return rng.choice(
            [sample_benchmark_excerpt(), generate_text(rng, rng.randint(0, 300), 50)]
        )

    texts = [" ".join(generate_passage() for _ in range(4)) for _ in range(200)]
    item_words = items[5][1].split()
    texts += [
        " ".join(item_words[:6]),
        " ".join(item_words[6:]),
        "only" + " x" * 19,
        "only" + " x" * 20,
        *EDGE_CASE_TEXTS,
    ]
    marked_df = mark_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        max_index_bytes=max_index_bytes,
    )
    assert sorted(collect_rows(marked_df, "doc_id", "contamination.*")) == [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_shift_table_skips_most_positions_in_clean_text():
    patterns, text = np.split(
        np.random.default_rng(0).integers(0, 1000, 101_000), [1000]
    )
    assert len(WuManber(patterns, np.arange(12, 1000), 13).stops(text)) < 200


def test_drop_contaminated_preserves_duplicates_and_extra_columns_without_shuffle(
    spark,
):
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*clean_rows, (1, "The answer!")])
    )
    filtered_df = drop_contaminated(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "the answer")])
    )
    assert bag(collect_rows(filtered_df)) == bag(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in clean_rows
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, ITEMS_SCHEMA, [])
    ).count() == len(EDGE_CASE_TEXTS)
