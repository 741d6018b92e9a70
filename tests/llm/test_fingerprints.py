import random

import pytest
from pyspark.sql import functions as F

from assayhouse.llm import fingerprints
from assayhouse.llm.fingerprints import (
    containment,
    estimate_distinct_shingles,
    resemblance,
    sketch,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, get_physical_plan, collect_rows


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def estimate_similarity(spark, pairs):
    sketches_df = make_df(spark, "a string, b string", pairs).select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    result_df = sketches_df.select(
        resemblance("a", "b"), containment("a", "b"), estimate_distinct_shingles("a")
    )
    assert "Python" not in get_physical_plan(result_df)
    return collect_rows(result_df.toDF("resemblance", "containment", "distinct"))


def exact_similarity(left, right):
    left, right = shingles(left), shingles(right)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g", "A  b\nc d e f x"),
        ("a b", "a b"),
        ("a b", "a b c"),
        ("a b c d e " * 9, "a b c d e"),
    ]
    assert estimate_similarity(spark, pairs) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_within_sampling_error(spark):
    rng = random.Random(2)
    shared_passages = [generate_text(rng, 3000 * tenths // 10) for tenths in range(11)]
    pairs = [
        (
            f"{generate_text(rng, 1000)} {passage}",
            f"{passage} {generate_text(rng, 2000)}",
        )
        for passage in shared_passages
    ]
    for (resemblance_estimate, containment_estimate, distinct_estimate), pair in zip(
        estimate_similarity(spark, pairs), pairs
    ):
        assert (resemblance_estimate, containment_estimate) == pytest.approx(
            exact_similarity(*pair)[:2], abs=0.13
        )
        assert distinct_estimate == pytest.approx(exact_similarity(*pair)[2], rel=0.3)


def test_empty_texts(spark):
    pairs = [(None, " "), ("", "word"), ("word", None)]
    assert estimate_similarity(spark, pairs) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(random.Random(3), 5004).split()
    chunks = [
        ("book", " ".join(words[start : start + 504])) for start in range(0, 5000, 500)
    ]
    sketches_df = make_df(
        spark, "hash string, text string", chunks * 2 + [(None, None)]
    ).withColumn("sketch", sketch("text"))
    ((full_sketch,),) = collect_rows(
        documents(spark, [" ".join(words)]).select(sketch("text"))
    )
    assert dict(
        collect_rows(fingerprints.merge_sketches_by_key(sketches_df, ["hash"]))
    ) == {"book": full_sketch, None: []}
    assert (
        full_sketch == sorted(set(full_sketch))
        and len(full_sketch) == fingerprints.SKETCH_SIZE
    )

    chunk_pair_df = make_df(
        spark, "a string, b string", [(" ".join(words[:2004]), " ".join(words[2000:]))]
    )
    assert collect_rows(
        chunk_pair_df.select(fingerprints.merge(sketch("a"), sketch("b"), F.lit(None)))
    ) == [(full_sketch,)]


def test_sketch_round_trips_through_fingerprint(spark):
    sketches_df = documents(spark, EDGE_CASE_TEXTS).select(
        sketch("text").alias("sketch")
    )
    restored_sketch = fingerprints.from_fingerprint(
        fingerprints.to_fingerprint("sketch")
    )
    assert collect_rows(
        sketches_df.select(F.size("sketch"), restored_sketch == F.col("sketch"))
    ) == [(size, True) for size in (0, 0, 0, 1, 2, 1, 1)]
