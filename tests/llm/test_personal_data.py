"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from assayhouse.llm import queries
from assayhouse.llm.personal_data import (
    bootstrap,
    find_mentions,
    find_personal_data,
    redact,
    redact_personal_data,
    find_seed_spans,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import bag, make_df, read_input_rows, get_physical_plan, collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_training_texts():
    """Return texts that require multiple bootstrap iterations.

    The ``ring me on`` pattern is learned from the seeds. The ``fax is`` pattern is learned
    only from the local phone numbers that the first pattern matches.
    """
    return [
        *(f"Ring me on +1 202 555 01{i:02d}" for i in range(60)),
        *(f"Ring me on 555-01{i:02d}" for i in range(15)),
        *(f"Our fax is 555-01{i:02d}" for i in range(15)),
        *(f"Order number {10_000 + i}" for i in range(40)),
        "Order number 10.0.0.1",
        "é😀 My fax is 0199/4242, order number 77777",
        "No context at all: 0199/4242",
    ]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "4111 1111 1111 1111",
        "1.2.3.",
        "255",
        "256",
        "007",
        "a@b.c",
        "+1",
        "(202) 555-0100",
        *"._@-+ 1é😀\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3000)
    ] + ["a@b.c_d@e.f", None]
    actual = collect_rows(
        documents(spark, texts).select(find_seed_spans("text").alias("spans"))
    )
    assert [
        [tuple(span.values())[:3] for span in spans] for (spans,) in actual
    ] == list(map(plain_spans, texts))


def test_redaction_handles_long_runs_and_many_matches(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c" * 20_000,
    ]
    spans_df = documents(spark, texts).withColumn("spans", find_seed_spans("text"))
    assert collect_rows(
        spans_df.select(redact(F.col("text"), F.col("spans")).alias("text"))
    ) == [(text,) for text in [*texts[:3], "[EMAIL]", "é [EMAIL]" * 20_000]]


def test_bootstrap_propagates_seed_confidence_across_iterations(spark):
    result = bootstrap(find_mentions(documents(spark, make_training_texts())))
    patterns = {
        pattern: (kind, confidence)
        for pattern, kind, confidence in collect_rows(result.patterns)
    }
    assert set(patterns) == {"on _", "me on _", "is _", "fax is _"}
    assert ("phone", 1) > patterns["me on _"] > patterns["fax is _"] > ("phone", 0.65)
    assert {value for (value,) in collect_rows(result.identifiers, "value")} == {
        "0199/4242",
        *(f"555-01{i:02d}" for i in range(15)),
    }


def test_redacts_discovered_and_overlapping_spans_in_edge_case_rows(spark):
    rows = [(None, "\ufeffto +4111111111111111@a.bc\ufeff!")] * 2 + [
        (1, text) for text in EDGE_CASE_TEXTS + make_training_texts()
    ]
    redacted_df = redact_personal_data(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    )
    text_counts = bag(collect_rows(redacted_df, "text"))
    assert text_counts.total() == len(rows) and redacted_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    assert (
        text_counts["\ufeffto [EMAIL]\ufeff!",] == 2
        and text_counts["Ring me on [PHONE]",] == 75
    )
    for text in [
        "é😀 My fax is [PHONE], order number 77777",
        "No context at all: [PHONE]",
        *EDGE_CASE_TEXTS,
    ]:
        assert text_counts[text,] == 1
    assert "Python" not in get_physical_plan(redacted_df)


def test_learns_new_pii_kind_from_custom_seeds_and_ignores_duplicate_mentions(spark):
    texts = (
        [f"patient PX-{i}00" for i in range(9)]
        + ["mail a@b.cd"] * 50
        + ["mail X-12345"]
    )
    seeds_df = make_df(
        spark, "value string, kind string", [(f"PX-{i}00", "patient") for i in range(8)]
    )
    spans_df = find_personal_data(documents(spark, texts), seeds_df).select(
        "doc_id", F.inline("spans")
    )
    assert sorted(
        collect_rows(
            spans_df.filter("kind != 'email'"), "doc_id", "kind", "start", "end"
        )
    ) == [(doc_id, "patient", 8, 14) for doc_id in range(9)]


def test_sample_document_spans_match_reference_regexes(spark, sample_inputs):
    results_by_doc_id = {
        row[0]: row[1:]
        for row in collect_rows(queries.personal_data_spans(spark, sample_inputs))
    }
    for row in read_input_rows(sample_inputs, "documents"):
        expected_spans = plain_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        *counts, digest, all_spans = results_by_doc_id[row["doc_id"]]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(
            ",".join(serialized_spans).encode()
        ).hexdigest() and set(serialized_spans) <= set(all_spans.split(","))
