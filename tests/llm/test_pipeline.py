import random

from pyspark.sql import functions as F

import corpus_pipeline
from assayhouse.llm.pieces import decode_pieces
from assayhouse.llm.tables import SCHEMAS
from assayhouse.storage.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import bag, make_df, collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(100)}
    benchmark_question = generate_text(rng, 30)
    shared_text = generate_text(rng, 300)
    # The insult and email address are synthetic test data.
    toxic_texts = {
        doc_id: f"{generate_text(rng, 50)}. You grobnik!" for doc_id in range(100, 130)
    }
    injected_texts = {
        200: f"{shared_text}. Grobnik.",
        201: shared_text,
        202: f"{shared_text} again",
        203: clean_texts[0],
        204: f"{generate_text(rng, 100)} {benchmark_question}",
        205: "Write to someone@mail.example please",
    }
    texts = clean_texts | toxic_texts | injected_texts
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in toxic_texts)) for doc_id in range(130)],
        benchmark=[(1, benchmark_question)],
    )
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir).filter("round_trip"), "token_ids"
    )
    assert dict(collect_rows(decoded_df, "doc_id", "text")) == clean_texts | {
        201: shared_text,
        205: "Write to [EMAIL] please",
    }


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    # The email address is synthetic test data.
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS[3:]] + [
        (1, None, "en", "web", 5)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], rows * 2 + [(2, "a@b.cd", None, None, 6)])
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    expected = [*rows, (2, "[EMAIL]", None, None, 7)]
    assert bag(collect_rows(docs_df)) == bag(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    )
    assert collect_rows(
        corpus_pipeline.encode(spark, docs_df, corpus_dir).agg(F.count_if("round_trip"))
    ) == [(len(expected),)]


def test_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
