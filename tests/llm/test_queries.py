import pytest

from assayhouse.llm import queries
from assayhouse.plans import expected_sql
from tests.llm.support import run_sql, write_corpus
from tests.support import bag, collect_rows

QUERIES = [
    queries.toxicity_scores,
    queries.page_texts,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.piece_ids,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("query", list(filter(expected_sql, QUERIES)))
def test_query_matches_reference_sql(spark, sample_inputs, query):
    result_df = query(spark, sample_inputs)
    expected_columns, expected_rows = run_sql(sample_inputs, expected_sql(query))
    assert (result_df.columns, bag(collect_rows(result_df))) == (
        expected_columns,
        bag(expected_rows),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []
