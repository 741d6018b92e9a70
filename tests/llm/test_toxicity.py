import random

import numpy as np
import pyarrow as pa
import pytest

from assayhouse.llm import queries
from assayhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, read_input_rows, get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# These insults are synthetic test data.
INSULTS = ["grobnik", "flarper", "snudge"]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(2, 30))]
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def verdicts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, texts), model)
    return [
        prediction
        for _, prediction in sorted(collect_rows(scored_df, "doc_id", "toxicity"))
    ]


def test_identifies_toxic_sentences_from_document_level_labels(spark, model):
    text = "Café 😀 w1 w2.\nW3 “GROBNIK”, w4! W5 w6? W7 snudges"
    (prediction,) = verdicts(spark, model, [text])
    assert [text[span["start"] : span["end"]] for span in prediction["sentences"]] == [
        "W3 “GROBNIK”, w4!",
        "W7 snudges",
    ]
    assert prediction["score"] > 0.9


def test_detects_insult_at_end_of_long_text(spark, model):
    clean_text = ". ".join(
        generate_text(random.Random(seed), 10) for seed in range(1000)
    )
    clean_prediction, toxic_prediction = verdicts(
        spark, model, [clean_text, clean_text + ". flarper"]
    )
    assert clean_prediction["score"] < 0.5 <= toxic_prediction["score"]


def test_sentence_scores_combine_by_noisy_or():
    weak_model = ToxicityModel(
        pa.array(["meh"]), np.array([50 + np.log(0.3 / 0.7)]), np.zeros(1), -50.0
    )
    one_sentence_prediction, two_sentence_prediction = weak_model.judge(
        pa.array(["meh meh. fine", "meh. fine. meh"])
    ).to_pylist()
    assert (one_sentence_prediction["score"], one_sentence_prediction["sentences"]) == (
        pytest.approx(0.3),
        [],
    )
    assert two_sentence_prediction["score"] == pytest.approx(1 - 0.7**2) and [
        span["start"] for span in two_sentence_prediction["sentences"]
    ] == [0, 11]


def test_texts_without_words_score_zero(spark, model):
    scores = [
        prediction["score"] for prediction in verdicts(spark, model, EDGE_CASE_TEXTS)
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.5 for score in scores)
    assert verdicts(spark, model, [None]) == [{"score": 0, "sentences": []}]


def test_drop_toxic_preserves_duplicates_and_extra_columns_without_shuffle(
    spark, model
):
    filtered_df = drop_toxic(
        with_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, [(1, "w1"), (1, "w1"), (None, "snudge")])
        ),
        model,
    )
    assert (
        collect_rows(filtered_df)
        == [(1, "w1", *["mine"] * len(CONFLICTING_COLUMNS))] * 2
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_model_trained_on_empty_or_single_class_labels_scores_zero(spark, labels):
    degenerate_model = train_toxicity(
        documents(spark, ["snudge"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert verdicts(spark, degenerate_model, ["snudge"]) == [
        {"score": 0, "sentences": []}
    ]


def test_held_out_accuracy(spark, larger_inputs):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(larger_inputs, "labels")
    }
    predictions = collect_rows(
        queries.toxicity_scores(spark, larger_inputs).filter("held_out"),
        "doc_id",
        "predicted",
    )
    recall_by_label = {
        label: np.mean(
            [
                predicted == label
                for doc_id, predicted in predictions
                if labels.get(doc_id) == label
            ]
        )
        for label in (0, 1)
    }
    assert recall_by_label[0] >= 0.99 and recall_by_label[1] >= 0.9
