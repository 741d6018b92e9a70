"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic score from its
cues (indicative words and stems), and the scores are combined with noisy-OR. Training uses only document-level
labels, but the sentence scores still locate the toxic content within a document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.arrays import (
    changes,
    distinct_pairs,
    build_list_array,
    offsets_to_row_indices,
)
from assayhouse.llm.common.columns import text_or_empty, temp_column_name
from assayhouse.llm.common.words import ALPHANUMERIC, get_bytes_and_offsets, split_words
from assayhouse.llm.common.workers import split_batches, map_batches, map_texts

MAX_LABELLED = 50_000
MAX_CUES = 10_000
THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6)
# A cue must meet both a minimum toxic-to-clean risk ratio and a minimum G-test statistic (p < 0.001).
_MIN_RISK_RATIO, _MIN_EVIDENCE = 4, 10.83
_FIT_STEPS, _LEARNING_RATE = 300, 0.3
# Weights are regularized towards a fraction of their cue's log risk ratio, which is smoothed with pseudocounts.
_PRIOR_SHARE, _SMOOTHING_DOCUMENTS = 0.8, 5
_PRIOR_BIAS, _PRIOR_STRENGTH = -7.0, 1.0
_TYPICAL_SENTENCES = 30
_TRAINING_CHUNK_BYTES = 4 << 20

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_UNICODE_TERMINATORS = "[…。！？]"
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
_BAG_SCHEMA = "struct<sentences bigint, mentions array<struct<sentence int, cue int>>>"
_SCORE_SCHEMA = "struct<score double, sentences array<struct<start bigint, end bigint, score double>>>"


class Sentences:
    """Sentences in a batch of texts. Each has at least one word and ends at ``.``, ``!``, ``?`` or a line break."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, _UNICODE_TERMINATORS, "."),
            _UNICODE_PUNCTUATION,
            " ",
        )
        self._data, self._text_bounds = get_bytes_and_offsets(normalized)
        self.words = split_words(normalized, ALPHANUMERIC)
        self._stops = np.append(
            np.flatnonzero(_ENDS_SENTENCE[self._data]), len(self._data)
        )

        is_start = np.zeros(len(self.words.codes) + 1, bool)
        is_start[self.words.bounds] = is_start[
            np.searchsorted(self.words.starts, self._stops)
        ] = True
        self._first_words = np.flatnonzero(is_start[:-1])
        self.bounds = np.searchsorted(self._first_words, self.words.bounds)
        self.owners = offsets_to_row_indices(self.bounds)

    def forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words lowercased, then their stems of each length (e.g. ``insu*``; null if too short)."""
        lowercased = pc.utf8_lower(self.words.distinct)
        yield lowercased
        for length in _STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(lowercased, 0, length), "*", ""
            )
            yield pc.if_else(
                pc.greater_equal(pc.utf8_length(lowercased), length), stems, None
            )

    def mentions(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs for all cue matches."""
        positions, cue_ids = [], []
        for form in self.forms():
            word_cue_ids = (
                pc.index_in(form, cues).fill_null(-1).to_numpy()[self.words.codes]
            )
            positions.append(np.flatnonzero(word_cue_ids >= 0))
            cue_ids.append(word_cue_ids[positions[-1]])
        sentence_ids = (
            np.searchsorted(self._first_words, np.concatenate(positions), "right") - 1
        )
        return distinct_pairs(sentence_ids, np.concatenate(cue_ids))

    def spans(self, sentence_ids: np.ndarray) -> list[np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        row_indices = self.owners[sentence_ids]
        starts = self.words.starts[self._first_words[sentence_ids]]
        ends = np.minimum(
            self._stops[np.searchsorted(self._stops, starts)] + 1,
            self._text_bounds[row_indices + 1],
        )
        continuation_bytes = np.flatnonzero(self._data >> 6 == 2)
        text_starts, *offsets = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (self._text_bounds[row_indices], starts, ends)
        )
        return [offset - text_starts for offset in offsets]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's toxicity log-odds are the ``bias`` plus the ``weights`` of its ``cues``.

    A cue with non-toxic uses is likely to occur by chance in a long text, so its weight is reduced by a length
    penalty: ``fading`` times the log of the text's relative length. Cues seen only in toxic documents have no penalty.
    """

    cues: pa.Array
    weights: np.ndarray
    fading: np.ndarray
    bias: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity score and flagged sentences."""
        batch = Sentences(texts)
        sentence_ids, cue_ids = batch.mentions(self.cues)
        weights = self.weights[cue_ids] - self.fading[cue_ids] * _log_length(
            np.diff(batch.bounds)[batch.owners[sentence_ids]]
        )
        # With hazard = -log(1 - p), the noisy-OR of probabilities becomes a sum of hazards.
        hazards = np.logaddexp(
            0, self.bias + np.bincount(sentence_ids, weights, len(batch.owners))
        )
        scores = _hazard_to_probability(np.bincount(batch.owners, hazards, len(texts)))

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, batch.owners, hazards)
        is_top_in_toxic_doc = (scores[batch.owners] >= THRESHOLD) & (
            hazards == max_hazards[batch.owners]
        )
        flagged = np.flatnonzero(
            is_top_in_toxic_doc | (_hazard_to_probability(hazards) >= THRESHOLD)
        )
        spans = pa.StructArray.from_arrays(
            [*batch.spans(flagged), _hazard_to_probability(hazards[flagged])],
            ["start", "end", "score"],
        )
        spans_per_doc = build_list_array(spans, batch.owners[flagged], len(texts))
        return pa.StructArray.from_arrays(
            [scores, spans_per_doc], ["score", "sentences"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = MAX_LABELLED,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model to ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    Training uses at most ``max_labelled`` labelled documents, sampled by a hash of their id. Spark selects the
    ``max_cues`` words and stems most associated with the label and reduces each document to its cue mentions;
    only those are collected for the optimizer.

    Labels with a null id or value are ignored, and a document with conflicting labels counts as toxic. Documents are
    deduplicated by id for fitting. Without examples of both classes, the model has no cues and flags nothing as toxic.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sample = F.broadcast(
        deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    examples = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sample, "doc_id"
    )

    prior = _build_prior_model(examples, max_cues)
    if not len(cues := prior.cues):
        return replace(prior, bias=-np.inf)
    bag = map_texts(
        docs.sparkSession, lambda texts: _build_bags(texts, cues), _BAG_SCHEMA, "text"
    )
    bags = (
        examples.withColumn("bag", bag)
        .groupBy("doc_id", "toxic")
        .agg(F.max("bag").alias("bag"))
    )
    return _fit(
        bags.select("doc_id", "toxic", "bag.*").toArrow().sort_by("doc_id"), prior
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column ``output_col`` with each document's ``score``, from 0 to 1, and its flagged ``sentences``.

    Each flagged sentence has ``start``, ``end`` (code points, end exclusive) and its own ``score``. A sentence is
    flagged if it scores at least 0.5, or scores highest in a document that does. Null or wordless text scores 0.
    All rows and other columns are preserved; an existing ``output_col`` is replaced. No shuffle is required.
    """
    return docs.withColumn(
        output_col, map_texts(docs.sparkSession, model.judge, _SCORE_SCHEMA, "text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    temp_col = temp_column_name("toxicity")
    return (
        score_toxicity(docs, model, temp_col)
        .filter(F.col(temp_col).score < threshold)
        .drop(temp_col)
    )


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard.astype(np.float64))


def _log_length(sentence_counts: np.ndarray) -> np.ndarray:
    return np.log(sentence_counts / _TYPICAL_SENTENCES)


def _count_words_and_stems(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each word and stem."""
    for batch in split_batches(batches, "text", _TRAINING_CHUNK_BYTES):
        sentences, is_toxic = Sentences(batch["text"]), batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        word_rows, codes = distinct_pairs(
            offsets_to_row_indices(sentences.words.bounds), sentences.words.codes
        )
        for form in sentences.forms():
            encoded = form.dictionary_encode(null_encoding="encode")
            row_indices, cue_ids = distinct_pairs(
                word_rows, encoded.indices.to_numpy()[codes]
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    cue_ids[is_toxic[row_indices] == label],
                    minlength=len(encoded.dictionary),
                )
                for label in (True, False)
            )
            yield pa.record_batch(
                {
                    "cue": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            ).drop_null()


def _build_prior_model(examples: DataFrame, max_cues: int) -> ToxicityModel:
    """Select the cues and compute each prior weight independently from that cue's document frequencies."""
    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel(
            pa.array([], pa.string()), np.zeros(0), np.zeros(0), _PRIOR_BIAS
        )
    toxic, clean = F.col("toxic"), F.col("clean")

    def g_test_term(observed: Column, class_rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.ln(observed / ((toxic + clean) * class_rate))
        ).otherwise(0)

    counts = map_batches(
        examples.select("text", "toxic"),
        _count_words_and_stems,
        "cue string, toxic bigint, clean bigint",
    )
    totals = counts.groupBy("cue").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    g_statistic = g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    is_predictive = (
        toxic / toxic_rate >= _MIN_RISK_RATIO * clean / (1 - toxic_rate)
    ) & (g_statistic >= _MIN_EVIDENCE)
    risk_ratio = (toxic / toxic_rate + _SMOOTHING_DOCUMENTS) / (
        clean / (1 - toxic_rate) + _SMOOTHING_DOCUMENTS
    )
    top_cues = (
        totals.filter(is_predictive).orderBy(g_statistic.desc(), "cue").limit(max_cues)
    )
    cue_stats = top_cues.select(
        "cue", _PRIOR_SHARE * F.ln(risk_ratio), clean / (toxic + clean)
    )
    cues, weights, clean_fraction = (
        column.combine_chunks() for column in cue_stats.toArrow().columns
    )
    return ToxicityModel(
        cues, weights.to_numpy(), clean_fraction.to_numpy(), _PRIOR_BIAS
    )


def _build_bags(texts: pa.Array, cues: pa.Array) -> pa.StructArray:
    batch = Sentences(texts)
    sentence_ids, cue_ids = batch.mentions(cues)
    row_indices = batch.owners[sentence_ids]
    fields = [
        (sentence_ids - batch.bounds[row_indices]).astype(np.int32),
        cue_ids.astype(np.int32),
    ]
    mentions = build_list_array(
        pa.StructArray.from_arrays(fields, ["sentence", "cue"]), row_indices, len(texts)
    )
    return pa.StructArray.from_arrays(
        [np.diff(batch.bounds), mentions], ["sentences", "mentions"]
    )


def _fit(bags: pa.Table, prior: ToxicityModel) -> ToxicityModel:
    """Find MAP estimates of the weights, length penalty and bias with Adam. Only the bias may be negative.

    One cue is enough to explain a toxic label, so without the prior, co-occurring cues would get no weight.
    """
    is_toxic = bags["toxic"].to_numpy()
    mention_lists = bags["mentions"].combine_chunks()
    mention_rows = pc.list_parent_indices(mention_lists).to_numpy()
    sentence_positions, cue_ids = (
        field.to_numpy() for field in mention_lists.flatten().flatten()
    )
    is_new_sentence = changes(mention_rows, sentence_positions)
    sentence_ids = np.cumsum(is_new_sentence) - 1
    sentence_rows = mention_rows[is_new_sentence]
    # Sentences without a cue all have the same score, so only their count is needed.
    no_cue_counts = bags["sentences"].to_numpy() - np.bincount(
        sentence_rows, minlength=len(bags)
    )
    length_penalties = prior.fading[cue_ids] * _log_length(
        bags["sentences"].to_numpy()[mention_rows]
    )

    def compute_gradient(
        weights: np.ndarray, penalty_scale: float, bias: float
    ) -> np.ndarray:
        hazards = np.logaddexp(
            0,
            bias
            + np.bincount(
                sentence_ids, weights[cue_ids] - penalty_scale * length_penalties
            ),
        )
        no_cue_hazard = np.logaddexp(0, bias)
        totals = (
            np.bincount(sentence_rows, hazards, len(bags))
            + no_cue_counts * no_cue_hazard
        )
        grad_total = np.where(is_toxic, -1 / np.expm1(totals.clip(1e-12, 50)), 1)
        grad_logit = grad_total[sentence_rows] * _hazard_to_probability(hazards)
        grad_bias = grad_logit.sum() + (
            grad_total * no_cue_counts
        ).sum() * _hazard_to_probability(no_cue_hazard)
        grad_mention = grad_logit[sentence_ids]
        return np.append(
            np.bincount(cue_ids, grad_mention, len(weights)),
            [-(grad_mention * length_penalties).sum(), grad_bias],
        )

    prior_mean = np.append(prior.weights, [1, prior.bias])
    parameters = prior_mean.copy()
    mean = 0
    variance = 0
    for step in range(_FIT_STEPS):
        grad = compute_gradient(parameters[:-2], *parameters[-2:]) + _PRIOR_STRENGTH * (
            parameters - prior_mean
        )
        mean = 0.8 * mean + 0.2 * grad
        variance = 0.95 * variance + 0.05 * grad**2
        parameters -= (
            _LEARNING_RATE * (1 - step / _FIT_STEPS) * mean / (np.sqrt(variance) + 1e-9)
        )
        parameters[:-1] = parameters[:-1].clip(0)
    return ToxicityModel(
        prior.cues,
        parameters[:-2],
        parameters[-2] * prior.fading,
        float(parameters[-1]),
    )
