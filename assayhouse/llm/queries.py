"""Queries that apply the corpus operators to an input folder, each taking ``(spark, folder)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm import (
    decontamination,
    near_duplicates,
    personal_data,
    toxicity,
    url_rules,
)
from assayhouse.llm.html import extract_main_text
from assayhouse.llm.language_model import score_documents, train_language_model
from assayhouse.llm.pieces import encode_pieces
from assayhouse.llm.tables import read_table
from assayhouse.llm.url_rules import ALLOW, BLOCK

FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def held_out(fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % FOLDS)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the test fold."""
    labels = read_table(spark, folder, "labels").filter(~held_out(TOXICITY_TEST_FOLD))
    return toxicity.train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label at a 0.5 threshold, and flagged sentences."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    predicted = (
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        held_out(TOXICITY_TEST_FOLD),
        "toxicity.score",
        predicted,
        "toxicity.sentences",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.counts.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return near_duplicates.jaccard_classes(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokenize_with_round_trip(read_table(spark, folder, "documents"))


def tokenize_with_round_trip(docs: DataFrame) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and round_trip for each document."""
    return encode_pieces(docs).select(
        "doc_id",
        F.col("pieces.ids").alias("token_ids"),
        F.size("pieces.ids").cast("bigint").alias("n_tokens"),
        F.col("pieces.lossless").alias("round_trip"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    return url_rules.apply_url_rules(
        read_table(spark, folder, "pages"),
        url_rules.create_rule_table(spark, URL_RULES),
    ).drop("url")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII, plus all validated and discovered spans."""
    kinds = [kind.name for kind in personal_data.SEED_KINDS]

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    detections = personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    )
    sorted_spans = personal_data.sort_spans(
        F.col("spans"), lambda span: F.array_position(F.lit(kinds), span.kind)
    )
    validated_spans = F.filter("spans", lambda span: span.confidence == 1)
    return detections.select("doc_id", sorted_spans.alias("spans")).select(
        "doc_id",
        *map(count_validated, kinds),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 13-gram benchmark overlap: words covered, items matched and a contamination flag."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "contamination.n_words",
        F.size("contamination.hit_words").cast("bigint").alias("n_hit"),
        F.size("contamination.item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.item_ids", ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )
