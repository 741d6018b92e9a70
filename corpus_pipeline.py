"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Null text is
handled like an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm import queries
from assayhouse.llm.common.columns import temp_column_name
from assayhouse.llm.decontamination import drop_contaminated
from assayhouse.llm.near_duplicates import drop_near_duplicates
from assayhouse.llm.personal_data import redact_personal_data
from assayhouse.llm.tables import read_table
from assayhouse.llm.toxicity import drop_toxic
from assayhouse.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the ``labels`` table."""
    return drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` where the text changed."""
    original_col = temp_column_name("original")
    masked_df = redact_personal_data(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        masked_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else masked_df
    ).drop(original_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, SentencePiece token IDs, token count and round-trip check result."""
    return queries.tokenize_with_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
