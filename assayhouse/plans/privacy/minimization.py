"""Pseudonymization, k-anonymization and re-identification risk metrics."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.hashing import make_hmac_hasher
from assayhouse.functions.logic import null_to_zero
from assayhouse.functions.text import normalize_match_key
from assayhouse.operators.dedup import last_per_key
from assayhouse.operators.joins import salted_join, union_all
from assayhouse.storage.scratch import materialize


class AnonymizationResult(NamedTuple):
    """Anonymized rows and the number of suppressed subjects."""

    rows: DataFrame
    suppressed: int


def tokenize(df: DataFrame, token_columns: Mapping[str, str], secret: str) -> DataFrame:
    """Replace each column in ``token_columns`` with an HMAC of its lowercased value, under the mapped name.

    Tokens are deterministic across tables and runs, so they still work as join keys.
    """
    hasher = make_hmac_hasher(df.sparkSession, secret)
    return df.withColumns(
        {name: hasher(F.lower(name)) for name in token_columns}
    ).withColumnsRenamed(dict(token_columns))


def get_latest_per_subject(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``record_id`` and the given columns from the latest record for each subject."""
    records = feed.select(
        normalize_match_key(F.col("email")).alias("subject"), "record_id", *columns
    ).dropna(subset=["subject"])
    return last_per_key(records, ["subject"], ["record_id"]).drop("subject")


def k_anonymize(
    subjects: DataFrame,
    row_id: str,
    quasi_ids: Mapping[str, Column],
    passthrough_columns: Sequence[str],
    k: int = policy.MIN_GROUP_SIZE,
) -> AnonymizationResult:
    """Return the generalized ``quasi_ids`` and ``passthrough_columns``, suppressing quasi-ID groups smaller than ``k``."""
    group_key = F.struct(*(value.alias(name) for name, value in quasi_ids.items()))
    generalized = materialize(
        subjects.select(row_id, group_key.alias("group"), *passthrough_columns)
    )
    group_sizes = generalized.groupBy("group").agg(F.count("*").alias("group_size"))
    meets_min_size = F.col("group_size") >= k
    anonymized = salted_join(
        generalized, group_sizes.filter(meets_min_size), ["group"], spread_by=[row_id]
    )
    suppressed_count = (
        group_sizes.filter(~meets_min_size)
        .agg(null_to_zero(F.sum("group_size")))
        .first()[0]
    )
    return AnonymizationResult(
        anonymized.select("group.*", *passthrough_columns, "group_size"),
        suppressed_count,
    )


def generalize_stepwise(
    subjects: DataFrame, steps: Sequence[Sequence[int]], k: int = policy.MIN_GROUP_SIZE
) -> DataFrame:
    """Progressively truncate string columns, emitting each group as soon as it has at least ``k`` subjects.

    Each step specifies a prefix length per column. It re-aggregates the previous step's undersized groups
    rather than the original rows, so prefix lengths must never increase.
    """
    if any(
        next_len > prev_len
        for prev_step, next_step in zip(steps, steps[1:])
        for prev_len, next_len in zip(prev_step, next_step)
    ):
        raise ValueError("a step cannot keep more characters than the one before")
    remaining = subjects.fillna("").withColumn("subjects", F.lit(1))
    anonymized_dfs = []
    for step, lengths in enumerate(steps):
        prefixes = [
            F.substring(name, 1, length).alias(name)
            for name, length in zip(subjects.columns, lengths)
        ]
        groups = remaining.groupBy(*prefixes).agg(F.sum("subjects").alias("subjects"))
        anonymized_dfs.append(
            groups.filter(F.col("subjects") >= k).select(F.lit(step).alias("step"), "*")
        )
        remaining = groups.filter(F.col("subjects") < k)
    return union_all(anonymized_dfs)


def measure_reidentification_risk(
    subjects: DataFrame, quasi_ids: Sequence[str], k: int = policy.MIN_GROUP_SIZE
) -> DataFrame:
    """For each quasi-identifier combination, count unique subjects and those in equivalence classes smaller than ``k``."""
    subsets = [
        subset
        for size in range(1, len(quasi_ids) + 1)
        for subset in combinations(quasi_ids, size)
    ]
    projections = [
        F.struct(
            F.lit("+".join(subset)).alias("quasi_ids"),
            *(
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in quasi_ids
            ),
        )
        for subset in subsets
    ]
    size = F.col("size")
    exploded = subjects.select(F.inline(F.array(*projections)))
    class_sizes = exploded.groupBy("quasi_ids", *quasi_ids).agg(
        F.count("*").alias("size")
    )
    labels = F.lit(["+".join(subset) for subset in subsets])
    zero_counts = subjects.sparkSession.range(1).select(F.explode(labels), F.lit(0))
    return (
        class_sizes.select("quasi_ids", size)
        .union(zero_counts)
        .groupBy("quasi_ids")
        .agg(
            F.sum(size).alias("subjects"),
            F.count_if(size > 0).alias("classes"),
            F.count_if(size == 1).alias("unique_subjects"),
            F.sum(F.when(size < k, size).otherwise(0)).alias("exposed_subjects"),
        )
    )
