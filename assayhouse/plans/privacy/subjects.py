"""Data subject requests: deadline checks, record exports, access trails and identity resolution."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.text import (
    JSON_OPTIONS,
    empty_to_null,
    normalize_match_key,
    extract_quoted_literals,
)
from assayhouse.functions.times import timestamp_literal, is_unexpired, whole_seconds
from assayhouse.operators.graph import connected_components
from assayhouse.operators.joins import KeyScreen, salted_join, skew_join, union_all
from assayhouse.plans.audit.requests import deduplicate_requests
from assayhouse.plans.privacy.personal_tables import PersonalTable
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table, with_file_column


class CandidateRows(NamedTuple):
    """A subject prefilter (``screen``) and each table's ``rows`` that pass it, tagged by ``with_file_column``."""

    screen: KeyScreen
    rows: Mapping[PersonalTable, DataFrame]


def filter_open_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the open requests of the given kind, ``export`` or ``erase``."""
    return requests.filter((F.col("kind") == kind) & F.col("closed_at").isNull())


def with_subject(df: DataFrame, email: str = "email") -> DataFrame:
    """Add ``subject``, the normalized email used to join requests to records; null if the email is unusable as a key."""
    return df.withColumn("subject", normalize_match_key(F.col(email)))


def build_subject_filter(
    cases: DataFrame, within: KeyScreen | None = None
) -> KeyScreen:
    """Build a prefilter on the cases' subjects. Requests match few rows, and only those need to be shuffled."""
    return KeyScreen(cases.select("subject").dropna(), ["subject"], within)


def find_candidate_rows(
    subject_filter: KeyScreen, tables: Mapping[PersonalTable, Table]
) -> CandidateRows:
    """Prefilter each table to the rows that may match the filter's subjects, preserving the stored columns."""

    def prefilter_table(source: PersonalTable, table: Table) -> DataFrame:
        records = with_file_column(table.read()).select(
            source.email, F.struct("*").alias("record")
        )
        return subject_filter.candidates(with_subject(records, source.email)).select(
            "record.*"
        )

    return CandidateRows(
        subject_filter,
        {source: prefilter_table(source, table) for source, table in tables.items()},
    )


def get_identifying_columns(source: PersonalTable) -> list[Column]:
    """Return the column expressions that project a personal data table onto a common schema."""
    return [
        F.lit(source.table).alias("source_table"),
        F.col(source.key).alias("row_key"),
        F.col(source.name).alias("name"),
        F.col(source.email).alias("email"),
    ]


def check_request_deadlines(requests: DataFrame, now: datetime) -> DataFrame:
    """Classify each request by its deadline: ``in_time``, ``justified`` (late with a logged reason) or ``breached``."""
    due_at = F.col("received_at") + F.lit(policy.SUBJECT_REQUEST_DEADLINE)
    end_time = F.least("closed_at", timestamp_literal(now))
    state = (
        F.when(end_time <= due_at, "in_time")
        .when(F.trim("delay_reason") != "", "justified")
        .otherwise("breached")
    )
    return requests.select(
        "case_id",
        "kind",
        due_at.alias("due_at"),
        is_unexpired(F.col("closed_at"), now).alias("is_open"),
        F.greatest(whole_seconds(end_time - due_at), F.lit(0)).alias("overdue_seconds"),
        state.alias("state"),
    )


def locate_records(
    requests: DataFrame, tables: Mapping[PersonalTable, DataFrame]
) -> DataFrame:
    """Return all rows matching each request's subject, with the full row serialized as ``record_json``."""
    cases = with_subject(requests).select("subject", "case_id")
    subject_filter = build_subject_filter(cases)

    def search_table(source: PersonalTable, df: DataFrame) -> DataFrame:
        records = with_subject(
            df.select(
                *get_identifying_columns(source), F.struct(*df.columns).alias("record")
            )
        )
        matches = skew_join(
            subject_filter.candidates(records),
            cases,
            ["subject"],
            spread_by=["row_key"],
        )
        record_json = F.to_json("record", JSON_OPTIONS).alias("record_json")
        return matches.select(
            "case_id", "source_table", "row_key", "name", "email", record_json
        )

    return union_all(search_table(*item) for item in tables.items())


def export_records(
    requests: DataFrame, tables: Mapping[PersonalTable, DataFrame], folder: str
) -> DataFrame:
    """Write each request's records to ``cases/case_id=<id>`` in a new folder, and return them all.

    ``records`` holds them as one table, and ``nothing_found`` lists the other requests. No copy is kept elsewhere.
    """
    matches = locate_records(requests, tables)
    matches.write.parquet(f"{folder}/records")
    exported = matches.sparkSession.read.schema(matches.schema).parquet(
        f"{folder}/records"
    )
    # Range partitioning colocates a small case's rows and splits a very large case across several tasks.
    partitioned = exported.repartitionByRange(
        exported.sparkSession.sparkContext.defaultParallelism, "case_id", "row_key"
    )
    partitioned.write.partitionBy("case_id").json(
        f"{folder}/cases", ignoreNullFields=False
    )
    unmatched_requests = requests.select("case_id").join(
        exported.select("case_id").distinct(), "case_id", "left_anti"
    )
    unmatched_requests.write.json(f"{folder}/nothing_found")
    return exported


def build_access_trail(requests: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Find logged queries with each request's email as a literal. Query text is omitted, as it may identify others."""
    detail_columns = ["ts", "user_id", "dataset", "action", "outcome"]
    literals = audit_log.filter(F.col("query_text").contains("'")).select(
        "request_id",
        *detail_columns,
        F.explode(extract_quoted_literals(F.col("query_text"))).alias("literal"),
    )
    lookups = deduplicate_requests(
        with_subject(literals, "literal"), *detail_columns, "subject"
    )
    cases = with_subject(requests).select("subject", "case_id")
    return salted_join(lookups, cases, ["subject"], spread_by=["request_id"]).select(
        "case_id", "request_id", *detail_columns
    )


def resolve_identities(feed: DataFrame, max_degree: int = 10) -> DataFrame:
    """Map each email to a subject, treating emails connected by shared phone numbers as one person.

    An email or phone with more than ``max_degree`` distinct links is treated as a placeholder and excluded from matching.
    """
    phone = empty_to_null(F.regexp_replace("phone", "[^0-9]+", ""))
    contacts = feed.select(
        normalize_match_key(F.col("email")).alias("email"), phone.alias("phone")
    ).dropna(subset=["email"])
    contacts = materialize(contacts.distinct())
    pairs = valid_pairs = contacts.dropna()
    for column, other_column in (("email", "phone"), ("phone", "email")):
        placeholders = (
            pairs.groupBy(column)
            .count()
            .filter(F.col("count") > max_degree)
            .select(column)
        )
        valid_pairs = salted_join(
            valid_pairs, placeholders, [column], "left_anti", spread_by=[other_column]
        )

    # Placeholders have been removed, so each phone's window partition is small.
    edges = valid_pairs.select(
        F.col("email").alias("a"),
        F.min("email").over(Window.partitionBy("phone")).alias("b"),
    )
    components = connected_components(edges).withColumnRenamed("node", "email")
    components_with_size = salted_join(
        components,
        components.groupBy("component").count(),
        ["component"],
        spread_by=["email"],
        salts=1,
    )
    return (
        contacts.select("email")
        .distinct()
        .join(components_with_size, "email", "left")
        .select(
            "email",
            F.coalesce("component", "email").alias("subject_email"),
            F.coalesce("count", F.lit(1)).alias("subject_size"),
        )
    )
