"""Erase data subjects from tables and landing files, and verify that their data has not reappeared."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.concurrency import run_concurrently
from assayhouse.functions.logic import null_to_zero
from assayhouse.operators.csv_records import with_fields
from assayhouse.operators.joins import KeyScreen, salted_join, skew_join, union_all
from assayhouse.operators.merge import append_missing_rows, last_key
from assayhouse.operators.ordering import running
from assayhouse.plans.privacy.personal_tables import PersonalTable
from assayhouse.plans.privacy.subjects import (
    CandidateRows,
    build_subject_filter,
    with_subject,
)
from assayhouse.sources import landing
from assayhouse.storage import filesystem
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.suppression import suppress_subjects
from assayhouse.storage.tables import FILE_COLUMN, Table, with_file_column

logger = logging.getLogger(__name__)

ERASURE_REPORT_TABLE = "governance.erasure_report"
STARTED = "started"
INCOMPLETE = "incomplete"
COMPLETE = "complete"


@scratch_scope()
def erase_subjects(
    requests: DataFrame,
    tables: Mapping[PersonalTable, Table],
    suppression: Table,
    report: Table,
    shortlist: CandidateRows | None = None,
) -> list[str]:
    """Delete the requests' subjects from the stored tables. A restarted run resumes with the remaining tables.

    First adds the subjects to the suppression list and records the number of rows to delete per request and table
    in ``report``. Then rewrites the affected files without those rows, processing tables concurrently.

    Superseded files written by this run are deleted, and the paths of any others are returned. While a table has
    such files, its report entries have the ``state`` "incomplete". Once the storage owner has deleted them, the
    next erasure marks the entries "complete".

    With a ``shortlist``, a table is read only to rewrite its files. The shortlist must reflect the current state of
    the tables, and its subject filter must cover at least these requests.
    """
    suppress_subjects(requests, suppression)
    if not tables:
        return []
    cases = with_subject(requests).select("case_id", "subject")
    subjects = materialize(cases.select("subject").distinct())
    subject_filter = build_subject_filter(
        subjects, within=shortlist.screen if shortlist else None
    ).store()
    rows_by_table = (
        shortlist.rows
        if shortlist
        else {
            source: with_file_column(table.read()) for source, table in tables.items()
        }
    )
    matches = _find_rows(subjects, subject_filter, rows_by_table, FILE_COLUMN)
    match_counts = materialize(
        matches.groupBy("subject", "source_table", FILE_COLUMN).count()
    )
    entries = _count_per_case(cases, tables, match_counts, "deleted_rows").withColumn(
        "state", F.lit(STARTED)
    )
    append_missing_rows(report, entries, ["case_id", "source_table"])
    affected_files = (
        match_counts.select("source_table", FILE_COLUMN).distinct().collect()
    )

    def erase_from_table(source: PersonalTable, table: Table) -> tuple[str, list[str]]:
        file_names = [
            row[FILE_COLUMN]
            for row in affected_files
            if row.source_table == source.table
        ]
        if files := table.files_of(file_names):
            df = table.read_parts(files)
            rows_to_check = (
                shortlist.rows[source]
                .filter(F.col(FILE_COLUMN).isin(file_names))
                .drop(FILE_COLUMN)
                if shortlist
                else df
            )
            candidates = subject_filter.candidates(
                with_subject(rows_to_check, source.email)
            )
            false_positives = _join_subjects(source, candidates, subjects, "left_anti")
            retained = (
                subject_filter.ruled_out(with_subject(df, source.email))
                .unionByName(false_positives)
                .drop("subject")
            )
            metadata = (
                {"last_key": last_key(table, source.key)} if source.issues_keys else {}
            )
            table.replace_parts(table.write(retained, admitted=True), files, **metadata)
        return source.table, table.discard_superseded()

    undeleted_files = dict(
        run_concurrently(
            report.spark, (partial(erase_from_table, *item) for item in tables.items())
        )
    )
    _update_erasure_states(report, cases, undeleted_files)
    if paths := [
        path for table_paths in undeleted_files.values() for path in table_paths
    ]:
        logger.warning(
            "the erasure is incomplete until these, which this run did not write, are gone: %s",
            paths,
        )
    return paths


def count_rows(
    requests: DataFrame,
    tables: Mapping[PersonalTable, DataFrame],
    name: str,
    subject_filter: KeyScreen | None = None,
) -> DataFrame:
    """Count the subject's rows per ``case_id`` and ``source_table``, with ``name`` as the output column.

    If no ``subject_filter`` is given, one is built for these subjects.
    """
    cases = with_subject(requests).select("case_id", "subject")
    matches = _find_rows(
        cases.select("subject").distinct(),
        subject_filter or build_subject_filter(cases),
        tables,
    )
    return _count_per_case(
        cases, tables, matches.groupBy("subject", "source_table").count(), name
    )


@scratch_scope()
def erase_from_files(
    requests: DataFrame, source_folder: str, target_folder: str
) -> DataFrame:
    """Copy a landing folder to a new folder, omitting the records of the requests' subjects.

    Unaffected files are copied byte for byte. In affected files, the header and the remaining records are
    preserved verbatim. Returns the affected files with their ``erased_records`` and ``kept_records`` counts.
    """
    spark = requests.sparkSession
    if filesystem.exists(spark, target_folder):
        raise FileExistsError(target_folder)
    subjects = (
        with_subject(requests).select("subject", F.lit(True).alias("listed")).distinct()
    )

    def read_and_flag_records(path_filter: Column | None) -> DataFrame:
        records = with_fields(
            landing.read_records(spark, source_folder, ["email"], wanted=path_filter),
            ["email"],
        )
        return salted_join(
            with_subject(records),
            subjects,
            ["subject"],
            "left",
            spread_by=["path", "position"],
        )

    is_record = F.col("position") > 0
    should_erase = is_record & F.col("listed").isNotNull()
    counts = F.count_if(should_erase).alias("erased_records"), F.count_if(
        is_record & ~should_erase
    ).alias("kept_records")
    counts_per_file = (
        read_and_flag_records(None).groupBy("path", "file_id").agg(*counts)
    )
    affected_files = materialize(
        counts_per_file.filter(F.col("erased_records") > 0), scoped=False
    )

    unaffected_files = landing.list_paths(spark, source_folder).join(
        affected_files, "path", "left_anti"
    )
    landing.copy_files(unaffected_files, source_folder, target_folder)
    retained = read_and_flag_records(
        landing.build_path_filter(affected_files, source_folder)
    ).filter(~should_erase)
    landing.write_records(
        salted_join(
            retained, affected_files, ["path"], "left_semi", spread_by=["position"]
        ),
        target_folder,
    )
    return affected_files


def verify_erasures(
    requests: DataFrame, tables: Mapping[PersonalTable, DataFrame]
) -> DataFrame:
    """Count the subject's rows that were missed or later re-ingested, per closed erasure request and table."""
    closed_requests = requests.filter(
        (F.col("kind") == "erase") & F.col("closed_at").isNotNull()
    )
    cases = with_subject(closed_requests).select(
        "subject", "case_id", F.col("closed_at").alias("time")
    )
    keys = ["subject", "source_table"]
    matches = _find_rows(
        cases.select("subject").distinct(), build_subject_filter(cases), tables
    )
    load_events = materialize(matches.groupBy(*keys, "time").count())
    totals = load_events.groupBy(*keys).agg(
        F.sum("count").alias("total"), F.max("time").alias("latest_at")
    )
    close_events = salted_join(
        cases, totals, ["subject"], spread_by=["case_id"], salts=1
    )

    # The running total at a close event is its leftover count. This avoids joining each request to every row.
    timeline = load_events.unionByName(close_events, allowMissingColumns=True)
    return (
        running(
            timeline,
            keys,
            ["time", "case_id"],
            F.sum,
            null_to_zero("count"),
            "leftover_rows",
        )
        .filter(F.col("case_id").isNotNull())
        .withColumn("returned_rows", F.col("total") - F.col("leftover_rows"))
        .select(
            "case_id", "source_table", "leftover_rows", "returned_rows", "latest_at"
        )
    )


def _join_subjects(
    source: PersonalTable, df: DataFrame, subjects: DataFrame, how: str
) -> DataFrame:
    return skew_join(df, subjects, ["subject"], how, spread_by=[source.key])


def _find_rows(
    subjects: DataFrame,
    subject_filter: KeyScreen,
    tables: Mapping[PersonalTable, DataFrame],
    *extra_columns: str,
) -> DataFrame:
    """Return the ``subject``, ``source_table`` and load ``time`` of every row that matches one of the subjects."""

    def search_table(source: PersonalTable, df: DataFrame) -> DataFrame:
        load_time = (
            F.col(source.loaded_at)
            if source.loaded_at
            else F.lit(None).cast("timestamp_ntz")
        )
        matches = _join_subjects(
            source,
            subject_filter.candidates(with_subject(df, source.email)),
            subjects,
            "left_semi",
        )
        return matches.select(
            "subject",
            F.lit(source.table).alias("source_table"),
            load_time.alias("time"),
            *extra_columns,
        )

    return union_all(search_table(*item) for item in tables.items())


def _count_per_case(
    cases: DataFrame,
    sources: Iterable[PersonalTable],
    match_counts: DataFrame,
    name: str,
) -> DataFrame:
    keys = ["subject", "source_table"]
    totals = match_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
    case_table_pairs = cases.withColumn(
        "source_table", F.explode(F.lit([source.table for source in sources]))
    )
    case_counts = salted_join(
        case_table_pairs, totals, keys, "left", spread_by=["case_id"], salts=1
    )
    return case_counts.select(
        "case_id", "source_table", null_to_zero("count").alias(name)
    )


def _update_erasure_states(
    report: Table, cases: DataFrame, undeleted_files: Mapping[str, list[str]]
) -> None:
    """Update the state of these cases' report entries and of any that an earlier erasure left incomplete."""
    table = F.col("source_table")
    state = F.col("state")
    needs_update = table.isin(*undeleted_files) & (
        F.col("finished") & (state == STARTED) | (state == INCOMPLETE)
    )
    is_purged = table.isin(
        [name for name, paths in undeleted_files.items() if not paths]
    )
    entries = report.read().join(
        cases.select("case_id", F.lit(True).alias("finished")), "case_id", "left"
    )
    new_state = (
        F.when(needs_update & is_purged, COMPLETE)
        .when(needs_update, INCOMPLETE)
        .otherwise(state)
    )
    report.replace(entries.withColumn("state", new_state).drop("finished"))
