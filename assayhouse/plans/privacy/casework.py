"""Process open data subject requests against a warehouse. Exports and erasures cover the same tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.joins import union_all
from assayhouse.operators.merge import find_missing_rows
from assayhouse.plans.privacy import erasure, subjects
from assayhouse.plans.privacy.personal_tables import PersonalTable, get_personal_tables
from assayhouse.plans.privacy.subjects import CandidateRows
from assayhouse.storage.scratch import cached_on_disk
from assayhouse.storage.tables import FILE_COLUMN, TableNotFoundError
from assayhouse.storage.warehouse import Warehouse

EXPORT_REPORT_TABLE = "governance.export_report"

_REPORT_KEYS = ["case_id", "source_table"]


def export_open_requests(
    requests: DataFrame, warehouse: Warehouse, shortlist: CandidateRows | None = None
) -> DataFrame:
    """Export the subject's records for each open export request, skipping requests exported by an earlier run.

    Returns ``rows_found``, ``rows_exported`` (read back from the output) and ``folder`` per request and table.
    If given, ``shortlist`` is scanned instead of the full tables and must cover the requests.
    """
    report, tables = warehouse.table(EXPORT_REPORT_TABLE), _read_personal_tables(
        warehouse
    )
    if shortlist:
        tables = {source: shortlist.rows[source].drop(FILE_COLUMN) for source in tables}
    cases = subjects.filter_open_requests(requests, "export")
    pending = _get_pending_exports(requests, warehouse)
    if not report.exists() or not pending.isEmpty():
        folder = warehouse.new_folder("exports.subjects")
        matches = subjects.export_records(pending, tables, folder)
        exported = warehouse.spark.read.json(
            f"{folder}/cases", "source_table string, case_id bigint"
        )
        case_table_pairs = pending.withColumn(
            "source_table", F.explode(F.lit([source.table for source in tables]))
        )
        stages = {
            "searched": case_table_pairs,
            "rows_found": matches,
            "rows_exported": exported,
        }
        stage_rows = union_all(
            df.select(*_REPORT_KEYS, F.lit(stage).alias("stage"))
            for stage, df in stages.items()
        )
        counts = (
            F.count_if(F.col("stage") == stage).alias(stage)
            for stage in ("rows_found", "rows_exported")
        )
        report.append(
            stage_rows.groupBy(*_REPORT_KEYS)
            .agg(*counts)
            .withColumn("folder", F.lit(folder))
        )
    return report.read().join(cases, "case_id", "left_semi")


def erase_open_requests(
    requests: DataFrame, warehouse: Warehouse, shortlist: CandidateRows | None = None
) -> list[str]:
    """Erase the subjects of open erasure requests and return the superseded files that still need to be deleted."""
    cases = subjects.filter_open_requests(requests, "erase")
    report = warehouse.table(erasure.ERASURE_REPORT_TABLE)
    return erasure.erase_subjects(
        cases, get_personal_tables(warehouse), warehouse.suppression, report, shortlist
    )


def process_open_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run exports, then erasures, and return the found, exported and remaining row counts per open request and table.

    A subject who requests both gets a full export, even if the run is interrupted and restarted.

    An export reads all columns of every table, and the erasure reuses that scan to find its rows. An erasure alone
    searches only the email columns. Remaining rows are counted by rereading the stored tables afterwards.
    """
    cases = requests.filter(F.col("closed_at").isNull())
    subject_filter = subjects.build_subject_filter(subjects.with_subject(cases)).store()
    has_pending_exports = not _get_pending_exports(requests, warehouse).isEmpty()
    shortlist = (
        subjects.find_candidate_rows(subject_filter, get_personal_tables(warehouse))
        if has_pending_exports
        else None
    )
    with cached_on_disk(shortlist.rows.values() if shortlist else []):
        export_counts = export_open_requests(requests, warehouse, shortlist).drop(
            "folder"
        )
        erase_open_requests(requests, warehouse, shortlist)
    erasure_counts = (
        warehouse.table(erasure.ERASURE_REPORT_TABLE)
        .read()
        .select(*_REPORT_KEYS, "deleted_rows", F.lit(0))
    )
    return (
        export_counts.union(erasure_counts)
        .join(
            erasure.count_rows(
                cases, _read_personal_tables(warehouse), "rows_left", subject_filter
            ),
            _REPORT_KEYS,
        )
        .join(cases.select("case_id", "kind"), "case_id")
        .select(*_REPORT_KEYS, "kind", "rows_found", "rows_exported", "rows_left")
    )


def _get_pending_exports(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    return find_missing_rows(
        warehouse.table(EXPORT_REPORT_TABLE),
        subjects.filter_open_requests(requests, "export"),
        ["case_id"],
    )


def _read_personal_tables(warehouse: Warehouse) -> dict[PersonalTable, DataFrame]:
    if not (tables := get_personal_tables(warehouse)):
        raise TableNotFoundError(f"{warehouse.root} has no table of personal data")
    return {source: table.read() for source, table in tables.items()}
