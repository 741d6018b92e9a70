"""Data quality reports from load run history: SLAs, incidents, downstream impact, volume and schema drift."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import exceeds_fraction, null_to_zero
from assayhouse.functions.times import timestamp_literal, month_of, whole_seconds
from assayhouse.operators.dedup import last_per_key
from assayhouse.operators.joins import salted_join
from assayhouse.operators.ordering import asof_join, preceding, running
from assayhouse.plans.audit.requests import deduplicate_requests, is_data_read

RUN_ORDER = ("finished_at", "run_id")


def filter_successful_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs with a non-null ``finished_at``."""
    return runs.filter(
        (F.col("status") == "succeeded") & F.col("finished_at").isNotNull()
    )


def checked_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs with validated rows, flagged as ``failed`` if below the minimum pass rate."""
    rows_written = F.col("rows_written")
    rows_failed = F.col("rows_failed")
    failed = exceeds_fraction(
        rows_failed, rows_written, 1 - policy.MIN_PASS_RATE
    ).alias("failed")
    checked = filter_successful_runs(runs).filter(
        (rows_written > 0) & rows_failed.isNotNull()
    )
    return checked.select("dataset", *RUN_ORDER, rows_written, rows_failed, failed)


def get_latest_check_results(runs: DataFrame) -> DataFrame:
    """Return the latest checked run for each dataset, with its ``failed`` flag."""
    return last_per_key(
        checked_runs(runs).select("dataset", *RUN_ORDER, "failed"),
        ["dataset"],
        RUN_ORDER,
    )


def build_sla_report(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each critical dataset's monthly row-level pass rate and whether it meets the SLA."""
    total_rows = F.sum("rows_written")
    failed_rows = F.sum("rows_failed")
    monthly = (
        checked_runs(runs)
        .groupBy("dataset", month_of(F.col("finished_at")).alias("month"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failing_runs"),
            total_rows.alias("total_rows"),
            failed_rows.alias("failed_rows"),
            ((total_rows - failed_rows) / total_rows).alias("pass_rate"),
            (
                ~exceeds_fraction(failed_rows, total_rows, 1 - policy.MIN_PASS_RATE)
            ).alias("sla_met"),
        )
    )
    critical_datasets = catalog.filter("critical").select("dataset", "owner_id")
    return monthly.join(critical_datasets, "dataset").select(
        "dataset", "month", "owner_id", *monthly.columns[2:]
    )


def find_incidents(runs: DataFrame, now: datetime) -> DataFrame:
    """Return one incident per streak of quality failures, flagging those that stayed open past the deadline."""
    checked = checked_runs(runs).filter(F.col("finished_at") <= timestamp_literal(now))
    streaks = _find_failure_streaks(
        checked.select("dataset", *RUN_ORDER, "failed"), RUN_ORDER
    )
    opened = F.col("first.finished_at")
    resolved = F.col("next_pass.finished_at")
    return streaks.select(
        F.col("first.run_id").alias("first_run_id"),
        "dataset",
        opened.alias("opened_at"),
        resolved.alias("resolved_at"),
        "failing_runs",
        (
            F.coalesce(resolved, timestamp_literal(now)) - opened
            > F.lit(policy.INCIDENT_DEADLINE)
        ).alias("breached"),
    )


def find_recoveries(runs: DataFrame) -> DataFrame:
    """Return each streak of crashed runs with its successful retry, setting ``needs_incident`` if there is none."""
    order_by = ("started_at", "run_id")
    ended = runs.filter(F.col("status").isin("failed", "succeeded"))
    streaks = _find_failure_streaks(
        ended.select(
            "dataset", *order_by, (F.col("status") == "failed").alias("failed")
        ),
        order_by,
    )
    return streaks.select(
        F.col("first.run_id").alias("first_run_id"),
        "dataset",
        F.col("first.started_at").alias("first_started_at"),
        F.col("failing_runs").alias("attempts"),
        F.col("next_pass.run_id").alias("retry_run_id"),
        whole_seconds(F.col("next_pass.started_at") - F.col("first.started_at")).alias(
            "delay_seconds"
        ),
        F.col("next_pass").isNull().alias("needs_incident"),
    )


def find_reads_of_failed_loads(audit_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize reads made while a dataset's latest checked run had failed, by run and user."""
    reads = deduplicate_requests(
        audit_log.filter(is_data_read() & F.col("user_id").isNotNull()),
        "dataset",
        "user_id",
        "ts",
    )
    return (
        _filter_during_failures(reads, "request_id", runs)
        .groupBy(F.col("failed_run_id").alias("run_id"), "user_id", "dataset")
        .agg(
            F.count("*").alias("requests"),
            F.min("ts").alias("first_read_at"),
            F.max("ts").alias("last_read_at"),
        )
    )


def find_builds_on_failed_loads(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize successful runs started during an upstream quality failure, by failed run and downstream dataset."""
    lineage = catalog.select(
        "dataset", F.explode(F.array_distinct("upstream")).alias("upstream")
    )
    succeeded = runs.filter(F.col("status") == "succeeded").select(
        "run_id", "dataset", "started_at", "rows_written"
    )
    builds = salted_join(
        succeeded,
        lineage.filter("dataset != upstream"),
        ["dataset"],
        spread_by=["run_id"],
    ).select(
        "run_id",
        "rows_written",
        F.col("dataset").alias("built"),
        F.col("upstream").alias("dataset"),
        F.col("started_at").alias("ts"),
    )
    return (
        _filter_during_failures(builds, "run_id", runs)
        .groupBy(
            "failed_run_id",
            F.col("dataset").alias("upstream"),
            F.col("built").alias("dataset"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.sum(null_to_zero("rows_written")).alias("rows_written"),
            F.min("ts").alias("first_started_at"),
        )
    )


def detect_volume_regressions(
    runs: DataFrame, lookback_runs: int = 7, factor: int = 2
) -> DataFrame:
    """Return runs that wrote over ``factor`` times more or fewer rows than the prior ``lookback_runs`` median."""
    volumes = (
        filter_successful_runs(runs)
        .filter(F.col("rows_written").isNotNull())
        .select("dataset", *RUN_ORDER, "rows_written")
    )
    rows_written, baseline = (
        F.col(name).cast("decimal(20,0)") for name in ("rows_written", "baseline_rows")
    )
    direction = F.when(rows_written * factor < baseline, "drop").when(
        rows_written > baseline * factor, "spike"
    )
    return (
        preceding(
            volumes, ["dataset"], RUN_ORDER, "rows_written", lookback_runs, "earlier"
        )
        .filter(F.size("earlier") == lookback_runs)
        .withColumn("baseline_rows", F.get(F.sort_array("earlier"), lookback_runs // 2))
        .select(
            "run_id",
            "dataset",
            "rows_written",
            "baseline_rows",
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )


def detect_schema_changes(runs: DataFrame) -> DataFrame:
    """Return the columns each run ``added``, ``dropped`` or ``retyped`` relative to the dataset's previous run."""
    schemas = (
        filter_successful_runs(runs)
        .select("dataset", *RUN_ORDER, "schema_fields")
        .dropna()
    )
    schema_pairs = preceding(
        schemas, ["dataset"], RUN_ORDER, "schema_fields", 1, "earlier"
    ).select(
        "run_id",
        "dataset",
        F.get("earlier", 0).alias("old_fields"),
        F.col("schema_fields").alias("new_fields"),
    )

    def find_field(fields_col: str) -> Column:
        return F.get(
            F.filter(fields_col, lambda field: field["name"] == F.col("column_name")), 0
        )

    old_field, new_field = F.col("old"), F.col("new")
    change_type = (
        F.when(old_field.isNull(), "added")
        .when(new_field.isNull(), "dropped")
        .when(~old_field["data_type"].eqNullSafe(new_field["data_type"]), "retyped")
    )
    return (
        schema_pairs.filter(F.col("old_fields") != F.col("new_fields"))
        .withColumn(
            "column_name",
            F.explode(
                F.array_compact(F.array_union("old_fields.name", "new_fields.name"))
            ),
        )
        .withColumns({"old": find_field("old_fields"), "new": find_field("new_fields")})
        .select(
            "run_id",
            "column_name",
            "dataset",
            change_type.alias("change"),
            old_field["data_type"].alias("old_type"),
            new_field["data_type"].alias("new_type"),
        )
        .filter(F.col("change").isNotNull())
    )


def _filter_during_failures(
    events: DataFrame, id_col: str, runs: DataFrame
) -> DataFrame:
    """Keep events whose dataset's latest checked run as of ``ts`` had failed, adding its ``failed_run_id``."""
    checked = checked_runs(runs)
    first_failures = (
        checked.filter("failed")
        .groupBy("dataset")
        .agg(F.min("finished_at").alias("first_failure"))
    )
    since_failure = F.col("ts") >= F.col("first_failure")
    candidates = salted_join(
        events,
        first_failures,
        ["dataset"],
        "left_semi",
        spread_by=[id_col],
        where=since_failure,
    )
    run_result = F.struct(*RUN_ORDER, "failed")
    joined = asof_join(
        candidates,
        checked,
        ["dataset"],
        at="ts",
        since="finished_at",
        value=run_result,
        name="latest",
    )
    return joined.filter("latest.failed").select(
        *events.columns, F.col("latest.run_id").alias("failed_run_id")
    )


def _find_failure_streaks(runs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Group consecutive ``failed`` runs by their ``next_pass``, returning each streak's ``first`` run and length."""
    run_key = F.struct(*order_by)
    newest_first = [F.desc(name) for name in order_by]
    return (
        running(
            runs,
            ["dataset"],
            newest_first,
            F.min,
            F.when(~F.col("failed"), run_key),
            "next_pass",
        )
        .filter("failed")
        .groupBy("dataset", "next_pass")
        .agg(F.min(run_key).alias("first"), F.count("*").alias("failing_runs"))
    )
