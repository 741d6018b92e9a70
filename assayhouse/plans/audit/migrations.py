"""Check that schema migrations detected in load runs were recorded in the audit log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import is_true
from assayhouse.operators.ordering import asof_join
from assayhouse.plans.audit.requests import allowed, deduplicate_requests
from assayhouse.plans.quality.runs import detect_schema_changes


def trace_migrations(
    runs: DataFrame, log: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Match each run that changed its dataset's schema to the latest preceding allowed DDL request on that dataset.

    A migration is marked ``logged`` if the run finished within ``lookback`` of that request.
    """
    change_counts = (
        detect_schema_changes(runs)
        .groupBy("run_id")
        .agg(F.count("*").alias("changed_columns"))
    )
    migrations = runs.select("run_id", "dataset", "finished_at").join(
        change_counts, "run_id"
    )
    ddl_requests = deduplicate_requests(
        log.filter(allowed() & (F.col("action") == "ddl")), "dataset", "ts", "user_id"
    )
    request = F.struct("ts", "request_id", "user_id")
    joined = asof_join(
        migrations,
        ddl_requests,
        ["dataset"],
        at="finished_at",
        since="ts",
        value=request,
        name="ddl",
    )
    return joined.select(
        *migrations.columns,
        F.col("ddl.request_id").alias("ddl_request_id"),
        F.col("ddl.user_id").alias("ddl_user_id"),
        F.col("ddl.ts").alias("ddl_at"),
        is_true(F.col("finished_at") - F.col("ddl.ts") <= F.lit(lookback)).alias(
            "logged"
        ),
    )
