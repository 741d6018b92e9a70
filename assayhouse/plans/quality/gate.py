"""Quality gate: record each load's status and publish only the loads that meet the minimum pass rate."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.logic import all_of, is_true, null_to_zero
from assayhouse.functions.text import is_valid_email
from assayhouse.operators.joins import broadcast_if_small
from assayhouse.operators.merge import find_missing_rows, append_missing_rows, upsert
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.tables import Table, with_file_column

STATUS_TABLE = "governance.load_status"
PUBLISHED_FEED_TABLE = "published.customer_feed"

Rules = Mapping[str, Column]


def get_customer_rules() -> Rules:
    """Return the validation rules for customer records: a non-empty name and a well-formed email."""
    return {"name": F.col("name") != "", "email": is_valid_email(F.col("email"))}


def get_first_failed_rule(rules: Rules) -> Column:
    """Return ``invalid_<rule>`` for the first rule a record fails, or null if the record is valid."""
    return F.coalesce(
        *(F.when(~is_true(rule), f"invalid_{name}") for name, rule in rules.items())
    )


def verdicts(
    rows: DataFrame,
    by: str,
    rules: Rules,
    min_pass_rate: Decimal = policy.MIN_PASS_RATE,
) -> DataFrame:
    """Compute each load's failure count per rule, pass rate and resulting ``status``."""
    rule_results = rows.select(
        by, *(is_true(rule).alias(name) for name, rule in rules.items())
    )
    passed_count = F.col("passed")
    record_count = F.col("records")
    status = F.when(
        passed_count >= record_count * F.lit(min_pass_rate), policy.PUBLISHED
    ).otherwise(policy.DQ_FAILED)
    return (
        rule_results.groupBy(by)
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(~F.col(name)).alias(f"{name}_failures") for name in rules),
            F.count_if(all_of(map(F.col, rules))).alias("passed"),
        )
        .withColumns({"pass_rate": passed_count / record_count, "status": status})
    )


def get_gate_failures(
    rows: DataFrame,
    rules: Rules,
    columns: Sequence[str],
    min_pass_rate: Decimal = policy.MIN_PASS_RATE,
    max_null_rate: Decimal = policy.MAX_NULL_RATE,
) -> list[str]:
    """Return one load's failure messages for a build log; empty if the load has records and meets both thresholds."""
    null_count_exprs = (F.count_if(F.isnull(name)) for name in columns)
    record_count, passed_count, *null_counts = rows.agg(
        F.count("*"), F.count_if(all_of(rules.values())), *null_count_exprs
    ).first()
    if not record_count:
        return ["there are no records"]
    null_violations = (
        (name, count)
        for name, count in zip(columns, null_counts)
        if count > record_count * max_null_rate
    )
    failures = [
        f"P1: {name} is null in {count} of {record_count} records"
        for name, count in null_violations
    ]
    if passed_count < record_count * min_pass_rate:
        failures.append(
            f"{policy.DQ_FAILED}: only {passed_count} of {record_count} records pass"
        )
    return failures


@scratch_scope()
def record_verdicts(
    rows: DataFrame,
    by: str,
    rules: Rules,
    status: Table,
    min_pass_rate: Decimal = policy.MIN_PASS_RATE,
) -> None:
    """Upsert gate results into the status table for new loads and loads whose record count has changed."""
    results = verdicts(rows, by, rules, min_pass_rate)
    if not status.has_files():
        status.append(results)
    elif not (
        updates := materialize(find_missing_rows(status, results, [by, "records"]))
    ).isEmpty():
        upsert(status, updates, [by])


def filter_passing_loads(rows: DataFrame, by: str, status: Table) -> DataFrame:
    """Return the rows of loads marked as passing in the status table."""
    return rows.join(
        broadcast_if_small(_get_passing_loads(by, status)), by, "left_semi"
    ).select(*rows.columns)


def run_gate(
    rows: DataFrame,
    by: str,
    row_id: str,
    rules: Rules,
    status: Table,
    published: Table,
    min_pass_rate: Decimal = policy.MIN_PASS_RATE,
) -> DataFrame:
    """Record each load's status, then publish the valid records of passing loads. Retries are idempotent.

    If a load has late-arriving records, the valid ones are appended, or the load is unpublished if it now fails.
    Returns the status table with a ``published_rows`` count for each load.
    """

    def build_report() -> DataFrame:
        published_counts = (
            published.read().groupBy(by).agg(F.count("*").alias("published_rows"))
        )
        return (
            status.read()
            .join(published_counts, by, "left")
            .withColumn("published_rows", null_to_zero("published_rows"))
        )

    record_verdicts(rows, by, rules, status, min_pass_rate)
    loads_to_publish = _get_passing_loads(by, status)
    if published.has_files():
        if files := published.files_of(
            with_file_column(published.read()).join(
                broadcast_if_small(loads_to_publish), by, "left_anti"
            )
        ):
            published.replace_parts(
                filter_passing_loads(published.read_parts(files), by, status), files
            )
        loads_to_publish = loads_to_publish.join(
            build_report().filter(F.col("published_rows") < F.col("passed")),
            by,
            "left_semi",
        )
    valid_rows = rows.filter(all_of(rules.values())).join(
        broadcast_if_small(loads_to_publish), by, "left_semi"
    )
    append_missing_rows(published, valid_rows.select(*rows.columns), [row_id])
    return build_report()


def _get_passing_loads(by: str, status: Table) -> DataFrame:
    return status.read().filter(F.col("status") == policy.PUBLISHED).select(by)
