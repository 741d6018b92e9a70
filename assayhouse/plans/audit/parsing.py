"""Parse raw IAM, database and gateway log lines into a common audit schema."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import all_of
from assayhouse.functions.text import empty_to_null, is_full_match
from assayhouse.functions.times import from_epoch
from assayhouse.operators.joins import skew_join
from assayhouse.operators.merge import append_missing_rows
from assayhouse.plans.audit.requests import deduplicate_requests
from assayhouse.storage.scratch import materialize, scratch_scope
from assayhouse.storage.tables import Table

TEXT_FIELDS = ("user_name", "role", "dataset", "action", "source_ip", "request_ref")

# Each format's keys for the timestamp followed by TEXT_FIELDS. Database lines are positional, in the same order.
_IAM_KEYS = (
    "time",
    "actor.user",
    "actor.role",
    "resource",
    "event",
    "ip",
    "request_id",
)
_GATEWAY_KEYS = ("ts", "user", "role", "dataset", "action", "ip", "req")

_IAM_SCHEMA = """
    entry struct<time variant, actor struct<user variant, role variant>, resource variant, event variant,
                 ip variant, request_id variant>,
    complete boolean, malformed string"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = rf"{_DAY}T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
_DATABASE_TIME = rf"{_DAY} \d\d:\d\d:\d\d"
_EPOCH_MILLISECONDS = r"\d{13}"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding ``ts`` in UTC, the ``TEXT_FIELDS`` columns and an ``accepted`` flag.

    A line is accepted if it matches its source's format and has a valid timestamp and an action. Malformed lines
    never fail the job.
    """
    source, values = F.col("source"), F.col("_values")
    extracted_values = (
        F.when(source == "iam", _extract_iam_values("_json"))
        .when(source == "database", _extract_database_values(F.col("line")))
        .when(source == "gateway", _extract_gateway_values(F.col("line")))
    )
    text_columns = {
        name: empty_to_null(values[index])
        for index, name in enumerate(TEXT_FIELDS, start=1)
    }
    return (
        lines.withColumn("_json", F.when(source == "iam", _parse_json(F.col("line"))))
        .withColumn("_values", extracted_values)
        .withColumns(
            {
                "ts": _parse_time(source, values[0]),
                **text_columns,
                "action": F.lower(text_columns["action"]),
            }
        )
        .withColumn("accepted", F.col("ts").isNotNull() & F.col("action").isNotNull())
        .drop("_json", "_values")
    )


@scratch_scope()
def centralize(lines: DataFrame, central: Table, quarantine: Table) -> None:
    """Idempotently append accepted lines to the central log and raw rejected lines to the quarantine table."""
    is_accepted = F.col("accepted")
    parsed = materialize(
        parse_lines(lines).withColumn("line", F.when(~is_accepted, F.col("line")))
    )
    append_missing_rows(
        central, parsed.filter(is_accepted).drop("accepted", "line"), ["line_id"]
    )
    append_missing_rows(
        quarantine, parsed.filter(~is_accepted).select(*lines.columns), ["line_id"]
    )


def combine_logs(
    lines: DataFrame, log: DataFrame, principals: DataFrame, target: Table
) -> None:
    """Idempotently append accepted lines and requests to a date-partitioned table keyed by origin and record_id."""
    accepted = parse_lines(lines).filter("accepted")
    line_rows = accepted.select(
        F.col("source").alias("origin"),
        F.col("line_id").alias("record_id"),
        "ts",
        *TEXT_FIELDS,
    )

    detail_columns = ["role", "dataset", "action", "outcome", "source_ip"]
    logins = principals.select(
        F.col("principal_id").alias("user_id"), F.col("login").alias("user_name")
    )
    enriched = skew_join(
        deduplicate_requests(log, "ts", "user_id", *detail_columns),
        logins,
        ["user_id"],
        "left",
        spread_by=["request_id"],
    )
    request_rows = enriched.select(
        F.lit("audit_log").alias("origin"),
        F.col("request_id").alias("record_id"),
        "ts",
        "user_name",
        *detail_columns,
        F.col("request_id").cast("string").alias("request_ref"),
    )
    append_missing_rows(
        target,
        request_rows.unionByName(line_rows, allowMissingColumns=True),
        ["origin", "record_id"],
    )


def _parse_json(line: Column) -> Column:
    # Spark ignores anything after the first JSON value. Trailing content must be key-value pairs inside an object,
    # which are invalid inside an array, so a line that parses in both wrappers is exactly one value.
    is_single_value = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) == 2
    wrapped = F.concat(F.lit('{"entry":'), line, F.lit(',"complete":true}'))
    return F.from_json(F.when(is_single_value, wrapped), _IAM_SCHEMA, _STRICT_JSON)


def _extract_iam_values(json_column: str) -> Column:
    values = [F.col(f"{json_column}.entry.{key}") for key in _IAM_KEYS]
    all_string_or_null = all_of(
        value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
        for value in values
    )
    is_well_formed = (
        F.col(f"{json_column}.complete")
        & F.col(f"{json_column}.malformed").isNull()
        & all_string_or_null
    )
    return F.when(is_well_formed, F.array(*(value.cast("string") for value in values)))


def _extract_database_values(line: Column) -> Column:
    values = F.split(line, r"\|")
    return F.when(F.array_size(values) == 1 + len(TEXT_FIELDS), values)


def _extract_gateway_values(line: Column) -> Column:
    # Read from each key's last occurrence to the next space. The padding makes a missing key yield an empty string.
    padded = F.concat(F.lit(" "), line)
    return F.array(
        *(
            F.substring_index(F.substring_index(padded, f" {key}=", -1), " ", 1)
            for key in _GATEWAY_KEYS
        )
    )


def _parse_time(source: Column, text: Column) -> Column:
    iso_text = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    iso_ts = from_epoch(
        F.unix_micros(iso_text.try_cast("timestamp_ltz")), timedelta(microseconds=1)
    )
    epoch_ts = from_epoch(text.try_cast("bigint"), timedelta(milliseconds=1))
    return (
        F.when((source == "iam") & is_full_match(iso_text, _ISO_TIME), iso_ts)
        .when(
            (source == "database") & is_full_match(text, _DATABASE_TIME),
            text.try_cast("timestamp_ntz"),
        )
        .when(
            (source == "gateway") & is_full_match(text, _EPOCH_MILLISECONDS), epoch_ts
        )
    )
