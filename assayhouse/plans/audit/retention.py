"""Data minimization for the audit log: retention enforcement and masking of quoted email addresses."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse import policy
from assayhouse.functions.text import count_quoted_emails, mask_quoted_emails
from assayhouse.functions.times import day_of, timestamp_literal
from assayhouse.operators.joins import salted_join
from assayhouse.storage.scratch import materialize
from assayhouse.storage.tables import Table

logger = logging.getLogger(__name__)

ARCHIVE_TABLE = "audit.archive"
CENTRAL_LOG_TABLE = "audit.central_log"
REQUESTS_TABLE = "audit.requests"
COMBINED_LOG_TABLE = "audit.combined_log"
# Log tables subject to retention, mapped to their row ID columns.
RETAINED_LOGS = {
    ARCHIVE_TABLE: "request_id",
    CENTRAL_LOG_TABLE: "line_id",
    REQUESTS_TABLE: "request_id",
    COMBINED_LOG_TABLE: "record_id",
}

# Exceeds the interval between any two timestamps, but is small enough to subtract without overflow.
_FOREVER_DAYS = 10_000 * 366


def purge_expired(
    table: Table, catalog: DataFrame, now: datetime, id_column: str = "request_id"
) -> DataFrame:
    """Delete requests older than their dataset's retention period from a log table date-partitioned on ``ts``.

    The policy's minimum retention always applies. Only months containing expired requests are rewritten, in a single
    operation. Return daily counts of ``requests`` before the purge, ``expired`` rows and rows actually ``retained``.
    """
    overrides = catalog.filter(
        F.col("retention_days") > policy.MIN_LOG_RETENTION_DAYS
    ).select("dataset", "retention_days")
    days = F.least(
        F.coalesce("retention_days", F.lit(policy.MIN_LOG_RETENTION_DAYS)),
        F.lit(_FOREVER_DAYS),
    )
    is_expired = F.col("ts") < timestamp_literal(now) - F.lit(timedelta(days=1)) * days

    def with_retention(requests: DataFrame) -> DataFrame:
        return salted_join(
            requests, overrides, ["dataset"], "left", spread_by=[id_column]
        )

    def count_by_day(requests: DataFrame, count_column: str) -> DataFrame:
        return requests.groupBy(day_of(F.col("ts")).alias("log_date")).agg(
            F.count("*").alias(count_column)
        )

    stored = table.read()
    candidates = stored.filter(
        F.col("ts")
        < timestamp_literal(now - timedelta(days=policy.MIN_LOG_RETENTION_DAYS))
    )
    expired_counts = count_by_day(
        with_retention(candidates).filter(is_expired), "expired"
    )
    counts_before = materialize(
        count_by_day(stored, "requests").join(expired_counts, "log_date", "left")
    )
    months = {
        row.log_date.replace(day=1)
        for row in counts_before.filter(F.col("expired") > 0).collect()
    }
    if months:
        table.replace_months(
            with_retention(table.read_months(months))
            .filter(~is_expired)
            .drop("retention_days"),
            months,
        )
    if remaining_dirs := table.discard_superseded():
        logger.warning(
            "expired requests may remain in folders that this run did not write: %s",
            remaining_dirs,
        )
    return counts_before.join(
        count_by_day(table.read(), "retained"), "log_date", "left"
    ).fillna(0)


def masked_log(log: DataFrame) -> DataFrame:
    """Return deduplicated requests with ``query_text`` replaced by ``masked_text`` and a ``masked_literals`` count."""
    query = F.col("query_text")
    masked_columns = {
        "masked_text": mask_quoted_emails(query),
        "masked_literals": count_quoted_emails(query),
    }
    return log.withColumns(masked_columns).drop("query_text").distinct()
