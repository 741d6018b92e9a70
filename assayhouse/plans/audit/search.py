"""Forensic search over the audit log and stored log tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import all_of
from assayhouse.functions.times import as_utc, timestamp_literal
from assayhouse.plans.audit.requests import deduplicate_requests
from assayhouse.storage.tables import Table

HIT_COLUMNS = ("ts", "user_id", "role", "dataset", "action", "outcome", "source_ip")


@dataclass(frozen=True)
class AuditFilter:
    """Audit search criteria. Fields set to ``None`` match any value; ``until`` is exclusive."""

    since: datetime | None = None
    until: datetime | None = None
    user_ids: Sequence[int] | None = None
    roles: Sequence[str] | None = None
    datasets: Sequence[str] | None = None
    actions: Sequence[str] | None = None
    source_ips: Sequence[str] | None = None
    user_names: Sequence[str] | None = None

    def condition(self) -> Column:
        """Build a predicate from simple comparisons that can all be pushed down to the Parquet scan."""
        column_filters = {
            "user_id": self.user_ids,
            "user_name": self.user_names,
            "role": self.roles,
            "dataset": self.datasets,
            "action": self.actions,
            "source_ip": self.source_ips,
        }
        conditions = [
            F.col(name).isin(list(values))
            for name, values in column_filters.items()
            if values is not None
        ]
        if self.since is not None:
            conditions.append(F.col("ts") >= timestamp_literal(self.since))
        if self.until is not None:
            conditions.append(F.col("ts") < timestamp_literal(self.until))
        return all_of(conditions)


def search(log: DataFrame, criteria: AuditFilter) -> DataFrame:
    """Return the deduplicated requests that match the criteria."""
    return deduplicate_requests(log.filter(criteria.condition()), *HIT_COLUMNS)


def search_stored(table: Table, criteria: AuditFilter) -> DataFrame:
    """Return matching rows from a date-partitioned log table, pruning months outside the search range."""
    since, until = (
        bound and as_utc(bound) for bound in (criteria.since, criteria.until)
    )
    return table.read_period(since, until).filter(criteria.condition())
