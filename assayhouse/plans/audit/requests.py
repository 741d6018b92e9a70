"""Request deduplication and predicates shared by the audit log jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayhouse.functions.logic import all_of


def deduplicate_requests(
    log: DataFrame, *columns: Column | str, timeline: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``request_id`` with the given columns.

    A request may be delivered multiple times, always as an exact duplicate. Only the selected columns therefore
    need to be shuffled, and each task deduplicates locally first.

    Call this before a join, because salting cannot spread identical rows across partitions. This adds no cost:
    when a semi join can be broadcast, Spark pushes it down below the shuffle.

    Callers that go on to apply a window ordered by ``ts`` can pass its partition columns as ``timeline``.
    Duplicates are adjacent in that window and are dropped without an additional shuffle.
    """
    requests = log.select("request_id", *columns)
    if not timeline:
        return requests.distinct()
    sort_columns = ["ts", *requests.drop("ts", *timeline).columns]
    window = Window.partitionBy(*timeline).orderBy(*sort_columns)
    is_duplicate = all_of(
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in sort_columns
    )
    is_first = F.row_number().over(window) == 1
    return (
        requests.withColumn("_kept", is_first | ~is_duplicate)
        .filter("_kept")
        .drop("_kept")
    )


def allowed() -> Column:
    """Return a predicate matching allowed requests."""
    return F.col("outcome") == "allowed"


def denied() -> Column:
    """Return a predicate matching denied requests."""
    return F.col("outcome") == "denied"


def is_data_read() -> Column:
    """Return a predicate matching allowed read and export requests."""
    return allowed() & F.col("action").isin("read", "export")


def filter_dataset_accesses(log: DataFrame) -> DataFrame:
    """Return allowed requests with a non-null user and dataset, without deduplicating them."""
    return log.filter(
        allowed() & F.col("user_id").isNotNull() & F.col("dataset").isNotNull()
    )
