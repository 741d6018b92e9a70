"""Column constraints, which Parquet itself does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import any_null


class NullViolation(ValueError):
    """Raised when a batch has nulls in required columns. ``null_counts`` holds the count per column."""

    def __init__(self, null_counts: Mapping[str, int]):
        super().__init__(
            "required columns hold nulls: "
            + ", ".join(f"{n} in {c}" for c, n in null_counts.items())
        )
        self.null_counts = dict(null_counts)


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``NullViolation`` to reject the whole batch if any of ``columns`` contains a null."""
    counts = df.filter(any_null(columns)).agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    violations = {
        name: count for name, count in counts.first().asDict().items() if count
    }
    if violations:
        raise NullViolation(violations)
