"""Column expressions for null handling, boolean logic and threshold checks."""

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def exceeds_fraction(value: Column, total: Column, fraction: Decimal) -> Column:
    """Check whether ``value`` exceeds ``fraction`` of ``total``, using exact decimal arithmetic."""
    return value > total * F.lit(fraction)
