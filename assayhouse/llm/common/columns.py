"""Column expressions shared by corpus operators. All of them run in the JVM."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte digest of the text for use as a join key. Null and empty strings have the same digest."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key that distinguishes rows sharing an id and avoids skew from duplicate text."""
    return F.struct(
        F.xxhash64(id_column).alias("id_hash"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A lambda would otherwise recompute it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. The stride doubles at each step, so the cost is O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return evaluate_once(values, scan)
