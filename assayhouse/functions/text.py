"""Validation, normalization and masking for emails, typed string values and logged queries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayhouse.functions.logic import is_true

# A well-formed email begins with X@Y.Z; anything may follow.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"

# Accepted string formats for exported values, by declared type.
TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
    "decimal": r"-?\d{1,10}(\.\d{1,2})?",
    "boolean": r"(?i)true|false",
    "text": r"(?s).+",
}

# Lossless JSON options: Spark's defaults drop null fields and truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_valid_email(email: Column) -> Column:
    """Check whether an email is well formed. A null email returns false, never null."""
    return is_true(email.rlike(EMAIL_PATTERN))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_match_key(text: Column) -> Column:
    """Normalize a name or email for matching: trim spaces, lowercase, and convert empty strings to null."""
    return empty_to_null(F.lower(F.trim(text)))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_type(text: Column, declared_type: str) -> Column:
    """Check whether a string is valid for the declared type in ``TYPE_PATTERNS``. Null input returns null."""
    matches_pattern = is_full_match(text, TYPE_PATTERNS[declared_type])
    if declared_type == "date":
        return F.when(matches_pattern, text.try_cast("date").isNotNull()).otherwise(
            matches_pattern
        )
    return matches_pattern


def concat_ordered(
    text_column: str, order_by: Sequence[str], separator: str = ""
) -> Column:
    """Concatenate a group's strings, sorted by ``order_by``. Groups are held in memory, so they must be bounded."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text_column)))[text_column],
        separator,
    )


def extract_quoted_literals(query: Column) -> Column:
    """Extract the single-quoted literals from a query, ignoring an unterminated one."""
    return F.regexp_extract_all(query, F.lit("'([^']*+)'"), 1)


def mask_quoted_emails(query: Column, mask: str = "<email>") -> Column:
    """Mask every quoted literal that contains an @. An unterminated literal extends to the end of the query."""
    masked_pieces = F.transform(
        F.split(query, "'"),
        lambda piece, index: F.when(_is_quoted_email(piece, index), mask).otherwise(
            piece
        ),
    )
    return F.when(query.contains("@"), F.array_join(masked_pieces, "'")).otherwise(
        query
    )


def count_quoted_emails(query: Column) -> Column:
    """Count the literals that ``mask_quoted_emails`` would replace."""
    return F.when(
        query.contains("@"), F.size(F.filter(F.split(query, "'"), _is_quoted_email))
    ).otherwise(0)


def _is_quoted_email(piece: Column, index: Column) -> Column:
    return (index % 2 == 1) & piece.contains("@")
