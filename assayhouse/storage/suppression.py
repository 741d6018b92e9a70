"""The suppression list, which prevents erased data subjects from being re-ingested from later exports.

It stores email hashes, so that the list does not itself expose those subjects in plain text. A warehouse filters
every write to its tables against this list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.hashing import sha256
from assayhouse.functions.text import normalize_match_key
from assayhouse.operators.joins import skew_join
from assayhouse.operators.merge import append_missing_rows
from assayhouse.storage.tables import Table

SUPPRESSION_TABLE = "governance.suppressed_subjects"
EMAIL_COLUMNS = ("email", "customer_email")


def suppress_subjects(requests: DataFrame, suppression_table: Table) -> None:
    """Add the data subjects in ``requests`` to the suppression list, skipping duplicates."""
    subjects = (
        requests.select(_hash_email("email").alias("subject_digest"))
        .dropna()
        .distinct()
    )
    append_missing_rows(suppression_table, subjects, ["subject_digest"])


def exclude_suppressed(df: DataFrame, suppression_table: Table) -> DataFrame:
    """Drop rows whose subject is on the latest suppression list. No-op if ``df`` has none of ``EMAIL_COLUMNS``."""
    for email_column in (name for name in EMAIL_COLUMNS if name in df.columns):
        suppression_table.refresh()
        if suppression_table.has_files():
            df = _join_suppression_list(
                df, email_column, suppression_table, "left_anti"
            )
    return df


def select_suppressed(
    df: DataFrame, email_column: str, suppression_table: Table
) -> DataFrame:
    """Return the rows whose subject is on the suppression list."""
    return _join_suppression_list(df, email_column, suppression_table, "left_semi")


def _hash_email(email_column: str) -> Column:
    return sha256(normalize_match_key(F.col(email_column)))


def _join_suppression_list(
    df: DataFrame, email_column: str, suppression_table: Table, how: str
) -> DataFrame:
    hashed_df = df.withColumn("subject_digest", _hash_email(email_column))
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return skew_join(
        hashed_df,
        suppression_table.read(),
        ["subject_digest"],
        how,
        spread_by=hashable_columns,
    ).drop("subject_digest")
