"""Parse CSV files into one row per record, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.csv_text import (
    csv_fields,
    csv_records,
    header_layout,
    unquote,
    strip_byte_order_mark,
    strip_trailing_newline,
)


def split_contents(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each file's ``content`` into records without a shuffle. An empty file produces one row of nulls.

    Preserves the file metadata columns and adds the header's ``layout``, the ``position`` (0 for the header,
    1 onwards for data) and the raw ``record``.
    """
    records = F.col("records")
    metadata_cols = [name for name in files.columns if name != "content"]
    return (
        files.withColumn("content", strip_byte_order_mark(F.col("content")))
        .withColumn("records", csv_records(strip_trailing_newline(F.col("content"))))
        .withColumn("layout", header_layout(F.get(records, 0), columns))
        .select(
            *metadata_cols,
            "layout",
            F.posexplode_outer(records).alias("position", "record")
        )
    )


def with_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the requested columns. Empty fields are ``''``; fields missing from the header or record are null."""
    values = {
        name: unquote(F.try_element_at("_fields", F.col("layout")["places"][name]))
        for name in columns
    }
    return (
        records.withColumn("_fields", csv_fields(F.col("record")))
        .withColumns(values)
        .drop("_fields")
    )


def parse_data_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-header records into the requested columns and drop the raw text."""
    data_records = records.filter(F.col("position") > 0).withColumn(
        "position", F.col("position").cast("bigint")
    )
    return with_fields(data_records, columns).drop("layout", "record")
