"""Parse RFC 4180 CSV text into arrays of records and fields.

Spark's CSV reader applies one header to all files and does not distinguish empty fields from missing ones.
The loaders need per-file headers and that distinction, so they use these expressions instead. A quote is special
only at the start of a field; a stray quote elsewhere is a literal character and cannot consume later records.
Outside quotes, LF, CRLF and a bare CR are all line terminators.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayhouse.functions.logic import is_true

# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_QUOTED_CONTENT}"?+)?+'
_FIELD = rf"{_QUOTED}[^,\r\n]*+"
_PLAIN_RECORD = r'[^"\r\n]++(?!")'
_RECORD = rf"{_PLAIN_RECORD}|(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_PARTS = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def strip_trailing_newline(content: Column) -> Column:
    """Remove one trailing newline to match a line-by-line read. This only matters if the last quote is unclosed."""
    return F.when(
        content.endswith("\n"), F.left(content, F.length(content) - 1)
    ).otherwise(content)


def csv_records(text: Column) -> Column:
    """Split CSV text into raw records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first raw CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def csv_fields(record: Column) -> Column:
    """Split a record into raw fields. Use ``unquote`` to get a field's value."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED}[^,]*+)"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes inside them. Whitespace is preserved."""
    quoted, suffix = (F.regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2))
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def header_layout(header: Column, columns: Sequence[str]) -> Column:
    """Return a header's field count (``width``), extra field count (``unwanted``) and column positions (``places``).

    Positions are 1-based, or null for missing columns. Names must match exactly; duplicates use the last occurrence.
    """
    names = F.transform(csv_fields(header), unquote)

    def find_position(column: str) -> Column:
        position_from_end = F.nullif(
            F.array_position(F.reverse(names), column), F.lit(0)
        )
        return (F.size(names) + 1 - position_from_end).cast("int").alias(column)

    return F.struct(
        F.array_size(names).alias("width"),
        F.array_size(F.filter(names, lambda name: ~name.isin(*columns))).alias(
            "unwanted"
        ),
        F.struct(*map(find_position, columns)).alias("places"),
    )


def ends_in_quotes(record: Column) -> Column:
    """Check whether a record ends in an unterminated quoted field. Never returns null."""
    return is_true(record.rlike(_ENDS_IN_QUOTES))
