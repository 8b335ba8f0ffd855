"""Parsing and quoting of CSV text stored in a column.

Spark's CSV reader expects files with a single header, and reports neither a row's record number nor
whether its quotes were closed. Records end at LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes; backslashes are not escape characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    record_pattern = rf"(?:\A{BYTE_ORDER_MARK})?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def csv_fields(record: Column | str) -> Column:
    """Split a record into its unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(raw_fields, _unquote)


def is_complete(record: Column) -> Column:
    """Check whether every quoted field in a record is closed."""
    return record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def escape_csv_field(value: Column | str) -> Column:
    """Format a string as a CSV field, quoting only when required; null becomes an empty field."""
    text = F.coalesce(value, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    has_line_break = text.contains("\n") | text.contains("\r")
    return F.when(
        has_line_break | text.contains(",") | text.contains('"'), quoted
    ).otherwise(text)


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, f'\\A"({_QUOTED_CONTENT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
