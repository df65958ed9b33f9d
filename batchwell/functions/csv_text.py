"""Line and field parsing for CSV text with one record per line.

Spark's CSV reader silently repairs unclosed and stray quotes. Loads need to detect such records to quarantine
them, so this module defines the grammar explicitly: a field either contains no quotes or commas, or is quoted with
its inner quotes doubled. Backslash is not an escape character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from batchwell.functions.numbers import parse_decimal, parse_integer

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack depth on any line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_csv_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, keeping empty lines."""
    return split(_normalize_newlines(text), "\n")


def get_header_line(text: Column) -> Column:
    """Return the header line without its line terminator."""
    return substring_index(_normalize_newlines(text), "\n", 1)


def count_records(text: Column) -> Column:
    """Count the non-empty lines after the header."""
    return regexp_count(text, lit(r"\n(?!\r?\n|\z)")).cast("long")


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed or stray quote."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, or return null if it is not a valid value of that type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, FractionalType):
        return parse_decimal(text, data_type)
    return text.try_cast(data_type)


def _normalize_newlines(text: Column) -> Column:
    return replace(text, lit("\r\n"), lit("\n"))


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
