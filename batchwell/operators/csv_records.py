"""Parse CSV objects or their splits, one per row in ``csv_text``, into typed records.

Other input columns, such as the object key, are passed through to every record. The parsers return validated
rows (see ``sources.screened``) that also include ``line_no`` and the raw ``record_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from batchwell.functions import csv_text
from batchwell.functions.evaluation import evaluate_once
from batchwell.functions.numbers import parse_decimal, parse_integer
from batchwell.operators.screening import REJECT_REASON

Converter = Callable[[Column], Column]

# Columns used to locate and fix a rejected record. Accepted records do not need them.
SOURCE_LINE_COLUMNS = ("line_no", "record_text")
# For a split: the number of lines in the source object before the split's first line, ignoring its copied header.
LINE_OFFSET_COLUMN = "lines_before"


def split_lines(objects: DataFrame) -> DataFrame:
    """Explode objects into one ``record_text`` row per line, with a 1-based ``line_no``. A copied header gets 0."""
    lines = objects.select(
        "*",
        posexplode(csv_text.split_csv_lines(col("csv_text"))).alias(
            "line_no", "record_text"
        ),
    )
    index = col("line_no")
    offset = (
        col(LINE_OFFSET_COLUMN) if LINE_OFFSET_COLUMN in objects.columns else lit(0)
    )
    line_no = when(offset == 0, index + 1).when(index > 0, offset + index).otherwise(0)
    return lines.withColumn("line_no", line_no).drop("csv_text", LINE_OFFSET_COLUMN)


def split_records(objects: DataFrame) -> DataFrame:
    """Like :func:`split_lines`, but skip the header and empty lines."""
    return split_lines(objects).filter(_is_data_line())


def with_header(objects: DataFrame) -> DataFrame:
    """Add the array of column names as ``header``; null if the first line has an unclosed or stray quote."""
    return objects.withColumn(
        "header",
        evaluate_once(csv_text.parse_fields(csv_text.get_header_line(col("csv_text")))),
    )


def split_fields(records: DataFrame, field_count: Column) -> DataFrame:
    """Parse each record into a ``fields`` array, rejecting records with malformed quotes or the wrong field count."""
    fields = col("fields")
    reason = when(fields.isNull(), "bad_quotes").when(
        ~size(fields).eqNullSafe(field_count), "wrong_field_count"
    )
    return records.withColumn(
        "fields", evaluate_once(csv_text.parse_fields(col("record_text")))
    ).withColumn(REJECT_REASON, reason)


def parse_by_position(
    objects: DataFrame,
    schema: StructType,
    converters: Mapping[str, Converter] | None = None,
) -> DataFrame:
    """Map fields to a declared schema by position, ignoring the header.

    Empty fields are null. A record is rejected if a non-empty field cannot be converted to its type. ``converters``
    overrides the default conversion per column; each function must return null for invalid input.
    """
    column_converters = {
        column.name: partial(csv_text.parse_field, data_type=column.dataType)
        for column in schema
    }
    column_converters |= converters or {}
    indexed_names = list(enumerate(schema.names))
    values = {
        name: column_converters[name](_get_field_or_null(lit(index)))
        for index, name in indexed_names
    }
    # The lambda also keeps this step out of whole-stage code generation, where the conversions of a wide schema
    # would make one method too long for the JVM to compile.
    is_non_empty = transform("fields", lambda field: field != "")
    type_errors = [
        when(isnull(name) & get("_is_filled", index), f"invalid_{name}")
        for index, name in indexed_names
    ]
    return (
        split_fields(split_records(objects), lit(len(schema)))
        .withColumns({**values, "_is_filled": is_non_empty})
        .withColumn(REJECT_REASON, coalesce(REJECT_REASON, *type_errors))
        .drop("fields", "_is_filled")
    )


def parse_by_name(
    objects: DataFrame, header_mapping: Mapping[str, str], required: bool = False
) -> DataFrame:
    """Map fields to string columns by header name, regardless of each object's column order.

    ``header_mapping`` maps each output column to its exact header name; for duplicate headers the first is used. Empty
    fields and missing columns are null. With ``required``, an object with a missing column is instead rejected
    entirely, as a single row containing its header line.
    """
    header_names = lit(list(header_mapping.values()))
    indices = transform(
        header_names,
        lambda header_name: coalesce(array_position("header", header_name), lit(0)) - 1,
    )
    with_indices = with_header(objects).withColumn(
        "_places", evaluate_once(indices.cast("array<int>"))
    )
    is_rejected = lit(required) & array_contains("_places", -1)
    records = split_lines(with_indices).filter(
        when(is_rejected, col("line_no") == 1).otherwise(_is_data_line())
    )
    return (
        split_fields(records, size("header"))
        .withColumns(
            {
                name: _get_field_or_null(col("_places")[index])
                for index, name in enumerate(header_mapping)
            }
        )
        .withColumn(
            REJECT_REASON,
            when(is_rejected, "missing_columns").otherwise(col(REJECT_REASON)),
        )
        .drop("header", "_places", "fields")
    )


def infer_types(records: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer a type for each string column from all of its values.

    A column is numeric only if every non-empty value is a number, so no text is ever lost. Digit strings that have
    a leading zero or overflow 64 bits are treated as identifiers and keep their column a string.
    """

    def count_value_types(text: Column) -> Column:
        is_identifier = (
            text.rlike(r"\A0\d+\z")
            | text.rlike(r"\A[+-]?\d+\z") & parse_integer(text).isNull()
        )
        values_by_type = (
            nullif(text, lit("")),
            parse_decimal(text),
            parse_integer(text),
            when(is_identifier, 1),
        )
        return array(*map(count, values_by_type))

    def choose_type(
        value_count: int, numeric_count: int, integer_count: int, identifier_count: int
    ) -> DataType:
        if not value_count or numeric_count < value_count or identifier_count:
            return StringType()
        return LongType() if integer_count == numeric_count else DoubleType()

    type_counts = records.agg(
        *(count_value_types(col(name)) for name in columns)
    ).first()
    return {name: choose_type(*counts) for name, counts in zip(columns, type_counts)}


def convert_columns(records: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Convert string columns to the given types. Invalid values become null."""
    return records.withColumns(
        {
            name: csv_text.parse_field(col(name), data_type)
            for name, data_type in types.items()
        }
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("record_text") != "")


def _get_field_or_null(index: Column) -> Column:
    field = get("fields", index)
    return when(field != "", field)
