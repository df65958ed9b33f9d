"""Convert between paginated JSON array responses and typed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from batchwell.functions.json_values import JsonAccessor, with_json_array
from batchwell.functions.numbers import is_finite
from batchwell.functions.times import PRECISE_TIMESTAMP_OPTIONS
from batchwell.functions.urls import get_failure_reason, is_success_status
from batchwell.operators.positions import collect_in_row_order
from batchwell.operators.screening import REJECT_REASON

RECORD_COLUMN = "_record"


def explode_pages(pages_df: DataFrame, record_type: str) -> DataFrame:
    """Validate and explode pages (``http_status`` and ``body``) into one row per record or rejected page.

    A body is valid if it is an array of objects, or a JSON string containing one. Each record gets a zero-based
    ``record_no`` and is stored in ``RECORD_COLUMN`` as a struct or map of variants. ``body`` is kept only for
    rejected pages.
    """
    status = col("http_status")
    records = col("_records")
    reject_reason = coalesce(
        get_failure_reason(status),
        when(records.isNull(), "not_a_json_array").when(
            exists(records, isnull), "element_not_an_object"
        ),
    )
    is_valid = col(REJECT_REASON).isNull()
    exploded_records = posexplode_outer(when(is_valid, records)).alias(
        "record_no", RECORD_COLUMN
    )
    return (
        with_json_array(
            pages_df,
            "_records",
            when(is_success_status(status), col("body")),
            record_type,
        )
        .withColumn(REJECT_REASON, reject_reason)
        .withColumn("body", when(~is_valid, col("body")))
        .select(*pages_df.columns, REJECT_REASON, exploded_records)
        .filter(col("record_no").isNotNull() | ~is_valid)
    )


def decode_pages(
    pages_df: DataFrame, schema: StructType, json_key: Callable[[str], str] = str
) -> DataFrame:
    """Apply :func:`explode_pages` and parse each record into the columns of ``schema``.

    A column is null if its key is missing or its value has the wrong type. The ``has_key`` struct distinguishes
    missing keys from null values.
    """
    json_keys = {field.name: json_key(field.name) for field in schema}
    accessors = {
        name: JsonAccessor(col(RECORD_COLUMN)[key]) for name, key in json_keys.items()
    }
    return (
        explode_pages(
            pages_df,
            "struct<"
            + ", ".join(f"`{key}`: variant" for key in json_keys.values())
            + ">",
        )
        .withColumns(
            {
                field.name: accessors[field.name].typed(field.dataType)
                for field in schema
            }
        )
        .withColumn(
            "has_key",
            struct(
                *(accessor.exists().alias(name) for name, accessor in accessors.items())
            ),
        )
        .drop(RECORD_COLUMN)
    )


def with_page_length(pages_df: DataFrame, output_col: str) -> DataFrame:
    """Add the array length of each page's ``body``, or null if the request failed or the body contains no array."""
    # The elements are never read, so parse them as the cheapest type.
    parsed_df = with_json_array(
        pages_df,
        output_col,
        when(is_success_status(col("http_status")), col("body")),
        "binary",
    )
    return parsed_df.withColumn(output_col, array_size(output_col))


def encode_json_page(
    schema: StructType, json_key: Callable[[str], str] = str
) -> Column:
    """Aggregate one batch into a JSON array of records in row order.

    Every record includes every key. NaN and infinite values, which JSON cannot represent, are written as null.
    """

    def to_json_safe(field: StructField) -> Column:
        value = col(field.name)
        return (
            when(is_finite(value), value)
            if isinstance(field.dataType, (FloatType, DoubleType))
            else value
        )

    record = struct(
        *(to_json_safe(field).alias(json_key(field.name)) for field in schema)
    )
    return to_json(
        collect_in_row_order(record),
        {**PRECISE_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    )
