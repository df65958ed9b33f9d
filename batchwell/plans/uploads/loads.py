"""Load CSV objects into typed tables, quarantining invalid records.

Each loader takes rows of ``object_key`` and ``csv_text``, read from an upload log with :func:`get_latest_objects` or
from a directory with ``sources.objects.read_splits``. It overwrites the table at ``location``, so reruns are
idempotent. With ``strict``, any invalid record fails the load before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, timestamp_seconds, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from batchwell.functions.numbers import parse_integer
from batchwell.functions.times import MAX_EPOCH_SECONDS, parse_day_first
from batchwell.operators import csv_records
from batchwell.operators.csv_records import SOURCE_LINE_COLUMNS
from batchwell.operators.dedup import drop_superseded
from batchwell.operators.screening import ValidationResult
from batchwell.plans.fires.pulls import FIRE_RECORD_SCHEMA
from batchwell.sources.catalog import SCHEMAS
from batchwell.sources.screened import write_validated


def get_latest_objects(uploads: DataFrame, dataset: str) -> DataFrame:
    """Return the latest content of each object in ``dataset``."""
    dataset_uploads = uploads.filter(col("dataset") == dataset)
    return drop_superseded(dataset_uploads, ["object_key"], "put_id").select(
        "object_key", "csv_text"
    )


def get_match_file_schema() -> StructType:
    """Return the match file schema: the match table's schema without the auto-generated ``match_no`` column."""
    return StructType(
        [
            field
            for field in StructType.fromDDL(SCHEMAS["match_scores"])
            if field.name != "match_no"
        ]
    )


def load_movies(
    objects: DataFrame, location: str, strict: bool = False
) -> ValidationResult:
    """Load movie files, whose fields are the IMDb id, movie id and title."""
    schema = StructType.fromDDL("imdb_id string, id bigint, title string")
    return write_validated(
        csv_records.parse_by_position(objects, schema),
        location,
        SOURCE_LINE_COLUMNS,
        strict,
    )


def load_ratings(
    objects: DataFrame, location: str, strict: bool = False
) -> ValidationResult:
    """Load rating files, whose fields are the movie id, rating and timestamp in integer epoch seconds."""
    schema = StructType.fromDDL(SCHEMAS["ratings"])
    records = csv_records.parse_by_position(
        objects, schema, {"rated_at": parse_epoch_seconds}
    )
    return write_validated(records, location, SOURCE_LINE_COLUMNS, strict)


def load_matches(
    objects: DataFrame, location: str, strict: bool = False
) -> ValidationResult:
    """Load match files, parsing dates in day-first format."""
    records = csv_records.parse_by_position(
        objects, get_match_file_schema(), {"match_date": parse_day_first}
    )
    return write_validated(records, location, SOURCE_LINE_COLUMNS, strict)


def load_fires(
    objects: DataFrame, location: str, strict: bool = False
) -> ValidationResult:
    """Load fire files with varying column order and count, aligning columns by their uppercase header names.

    Numbers that cannot be cast to the column type become null. Integers may have a trailing ``.0``, as written by
    tools without nullable integer types.
    """
    schema = StructType([*FIRE_RECORD_SCHEMA, StructField("remark", StringType())])
    raw_records = csv_records.parse_by_name(
        objects, {name: name.upper() for name in schema.names}
    )
    integer_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    raw_records = raw_records.withColumns(
        {name: regexp_replace(name, r"\.0\z", "") for name in integer_columns}
    )
    records = csv_records.convert_columns(
        raw_records, {field.name: field.dataType for field in schema}
    )
    return write_validated(records, location, SOURCE_LINE_COLUMNS, strict)


def load_with_inferred_schema(
    objects: DataFrame,
    columns: Sequence[str],
    location: str,
    strict: bool = False,
    fixed_types: Mapping[str, DataType] | None = None,
) -> ValidationResult:
    """Load named columns from files with no declared schema; a file missing any of them is rejected entirely.

    The table stores the fields as strings. Accepted rows are returned cast to types inferred from all accepted rows.
    ``fixed_types`` overrides inferred types; those columns are cast from the raw strings, with null on failure.
    """
    raw_records = csv_records.parse_by_name(
        objects, {name: name for name in columns}, required=True
    )
    accepted, rejected = write_validated(
        raw_records, location, SOURCE_LINE_COLUMNS, strict
    )
    column_types = csv_records.infer_types(accepted, columns) | dict(fixed_types or {})
    return ValidationResult(
        csv_records.convert_columns(accepted, column_types), rejected
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse positive integer epoch seconds to a timestamp; null beyond 32 bits, which catches millisecond epochs."""
    seconds = parse_integer(text)
    return when(seconds.between(1, MAX_EPOCH_SECONDS), timestamp_seconds(seconds))
