"""Readers and writers for flat files exchanged with external systems: CSV drops, bulk-load files and staged JSON."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from batchwell.folders import StoragePath
from batchwell.functions.times import run_key
from batchwell.operators.csv_records import Converter
from batchwell.operators.projection import select_columns
from batchwell.sources.formats import CSV, JSON_LINES, FileFormat

# Line endings and timestamp formats vary between external systems, so only the quoting rules are fixed.
_EXTERNAL_CSV_FORMAT = FileFormat("csv").with_options(
    header=True, escape='"', charToEscapeQuoteEscaping='"', mode="FAILFAST"
)

# Database bulk-load convention: \N is null, and a literal backslash is doubled.
_TSV_FORMAT = CSV.with_options(sep="\t", header=False, nullValue=r"\N")
# Also escape a leading byte-order mark, which readers would otherwise strip from the first value in a file.
_ESCAPE_PATTERN = r"(\\|\A\x{FEFF})"


def write_tsv(rows: DataFrame, folder: str) -> None:
    """Write headerless TSV files to a new folder, keeping nulls, empty strings and a literal ``\\N`` distinct."""
    _TSV_FORMAT.writer(
        _regexp_replace_string_columns(rows, _ESCAPE_PATTERN, r"\\$1")
    ).save(folder)


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_tsv`, mapping their fields to ``schema`` by position."""
    return _regexp_replace_string_columns(
        _TSV_FORMAT.reader(spark, schema).load(folder), r"(?s)\\(.)", "$1"
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    converters: Mapping[str, Converter] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header, applying ``schema`` by position and failing on the first malformed record.

    ``converters`` maps column names to custom conversions, such as parsing epoch seconds. Large files are split
    across tasks unless ``multiline`` is set to allow line breaks inside quoted fields.
    """
    converters = converters or {}

    def convert_column(name: str) -> Column:
        raw_value = col(name)
        conversion_error = raise_error(
            format_string("invalid %s: %s", lit(name), raw_value)
        )
        return when(
            raw_value.isNotNull(),
            coalesce(converters[name](raw_value), conversion_error),
        )

    read_schema = StructType(
        [
            StructField(c.name, StringType()) if c.name in converters else c
            for c in schema
        ]
    )
    df = (
        _EXTERNAL_CSV_FORMAT.with_options(multiLine=multiline)
        .reader(spark, read_schema)
        .load(path)
    )
    return df.withColumns({name: convert_column(name) for name in converters})


def read_inferred_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read well-formed CSV files that share one header, inferring the schema. Values such as ``NA`` stay strings.

    Large files are split across tasks. For many small files with different headers, or to retain malformed
    records, use ``sources.objects.read_splits`` with ``operators.csv_records``.
    """
    df = (
        _EXTERNAL_CSV_FORMAT.with_options(inferSchema=True, enforceSchema=False)
        .reader(spark)
        .load(path)
    )
    return select_columns(df, columns)


@contextmanager
def staged_as_json(
    rows: DataFrame, folder: str, logical_date: datetime
) -> Iterator[DataFrame]:
    """Stage one JSON Lines file per ``batch_id`` under the run's folder, and yield a DataFrame that reads them.

    Actions on the staged DataFrame do not recompute ``rows`` or repeat its requests. The files are written to a
    temporary subfolder that is deleted when the ``with`` block exits.
    """
    spark = rows.sparkSession
    with StoragePath(spark, folder).child(
        run_key(logical_date)
    ).temporary_child() as staging_dir:
        JSON_LINES.writer(rows.repartition("batch_id"), ["batch_id"]).save(
            f"{staging_dir}/parts"
        )
        yield JSON_LINES.reader(spark, rows.schema).load(f"{staging_dir}/parts").select(
            *rows.columns
        )


def _regexp_replace_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    def replace_in_column(name: str) -> Column:
        return regexp_replace(col(f"`{name}`"), pattern, replacement)

    return rows.withColumns(
        {
            name: replace_in_column(name)
            for name, data_type in rows.dtypes
            if data_type == "string"
        }
    )
