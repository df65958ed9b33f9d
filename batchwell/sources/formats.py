"""File formats with reader and writer options that preserve values across a write/read round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from batchwell.functions.times import PRECISE_TIMESTAMP_OPTIONS


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    options: Mapping[str, str | int | bool] = field(default_factory=dict)

    def with_options(self, **options: str | int | bool) -> FileFormat:
        """Return a copy with the given options added or overridden."""
        return FileFormat(self.name, {**self.options, **options})

    def reader(
        self, spark: SparkSession, schema: StructType | None = None
    ) -> DataFrameReader:
        """Return a reader for this format. If no schema is given, Spark infers it from the files."""
        reader = spark.read.format(self.name).options(**self.options)
        return reader if schema is None else reader.schema(schema)

    def writer(
        self, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Return a writer that partitions by ``partition_cols`` and fails if the output path already exists."""
        writer = (
            df.write.format(self.name)
            .options(**self.options)
            .partitionBy(*partition_cols)
        )
        # Unquoted, a null in a single-column CSV is written as a blank line, which readers skip.
        is_single_column = (
            self.name == "csv" and len(df.columns) == len(partition_cols) + 1
        )
        return writer.option("quoteAll", True) if is_single_column else writer


# Fail fast, because by default Spark parses malformed records as nulls.
_STRICT_TEXT_OPTIONS = {**PRECISE_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", _STRICT_TEXT_OPTIONS)

# Quotes are escaped by doubling, leading and trailing whitespace is preserved, and quoted fields may span lines.
# Empty strings are read back as null.
CSV = FileFormat("csv", _STRICT_TEXT_OPTIONS).with_options(
    header=True,
    escape='"',
    # Defaults to the NUL character, which would then be dropped from values that contain a quote.
    charToEscapeQuoteEscaping='"',
    lineSep="\n",
    multiLine=True,
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)
