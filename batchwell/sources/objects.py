"""List the files under a directory on the executors, and read them whole or in line-aligned splits.

Spark's built-in file sources skip empty files and files whose names start with an underscore or a dot, and they do
not provide line numbers. Loads that must account for every object and record should start from this listing instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from batchwell.folders import StoragePath, resolve_arrow_path
from batchwell.operators.csv_records import LINE_OFFSET_COLUMN
from batchwell.scratch import materialize_with_metrics

SPLIT_BYTES = 8 << 20

# Hadoop's directory for uncommitted job output, and its checksum files on local file systems.
_IGNORED_PATTERNS = ("_temporary", ".*.crc")
_ENTRY_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)


def list_objects(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list ``object_key``, ``size_bytes`` and ``landed_at`` for files whose name matches ``pattern``.

    Keys are relative to ``folder``. Each directory level is listed in parallel on the executors. No files are opened.
    """
    list_level = partial(
        _list_folders, StoragePath(spark, folder).qualified_path, pattern
    )
    prefixes_df = spark.range(0, 1, 1, 1).select(lit("").alias("prefix"))
    num_pending = 1
    level_dfs = []
    while num_pending:
        entries_df = prefixes_df.mapInArrow(
            list_level, from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries_df, metrics = materialize_with_metrics(
            entries_df, folders=count_if(~col("is_file"))
        )
        level_dfs.append(entries_df.where("is_file").drop("is_file"))
        num_pending = metrics["folders"]
        prefixes_df = entries_df.where(~col("is_file")).select(
            concat("object_key", lit("/")).alias("prefix")
        )
        prefixes_df = prefixes_df.repartition(
            max(1, min(num_pending, _get_num_partitions(spark))), "prefix"
        )
    return reduce(DataFrame.union, level_dfs)


def with_content(
    objects_df: DataFrame, folder: str, key: str = "object_key"
) -> DataFrame:
    """Add the full content of each listed object as ``csv_text``. For large files, use :func:`read_splits`."""
    spark = objects_df.sparkSession
    splits_df = objects_df.withColumns(
        {"_start": lit(0), "_end": lit(None).cast("long")}
    ).repartition(_get_num_partitions(spark), key)
    return _with_split_text(splits_df, StoragePath(spark, folder).qualified_path, key)


def read_splits(
    spark: SparkSession, folder: str, pattern: str = "*", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read files of any size as line-aligned splits, which ``operators.csv_records`` accepts in place of whole objects.

    Each ``csv_text`` contains the file's header followed by the lines that start within one ``split_bytes`` range of
    its ``object_key``. ``lines_before`` is the line count of the preceding splits, which requires a second pass over
    large files.
    """
    root = StoragePath(spark, folder).qualified_path

    @arrow_udf("long")
    def count_lines(keys: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        splits = zip(keys.to_pylist(), starts.to_pylist(), ends.to_pylist())
        counts = [
            _read_line_range(root, key, start, end)[1].count(b"\n") if end else 0
            for key, start, end in splits
        ]
        return pa.array(counts, pa.int64())

    start_offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(split_bytes)
    )
    end_offset = col("_start") + split_bytes
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = (
        list_objects(spark, folder, pattern)
        .withColumn("_start", explode(start_offsets))
        .select(
            "object_key",
            "_start",
            when(end_offset < col("size_bytes"), end_offset).alias("_end"),
        )
        .repartition(_get_num_partitions(spark), "object_key", "_start")
        .withColumn(LINE_OFFSET_COLUMN, count_lines("object_key", "_start", "_end"))
        .withColumn(
            LINE_OFFSET_COLUMN,
            coalesce(F.sum(LINE_OFFSET_COLUMN).over(preceding_window), lit(0)),
        )
        .repartition(_get_num_partitions(spark), "object_key", "_start")
    )
    return _with_split_text(splits_df, root, "object_key")


def _get_num_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count, because Spark cannot estimate the workload from file names alone."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _list_folders(
    root: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_path(root)
    for prefix in (
        prefix for batch in batches for prefix in batch["prefix"].to_pylist()
    ):
        entries = [
            dict(
                zip(
                    _ENTRY_SCHEMA.names,
                    (prefix + entry.base_name, entry.size, entry.mtime, entry.is_file),
                )
            )
            for entry in fs.get_file_info(FileSelector(f"{path}/{prefix}"))
            if not any(
                fnmatchcase(entry.base_name, ignored) for ignored in _IGNORED_PATTERNS
            )
            and (not entry.is_file or fnmatchcase(entry.base_name, pattern))
        ]
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _with_split_text(splits_df: DataFrame, root: str, key: str) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            content = b"".join(
                _read_line_range(
                    root, *(row[name][0].as_py() for name in (key, "_start", "_end"))
                )
            )
            yield row.append_column("csv_text", pa.array([content], pa.binary()))

    content_df = splits_df.mapInArrow(
        read_partition,
        splits_df.withColumn("csv_text", lit(None).cast("binary")).schema,
    )
    return content_df.withColumn("csv_text", col("csv_text").cast("string")).drop(
        "_start", "_end"
    )


def _read_line_range(
    root: str, key: str, start: int, end: int | None
) -> tuple[bytes, bytes]:
    """Return the file's header and the lines that start in the byte range ``[start, end)``.

    The header is empty when ``start`` is 0, because the lines already include it.
    """
    fs, path = resolve_arrow_path(root)
    with BufferedReader(fs.open_input_file(f"{path}/{key}")) as file:
        header = b""
        if start:
            header = file.readline()
            file.seek(start - 1)
            file.readline()
        if end is None:
            return header, file.read()
        lines = file.read(max(0, end - file.tell()))
        return header, (
            lines + file.readline() if lines and not lines.endswith(b"\n") else lines
        )
