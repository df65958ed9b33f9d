"""File-based tables (Parquet, CSV or JSON) that can be overwritten safely during concurrent reads.

Spark's overwrite mode deletes before it writes, so a concurrent reader finds no data and a failed write loses the
table. Instead, every write here goes to a new directory and is then committed with a marker file::

    <location>/data/write=<id>/[run_key=<run>/][<column>=<value>/]part-*
    <location>/markers/<number>.<action>.<id>.<label>

Data files are never overwritten or renamed, so a DataFrame reads a consistent snapshot until that snapshot
expires. ``superseded()`` and ``abandoned()`` list the paths that a retention policy may delete.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from batchwell.errors import RowCountMismatchError
from batchwell.folders import StoragePath
from batchwell.functions.times import as_utc, run_key
from batchwell.sources.formats import PARQUET, FileFormat
from batchwell.sources.markers import (
    WriteAction,
    CommitMarker,
    CommitLog,
    get_active_markers,
    next_sequence_number,
)
from batchwell.sources.merge_rules import MergeRule

RUN_KEY = "run_key"
BATCH_LABEL_PREFIX = "batch-"
SCHEMA_FILE = "schema.ddl"
_WRITE_COLUMN = "write"
_WRITE_DIR_PATTERN = re.compile(f"{_WRITE_COLUMN}=w[0-9a-f]{{32}}")
_WHOLE_TABLE_LABEL = "table"


class Table(Protocol):
    """Interface for the target of a copy job, implemented by both file-based and database tables."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def count(self) -> int:
        """Return the current row count."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the table with ``transform`` applied to its current rows and return the new row count."""


class ExpiryResult(NamedTuple):
    """Bytes freed by an expiry, and the paths ``left`` for the table's owner to delete in the given order."""

    freed_bytes: int
    left: list[str]


class _CommittedStorage:
    """Base class that writes, commits and scans the data directories of a table location.

    Columns are matched to ``schema`` by name. The schema is optional for Parquet, at the cost of schema inference on
    every read. ``split_by`` lists the partition columns, which enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        *,
        file_format: FileFormat = PARQUET,
        split_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._root = StoragePath(spark, self.location)
        schema = self._root.read_text(SCHEMA_FILE) if schema is None else schema
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self.split_by = tuple(split_by)
        self._log = CommitLog(self._root)

    def superseded(self, cutoff: datetime | None = None) -> list[str]:
        """List the data directories superseded before ``cutoff`` (default: now), followed by their marker files."""
        marker_paths = self._log.history()
        if cutoff is not None:
            marker_paths = {
                m: path
                for m, path in marker_paths.items()
                if StoragePath(self.spark, path).changed_at() < as_utc(cutoff)
            }
        expired = sorted(
            {marker for marker in marker_paths if marker.action != WriteAction.DELETE}
            - {*self._in_force([*marker_paths])}
        )
        return [*map(self._folder, expired), *map(marker_paths.get, expired)]

    def abandoned(self, cutoff: datetime) -> list[str]:
        """List the directories of failed writes: those never committed and last modified before ``cutoff``."""
        data_dir = self._root.child("data")
        committed = {
            f"{_WRITE_COLUMN}={marker.write_id}" for marker in self._log.history()
        }
        uncommitted = (
            name
            for name in sorted(data_dir.names())
            if _WRITE_DIR_PATTERN.fullmatch(name) and name not in committed
        )
        return [
            folder.path
            for folder in map(data_dir.child, uncommitted)
            if folder.changed_at() < as_utc(cutoff)
        ]

    def expire(
        self, replaced_before: datetime | None, abandoned_before: datetime
    ) -> ExpiryResult:
        """Delete the :meth:`superseded` and :meth:`abandoned` paths that the current run created.

        The library never deletes data from an earlier run or another writer; those paths are returned instead.
        """
        freed_bytes, remaining_paths = 0, []
        for path in (
            *self.abandoned(abandoned_before),
            *self.superseded(replaced_before),
        ):
            entry = StoragePath(self.spark, path)
            if not entry.exists():
                continue
            # Deleting a marker could reactivate an older one, so only do so once all preceding paths are gone.
            if entry.made_by_this_run and (
                not remaining_paths or path.startswith(f"{self.location}/data/")
            ):
                freed_bytes += entry.size_bytes()
                entry.discard()
            else:
                remaining_paths.append(path)
        return ExpiryResult(freed_bytes, remaining_paths)

    def _in_force(self, markers: list[CommitMarker]) -> list[CommitMarker]:
        return get_active_markers(markers)

    def _folder(self, marker: CommitMarker) -> str:
        return self._write_folder(marker.write_id)

    def _write_folder(self, write_id: str) -> str:
        return f"{self.location}/data/{_WRITE_COLUMN}={write_id}"

    def _write(self, df: DataFrame, folder: str, *outer_partition_cols: str) -> int:
        if self.schema is not None:
            df = df.select(
                *outer_partition_cols, *map(_cast_to_field, self.schema.toNullable())
            )
        StoragePath(self.spark, folder).reserve()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        self._format.writer(observed_df, [*outer_partition_cols, *self.split_by]).save(
            folder
        )
        return observation.get["rows"]

    def _announce(
        self,
        action: WriteAction,
        write_id: str,
        labels: Iterable[str],
        sequence_number: int | None = None,
    ) -> list[CommitMarker]:
        sequence_number = sequence_number or next_sequence_number(self._log.current())
        markers = [
            CommitMarker(sequence_number, action, write_id, label) for label in labels
        ]
        self._log.add(markers)
        return markers

    def _scan(
        self, markers: Sequence[CommitMarker], *outer_partition_cols: str
    ) -> DataFrame:
        return self._scan_folders(
            [self._folder(marker) for marker in markers], *outer_partition_cols
        )

    def _scan_folders(
        self, folders: list[str], *outer_partition_cols: str
    ) -> DataFrame:
        schema = self.schema
        if schema is not None:
            schema = StructType(
                [
                    *(StructField(name, StringType()) for name in outer_partition_cols),
                    *schema.toNullable(),
                ]
            )
        if not folders:
            if schema is None:
                raise FileNotFoundError(
                    f"{self.location} has no finished write to take a schema from"
                )
            return self.spark.range(0).select(
                *(lit(None).cast(c.dataType).alias(c.name) for c in schema)
            )
        reader = self._format.reader(self.spark, schema).option(
            "basePath", f"{self.location}/data"
        )
        df = reader.load(folders)
        return (
            df.drop(_WRITE_COLUMN)
            if schema is None
            else df.select(*(f"`{name}`" for name in schema.names))
        )


class StoredTable(_CommittedStorage):
    """A table whose overwrites and appends apply to the whole table."""

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, merging any partial results written by a stream."""
        active_markers = get_active_markers(self._log.current())
        merge_rule = MergeRule.stored_in(self._root)
        df = self._scan(active_markers)
        return (
            df
            if merge_rule is None
            else merge_rule.show(
                merge_rule.merge(df) if len(active_markers) > 1 else df
            )
        )

    def count(self) -> int:
        """Return the current row count."""
        return self.read().count()

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._store_whole(df, WriteAction.REPLACE)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._store_whole(df, WriteAction.APPEND)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the table with ``transform`` applied to its current rows and return the new row count.

        The commit is ordered directly after the writes it read, so concurrent writes are preserved.
        """
        markers = self._log.current()
        current_df = self._scan(get_active_markers(markers))
        rewritten_df = transform(current_df)
        if sorted(rewritten_df.dtypes) != sorted(current_df.dtypes):
            raise ValueError(
                f"a rewrite must keep the columns {current_df.dtypes}, but gives {rewritten_df.dtypes}"
            )
        return self._store_whole(
            rewritten_df.to(current_df.schema.toNullable()),
            WriteAction.REWRITE,
            "0",
            next_sequence_number(markers),
        )

    def _store_whole(
        self,
        df: DataFrame,
        action: WriteAction,
        label: str = _WHOLE_TABLE_LABEL,
        sequence_number: int | None = None,
    ) -> int:
        if MergeRule.stored_in(self._root):
            raise ValueError(
                f"{self.location} holds the partial results of a stream, which alone may write to it"
            )
        return self._store(df, action, label, sequence_number)[1]

    def _store(
        self,
        df: DataFrame,
        action: WriteAction,
        label: str,
        sequence_number: int | None,
    ) -> tuple[CommitMarker, int]:
        write_id = _new_write_id()
        row_count = self._write(df, self._write_folder(write_id))
        return self._announce(action, write_id, [label], sequence_number)[0], row_count


class RunPartitionedTable(_CommittedStorage):
    """A table partitioned by run. Writing one logical date never reads or modifies another."""

    def run_keys(self) -> list[str]:
        """Return the keys of all committed runs, oldest first, including runs that wrote no rows."""
        return sorted({marker.label for marker in self._live(None)})

    def read(self, logical_dates: Iterable[datetime] | None = None) -> DataFrame:
        """Read the given runs (default: all) with a leading ``run_key`` column, without listing other runs' files."""
        return self.read_keys(
            None if logical_dates is None else map(run_key, logical_dates)
        )

    def read_keys(self, run_keys: Iterable[str] | None) -> DataFrame:
        """Like :meth:`read`, but select runs by key."""
        return self._scan(self._live(run_keys), RUN_KEY)

    def folders_of(self, logical_date: datetime) -> list[str]:
        """Return the data directories of a run."""
        return [self._folder(marker) for marker in self._live([run_key(logical_date)])]

    def read_part(self, logical_date: datetime, partition_value: int) -> DataFrame:
        """Like :meth:`read`, for the partition of a run whose first ``split_by`` column equals ``partition_value``."""
        folders = (
            StoragePath(self.spark, f"{run_dir}/{self.split_by[0]}={partition_value}")
            for run_dir in self.folders_of(logical_date)
        )
        return self._scan_folders(
            [folder.path for folder in folders if folder.names()], RUN_KEY
        )

    def read_write(self, marker: CommitMarker) -> DataFrame:
        """Read the rows written by a single :meth:`replace` or :meth:`append` call, ignoring later writes."""
        return self._scan([marker], RUN_KEY).drop(RUN_KEY)

    def replace(
        self, logical_date: datetime, df: DataFrame, expected_rows: int | None = None
    ) -> CommitMarker:
        """Overwrite a run with ``df``, even if empty. If given, ``expected_rows`` must match for the write to commit."""
        return self._store(logical_date, df, WriteAction.REPLACE, expected_rows)

    def append(self, logical_date: datetime, df: DataFrame) -> CommitMarker:
        """Append ``df`` to a run."""
        return self._store(logical_date, df, WriteAction.APPEND, None)

    def delete(self, logical_date: datetime) -> None:
        """Logically delete a run if it exists."""
        if run_key(logical_date) in self.run_keys():
            self._announce(WriteAction.DELETE, _new_write_id(), [run_key(logical_date)])

    def replace_runs(self, df: DataFrame, run_keys: Iterable[str] = ()) -> list[str]:
        """Overwrite every run in the ``run_key`` column or in ``run_keys`` in one Spark job, and return their keys.

        No run is committed until all are written, so an interruption never leaves a run partially overwritten.
        """
        write_id = _new_write_id()
        folder = StoragePath(self.spark, self._write_folder(write_id))
        self._write(df, folder.path, RUN_KEY)
        prefix = f"{RUN_KEY}="
        non_empty_runs = {
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        }
        empty_runs = set(run_keys) - non_empty_runs
        for key in empty_runs:
            folder.touch(f"{prefix}{key}/_SUCCESS")
        keys = sorted(non_empty_runs | empty_runs)
        for key in keys:
            folder.own_child(f"{prefix}{key}")
        self._announce(WriteAction.REPLACE, write_id, keys)
        return keys

    def _store(
        self,
        logical_date: datetime,
        df: DataFrame,
        action: WriteAction,
        expected_rows: int | None,
    ) -> CommitMarker:
        write_id = _new_write_id()
        key = run_key(logical_date)
        row_count = self._write(df.drop(RUN_KEY), self._run_folder(write_id, key))
        if expected_rows is not None and row_count != expected_rows:
            raise RowCountMismatchError(
                f"run {key} wrote {row_count} of {expected_rows} rows and stays unpublished"
            )
        return self._announce(action, write_id, [key])[0]

    def _live(self, run_keys: Iterable[str] | None) -> list[CommitMarker]:
        requested_keys = None if run_keys is None else set(run_keys)
        return [
            marker
            for marker in self._in_force(self._log.current())
            if requested_keys is None or marker.label in requested_keys
        ]

    def _in_force(self, markers: list[CommitMarker]) -> list[CommitMarker]:
        markers_by_run = defaultdict(list)
        for marker in markers:
            markers_by_run[marker.label].append(marker)
        return [
            marker
            for run_markers in markers_by_run.values()
            for marker in get_active_markers(run_markers)
        ]

    def _folder(self, marker: CommitMarker) -> str:
        return self._run_folder(marker.write_id, marker.label)

    def _run_folder(self, write_id: str, key: str) -> str:
        return f"{self._write_folder(write_id)}/{RUN_KEY}={key}"


def open_table(spark: SparkSession, location: str) -> StoredTable | RunPartitionedTable:
    """Open the table at ``location``, inferring its type from the commit markers."""
    markers = CommitLog(StoragePath(spark, location)).current()
    labels = (
        marker.label for marker in markers if marker.action != WriteAction.REWRITE
    )
    is_whole_table = all(
        label == _WHOLE_TABLE_LABEL or label.startswith(BATCH_LABEL_PREFIX)
        for label in labels
    )
    return (
        StoredTable(spark, location)
        if is_whole_table
        else RunPartitionedTable(spark, location)
    )


def _cast_to_field(column: StructField) -> Column:
    cast_col = col(f"`{column.name}`").cast(column.dataType)
    return (
        cast_col.alias(column.name, metadata=column.metadata)
        if column.metadata
        else cast_col
    )


def _new_write_id() -> str:
    # The letter prefix stops partition type inference from parsing an id such as 12e4 as a number.
    return f"w{uuid.uuid4().hex}"
