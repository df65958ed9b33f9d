"""Global row indexing by a unique sort key, with index-based pagination and batching.

An unpartitioned window would number the whole table in a single task. Instead, rows are range-partitioned by key
into roughly equal ranges, and each range is numbered in its own task, offset by the row count of the preceding
ranges. The range boundaries are literals in the query plan, so a retried task produces the same indexes.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    get,
    lag,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from batchwell.functions.numbers import trunc_div

ROW_INDEX = "row_index"

_MAX_RANGES = 50_000
_SLICES_PER_RANGE = 8
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000


class _KeyRanges(NamedTuple):
    """Range boundary keys as strings (``cuts``) and the first row index of each range (``starts``)."""

    cuts: list[str]
    starts: list[int]


class RowIndexer:
    """Assign zero-based row indexes in ascending ``order_key`` order.

    The table is scanned several times and must not change between scans. Only one scan reads more than the key.
    """

    def __init__(self, rows: DataFrame, order_key: str, rows_per_task: int = 2_000_000):
        self._rows = rows
        self._keys = rows.select(order_key)
        # Use epoch microseconds because timestamp strings are ambiguous during the repeated hour when DST ends.
        self._key = (
            unix_micros(order_key)
            if self._keys.dtypes[0][1] == "timestamp"
            else col(order_key)
        )
        self._key_type = rows.select(self._key).dtypes[0][1]
        self._rows_per_task = rows_per_task

    @cached_property
    def count(self) -> int:
        """The number of rows."""
        return self._rows.count()

    def indexed(self) -> DataFrame:
        """Return all rows with a ``row_index`` column."""
        return self._number(self._rows, self._ranges)

    def in_whole_batches(self, batch_size: int) -> DataFrame:
        """Like :meth:`indexed`, but keep each batch of ``batch_size`` rows within a single partition.

        Each task handles consecutive whole batches. Keys are counted in much finer slices, and a slice that spans a
        task boundary is replicated to both tasks, each of which keeps only its own rows. This needs only one sort.
        A duplicate key across a task boundary fails the job, because the two tasks might order its rows differently.
        """
        validate_batch_size(batch_size)
        boundaries, offsets = self._slices
        stride = batch_size * max(
            1, math.ceil(self.count / self._task_count / batch_size)
        )
        task_offsets = [
            offsets[bisect_right(offsets, index) - 1]
            for index in range(0, max(1, self.count), stride)
        ]
        slice_bounds = _array_literal([*offsets, self.count], "bigint")
        start = get(slice_bounds, "_range")
        end = get(slice_bounds, col("_range") + 1)
        task_ids = sequence(trunc_div(start, stride), trunc_div(end - 1, stride)).cast(
            "array<int>"
        )
        indexed_df = self._number_from(
            self._with_range(self._rows, boundaries).withColumn(
                "_range", explode(task_ids)
            ),
            task_offsets,
        )
        previous_key = lag(struct(self._key)).over(
            Window.partitionBy("_range").orderBy(self._key)
        )
        is_boundary_duplicate = (col(ROW_INDEX) % stride == 0) & (
            previous_key == struct(self._key)
        )
        belongs_to_task = trunc_div(col(ROW_INDEX), stride) == col("_range")
        keep_row = when(
            is_boundary_duplicate, raise_error("the order key is not unique")
        ).otherwise(belongs_to_task)
        return (
            indexed_df.withColumn("_own", keep_row)
            .filter("_own")
            .drop("_range", "_own")
        )

    def between(self, start: int, limit: int) -> DataFrame:
        """Return up to ``limit`` rows from index ``start``, pushing key range predicates down to the scan."""
        validate_page_bounds(start, limit)
        boundaries, offsets = self._ranges
        first_range, last_range = (
            bisect_right(offsets, index) - 1 for index in (start, start + limit)
        )
        rows = self._rows
        if first_range > 0:
            rows = rows.filter(self._key >= self._as_keys(boundaries)[first_range - 1])
        if last_range < len(boundaries):
            rows = rows.filter(
                self._key.isNull() | (self._key < self._as_keys(boundaries)[last_range])
            )
        return self._number(rows, self._ranges).filter(
            col(ROW_INDEX).between(start, start + limit - 1)
        )

    @property
    def _task_count(self) -> int:
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        return min(
            _MAX_RANGES, max(parallelism, math.ceil(self.count / self._rows_per_task))
        )

    @cached_property
    def _ranges(self) -> _KeyRanges:
        return self._cut_into(self._task_count)

    @cached_property
    def _slices(self) -> _KeyRanges:
        return self._cut_into(self._task_count * _SLICES_PER_RANGE)

    def _cut_into(self, num_ranges: int) -> _KeyRanges:
        """Split the keys into ranges at sample quantiles. Sampling affects range balance but not the row indexes."""
        fraction = min(
            1.0,
            min(self._task_count * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
            / max(self.count, 1),
        )
        sample_df = (
            self._keys.dropna()
            .sample(fraction, seed=0)
            .select(self._key, self._key.cast("string"))
        )
        sampled_keys = [key_str for _, key_str in sorted(sample_df.collect())]
        stride = max(1, math.ceil(len(sampled_keys) / num_ranges))
        boundaries = sampled_keys[stride::stride]
        counts = dict(
            self._with_range(self._keys, boundaries).groupBy("_range").count().collect()
        )
        return _KeyRanges(
            boundaries,
            [
                0,
                *accumulate(
                    counts.get(range_id, 0) for range_id in range(len(boundaries))
                ),
            ],
        )

    def _as_keys(self, boundaries: list[str]) -> Column:
        return sort_array(_array_literal(boundaries, self._key_type))

    def _with_range(self, rows: DataFrame, boundaries: list[str]) -> DataFrame:
        """Add ``_range``, the number of boundaries at or below the key, using binary search."""
        boundary_keys = self._as_keys(boundaries)
        rows = rows.withColumn("_range", lit(0))
        range_id = col("_range")
        for power in reversed(range(len(boundaries).bit_length())):
            candidate_id = range_id + 2**power
            should_advance = self._key >= try_element_at(boundary_keys, candidate_id)
            rows = rows.withColumn(
                "_range", when(should_advance, candidate_id).otherwise(range_id)
            )
        return rows

    def _number(self, rows: DataFrame, ranges: _KeyRanges) -> DataFrame:
        return self._number_from(
            self._with_range(rows, ranges.cuts), ranges.starts
        ).drop("_range")

    def _number_from(self, df: DataFrame, offsets: list[int]) -> DataFrame:
        range_offset = get(_array_literal(offsets, "bigint"), "_range")
        row_number = F.row_number().over(
            Window.partitionBy("_range").orderBy(self._key)
        )
        return df.repartitionById(len(offsets), "_range").withColumn(
            ROW_INDEX, range_offset + row_number - 1
        )


def validate_page_bounds(start: int, limit: int) -> None:
    """Raise ``ValueError`` if ``start`` or ``limit`` is negative."""
    if start < 0 or limit < 0:
        raise ValueError(
            f"start and limit must not be negative: start={start}, limit={limit}"
        )


def validate_batch_size(batch_size: int) -> None:
    """Raise ``ValueError`` if a batch or page size is less than 1."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one row, not {batch_size}")


def compute_batch_id(batch_size: int) -> Column:
    """Return the zero-based batch id for each ``row_index``."""
    validate_batch_size(batch_size)
    return trunc_div(col(ROW_INDEX), batch_size)


def assign_batches(rows: DataFrame, order_key: str, batch_size: int) -> DataFrame:
    """Add ``row_index`` and assign consecutive rows to a ``batch_id``. The last batch may be partial."""
    batch_id = compute_batch_id(batch_size)
    return RowIndexer(rows, order_key).indexed().withColumn("batch_id", batch_id)


def compute_batch_bounds(batch_size: int) -> list[Column]:
    """Return ``batch_start`` and exclusive ``batch_end`` for a ``batch_id``. A partial batch's end is not clamped."""
    return [
        (col("batch_id") * batch_size).alias("batch_start"),
        ((col("batch_id") + 1) * batch_size).alias("batch_end"),
    ]


def compute_batch_ranges(rows: DataFrame, order_key: str, batch_size: int) -> DataFrame:
    """Return each batch's index bounds, actual ``row_count``, and the key bounds needed to read it independently."""
    batches_df = (
        assign_batches(rows.select(order_key), order_key, batch_size)
        .groupBy("batch_id")
        .agg(*build_key_range_aggs(order_key))
    )
    return batches_df.select(
        "batch_id", *compute_batch_bounds(batch_size), *batches_df.columns[1:]
    )


def build_key_range_aggs(key: str) -> list[Column]:
    """Build the aggregate expressions for a batch's ``row_count``, ``first_<key>`` and ``last_<key>``."""
    return [
        F.count("*").alias("row_count"),
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
    ]


def collect_in_row_order(value: Column) -> Column:
    """Collect one batch's values into an array ordered by ``row_index``. The batch size bounds the array length."""
    return sort_array(collect_list(struct(ROW_INDEX, value.alias("value"))))["value"]


def _array_literal(values: list[str] | list[int], element_type: str) -> Column:
    # The optimizer constant-folds one JSON string into an array; F.lit on a list would make a JVM call per element.
    return from_json(lit(json.dumps(values)), "array<string>").cast(
        f"array<{element_type}>"
    )
