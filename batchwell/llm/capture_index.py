"""Build a single index over many web archives, ordered by URL and time, using an external merge sort.

Captures are first sorted into runs of bounded size within their input partitions. The runs are then range-partitioned
into roughly equal key ranges, and each task merges its slice of every run with a loser tree (Knuth, 1973).
The sort key includes the archive and record offset, so even a single URL's history can span many partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from batchwell.llm.texts import text_or_empty
from batchwell.llm.url_filter import extract_host
from batchwell.operators.joins import left_join_lookup
from batchwell.scratch import materialize, materialize_with_count, release_materialized

CAPTURES_PER_RUN = 10_000
CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "micros", "archive", "record_offset")
_KEY_BATCH_SIZE = 1024

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT key so a site's pages sort together: ``http://www.a.org/B?y&x#c`` -> ``org,a)/b?x&y``."""
    host = regexp_replace(extract_host(url), r"^(?:.*@)?(?:www\d*\.)?|:(?:80|443)$", "")
    path_and_query = lower(regexp_extract(url, "^(?s:.*?://[^/?#]*)?([^#]*)", 1))
    path, query = (get(split(path_and_query, r"\?", 2), index) for index in (0, 1))
    sorted_query = nullif(array_join(sort_array(split(query, "&")), "&"), lit(""))
    resource = concat_ws("?", coalesce(nullif(path, lit("")), lit("/")), sorted_query)
    return concat(array_join(reverse(split(host, r"\.")), ","), lit(")"), resource)


def build_capture_index(
    captures_df: DataFrame,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Order the records from :func:`batchwell.llm.warc.read_archives` by ``url_key`` and ``fetched_at``.

    Adds ``url_key``, the global ``position`` and the per-URL ``capture_no``, both zero-based. Ties are broken by
    ``archive`` and ``record_offset``. A null URL is treated as empty, null timestamps sort first, duplicate rows get
    consecutive positions, and empty input returns no rows.
    """
    payload_df = captures_df.drop("url_key", "position", "capture_no")
    keyed_df = payload_df.select(
        url_key(text_or_empty("url")).alias("url_key"),
        coalesce(unix_micros("fetched_at"), lit(-(2**63))).alias("micros"),
        text_or_empty("archive").alias("archive"),
        coalesce("record_offset", lit(-1)).alias("record_offset"),
        struct("*").alias("capture"),
    )
    run_schema = StructType(
        [*keyed_df.schema, *StructType.fromDDL("run long, place long")]
    )
    runs_df, row_count = materialize_with_count(
        keyed_df.mapInArrow(partial(_generate_sorted_runs, run_captures), run_schema)
    )
    parallelism = captures_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = runs_df.repartitionByRange(
        max(parallelism, math.ceil(row_count / range_captures)), *_SORT_COLUMNS
    )
    merged_schema = (
        runs_df.select("url_key", "capture")
        .schema.add("part", "integer")
        .add("place", "long")
    )
    merged_df = materialize(
        partitioned_df.mapInArrow(_merge_range_partition, merged_schema)
    )
    release_materialized(runs_df)

    # The unpartitioned window is cheap because its input has only one row per range partition.
    sizes_df = merged_df.groupBy("part").agg(count("*").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    indexed_df = left_join_lookup(
        merged_df, sizes_df.select("part", partition_offset.alias("before")), ["part"]
    )
    indexed_df = indexed_df.select(
        "url_key", "capture", (col("before") + col("place")).alias("position")
    )
    first_positions_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first")
    )
    capture_no = (col("position") - col("first")).alias("capture_no")
    return left_join_lookup(indexed_df, first_positions_df, ["url_key"]).select(
        "capture.*", "url_key", "position", capture_no
    )


def merge_sorted_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ``k`` sorted runs with a loser tree, using one comparison per tree level for each item."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return (
            heads[other] is None or heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _generate_sorted_runs(
    run_captures: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, run_captures)
        for batch in batches
        for offset in range(0, len(batch), run_captures)
    )
    for run_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        run = chunk.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        with_run_id = run.append_column("run", pa.array(np.full(len(run), run_id)))
        yield with_run_id.append_column("place", pa.array(np.arange(len(run))))


def _merge_range_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    # A shuffle does not preserve row order, so restore each run from its row indices without comparing sort keys.
    table = pa.Table.from_batches(buffered_batches).sort_by(
        [("run", "ascending"), ("place", "ascending")]
    )
    run_bounds = [
        *np.unique(table["run"].to_numpy(), return_index=True)[1].tolist(),
        len(table),
    ]
    runs = [
        _iter_sort_keys(table, start, stop)
        for start, stop in zip(run_bounds, run_bounds[1:])
    ]
    merged = table.select(["url_key", "capture"]).take(
        [key[-1] for key in merge_sorted_runs(runs)]
    )
    with_partition_id = merged.append_column(
        "part", pa.array(np.full(len(table), TaskContext.get().partitionId(), np.int32))
    )
    yield from with_partition_id.append_column(
        "place", pa.array(np.arange(len(table)))
    ).to_batches(CAPTURES_PER_RUN)


def _iter_sort_keys(table: pa.Table, start: int, stop: int) -> Iterator[tuple]:
    """Yield the sort key of each row in ``[start, stop)``, with its row index appended."""
    for offset in range(start, stop, _KEY_BATCH_SIZE):
        chunk = table.slice(offset, min(_KEY_BATCH_SIZE, stop - offset))
        yield from zip(
            *(chunk[name].to_pylist() for name in _SORT_COLUMNS), range(offset, stop)
        )
