"""Helpers for running streaming queries and writing their micro-batches to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from batchwell.functions.times import format_interval
from batchwell.sources.markers import (
    WriteAction,
    CommitMarker,
    get_active_markers,
    next_sequence_number,
)
from batchwell.sources.merge_rules import MergeRule
from batchwell.sources.tables import BATCH_LABEL_PREFIX, SCHEMA_FILE, StoredTable

_MICRO_BATCH_COLUMN = "_micro_batch"
_BATCHES_PER_GENERATION = 100


class StreamTable(StoredTable):
    """An idempotent streaming sink that commits each micro-batch once, even on replay. Only one stream may write to it.

    With ``merge``, the table is merge-on-read: it stores partial results, which any ``StoredTable`` at this location
    reads as one row per key. Each trigger therefore writes only its changes. Once there are ``compact_after`` active
    writes, the most recent ones are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        *,
        merge: MergeRule | None = None,
        compact_after: int = 32,
        split_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema, split_by=split_by)
        self._rule = merge
        self._compact_after = max(2, compact_after)
        if merge:
            merge.store_in(self._root)
        # Persist the schema, since a reader may open the table before there is a data file to infer it from.
        if self.schema is not None and not self._root.child(SCHEMA_FILE).exists():
            self._root.write_text(SCHEMA_FILE, self.schema.toNullable().toDDL())

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless already committed. With a merge rule, it must have at most one row per key."""
        markers = self._log.current()
        if any(
            marker.action == WriteAction.APPEND and _get_batch_id(marker) >= batch_id
            for marker in markers
        ):
            # A replayed batch must still be fully evaluated so that Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()
            return
        if (
            self._rule
            and len(active_markers := get_active_markers(markers))
            >= self._compact_after
        ):
            to_compact = _select_markers_to_compact(active_markers)
            compacted_df = self._by_folder(self._rule.merge(self._scan(to_compact)))
            markers.append(
                self._store(
                    compacted_df,
                    WriteAction.REWRITE,
                    str(to_compact[0].number),
                    next_sequence_number(markers),
                )[0]
            )
        label = f"{BATCH_LABEL_PREFIX}{batch_id}"
        markers.append(
            self._store(
                self._by_folder(batch_df),
                WriteAction.APPEND,
                label,
                next_sequence_number(markers),
            )[0]
        )
        if (batch_id + 1) % _BATCHES_PER_GENERATION == 0:
            self._log.start_generation(get_active_markers(markers))

    def added_by(self, *batch_ids: int) -> DataFrame:
        """Read the given micro-batches as stored. With a merge rule, only the latest is guaranteed to be available."""
        labels = {f"{BATCH_LABEL_PREFIX}{batch_id}" for batch_id in batch_ids}
        return self._scan(
            [marker for marker in self._log.current() if marker.label in labels]
        )

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while still splitting skewed partitions."""
        return df.hint("rebalance", *self.split_by) if self.split_by else df


def run_stream(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
    until_idle: bool = False,
) -> None:
    """Process the available data and return, or run until stopped if ``trigger_interval`` is given.

    With ``until_idle``, data that arrives during processing is included, and the call returns once none is pending.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{location}/checkpoint"
    )
    if trigger_interval is not None:
        writer = writer.trigger(processingTime=format_interval(trigger_interval))
    elif not until_idle:
        writer = writer.trigger(availableNow=True)
    query = writer.foreachBatch(process_batch).start()
    try:
        if until_idle:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_rule: MergeRule,
    location: str,
    trigger_interval: timedelta | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Store the partial aggregate of each micro-batch, and return all results so far merged by ``merge_rule``."""
    table = StreamTable(
        stream.sparkSession,
        location,
        aggregate_batch(stream).schema,
        merge=merge_rule,
        split_by=split_by,
    )
    run_stream(
        stream,
        location,
        lambda batch_df, batch_id: table.add(aggregate_batch(batch_df), batch_id),
        trigger_interval,
    )
    return table.read()


def upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    location: str,
    trigger_interval: timedelta | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate, and return the latest row for each key."""

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn(_MICRO_BATCH_COLUMN, lit(batch_id).cast("long"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(with_batch_id(batch_df, batch_id), batch_id)

    schema = with_batch_id(aggregated_df, 0).schema
    latest_exprs = {
        name: f"max_by({name}, {_MICRO_BATCH_COLUMN})"
        for name in schema.names
        if name not in keys
    }
    table = StreamTable(
        aggregated_df.sparkSession,
        location,
        schema,
        merge=MergeRule(keys, latest_exprs, aggregated_df.columns),
    )
    run_stream(
        aggregated_df, location, upsert_batch, trigger_interval, output_mode="update"
    )
    return table.read()


def _select_markers_to_compact(
    active_markers: list[CommitMarker],
) -> list[CommitMarker]:
    """Select the most recent writes, stopping at one that covers more triggers than all later writes combined.

    That write and all older ones are excluded, so write amplification grows only logarithmically with the table.
    """
    sequence_numbers = [0, *(marker.number for marker in active_markers)]
    start = len(active_markers) - 2
    while (
        start > 0
        and sequence_numbers[start] - sequence_numbers[start - 1]
        <= sequence_numbers[-1] - sequence_numbers[start]
    ):
        start -= 1
    return active_markers[start:]


def _get_batch_id(marker: CommitMarker) -> int:
    return (
        int(marker.label.removeprefix(BATCH_LABEL_PREFIX))
        if marker.label.startswith(BATCH_LABEL_PREFIX)
        else -1
    )
