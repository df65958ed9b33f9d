"""Consumers of a stream of uploads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from batchwell.functions.csv_text import count_records
from batchwell.functions.times import HOUR, shift_time
from batchwell.operators.joins import join_on
from batchwell.plans.uploads.runs import (
    RUN_COLUMNS,
    find_complete_runs,
    is_planned_batch,
)
from batchwell.sources.merge_rules import MergeRule
from batchwell.streaming.tables import StreamTable, merge_stream, run_stream

_CONSUMED_OBJECTS_RULE = MergeRule(
    keys=["dataset", "feed", "object_key"],
    columns={
        "put_id": "max(put_id)",
        "uploads": "sum(uploads)",
        "records": "max_by(records, put_id)",
        "first_date": "min(first_date)",
        "last_date": "max(last_date)",
    },
)
_FIRST_LANDINGS_RULE = MergeRule(
    [*RUN_COLUMNS, "batch_no"], {"landed_at": "min(landed_at)"}
)
_SIGNALS_RULE = MergeRule(
    RUN_COLUMNS,
    {name: f"min({name})" for name in ("started_at", "completed_at", "signalled_in")},
)


def keep_consumed_objects(
    uploads: DataFrame, location: str, every: timedelta | None = None
) -> DataFrame:
    """Process each upload once, tracking the upload count, date range and latest record count per feed and object."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        record_count = count_records(col("csv_text"))
        logical_date = col("logical_date")
        partial_cols = {
            "uploads": lit(1),
            "records": record_count,
            "first_date": logical_date,
            "last_date": logical_date,
        }
        return _CONSUMED_OBJECTS_RULE.merge(batch_df.withColumns(partial_cols))

    return merge_stream(
        uploads, aggregate_batch, _CONSUMED_OBJECTS_RULE, location, every
    )


def summarise_feeds(consumed_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`keep_consumed_objects` into counts and a covered interval per feed."""
    return consumed_df.groupBy("dataset", "feed").agg(
        F.sum("uploads").alias("uploads"),
        count("*").alias("objects"),
        F.sum("records").alias("records"),
        *_covered_interval_columns("first_date", "last_date"),
    )


def signal_complete_runs(
    uploads: DataFrame, location: str, every: timedelta | None = None
) -> DataFrame:
    """Store one completion signal per run once all of its batches have landed, and return the signals.

    A batch's landing time is that of its first upload. If an out-of-order upload has an earlier landing time, the
    signal's timestamps are corrected. ``signalled_in``, the id of the micro-batch that completed the run, never
    changes, so a reader that uses it as a high-water mark processes each run once.
    """

    def get_first_landings(df: DataFrame) -> DataFrame:
        return _FIRST_LANDINGS_RULE.merge(df.filter(is_planned_batch()))

    def build_signals(landings_df: DataFrame) -> DataFrame:
        return find_complete_runs(
            landings_df,
            F.min("landed_at").alias("started_at"),
            F.max("landed_at").alias("completed_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landings_table.add(get_first_landings(batch_df), batch_id)
        affected_runs = landings_table.added_by(batch_id).select(*RUN_COLUMNS)
        # Literal date bounds enable predicate pushdown, so the scans can skip files for other dates.
        bounds = affected_runs.agg(
            *(unix_micros(agg_fn("logical_date")) for agg_fn in (F.min, F.max))
        ).first()
        in_date_range = col("logical_date").between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        )
        complete_runs = build_signals(
            join_on(
                landings_table.read().filter(in_date_range),
                affected_runs.distinct(),
                RUN_COLUMNS,
                "semi",
            )
        )
        changed_signals = join_on(
            complete_runs,
            signals_table.read().filter(in_date_range),
            complete_runs.columns,
            "anti",
        )
        signals_table.add(
            changed_signals.withColumn("signalled_in", lit(batch_id)), batch_id
        )

    spark = uploads.sparkSession
    template_df = get_first_landings(uploads)
    landings_table = StreamTable(
        spark, f"{location}/landed", template_df.schema, merge=_FIRST_LANDINGS_RULE
    )
    signals_table = StreamTable(
        spark,
        location,
        build_signals(template_df).schema.add("signalled_in", "long"),
        merge=_SIGNALS_RULE,
    )
    run_stream(
        uploads.select(*RUN_COLUMNS, "batch_no", "landed_at"),
        location,
        process_batch,
        every,
    )
    return signals_table.read()


def coalesce_updates(
    uploads: DataFrame,
    location: str,
    consumer: Callable[[DataFrame], None] | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Trigger consumer runs on updates, and return the run log with one row per run and updated dataset.

    Only one run is active at a time. Updates that arrive during a run are coalesced into the next, which covers their
    combined interval. ``consumer`` receives its run's rows at least once: they are redelivered if it or the job fails.
    Without ``every``, runs execute back to back, and the call returns once no updates are pending.
    """

    def summarise_run(batch_df: DataFrame, run_number: int) -> DataFrame:
        return batch_df.groupBy(
            lit(run_number).cast("long").alias("consumer_run"), "dataset"
        ).agg(
            count("*").alias("updates"),
            F.min("landed_at").alias("first_update_at"),
            F.max("landed_at").alias("last_update_at"),
            *_covered_interval_columns("logical_date", "logical_date"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs_table.add(summarise_run(batch_df, batch_id), batch_id)
        if consumer:
            consumer(runs_table.added_by(batch_id))

    runs_table = StreamTable(
        uploads.sparkSession, location, summarise_run(uploads, 0).schema
    )
    upload_metadata = uploads.select("dataset", "logical_date", "landed_at")
    run_stream(
        upload_metadata, location, process_batch, every, until_idle=every is None
    )
    return runs_table.read()


def _covered_interval_columns(first_date_col: str, last_date_col: str) -> list[Column]:
    """Build aggregates for the interval from the earliest logical date to one hour after the latest."""
    return [
        F.min(first_date_col).alias("interval_start"),
        shift_time(F.max(last_date_col), HOUR).alias("interval_end"),
    ]
