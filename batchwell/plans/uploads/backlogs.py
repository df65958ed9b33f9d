"""Backlog analysis for feed consumers, based on the consumer run log and the upload log.

Uploads that arrive during a run are batched into a single later run. This job reports the size of each batch, the
data interval it must cover, and how long its oldest upload waited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from batchwell.operators.running import with_running_extreme
from batchwell.scratch import materialize, release_materialized

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def find_busy_periods(consumer_runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return one row per continuous busy period of each consumer, identified by ``dataset`` and ``feed``.

    Overlapping or adjacent runs are merged into one period from ``busy_from`` to ``busy_until``. An unfinished run
    leaves the period open with a null end, and runs with zero or negative duration are ignored. ``updates`` counts
    uploads strictly inside the period: an upload at the start is consumed immediately, and at the end the consumer
    is idle again. ``interval_start`` and ``interval_end`` span the hourly data intervals of the counted uploads.
    """
    timeline = materialize(_build_event_timeline(consumer_runs, uploads))
    with_max_end = with_running_extreme(
        timeline, "consumer", "at", "reach", F.max, "until"
    )
    is_period_start = isnotnull("until") & coalesce(col("at") > col("reach"), lit(True))
    busy_events = with_max_end.filter(col("at") < greatest("until", "reach"))
    flagged_events = materialize(
        busy_events.withColumn("opened", when(is_period_start, col("at")))
    )
    release_materialized(timeline)

    with_period_start = with_running_extreme(
        flagged_events, "consumer", "at", "last_opened", F.max, "opened"
    )
    with_queued_uploads = with_period_start.withColumn(
        "landed", when(isnull("opened"), col("landed"))
    )
    periods = with_queued_uploads.groupBy(
        "consumer", coalesce("opened", "last_opened").alias("since")
    ).agg(
        nullif(F.max("until"), lit(_MAX_TIMESTAMP_MICROS)).alias("until"),
        F.sum("runs").alias("runs"),
        coalesce(F.sum("landed.updates"), lit(0)).alias("updates"),
        F.min(when(col("landed.updates") > 0, col("at"))).alias("oldest"),
        F.min("landed.first_date").alias("interval_start"),
        F.max("landed.last_date").alias("last_date"),
    )
    return periods.select(
        "consumer.*",
        timestamp_micros("since").alias("busy_from"),
        timestamp_micros("until").alias("busy_until"),
        "runs",
        "updates",
        "interval_start",
        (col("last_date") + expr("INTERVAL 1 HOUR")).alias("interval_end"),
        ((col("until") - col("oldest")) / 1e6).alias("longest_wait_seconds"),
    )


def _build_event_timeline(consumer_runs: DataFrame, uploads: DataFrame) -> DataFrame:
    """Aggregate run starts and uploads (``landed``) by consumer and event time (``at``, in epoch microseconds)."""
    consumer = struct("dataset", "feed").alias("consumer")
    end_micros = coalesce(unix_micros("ended_at"), lit(_MAX_TIMESTAMP_MICROS)).alias(
        "until"
    )
    run_events = consumer_runs.select(
        consumer, unix_micros("started_at").alias("at"), end_micros
    )
    upload_events = uploads.select(
        consumer, unix_micros("landed_at").alias("at"), "logical_date"
    )
    events = run_events.filter(col("at") < col("until")).unionByName(
        upload_events, allowMissingColumns=True
    )
    upload_stats = struct(
        count("logical_date").alias("updates"),
        F.min("logical_date").alias("first_date"),
        F.max("logical_date").alias("last_date"),
    )
    return events.groupBy("consumer", "at").agg(
        F.max("until").alias("until"),
        count("until").alias("runs"),
        upload_stats.alias("landed"),
    )
