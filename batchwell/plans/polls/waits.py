"""Sensor outcomes and success rates of the polled service."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
    timestamp_seconds,
    try_add,
    when,
)

from batchwell.functions.json_values import get_json_root, with_json_object
from batchwell.functions.times import MAX_EPOCH_SECONDS, from_epoch
from batchwell.operators import polling
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.operators.polling import POLL_ORDER, SUCCESS_STATUSES, TIMEOUT_SECONDS
from batchwell.operators.projection import in_range
from batchwell.operators.time_windows import count_distinct_sliding
from batchwell.scratch import materialize


def sanitize_epoch() -> Column:
    """Return ``polled_epoch``, or null if it is negative or exceeds the 32-bit epoch range."""
    return when(col("polled_epoch").between(0, MAX_EPOCH_SECONDS), col("polled_epoch"))


def flag_successes(
    polls: DataFrame, status_range: tuple[int, int] = SUCCESS_STATUSES
) -> DataFrame:
    """Flag successful polls with ``is_done``; ``payload`` is the response body for those and null otherwise."""
    is_done = in_range(col("http_status"), status_range)
    payload = when(is_done, col("body"))
    return polls.select(
        "poll_id",
        "sensor_id",
        "http_status",
        is_done.alias("is_done"),
        payload.alias("payload"),
    )


def build_sensor_reports(
    polls: DataFrame,
    status_range: tuple[int, int] = SUCCESS_STATUSES,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Report whether each sensor succeeded within the timeout, with its poll count, match time and parsed response."""
    outcomes = polling.with_outcome(
        polling.get_earliest_polls(polls, status_range), timeout_seconds
    )
    sensors = materialize(
        outcomes.select(
            "sensor_id", "first_poll", polling.get_matching_poll().alias("match")
        )
    )
    poll_counts = _count_polls_until_outcome(polls, sensors, timeout_seconds)
    response = get_json_root("answer")
    return with_json_object(
        left_join_lookup(sensors, poll_counts, ["sensor_id"]),
        "answer",
        col("match.body"),
    ).select(
        "sensor_id",
        col("match").isNotNull().alias("succeeded"),
        coalesce("polls", lit(0)).alias("polls"),
        "match.poll_id",
        from_epoch(col("match.polled_epoch")).alias("matched_at"),
        response["code"].number("int").alias("status_code"),
        response["description"].text().alias("description"),
    )


def compute_sliding_success_rates(
    polls: DataFrame,
    period: timedelta,
    periods: int,
    status_range: tuple[int, int] = SUCCESS_STATUSES,
) -> DataFrame:
    """Compute poll, sensor and success counts and the success rate every ``period``, over the trailing ``periods``."""
    distinct_polls = polls.select(
        "poll_id", "sensor_id", "polled_epoch", "http_status"
    ).distinct()
    is_success = in_range(col("http_status"), status_range).cast("int")
    polled_at = timestamp_seconds(floor(sanitize_epoch()))
    window_counts = count_distinct_sliding(
        distinct_polls,
        polled_at,
        "sensor_id",
        period,
        periods,
        polls=lit(1),
        successes=is_success,
    )
    rate = col("successes") / col("polls")
    return window_counts.select(
        "tick",
        "polls",
        col("entities").alias("sensors"),
        "successes",
        rate.alias("success_rate"),
    )


def _count_polls_until_outcome(
    polls: DataFrame, sensors: DataFrame, timeout_seconds: float
) -> DataFrame:
    """Count each sensor's distinct ``polls`` up to its match, or up to its timeout if there is no match.

    A sensor that polls indefinitely can skew the join, so the join key is salted with a time bucket longer than
    the timeout. A wait can therefore span only the bucket it starts in and the next one.
    """

    def to_time_bucket(epoch: Column) -> Column:
        return floor(epoch / (timeout_seconds + 1))

    epoch = col("polled_epoch")
    start_epoch = col("first_poll.polled_epoch")
    wait_intervals = sensors.select(
        "sensor_id",
        explode(
            array(
                to_time_bucket(start_epoch),
                try_add(to_time_bucket(start_epoch), lit(1)),
            )
        ).alias("stretch"),
        start_epoch.alias("started"),
        when(
            col("match").isNotNull(), struct(*(f"match.{name}" for name in POLL_ORDER))
        ).alias("ended"),
    )
    return (
        join_on(
            polls.withColumn("stretch", to_time_bucket(epoch)),
            wait_intervals,
            ["sensor_id", "stretch"],
        )
        .filter(
            coalesce(
                struct(*POLL_ORDER) <= col("ended"),
                epoch - col("started") <= timeout_seconds,
            )
        )
        .groupBy("sensor_id")
        .agg(count_distinct("poll_id").alias("polls"))
    )
