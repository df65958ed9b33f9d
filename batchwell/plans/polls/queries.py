"""Query entry points for the status poll reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from batchwell.functions import times
from batchwell.operators import polling, projection
from batchwell.plans.polls import waits
from batchwell.sources.catalog import read_table


def poll_until_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first successful poll within ten minutes, with its parsed response and poll count."""
    return waits.build_sensor_reports(_read_polls(spark, data_dir))


def first_match_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sensor matched or timed out, with the raw payload of the matching poll."""
    return polling.get_earliest_polls(_read_polls(spark, data_dir)).selectExpr(
        *polling.build_outcome_exprs()
    )


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polls with an HTTP status from 200 to 208, and include the payload only for those polls."""
    return waits.flag_successes(_read_polls(spark, data_dir))


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that were rate limited (429), hit a server error (500, 502, 503) or got no response."""
    return projection.filter_by_values(
        _read_polls(spark, data_dir), "http_status", [429, 500, 502, 503, None]
    )


def sliding_poll_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the poll success rate over a one-hour window that slides every five minutes."""
    return waits.compute_sliding_success_rates(
        _read_polls(spark, data_dir), timedelta(minutes=5), periods=12
    )


def epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first and last poll timestamps, and the elapsed microseconds between them."""
    first_ts, last_ts = (
        times.from_epoch(agg_func(waits.sanitize_epoch()))
        for agg_func in (F.min, F.max)
    )
    elapsed_micros = unix_micros(last_ts) - unix_micros(first_ts)
    by_sensor = _read_polls(spark, data_dir).groupBy("sensor_id")
    return by_sensor.agg(
        first_ts.alias("first_polled_at"),
        last_ts.alias("last_polled_at"),
        elapsed_micros.alias("waited_micros"),
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll time as a timestamp, as epoch microseconds, and in the three string formats used by runs."""
    polled_at = col("polled_at")
    return (
        _read_polls(spark, data_dir)
        .select("poll_id", times.from_epoch(waits.sanitize_epoch()).alias("polled_at"))
        .distinct()
        .withColumns(
            {
                "epoch_micros": unix_micros(polled_at),
                "iso_text": times.iso_text(polled_at),
                "compact_text": times.compact_text(polled_at),
                "plain_text": times.plain_text(polled_at),
            }
        )
    )


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_polls")
