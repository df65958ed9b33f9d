"""Determine from a polling log whether each sensor succeeded before its timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from batchwell.operators.projection import in_range

# The inclusive range of HTTP status codes that count as success, and the sensor timeout.
SUCCESS_STATUSES = (200, 208)
TIMEOUT_SECONDS = 600

POLL_ORDER = ("polled_epoch", "poll_id")


def get_earliest_polls(
    polls_df: DataFrame, status_range: tuple[int, int] = SUCCESS_STATUSES
) -> DataFrame:
    """Return ``first_poll`` and ``first_success`` for each ``sensor_id``, which fully determine its outcome."""
    successful_poll = when(
        in_range(col("http_status"), status_range),
        struct(*POLL_ORDER, "http_status", "body"),
    )
    partials_df = polls_df.select(
        "sensor_id",
        struct(*POLL_ORDER).alias("first_poll"),
        successful_poll.alias("first_success"),
    )
    return merge_earliest_polls(partials_df)


def merge_earliest_polls(partials_df: DataFrame) -> DataFrame:
    """Merge partial results of :func:`get_earliest_polls`. Taking minima makes this idempotent and order-independent."""
    return partials_df.groupBy("sensor_id").agg(
        *(F.min(name).alias(name) for name in ("first_poll", "first_success"))
    )


def with_outcome(
    earliest_polls_df: DataFrame, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Add ``outcome``: ``matched`` if the first success occurred within the timeout, otherwise ``timed_out``."""
    return earliest_polls_df.withColumn(
        "outcome", expr(_build_outcome_sql(timeout_seconds))
    )


def get_matching_poll() -> Column:
    """Return the first successful poll, or null if the sensor timed out. Apply after :func:`with_outcome`."""
    return when(col("outcome") == "matched", col("first_success"))


def build_outcome_exprs(timeout_seconds: float = TIMEOUT_SECONDS) -> list[str]:
    """Build SQL expressions to select from the output of :func:`get_earliest_polls`.

    They return the sensor id, the first poll's id, the outcome, and the matching poll's id, status and payload.
    """
    outcome_sql = _build_outcome_sql(timeout_seconds)
    match_fields = {
        "match_poll_id": "poll_id",
        "http_status": "http_status",
        "payload": "body",
    }
    match_exprs = [
        f"if({outcome_sql} = 'matched', first_success.{field}, NULL) AS {alias}"
        for alias, field in match_fields.items()
    ]
    return [
        "sensor_id",
        "first_poll.poll_id AS first_poll_id",
        f"{outcome_sql} AS outcome",
        *match_exprs,
    ]


def _build_outcome_sql(timeout_seconds: float) -> str:
    elapsed_sql = "first_success.polled_epoch - first_poll.polled_epoch"
    return f"if({elapsed_sql} <= double('{float(timeout_seconds)}'), 'matched', 'timed_out')"
