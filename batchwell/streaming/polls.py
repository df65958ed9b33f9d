"""Sensor outcomes, maintained incrementally from a stream of status polls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from batchwell.operators import polling
from batchwell.operators.polling import SUCCESS_STATUSES, TIMEOUT_SECONDS
from batchwell.sources.merge_rules import MergeRule
from batchwell.streaming.tables import merge_stream


def keep_wait_outcomes(
    polls: DataFrame,
    location: str,
    statuses: tuple[int, int] = SUCCESS_STATUSES,
    timeout_seconds: float = TIMEOUT_SECONDS,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain one outcome per sensor: ``matched``, or ``timed_out`` while it has no success within the timeout.

    The table stores each sensor's first poll and first success, so a late-arriving poll can still move the start
    time, replace the match or turn it into a timeout.
    """
    min_exprs = {name: f"min({name})" for name in ("first_poll", "first_success")}
    merge_rule = MergeRule(
        ["sensor_id"], min_exprs, polling.build_outcome_exprs(timeout_seconds)
    )
    return merge_stream(
        polls,
        lambda batch_df: polling.get_earliest_polls(batch_df, statuses),
        merge_rule,
        location,
        every,
    )
