"""Lookup services that enrich a DataFrame with one request per row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from batchwell.functions.urls import is_success_status
from batchwell.operators.joins import left_join_lookup
from batchwell.operators.retries import get_final_attempts

RESPONSE_SCHEMA = "attempts int, http_status int, body string, fetched_at timestamp"


@dataclass(frozen=True)
class RequestPolicy:
    """Retry and concurrency limits for requests to a service.

    ``retry_limit`` is the maximum number of attempts per request, including the first, with ``retry_delay`` seconds
    between them. At most ``tasks_at_once`` tasks send requests, each with at most ``requests_per_task`` in flight, so
    cluster-wide concurrency never exceeds their product.
    """

    retry_limit: int = 3
    retry_delay: float = 1.0
    tasks_at_once: int = 3
    requests_per_task: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.retry_limit, self.tasks_at_once, self.requests_per_task) < 1
            or self.retry_delay < 0
        ):
            raise ValueError(
                f"limits must be at least 1 and the delay at least 0: {self}"
            )


class LookupService(Protocol):
    """Interface for per-row lookups against a live endpoint or a log of recorded responses."""

    def ask(
        self,
        df: DataFrame,
        parameters: Mapping[str, Column],
        policy: RequestPolicy,
        batch_col: str | None = None,
    ) -> DataFrame:
        """Add ``attempts`` and the last attempt's ``http_status``, ``body`` and ``fetched_at`` to every row.

        Rows with failed requests are retained; the status is null if no response was received. If ``batch_col`` names
        a column of batch IDs, each batch is assigned to a single task, which completes it before starting the next.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses so that a run can be reprocessed without calling the service again.

    ``log`` has one column per request parameter, plus ``http_status``, ``body`` and ``fetched_at``. The rows for a
    request, sorted by ``order``, are the responses to successive attempts. Any further attempt is treated as a timeout.
    """

    log: DataFrame
    order: str

    def ask(
        self,
        df: DataFrame,
        parameters: Mapping[str, Column],
        policy: RequestPolicy,
        batch_col: str | None = None,
    ) -> DataFrame:
        """Join each row to the recorded response for its request's final attempt."""
        join_keys = {name: f"_asked_{name}" for name in parameters}
        responses_df = get_final_attempts(
            self.log, list(join_keys), self.order, policy.retry_limit
        ).select(
            *(col(name).alias(key) for name, key in join_keys.items()),
            "attempts",
            "http_status",
            "body",
            "fetched_at",
        )
        requests_df = df.withColumns(
            {join_keys[name]: value for name, value in parameters.items()}
        )
        attempts = when(
            is_success_status(col("http_status")), col("attempts")
        ).otherwise(policy.retry_limit)
        return (
            left_join_lookup(requests_df, responses_df, list(join_keys.values()))
            .drop(*join_keys.values())
            .withColumn("attempts", attempts)
        )
