"""Apply a retry limit to a log of request attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, lead

from batchwell.functions.urls import is_success_status
from batchwell.operators.dedup import top_n_per_key


def get_final_attempts(
    attempt_log: DataFrame,
    request_keys: Sequence[str],
    order_col: str,
    retry_limit: int,
) -> DataFrame:
    """Return the final attempt of each request, with the number of ``attempts`` made.

    A request ends at its first ``http_status`` below 400, after ``retry_limit`` attempts, or at its last logged row.
    """
    if retry_limit < 1:
        raise ValueError(
            f"retry_limit counts all attempts and must be at least 1, not {retry_limit}"
        )
    allowed_attempts = top_n_per_key(
        attempt_log, request_keys, [col(order_col)], retry_limit, "attempts"
    )
    window = Window.partitionBy(*request_keys).orderBy(order_col)
    is_success = is_success_status(col("http_status"))
    no_prior_success = (
        count_if(is_success).over(window.rowsBetween(Window.unboundedPreceding, -1))
        == 0
    )
    is_final = is_success | lead("attempts").over(window).isNull()
    return (
        allowed_attempts.withColumn("_ends", no_prior_success & is_final)
        .filter("_ends")
        .drop("_ends")
    )
