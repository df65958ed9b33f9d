"""Operators for time series with at most one row per key and timestamp.

These functions sort each key's rows in a single task. This is safe because the length of a series is bounded by
its time range rather than by data volume. Aggregate raw rows to one per key and timestamp first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
)

from batchwell.functions.times import shift_time, to_interval_index


def build_validity_ranges(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    count: str,
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_cols`` into one row, with the row count in column ``count``.

    A range runs from ``valid_from`` up to ``valid_to``, the start of the key's next range, or null for the last.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    state = struct(*value_cols)
    remaining_rows = F.count("*").over(Window.partitionBy(*keys)) - row_number().over(
        window
    )
    flagged = df.withColumns(
        {
            "_changed": ~state.eqNullSafe(lag(state).over(window)),
            "_remaining": remaining_rows,
        }
    )
    return flagged.filter("_changed").select(
        *keys,
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
        *value_cols,
        (col("_remaining") - lead("_remaining", default=-1).over(window)).alias(count),
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, step: timedelta, age: str
) -> DataFrame:
    """Forward-fill each row at every ``step`` until the key's next row, with the elapsed steps in column ``age``.

    Timestamps must be whole multiples of the step. No rows are added after a key's last row.
    """
    interval_index = to_interval_index(col(time_col), step)
    steps_to_next = (
        lead(interval_index).over(Window.partitionBy(*keys).orderBy(time_col))
        - interval_index
    )
    return (
        df.withColumn("_missed", coalesce(steps_to_next - 1, lit(0)).cast("int"))
        .withColumn(age, explode(sequence(lit(0), col("_missed"))))
        .withColumn(time_col, shift_time(col(time_col), step, col(age)))
        .drop("_missed")
    )


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous_<name>`` for each of ``value_cols``, taken from the key's preceding row."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    return df.withColumns(
        {f"previous_{name}": lag(name).over(window) for name in value_cols}
    )


def build_time_index(df: DataFrame, time_col: str, before: str) -> DataFrame:
    """Return the distinct timestamps, each with the preceding timestamp in column ``before``.

    Timestamps are sorted within 30-day buckets. The first in each bucket looks up its predecessor among the
    per-bucket maxima.
    """
    timestamp = col(time_col)
    distinct_times = (
        df.select(time_col)
        .dropna()
        .distinct()
        .withColumn("_month", to_interval_index(timestamp, timedelta(days=30)))
    )
    month_ends = (
        distinct_times.groupBy("_month")
        .agg(F.max(time_col).alias(time_col))
        .agg(collect_list(time_col))
        .scalar()
    )
    lagged = with_lag_columns(
        distinct_times, ["_month"], time_col, [time_col]
    ).withColumn("_month_ends", month_ends)
    previous_month_end = array_max(
        F.filter("_month_ends", lambda month_end: month_end < timestamp)
    )
    return lagged.select(
        time_col, coalesce(f"previous_{time_col}", previous_month_end).alias(before)
    )
