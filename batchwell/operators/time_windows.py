"""Event-time windows for batch and streaming DataFrames.

Windows are start-inclusive, end-exclusive and aligned to the Unix epoch in UTC. Rows with a null timestamp are dropped.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, least, lit, sequence, when

from batchwell.functions.times import (
    format_interval,
    shift_time,
    to_interval_index,
    from_interval_index,
    utc_hour,
)


def aggregate_tumbling_windows(
    df: DataFrame,
    time_col: str,
    length: timedelta,
    agg_exprs: Sequence[Column],
    keys: Sequence[str] = (),
    offset: timedelta = timedelta(0),
) -> DataFrame:
    """Aggregate by key and tumbling window, with the bounds in ``window_start`` and ``window_end``."""
    window = F.window(
        time_col, format_interval(length), startTime=format_interval(offset)
    )
    aggregated = df.groupBy(window, *keys).agg(*agg_exprs)
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return aggregated.select(*bounds, *aggregated.columns[1:])


def aggregate_lookback_windows(
    df: DataFrame,
    time_col: str,
    period: timedelta,
    lookback: timedelta,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate the ``lookback`` window from ``window_start`` to each ``tick``, a multiple of ``period``.

    A lookback shorter than the period drops the rows between windows; a longer one produces overlapping windows.
    """
    if period <= timedelta(0) or lookback < timedelta(0):
        raise ValueError(
            f"period must be positive and lookback not negative: {period}, {lookback}"
        )
    if lookback <= period:
        next_tick = from_interval_index(
            to_interval_index(col(time_col), period) + 1, period
        )
        df = df.filter(col(time_col) >= shift_time(next_tick, -lookback))
        window = F.window(time_col, format_interval(period))
    else:
        window = F.window(
            time_col,
            format_interval(lookback),
            format_interval(period),
            format_interval(-lookback % period),
        )
    aggregated = df.groupBy(window).agg(*agg_exprs)
    tick = col("window.end")
    return aggregated.select(
        tick.alias("tick"),
        shift_time(tick, -lookback).alias("window_start"),
        *aggregated.columns[1:],
    )


def count_distinct_sliding(
    df: DataFrame,
    event_time: Column,
    entity_col: str,
    period: timedelta,
    num_periods: int,
    **sums: Column,
) -> DataFrame:
    """Compute the exact distinct count of ``entities``, plus any ``sums``, over the ``num_periods`` before each ``tick``.

    Input rows are not replicated into each of their windows. An entity's activity in one period counts towards
    later ticks only until its next active period, which makes the distinct count additive like the other sums.
    """

    def build_sum_aggs(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    entity_activity = (
        df.filter(event_time.isNotNull())
        .groupBy(to_interval_index(event_time, period).alias("_slot"), entity_col)
        .agg(
            F.max(col(entity_col).isNotNull().cast("long")).alias("entities"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
        )
    )
    periods_to_next = lead("_slot").over(
        Window.partitionBy(entity_col).orderBy("_slot")
    ) - col("_slot")
    return (
        entity_activity.withColumn("_reach", least(periods_to_next, lit(num_periods)))
        .groupBy("_slot", "_reach")
        .agg(*build_sum_aggs("entities", *sums))
        .withColumn("_ahead", explode(sequence(lit(1), lit(num_periods))))
        .withColumn(
            "entities",
            when(col("_ahead") <= col("_reach"), col("entities")).otherwise(0),
        )
        .groupBy(
            from_interval_index(col("_slot") + col("_ahead"), period).alias("tick")
        )
        .agg(*build_sum_aggs("entities", *sums))
    )


def exclude_hours(df: DataFrame, time_col: str, hours: Collection[int]) -> DataFrame:
    """Drop the rows that fall in the given UTC hours of any day."""
    if not set(hours) <= set(range(24)):
        raise ValueError(f"hours run from 0 to 23, not {sorted(hours)}")
    return df.filter(~utc_hour(col(time_col)).isin(list(hours)))
