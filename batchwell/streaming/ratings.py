"""Aggregates maintained incrementally from a stream of ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from batchwell.functions.times import format_interval, utc_date
from batchwell.operators.aggregates import mean_and_count
from batchwell.operators.time_windows import (
    aggregate_lookback_windows,
    aggregate_tumbling_windows,
)
from batchwell.plans.movies.reports import build_rating_aggs
from batchwell.sources.merge_rules import MergeRule
from batchwell.streaming.tables import (
    StreamTable,
    merge_stream,
    upsert_stream,
    run_stream,
)


def keep_movie_windows(
    ratings: DataFrame, length: timedelta, location: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain each movie's rating count and average per tumbling window of ``length``.

    A late rating updates its window, however old. The table is partitioned by UTC ``window_date`` to allow pruning.
    """
    keys = ["window_date", "window_start", "window_end", "movie_id"]
    partial_aggs = {
        "row_count": count("*"),
        "num_ratings": count("rating"),
        "rating_total": F.sum("rating"),
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        agg_exprs = [agg.alias(name) for name, agg in partial_aggs.items()]
        windows = aggregate_tumbling_windows(
            batch_df.filter(isnotnull("movie_id")),
            "rated_at",
            length,
            agg_exprs,
            ["movie_id"],
        )
        return windows.withColumn("window_date", utc_date(col("window_start")))

    output_exprs = [
        *keys,
        "row_count",
        "num_ratings",
        "try_divide(rating_total, num_ratings) AS avg_rating",
    ]
    merge_rule = MergeRule(
        keys, {name: f"sum({name})" for name in partial_aggs}, output_exprs
    )
    return merge_stream(
        ratings, aggregate_batch, merge_rule, location, every, split_by=["window_date"]
    )


def append_closed_windows(
    ratings: DataFrame,
    length: timedelta,
    max_lateness: timedelta,
    location: str,
    every: timedelta | None = None,
) -> DataFrame:
    """Append each window's aggregates once, when the ``max_lateness`` watermark passes the end of the window.

    Intended for consumers that cannot handle updates. Ratings that arrive after their window has closed are dropped.
    """
    watermarked = ratings.withWatermark("rated_at", format_interval(max_lateness))
    windows = aggregate_tumbling_windows(
        watermarked, "rated_at", length, build_rating_aggs()
    )
    table = StreamTable(ratings.sparkSession, location, windows.schema)
    run_stream(windows, location, table.add, every)
    return table.read()


def maintain_lookback_windows(
    ratings: DataFrame,
    period: timedelta,
    lookback: timedelta,
    location: str,
    every: timedelta | None = None,
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Maintain rating aggregates over the ``lookback`` window preceding each tick of ``period``.

    The state is one small row per tick. ``max_lateness`` sets a watermark: older ticks are evicted from the state,
    and late ratings for them are dropped.
    """
    if max_lateness is not None:
        ratings = ratings.withWatermark("rated_at", format_interval(max_lateness))
    windows = aggregate_lookback_windows(
        ratings, "rated_at", period, lookback, build_rating_aggs()
    )
    return upsert_stream(windows, ["tick"], location, every)


def keep_movie_totals(
    ratings: DataFrame, location: str, every: timedelta | None = None
) -> DataFrame:
    """Maintain each rated movie's count, average and latest rating time without rescanning earlier ratings.

    Unknown movie ids are included, so their totals are correct as soon as they appear in the movies table.
    """
    totals = (
        ratings.filter(col("movie_id").isNotNull() & col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            *mean_and_count("rating", "avg_rating", "num_ratings"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    return upsert_stream(totals, ["movie_id"], location, every)
