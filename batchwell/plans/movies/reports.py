"""Event-time rating reports, and entity resolution for movies listed under multiple ids."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_distinct,
    date_sub,
    desc,
    inline,
    lit,
    struct,
    weekday,
)

from batchwell.functions.times import HOUR, utc_date
from batchwell.operators.aggregates import mean_and_count
from batchwell.operators.components import connected_components
from batchwell.operators.dedup import top_n_per_key
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.operators.sketches import build_hll_sketches, merge_hll_sketches
from batchwell.operators.time_windows import exclude_hours, aggregate_tumbling_windows
from batchwell.plans.movies.snapshots import aggregate_ratings, join_rating_totals

# UTC hours of the day excluded from the hourly windows.
BLACKOUT_HOURS = (13, 14, 15, 16)


def build_rating_aggs() -> list[Column]:
    """Build aggregates for ``row_count`` over all rows, and ``num_ratings`` and ``avg_rating`` over non-null ratings."""
    return [
        F.count("*").alias("row_count"),
        *mean_and_count("rating", "avg_rating", "num_ratings"),
    ]


def aggregate_hourly_outside_blackout(
    ratings: DataFrame, blackout_hours: Collection[int] = BLACKOUT_HOURS
) -> DataFrame:
    """Compute hourly rating metrics and the distinct ``movies`` count, excluding ``blackout_hours`` each day."""
    row_count, *rating_aggs = build_rating_aggs()
    aggs = [row_count, count_distinct("movie_id").alias("movies"), *rating_aggs]
    return aggregate_tumbling_windows(
        exclude_hours(ratings, "rated_at", blackout_hours), "rated_at", HOUR, aggs
    )


def compute_daily_running_totals(ratings: DataFrame) -> DataFrame:
    """Compute each movie's cumulative rating count and average as of the end of each day it was rated."""
    running_window = (
        Window.partitionBy("movie_id")
        .orderBy("rating_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count = F.sum("day_ratings").over(running_window)
    total = F.sum("day_total").over(running_window)
    return _aggregate_by_movie_and_day(ratings).select(
        "movie_id",
        "rating_date",
        "day_ratings",
        count.alias("num_ratings"),
        (total / count).alias("avg_rating"),
    )


def rank_top_movies_by_day(
    ratings: DataFrame, movies: DataFrame, top_n: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Rank each day's highest-rated movies found in ``movies``. Break ties by higher rating count, then lower id."""
    candidates = (
        _aggregate_by_movie_and_day(ratings)
        .filter(col("day_ratings") >= min_ratings)
        .withColumns(
            {
                "num_ratings": col("day_ratings"),
                "avg_rating": col("day_total") / col("day_ratings"),
            }
        )
    )
    matched = join_on(candidates, movies.select("movie_id").distinct(), ["movie_id"])
    order_by = [desc("avg_rating"), desc("num_ratings"), asc("movie_id")]
    ranked = top_n_per_key(matched, ["rating_date"], order_by, top_n, "place")
    return ranked.select(
        "rating_date", "place", "movie_id", "num_ratings", "avg_rating"
    )


def build_daily_movie_sketches(ratings: DataFrame) -> DataFrame:
    """Build a fixed-size HLL sketch per ``rating_date``, for estimating distinct movies over any date range."""
    valid_ratings = ratings.filter(
        col("movie_id").isNotNull() & col("rated_at").isNotNull()
    )
    return build_hll_sketches(
        valid_ratings, [utc_date(col("rated_at")).alias("rating_date")], "movie_id"
    )


def estimate_distinct_movies_by_period(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_movie_sketches` output to estimate ``movies`` per day, Monday-based week and overall."""
    day = col("rating_date")
    period_starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return merge_hll_sketches(
        sketches.select("*", inline(array(*periods))),
        ["grain", "period_start"],
        "movies",
    )


def build_identity_clusters(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cluster movie ids transitively linked by a shared ``imdb_id``, adding each cluster's size and rating count.

    Ids that share an ``imdb_id`` each get an edge to the smallest of them, rather than being linked pairwise.
    """
    id_pairs = (
        movies.select("movie_id", "imdb_id")
        .filter(col("movie_id").isNotNull())
        .distinct()
    )
    id_bounds = id_pairs.groupBy("imdb_id").agg(
        F.min("movie_id").alias("least"), F.max("movie_id").alias("greatest")
    )
    edges = join_on(
        id_pairs, id_bounds.filter(col("least") < col("greatest")), ["imdb_id"]
    ).select("movie_id", "least")
    components = connected_components(edges).toDF("movie_id", "cluster_id")
    members = left_join_lookup(
        id_pairs.select("movie_id").distinct(), components, ["movie_id"]
    ).withColumn("cluster_id", coalesce("cluster_id", "movie_id"))
    cluster_stats = (
        join_rating_totals(members, aggregate_ratings(ratings))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            F.sum("num_ratings").alias("cluster_ratings"),
        )
    )
    return left_join_lookup(members, cluster_stats, ["cluster_id"])


def _aggregate_by_movie_and_day(ratings: DataFrame) -> DataFrame:
    return (
        ratings.filter(
            col("movie_id").isNotNull()
            & col("rating").isNotNull()
            & col("rated_at").isNotNull()
        )
        .groupBy("movie_id", utc_date(col("rated_at")).alias("rating_date"))
        .agg(F.count("*").alias("day_ratings"), F.sum("rating").alias("day_total"))
    )
