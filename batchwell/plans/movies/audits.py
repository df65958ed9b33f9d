"""Audit the movie table and snapshot history for data quality issues caused by overlapping or failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    sequence,
    when,
)

from batchwell.functions.times import HOUR, to_interval_index, from_interval_index
from batchwell.operators.dedup import (
    distinct_with_counts,
    first_per_key,
    latest_per_key,
)
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.operators.series import (
    build_time_index,
    build_validity_ranges,
    with_lag_columns,
)
from batchwell.plans.movies.snapshots import aggregate_ratings, join_rating_totals
from batchwell.scratch import materialize

HISTORY_KEY = ("id", "imdb_id")


def audit_duplicate_inflation(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each duplicated movie row's true rating count with what a snapshot reports without deduplication."""
    true_ratings = col("num_ratings")
    return join_rating_totals(
        distinct_with_counts(movies).filter(col("copies") > 1),
        aggregate_ratings(ratings),
    ).select(
        "movie_id",
        "imdb_id",
        "title",
        "copies",
        true_ratings.alias("true_ratings"),
        (true_ratings * col("copies")).alias("reported_ratings"),
        (true_ratings * (col("copies") - 1)).alias("excess_ratings"),
        "avg_rating",
    )


def find_orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the count and time range of ratings that snapshots omit, per ``movie_id`` that is null or not in ``movies``."""
    per_movie = ratings.groupBy("movie_id").agg(
        count("*").alias("row_count"),
        count("rating").alias("num_ratings"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return join_on(
        per_movie, movies.select("movie_id").distinct(), ["movie_id"], "anti"
    )


def get_latest_snapshot_rows(history: DataFrame) -> DataFrame:
    """Return each movie's rows from its latest snapshot; ``is_current`` flags rows from the latest snapshot overall."""
    latest_date = history.agg(F.max("logical_date")).scalar()
    latest_rows = latest_per_key(history, HISTORY_KEY, "logical_date")
    return latest_rows.withColumn("is_current", col("logical_date") == latest_date)


def build_history_ranges(history: DataFrame) -> DataFrame:
    """Collapse snapshots into SCD Type 2 ranges over which a movie's title, average rating and count are unchanged.

    If a movie appears more than once in a snapshot, the row with the most ratings is kept.
    """
    dedup_order = [
        desc_nulls_last("num_ratings"),
        desc_nulls_last("avg_rating"),
        asc_nulls_last("movie_title"),
    ]
    valid_rows = history.filter(col("id").isNotNull() & col("logical_date").isNotNull())
    deduplicated = first_per_key(
        valid_rows, [*HISTORY_KEY, "logical_date"], dedup_order
    )
    tracked_columns = ["movie_title", "avg_rating", "num_ratings"]
    return build_validity_ranges(
        deduplicated, HISTORY_KEY, "logical_date", tracked_columns, count="snapshots"
    )


def compute_history_quality_metrics(history: DataFrame) -> DataFrame:
    """Per logical date, count rows, movies, duplicate rows, and movies with fewer ratings than on the previous date.

    Missing whole hours between the first and last dates are filled with zeros.
    """
    changes = materialize(_compute_snapshot_changes(history))
    time_index = build_time_index(changes, "logical_date", before="date_before")
    is_consecutive = col("previous_logical_date") == col("date_before")
    snapshot_metrics = (
        left_join_lookup(changes, time_index, ["logical_date"])
        .groupBy("logical_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "movies", "repeated_rows")
            ),
            F.sum(when(is_consecutive, col("falling_movies"))).alias("falling_movies"),
        )
    )
    hour_indexes = sequence(
        *(
            to_interval_index(col(name), HOUR)
            for name in ("date_before", "logical_date")
        )
    )
    hour_start = from_interval_index(col("hour"), HOUR)
    missing_hours = (
        time_index.withColumn("hour", explode(hour_indexes))
        .filter((hour_start > col("date_before")) & (hour_start < col("logical_date")))
        .select(hour_start.alias("logical_date"))
    )
    return snapshot_metrics.unionByName(missing_hours, allowMissingColumns=True).fillna(
        0
    )


def _compute_snapshot_changes(history: DataFrame) -> DataFrame:
    """Aggregate data quality metrics by logical date and the date of each movie's previous snapshot."""
    per_movie = (
        distinct_with_counts(history.filter(col("logical_date").isNotNull()))
        .groupBy(*HISTORY_KEY, "logical_date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            F.max("num_ratings").alias("num_ratings"),
        )
    )
    return (
        with_lag_columns(
            per_movie, HISTORY_KEY, "logical_date", ["logical_date", "num_ratings"]
        )
        .groupBy("logical_date", "previous_logical_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("movies"),
            F.sum("repeated_rows").alias("repeated_rows"),
            count_if(col("num_ratings") < col("previous_num_ratings")).alias(
                "falling_movies"
            ),
        )
    )
