"""Hourly rating snapshot job: refresh the movie table, then store each movie's average rating and count.

The logical date only labels a snapshot; every snapshot covers all ratings. Ratings are pre-aggregated to one row per
movie before the join, so shuffle size scales with the number of movies and popular movies do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from batchwell.functions.times import (
    HOUR,
    instant,
    run_key,
    run_key_column,
    get_logical_dates,
)
from batchwell.operators.aggregates import mean_and_count
from batchwell.operators.dedup import distinct_with_counts, distinct_rows, first_per_key
from batchwell.operators.projection import project, add_run_metadata
from batchwell.scratch import materialize
from batchwell.sources.catalog import SCHEMAS, read_table
from batchwell.sources.markers import CommitMarker
from batchwell.sources.tables import RUN_KEY, RunPartitionedTable, StoredTable, Table

# Maps source column names to staging table column names.
MOVIE_COLUMNS = {"imdb_id": "imdb_id", "id": "movie_id", "title": "title"}
MOVIE_KEY = ("movie_id", "imdb_id")


@dataclass(frozen=True)
class SnapshotTables:
    """Inputs (``source`` movies, ``ratings``) and outputs (``movies`` staging table, ``history``) of a snapshot run."""

    source: DataFrame
    ratings: DataFrame
    movies: Table
    history: RunPartitionedTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        movies_location: str,
        history_location: str,
    ) -> SnapshotTables:
        """Read the input tables from ``data_dir`` and open the output tables at the given locations."""
        return cls(
            source=read_table(spark, data_dir, "movies_source"),
            ratings=read_table(spark, data_dir, "ratings"),
            movies=StoredTable(spark, movies_location, SCHEMAS["movies_sink"]),
            history=open_history_table(spark, history_location),
        )


def open_history_table(spark: SparkSession, location: str) -> RunPartitionedTable:
    """Open the snapshot history table at ``location``."""
    return RunPartitionedTable(spark, location, SCHEMAS["rating_history"])


def import_snapshots(snapshots: DataFrame, history: RunPartitionedTable) -> None:
    """Write rows to the run partitions derived from their ``logical_date``, overwriting those partitions."""
    history.replace_runs(
        snapshots.withColumn(RUN_KEY, run_key_column(col("logical_date")))
    )


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Compute ``num_ratings`` and ``avg_rating`` per ``movie_id``, ignoring null ratings."""
    return ratings.groupBy("movie_id").agg(
        *mean_and_count("rating", "avg_rating", "num_ratings")
    )


def join_rating_totals(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join :func:`aggregate_ratings` output on ``movie_id``; unrated movies get a count of 0 and a null average.

    Both sides have roughly one row per movie, so a plain join is sufficient and reuses the aggregation's shuffle.
    """
    return movies.join(totals, "movie_id", "left").withColumn(
        "num_ratings", coalesce("num_ratings", lit(0))
    )


def build_snapshot(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Build an undated snapshot, deduplicated by ``MOVIE_KEY`` so that duplicate movie rows have no effect."""
    return _select_snapshot_columns(
        join_rating_totals(first_per_key(movies, MOVIE_KEY), totals)
    )


def build_snapshot_without_dedup(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Build an undated snapshot that reproduces join fan-out: a movie listed twice has its ratings counted twice."""
    joined = join_rating_totals(distinct_with_counts(movies), totals)
    return _select_snapshot_columns(
        joined.withColumn("num_ratings", col("num_ratings") * col("copies"))
    )


def refresh_movies(tables: SnapshotTables) -> int:
    """Overwrite the movie staging table with the source rows and return the row count."""
    return tables.movies.replace(project(tables.source, MOVIE_COLUMNS))


def replace_snapshot(tables: SnapshotTables, logical_date: datetime) -> DataFrame:
    """Run the job for one logical date and return the stored snapshot. Reruns are idempotent."""
    refresh_movies(tables)
    commit_marker = _write_snapshot(
        tables.history,
        tables.movies.read(),
        aggregate_ratings(tables.ratings),
        logical_date,
    )
    return tables.history.read_write(commit_marker)


def append_snapshot(tables: SnapshotTables, logical_date: datetime) -> DataFrame:
    """Append a snapshot and return the written rows. Movies are not deduplicated, and a rerun appends the rows again."""
    refresh_movies(tables)
    snapshot = build_snapshot_without_dedup(
        tables.movies.read(), aggregate_ratings(tables.ratings)
    )
    return tables.history.read_write(
        tables.history.append(logical_date, add_run_metadata(snapshot, logical_date))
    )


def catch_up(
    tables: SnapshotTables, start: datetime, end: datetime, step: timedelta = HOUR
) -> dict[datetime, int]:
    """Run the job sequentially for each logical date; the latest run also deduplicates the staging table.

    A failure skips the remaining runs and the deduplication. Returns the staging table's row count after each run.
    """
    logical_dates = get_logical_dates(start, end, step)
    if not logical_dates:
        return {}
    totals = materialize(aggregate_ratings(tables.ratings))
    row_counts = {}
    for logical_date in logical_dates:
        row_counts[logical_date] = refresh_movies(tables)
        _write_snapshot(tables.history, tables.movies.read(), totals, logical_date)
    row_counts[logical_dates[-1]] = tables.movies.rewrite(distinct_rows)
    return row_counts


def run_concurrent_snapshots(
    tables: SnapshotTables, logical_dates: Sequence[datetime], runs_at_once: int = 4
) -> dict[datetime, int]:
    """Run the job concurrently for several logical dates, and return the number of movie rows each run read.

    No lock is needed if the staging table is a ``StoredTable``, which provides snapshot isolation: each run reads
    one complete refresh, its own or a later one, and is unaffected by subsequent refreshes.
    """
    totals = materialize(aggregate_ratings(tables.ratings))

    def run_snapshot(logical_date: datetime) -> int:
        refresh_movies(tables)
        movies = tables.movies.read()
        _write_snapshot(tables.history, movies, totals, logical_date)
        return movies.count()

    with ThreadPoolExecutor(runs_at_once) as pool:
        futures = {
            date: pool.submit(
                inheritable_thread_target(totals.sparkSession)(run_snapshot), date
            )
            for date in logical_dates
        }
    return {date: future.result() for date, future in futures.items()}


def backfill(
    tables: SnapshotTables,
    start: datetime,
    end: datetime,
    step: timedelta = HOUR,
    catch_up: bool = True,
) -> list[datetime]:
    """Backfill all scheduled dates that have no history rows in a single job, and return those dates.

    If ``catch_up`` is false, only the latest scheduled date is considered.
    """
    scheduled_dates = get_logical_dates(start, end, step)[0 if catch_up else -1 :]
    existing_keys = {
        row[RUN_KEY]
        for row in tables.history.read(scheduled_dates)
        .select(RUN_KEY)
        .distinct()
        .collect()
    }
    missing_dates = [
        logical_date
        for logical_date in scheduled_dates
        if run_key(logical_date) not in existing_keys
    ]
    if missing_dates:
        snapshot = build_snapshot(
            project(tables.source, MOVIE_COLUMNS), aggregate_ratings(tables.ratings)
        )
        import_snapshots(
            snapshot.withColumn(
                "logical_date", explode(array(*map(instant, missing_dates)))
            ),
            tables.history,
        )
    return missing_dates


def _write_snapshot(
    history: RunPartitionedTable,
    movies: DataFrame,
    totals: DataFrame,
    logical_date: datetime,
) -> CommitMarker:
    return history.replace(
        logical_date, add_run_metadata(build_snapshot(movies, totals), logical_date)
    )


def _select_snapshot_columns(rated_movies: DataFrame) -> DataFrame:
    return rated_movies.select(
        col("movie_id").alias("id"),
        "imdb_id",
        col("title").alias("movie_title"),
        col("avg_rating").cast("float"),
        "num_ratings",
    )
