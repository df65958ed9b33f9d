"""Query entry points for the movie jobs and reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from batchwell.functions.times import run_key
from batchwell.operators import (
    dedup,
    joins,
    projection,
    reconcile,
    sketches,
    time_windows,
)
from batchwell.plans import transfer
from batchwell.plans.dates import NOON_RUN, logical_date_at
from batchwell.plans.movies import audits, reports, snapshots
from batchwell.plans.movies.snapshots import MOVIE_COLUMNS, MOVIE_KEY, SnapshotTables
from batchwell.scratch import create_scratch_folder
from batchwell.sources.catalog import SCHEMAS, read_table
from batchwell.sources.tables import RUN_KEY, RunPartitionedTable, StoredTable


def rating_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and deduplicate the movies, then overwrite the 05:00 snapshot of their average rating and count."""
    tables = _create_snapshot_tables(spark, data_dir)
    snapshots.replace_snapshot(tables, logical_date_at(5))
    return tables.history.read([logical_date_at(5)]).drop(RUN_KEY)


def rating_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the noon snapshot without deduplicating the movies, and return the appended rows."""
    return snapshots.append_snapshot(_create_snapshot_tables(spark, data_dir), NOON_RUN)


def rating_snapshot_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the snapshots from 10:00 to noon, deduplicating the movie table only in the latest run."""
    tables = _create_snapshot_tables(spark, data_dir)
    return _with_movie_row_counts(
        tables.history, snapshots.catch_up(tables, logical_date_at(10), NOON_RUN)
    )


def overlapping_refresh_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 10:00 to noon snapshots concurrently on one movie table, adding the movie row count each run read."""
    tables = _create_snapshot_tables(spark, data_dir)
    tables.movies.replace(read_table(spark, data_dir, "movies_sink"))
    return _with_movie_row_counts(
        tables.history,
        snapshots.run_concurrent_snapshots(
            tables, [logical_date_at(10), logical_date_at(11), NOON_RUN]
        ),
    )


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing hourly snapshots between midnight and noon, and return the added rows."""
    tables = _create_snapshot_tables(spark, data_dir)
    return tables.history.read(
        snapshots.backfill(tables, logical_date_at(0), NOON_RUN)
    ).drop(RUN_KEY)


def snapshot_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the 05:00 snapshot from the history table, and return the remaining rows."""
    history = _create_history_copy(spark, data_dir)
    history.delete(logical_date_at(5))
    return history.read().drop(RUN_KEY)


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a copy of the 06:00 snapshot to the 07:00 partition, and return the full history."""
    history = _create_history_copy(spark, data_dir)
    history.append(
        logical_date_at(7),
        projection.add_run_metadata(
            history.read([logical_date_at(6)]), logical_date_at(7)
        ),
    )
    return history.read().drop(RUN_KEY)


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the 05:00 snapshot, which was written twice, and return the full history."""
    history = _create_history_copy(spark, data_dir)
    history.replace(logical_date_at(5), history.read([logical_date_at(5)]).distinct())
    return history.read().drop(RUN_KEY)


def movie_copy_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target with the source movies, and return it with the source and target row counts."""
    target = _create_sink_copy(spark, data_dir)
    report = transfer.copy_table(
        read_table(spark, data_dir, "movies_source"), MOVIE_COLUMNS, target
    )
    counts = {"source_rows": report.source_rows, "sink_rows": report.target_rows_after}
    return target.read().withColumns(
        {name: lit(count).cast("long") for name, count in counts.items()}
    )


def table_transfer_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the source movies to the target, and return its distinct rows with their occurrence counts."""
    target = _create_sink_copy(spark, data_dir)
    transfer.copy_table(
        read_table(spark, data_dir, "movies_source"), MOVIE_COLUMNS, target, append=True
    )
    return dedup.distinct_with_counts(target.read())


def tab_separated_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source movies into an empty table through intermediate TSV files."""
    scratch_dir = create_scratch_folder(spark)
    target = StoredTable(spark, f"{scratch_dir}/movies", SCHEMAS["movies_sink"])
    transfer.copy_via_tsv(
        read_table(spark, data_dir, "movies_source"),
        MOVIE_COLUMNS,
        f"{scratch_dir}/export",
        target,
    )
    return target.read()


def table_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored target table in place."""
    target = _create_sink_copy(spark, data_dir)
    target.rewrite(dedup.distinct_rows)
    return target.read()


def movie_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into the target, and return the merge action for each movie key."""
    return transfer.merge_into(
        _read_source_movies(spark, data_dir),
        _create_sink_copy(spark, data_dir),
        MOVIE_KEY,
    )


def movie_sink_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie rows whose occurrence counts differ between source and target."""
    source = _read_source_movies(spark, data_dir).select(*MOVIE_KEY, "title")
    return reconcile.diff_rows(source, read_table(spark, data_dir, "movies_sink"))


def count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the source and target movie tables, and their difference."""
    return reconcile.compare_row_counts(
        _read_source_movies(spark, data_dir), read_table(spark, data_dir, "movies_sink")
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the source movies to the target's column names and order."""
    return _read_source_movies(spark, data_dir)


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the noon run's logical date and run key to the source movies."""
    return projection.add_run_metadata(
        read_table(spark, data_dir, "movies_source"),
        NOON_RUN,
        run_key=run_key(NOON_RUN),
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out history rows with zero ratings. Rows with a null count are kept."""
    return projection.exclude_values(
        read_table(spark, data_dir, "rating_history"), "num_ratings", [0]
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target movies with duplicate rows removed."""
    return dedup.distinct_rows(read_table(spark, data_dir, "movies_sink"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target by movie key, keeping the title that sorts first and adding each key's row count."""
    movies = read_table(spark, data_dir, "movies_sink").select(*MOVIE_KEY, "title")
    return dedup.dedup_by_key(movies, MOVIE_KEY, ["title"])


def distinct_ignoring_case_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target movies using a case- and accent-insensitive collation."""
    movies = read_table(spark, data_dir, "movies_sink").select(*MOVIE_KEY, "title")
    return dedup.distinct_by_collation(movies, spelled="title")


def left_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each movie's first row to its ratings; an unrated movie gets one row with null rating columns."""
    movies = dedup.first_per_key(_read_source_movies(spark, data_dir), ["movie_id"])
    return joins.left_join_facts(
        movies, read_table(spark, data_dir, "ratings"), ["movie_id"]
    )


def group_avg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating and count per distinct target row; duplicate rows multiply the count."""
    totals = snapshots.aggregate_ratings(read_table(spark, data_dir, "ratings"))
    return snapshots.build_snapshot_without_dedup(
        read_table(spark, data_dir, "movies_sink"), totals
    )


def race_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate target rows inflate each movie's rating count."""
    return audits.audit_duplicate_inflation(
        read_table(spark, data_dir, "movies_sink"),
        read_table(spark, data_dir, "ratings"),
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings that are excluded from every snapshot because they have no matching movie."""
    return audits.find_orphan_ratings(
        read_table(spark, data_dir, "ratings"), _read_source_movies(spark, data_dir)
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rows from its latest snapshot."""
    return audits.get_latest_snapshot_rows(
        read_table(spark, data_dir, "rating_history")
    )


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing hours, duplicate rows and decreasing rating counts in the history."""
    return audits.compute_history_quality_metrics(
        read_table(spark, data_dir, "rating_history")
    )


def snapshot_history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history to validity ranges (SCD Type 2), with a new row only when a movie's values change."""
    return audits.build_history_ranges(read_table(spark, data_dir, "rating_history"))


def rating_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's cumulative average rating and count as of the end of each day it was rated."""
    return reports.compute_daily_running_totals(read_table(spark, data_dir, "ratings"))


def top_rated_movies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten highest-rated movies among those with at least five ratings that day."""
    return reports.rank_top_movies_by_day(
        read_table(spark, data_dir, "ratings"), _read_source_movies(spark, data_dir)
    )


def tumbling_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings over five-minute tumbling windows."""
    ratings = read_table(spark, data_dir, "ratings")
    return time_windows.aggregate_tumbling_windows(
        ratings, "rated_at", timedelta(minutes=5), reports.build_rating_aggs()
    )


def lookback_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings over a three-minute lookback window every five minutes."""
    ratings = read_table(spark, data_dir, "ratings")
    period = timedelta(minutes=5)
    lookback = timedelta(minutes=3)
    return time_windows.aggregate_lookback_windows(
        ratings, "rated_at", period, lookback, reports.build_rating_aggs()
    )


def blackout_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by hour, excluding the blackout from 13:00 to 17:00 UTC."""
    return reports.aggregate_hourly_outside_blackout(
        read_table(spark, data_dir, "ratings")
    )


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches, and use them to estimate the distinct movies rated per day, per week and overall."""
    daily_sketches = reports.build_daily_movie_sketches(
        read_table(spark, data_dir, "ratings")
    )
    sketch_table = StoredTable(
        spark, create_scratch_folder(spark), daily_sketches.schema
    )
    sketch_table.replace(daily_sketches)
    return reports.estimate_distinct_movies_by_period(sketch_table.read())


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.2% of all ratings, using bounded memory."""
    heavy_hitters = sketches.find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), "movie_id", share=0.002
    )
    return heavy_hitters.withColumnRenamed("rows", "est_rows")


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movie ids linked by shared external ids, counting each rating once per cluster."""
    return reports.build_identity_clusters(
        _read_source_movies(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def _read_source_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection.project(
        read_table(spark, data_dir, "movies_source"), MOVIE_COLUMNS
    )


def _create_sink_copy(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a scratch copy of the target movie table so that the input is not modified."""
    target = StoredTable(spark, create_scratch_folder(spark), SCHEMAS["movies_sink"])
    target.replace(read_table(spark, data_dir, "movies_sink"))
    return target


def _create_history_copy(spark: SparkSession, data_dir: str) -> RunPartitionedTable:
    """Create a scratch copy of the snapshot history so that the input is not modified."""
    history = snapshots.open_history_table(spark, create_scratch_folder(spark))
    snapshots.import_snapshots(read_table(spark, data_dir, "rating_history"), history)
    return history


def _create_snapshot_tables(spark: SparkSession, data_dir: str) -> SnapshotTables:
    return SnapshotTables.at(
        spark,
        data_dir,
        create_scratch_folder(spark),
        _create_history_copy(spark, data_dir).location,
    )


def _with_movie_row_counts(
    history: RunPartitionedTable, row_counts: Mapping[datetime, int]
) -> DataFrame:
    count_exprs = [
        when(col(RUN_KEY) == run_key(logical_date), count)
        for logical_date, count in row_counts.items()
    ]
    return (
        history.read(row_counts)
        .withColumn("movie_rows", coalesce(*count_exprs).cast("long"))
        .drop(RUN_KEY)
    )
