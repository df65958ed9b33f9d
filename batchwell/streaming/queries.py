"""Queries that run the streaming jobs over all available files of the input tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from batchwell.functions.times import HOUR
from batchwell.plans.movies.snapshots import join_rating_totals
from batchwell.scratch import create_scratch_folder
from batchwell.sources.catalog import read_table, stream_table
from batchwell.streaming import changes, polls, ratings, uploads, weather


def tumbling_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly rating counts and averages per movie from a stream."""
    windows = ratings.keep_movie_windows(
        stream_table(spark, data_dir, "ratings"), HOUR, create_scratch_folder(spark)
    )
    return windows.drop("window_date")


def lookback_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed ratings over a three-minute lookback window at every five-minute tick."""
    stream = stream_table(spark, data_dir, "ratings")
    return ratings.maintain_lookback_windows(
        stream, timedelta(minutes=5), timedelta(minutes=3), create_scratch_folder(spark)
    )


def rating_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating and rating count of each movie in ``movies_source`` from a stream."""
    totals = ratings.keep_movie_totals(
        stream_table(spark, data_dir, "ratings"), create_scratch_folder(spark)
    )
    movie_ids = (
        read_table(spark, data_dir, "movies_source")
        .select("id")
        .dropna()
        .distinct()
        .toDF("movie_id")
    )
    return join_rating_totals(movie_ids, totals)


def first_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each sensor succeeded within ten minutes, from a stream of status polls."""
    return polls.keep_wait_outcomes(
        stream_table(spark, data_dir, "status_polls"), create_scratch_folder(spark)
    )


def latest_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid weather response for each location from a stream."""
    latest = weather.keep_latest_weather(
        stream_table(spark, data_dir, "weather_responses"), create_scratch_folder(spark)
    )
    return latest.select(
        "response_id", "lat", "lng", "logical_date", "weather", "temp", "wind_speed"
    )


def weather_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed weather responses, quarantine invalid ones, and count valid and invalid rows per run."""
    stream = stream_table(spark, data_dir, "weather_responses")
    return weather.summarise_ingestion(
        weather.ingest_weather(stream, create_scratch_folder(spark))
    )


def incremental_file_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each upload exactly once, and report the counts and covered interval of each feed."""
    stream = stream_table(spark, data_dir, "landed_files")
    return uploads.summarise_feeds(
        uploads.keep_consumed_objects(stream, create_scratch_folder(spark))
    )


def run_completion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one completion signal for each run whose batches have all landed, from a stream of uploads."""
    signals = uploads.signal_complete_runs(
        stream_table(spark, data_dir, "landed_files"), create_scratch_folder(spark)
    )
    return signals.drop("signalled_in")


def rewritten_object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each streamed upload inserts or deletes relative to the previous version of its key."""
    return changes.keep_object_changes(
        stream_table(spark, data_dir, "landed_files"), create_scratch_folder(spark)
    )
