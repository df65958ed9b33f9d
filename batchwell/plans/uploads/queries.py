"""Upload jobs and reports that run against the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get
from pyspark.sql.types import DoubleType, StringType

from batchwell.functions import csv_text, times
from batchwell.operators.csv_records import split_records
from batchwell.plans.uploads import backlogs, inventory, loads, runs
from batchwell.scratch import create_scratch_folder
from batchwell.sources.catalog import read_table


def movies_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie files into a typed table, quarantining invalid records."""
    result = loads.load_movies(
        _read_latest_objects(spark, data_dir, "movies"), create_scratch_folder(spark)
    )
    return result.accepted.select("object_key", "id", "imdb_id", "title")


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files into a typed table, quarantining invalid records."""
    return loads.load_ratings(
        _read_latest_objects(spark, data_dir, "ratings"), create_scratch_folder(spark)
    ).accepted


def matches_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match files into a typed table, quarantining invalid records."""
    return loads.load_matches(
        _read_latest_objects(spark, data_dir, "matches"), create_scratch_folder(spark)
    ).accepted


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the wildfire files, whose schemas differ, into one typed table."""
    return loads.load_fires(
        _read_latest_objects(spark, data_dir, "wildfires"), create_scratch_folder(spark)
    ).accepted


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read six columns from the untyped city files, with coordinates as doubles and the rest as raw strings."""
    columns = ["city_ascii", "lat", "lng", "country", "iso2", "iso3"]
    types = {
        name: DoubleType() if name in ("lat", "lng") else StringType()
        for name in columns
    }
    objects = _read_latest_objects(spark, data_dir, "cities")
    return loads.load_with_inferred_schema(
        objects, columns, create_scratch_folder(spark), fixed_types=types
    ).accepted


def parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the match files with its parsed date (null if invalid) and record count."""
    date_text = get(csv_text.parse_fields(col("record_text")), 0).alias("date_text")
    counts = (
        split_records(_read_latest_objects(spark, data_dir, "matches"))
        .groupBy(date_text)
        .agg(count("*").alias("records"))
    )
    return counts.select(
        "date_text",
        times.parse_day_first(col("date_text")).alias("match_date"),
        "records",
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and types of each dataset's files, and how many files deviate from them."""
    return inventory.detect_schema_drift(_read_uploads(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored objects with their size, record count and latest upload."""
    return inventory.list_latest_objects(_read_uploads(spark, data_dir))


def complete_runs_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of runs whose batches have all landed."""
    return runs.release_complete_runs(
        _read_uploads(spark, data_dir), create_scratch_folder(spark)
    )


def withheld_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing batch ranges of each incomplete run."""
    return runs.find_missing_batches(_read_uploads(spark, data_dir))


def consumer_backlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busy periods of each feed's consumer, with the uploads that queued up during each period."""
    return backlogs.find_busy_periods(
        read_table(spark, data_dir, "consumer_runs"), _read_uploads(spark, data_dir)
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _read_latest_objects(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return loads.get_latest_objects(_read_uploads(spark, data_dir), dataset)
