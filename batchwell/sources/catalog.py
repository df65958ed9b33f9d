"""The input tables and their declared schemas. Each is a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movies_source": "id bigint, imdb_id string, title string",
    "movies_sink": "imdb_id string, movie_id bigint, title string",
    "ratings": "movie_id bigint, rating float, rated_at timestamp",
    "rating_history": (
        "id bigint, imdb_id string, movie_title string, avg_rating float, num_ratings bigint, logical_date timestamp"
    ),
    "match_scores": (
        "match_no bigint, match_date timestamp_ntz, home_team string, away_team string, "
        "fthg int, ftag int, ftr string, hthg int, htag int, htr string, referee string, "
        "home_shots int, away_shots int, hst int, ast int, hf int, af int, hc int, ac int, "
        "hy int, ay int, hr int, ar int"
    ),
    "wildfires": (
        "fod_id bigint, fire_year int, discovery_doy int, stat_cause_code double, stat_cause_descr string, "
        "latitude double, longitude double, state_code string, county string, fire_name string, fire_size double"
    ),
    "api_pages": (
        "fetch_id bigint, pull_id bigint, logical_date timestamp, total_count bigint, page_start bigint, "
        "page_limit int, fetched_at timestamp, http_status int, body string"
    ),
    "api_answers": "answer_id bigint, endpoint_id bigint, page_start bigint, http_status int, body string",
    "landed_files": (
        "put_id bigint, dataset string, feed string, logical_date timestamp, batch_no int, batch_count int, "
        "object_key string, landed_at timestamp, csv_text string"
    ),
    "consumer_runs": "run_id bigint, dataset string, feed string, started_at timestamp, ended_at timestamp",
    "world_cities": (
        "city_id bigint, city string, city_ascii string, lat double, lng double, "
        "country string, iso2 string, iso3 string, population bigint"
    ),
    "weather_responses": (
        "response_id bigint, logical_date timestamp, lat double, lng double, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "status_polls": "poll_id bigint, sensor_id bigint, polled_epoch double, http_status int, body string",
    "task_lists": (
        "list_id bigint, logical_date timestamp, elements array<struct<number: bigint>>, replies array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = 256 << 30
) -> DataFrame:
    """Read an input table as a file stream. A backlog is split into micro-batches of ``bytes_per_trigger``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # The file source requires a folder or a glob. Using a glob also supports tables stored as a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
