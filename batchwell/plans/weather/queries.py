"""Weather jobs and reports that run against the input tables. Lookups replay the noon run's logged responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnull, lit, posexplode, size

from batchwell.functions import urls
from batchwell.functions.json_values import (
    JsonAccessor,
    get_json_root,
    with_json_object,
)
from batchwell.functions.times import run_key
from batchwell.operators import mapping, positions
from batchwell.operators.screening import REJECT_REASON
from batchwell.plans.dates import NOON_RUN
from batchwell.plans.weather import answers, enrichment, reports
from batchwell.plans.weather.answers import WEATHER_COLUMNS
from batchwell.scratch import materialize, create_scratch_folder
from batchwell.sources.catalog import read_table
from batchwell.sources.files import staged_as_json
from batchwell.sources.formats import CSV
from batchwell.sources.services import RequestPolicy, LookupService
from batchwell.sources.tables import RunPartitionedTable

_PUBLISHED_COLUMNS = ("city", "country", "iso3", *WEATHER_COLUMNS, "fetched_at")


def enrich_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the weather for 25 sampled cities and publish it as the noon run's CSV."""
    cities = _read_cities(spark, data_dir)
    service = _build_weather_service(spark, data_dir)
    report = enrichment.publish_weather_sample(
        cities, service, 25, 0, NOON_RUN, create_scratch_folder(spark)
    )
    return report.select(
        "city_id", isnull(REJECT_REASON).alias("published"), *_PUBLISHED_COLUMNS
    )


def enrich_all_cities_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the weather for every city with up to three attempts, publish the run, and return the published rows."""
    cities = _read_cities(spark, data_dir)
    service = _build_weather_service(spark, data_dir)
    report = enrichment.publish_weather(
        cities,
        service,
        NOON_RUN,
        create_scratch_folder(spark),
        RequestPolicy(retry_limit=3),
    )
    return report.filter(isnull(REJECT_REASON)).select(
        "city_id", "attempts", *_PUBLISHED_COLUMNS
    )


def http_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the raw response for every city, in all-or-nothing batches of five."""
    cities = _read_cities(spark, data_dir).select(
        "city_id", col("city_ascii").alias("city"), "lat", "lng"
    )
    return enrichment.fetch_in_batches(
        positions.assign_batches(cities, "city_id", 5),
        _build_weather_service(spark, data_dir),
        answers.build_request_parameters(),
        carry=["city_id", "batch_id", "city"],
    )


def http_lookup_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and outcome of every logged lookup, given a limit of three attempts."""
    succeeded, failed = enrichment.store_final_attempts(
        _read_responses(spark, data_dir), 3, create_scratch_folder(spark)
    )
    return succeeded.withColumn("outcome", lit("ok")).unionByName(
        failed.withColumnRenamed(REJECT_REASON, "outcome")
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cities to request batches of five, returning each city's batch, slot and request parameters."""
    batches = enrichment.build_request_batches(
        _read_cities(spark, data_dir).select("city_id", "lat", "lng"), 5
    )
    slots = batches.select("*", posexplode("parameters").alias("slot", "asked"))
    city_id = col("cities")[col("slot")]["city_id"]
    return slots.select(
        city_id.alias("city_id"),
        "batch_id",
        "slot",
        size("cities").alias("batch_size"),
        "asked.*",
    )


def json_stage_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cities as one JSON file per batch of 5,000, and summarize the contents of each file."""
    batched_df = positions.assign_batches(
        _read_cities(spark, data_dir), "city_id", 5000
    )
    with staged_as_json(batched_df, create_scratch_folder(spark), NOON_RUN) as staged:
        return materialize(
            staged.groupBy("batch_id").agg(*positions.build_key_range_aggs("city_id"))
        )


def csv_run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city list as the noon run's CSV, and read it back."""
    cities = _read_cities(spark, data_dir)
    table = RunPartitionedTable(
        spark, create_scratch_folder(spark), cities.schema, file_format=CSV
    )
    return table.read_write(table.replace(NOON_RUN, cities))


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful response into the seven weather columns."""
    return answers.flatten_responses(_read_responses(spark, data_dir))


def struct_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each request with its response and return coordinates and temperatures. Response keys take precedence."""
    merged = col("merged")
    values = (
        JsonAccessor(merged[key]).number().alias(key)
        for key in ("lat", "lon", "temp", "feels_like")
    )
    records = answers.merge_with_request(_read_responses(spark, data_dir))
    return records.select("response_id", *values, size(merged).alias("key_count"))


def expand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each successful response into one row per weather condition."""

    def extract_conditions(body: Column) -> Column:
        return get_json_root(body)["weather"].elements(
            "struct<main: variant, description: variant>"
        )

    successful = _read_responses(spark, data_dir).filter(
        urls.is_success_status(col("http_status"))
    )
    return mapping.explode_with_index(
        with_json_object(successful, "parsed", col("body")),
        "parsed",
        extract_conditions,
    ).select(
        "response_id",
        "map_index",
        "list_length",
        JsonAccessor(col("element.main")).text().alias("weather"),
        JsonAccessor(col("element.description")).text().alias("weather_descr"),
    )


def build_keys_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's request URL and the object key for its response in the noon run."""
    url = urls.build_url(
        "https://weather.example/lookup", {"q": col("city"), "country": col("country")}
    )
    key = format_string(
        f"{run_key(NOON_RUN)}/%s/data_from_%s.csv",
        urls.form_encode(col("iso3")),
        "city_id",
    )
    return _read_cities(spark, data_dir).select(
        "city_id",
        url.alias("url"),
        urls.strip_scheme(url).alias("address"),
        key.alias("object_key"),
    )


def shift_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data interval of a run triggered manually at each response's ``fetched_at``."""
    return reports.with_manual_interval(
        _read_responses(spark, data_dir), "fetched_at"
    ).select(
        "response_id",
        "trigger_hour",
        "interval_start",
        "interval_end",
        "start_date",
        "resume_at",
    )


def daily_weather_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly weather runs by country and day."""
    return reports.aggregate_daily_by_country(
        _read_responses(spark, data_dir), _read_cities(spark, data_dir)
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled hourly temperature series for every location."""
    return reports.resample_hourly_temperatures(_read_responses(spark, data_dir))


def _read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "world_cities")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def _build_weather_service(spark: SparkSession, data_dir: str) -> LookupService:
    return answers.build_recorded_weather_service(
        _read_responses(spark, data_dir), NOON_RUN
    )
