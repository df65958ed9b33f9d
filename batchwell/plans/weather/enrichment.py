"""Enrich cities with data from the weather service and publish the results of each run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import bool_and, col, count_if, struct, when

from batchwell.functions.urls import get_failure_reason, is_success_status
from batchwell.operators.positions import assign_batches, collect_in_row_order
from batchwell.operators.retries import get_final_attempts
from batchwell.operators.sampling import sample_n
from batchwell.operators.screening import REJECT_REASON, ValidationResult
from batchwell.plans.weather.answers import build_request_parameters, validate_responses
from batchwell.scratch import materialize
from batchwell.sources.files import staged_as_json
from batchwell.sources.formats import CSV
from batchwell.sources.screened import write_validated
from batchwell.sources.services import RequestPolicy, LookupService
from batchwell.sources.tables import RunPartitionedTable

log = logging.getLogger(__name__)

_PUBLISHED_SCHEMA = (
    "city string, country string, iso3 string, weather_descr string, weather string, temp double, "
    "feels_like double, wind_speed double, lat double, lng double, fetched_at timestamp"
)

# One attempt per city, with at most three batches of five requests in flight.
SINGLE_ATTEMPT_POLICY = RequestPolicy(
    retry_limit=1, tasks_at_once=3, requests_per_task=5
)


def open_published_table(spark: SparkSession, folder: str) -> RunPartitionedTable:
    """Open the CSV table of published runs under ``folder``."""
    return RunPartitionedTable(
        spark, f"{folder}/published", _PUBLISHED_SCHEMA, file_format=CSV
    )


def publish_weather(
    cities: DataFrame,
    service: LookupService,
    logical_date: datetime,
    folder: str,
    policy: RequestPolicy,
    batch_size: int = 5000,
    files: int | None = None,
) -> DataFrame:
    """Fetch the weather for every city, publish the valid responses as the run's CSV, and return the stored report.

    The report has one row per city, with its weather values, ``attempts``, ``http_status`` and any ``reject_reason``.
    Requests are sent in batches, and responses are staged before use so that recomputation cannot repeat a lookup.
    The CSV is written in ``files`` partitions, defaulting to the report's partitioning. A rerun overwrites both.
    """
    spark = cities.sparkSession
    is_valid = col(REJECT_REASON).isNull()
    locations = cities.select(
        "city_id", col("city_ascii").alias("city"), "country", "iso3", "lat", "lng"
    )
    responses = service.ask(
        assign_batches(locations, "city_id", batch_size),
        build_request_parameters(),
        policy,
        "batch_id",
    )
    columns = [
        "batch_id",
        "city_id",
        "attempts",
        "http_status",
        REJECT_REASON,
        "city",
        "country",
        "iso3",
        "reading.*",
    ]
    results = validate_responses(responses).select(
        *columns, when(is_valid, col("fetched_at")).alias("fetched_at")
    )
    report_table = RunPartitionedTable(spark, f"{folder}/report", results.schema)
    metrics = Observation()
    with staged_as_json(results, f"{folder}/staging", logical_date) as staged:
        observed = staged.observe(
            metrics,
            count_if(is_valid).alias("published"),
            count_if(~is_valid).alias("failed"),
        )
        report = report_table.read_write(report_table.replace(logical_date, observed))
    valid_df = report.filter(is_valid)
    open_published_table(spark, folder).replace(
        logical_date, valid_df.repartition(files) if files else valid_df
    )
    log.info("weather lookups of %s: %s", logical_date, metrics.get)
    return report


def publish_weather_sample(
    cities: DataFrame,
    service: LookupService,
    size: int,
    seed: int | None,
    logical_date: datetime,
    folder: str,
) -> DataFrame:
    """Run :func:`publish_weather` on a random sample of cities, in batches of five and with a single output file."""
    sample = materialize(sample_n(cities, "city_id", size, seed))
    return publish_weather(
        sample,
        service,
        logical_date,
        folder,
        SINGLE_ATTEMPT_POLICY,
        batch_size=5,
        files=1,
    )


def build_request_batches(cities: DataFrame, batch_size: int) -> DataFrame:
    """Return one row per ``batch_id``, with ``cities`` and their request ``parameters`` as arrays ordered by id."""
    parameters = struct(
        *(value.alias(name) for name, value in build_request_parameters().items())
    )
    entry = struct(
        struct(*cities.columns).alias("city"), parameters.alias("parameters")
    )
    return (
        assign_batches(cities, "city_id", batch_size)
        .groupBy("batch_id")
        .agg(collect_in_row_order(entry).alias("entries"))
        .select("batch_id", col("entries.city").alias("cities"), "entries.parameters")
    )


def fetch_in_batches(
    batched_df: DataFrame,
    service: LookupService,
    parameters: Mapping[str, Column],
    carry: Sequence[str],
    policy: RequestPolicy = SINGLE_ATTEMPT_POLICY,
) -> DataFrame:
    """Fetch raw responses for rows with a ``batch_id``, treating each batch as all-or-nothing.

    ``batch_ok`` is true if every request in the batch succeeded. Otherwise ``body`` is null for the whole batch.
    """
    batch_ok = bool_and(is_success_status(col("http_status"))).over(
        Window.partitionBy("batch_id")
    )
    return (
        service.ask(batched_df, parameters, policy, "batch_id")
        .withColumn("batch_ok", batch_ok)
        .select(
            *carry,
            "http_status",
            "batch_ok",
            when(col("batch_ok"), col("body")).alias("body"),
        )
    )


def store_final_attempts(
    responses: DataFrame, retry_limit: int, location: str, strict: bool = False
) -> ValidationResult:
    """Write the final attempt of each logged lookup, quarantining failures. With ``strict``, raise on any failure."""
    lookup_key = ["logical_date", "lat", "lng"]
    final_attempts = get_final_attempts(
        responses, lookup_key, "response_id", retry_limit
    ).select(
        "response_id",
        *lookup_key,
        "attempts",
        "http_status",
        get_failure_reason(col("http_status")).alias(REJECT_REASON),
    )
    return write_validated(final_attempts, location, strict=strict)
