"""Reports over the history of hourly weather runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_distinct, greatest, when

from batchwell.functions.evaluation import evaluate_once
from batchwell.functions.times import HOUR, floor_time, shift_time, utc_date, utc_hour
from batchwell.functions.urls import is_success_status
from batchwell.operators.dedup import first_per_key
from batchwell.operators.joins import join_on
from batchwell.operators.series import forward_fill
from batchwell.plans.weather.answers import validate_responses

LOCATION_KEY = ("lat", "lng")

# A run triggered manually within this inclusive range of UTC hours is assigned to the first hour of the range.
AFTERNOON_HOURS = (12, 17)


def extract_observations(responses: DataFrame, period: Column) -> DataFrame:
    """Return ``temp`` and ``wind_speed`` from the first response with a temperature per location and ``period``."""
    readings = (
        validate_responses(responses.filter(is_success_status(col("http_status"))))
        .select(
            "response_id",
            period.alias("period"),
            *LOCATION_KEY,
            "reading.temp",
            "reading.wind_speed",
        )
        .withColumn("temp", evaluate_once(col("temp")))
    )
    return first_per_key(
        readings.filter(col("temp").isNotNull()),
        ["period", *LOCATION_KEY],
        [asc("response_id")],
    )


def aggregate_daily_by_country(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate temperature and wind by country and day. A location counts once per country with a city there."""
    countries = cities.select(*LOCATION_KEY, "iso3").distinct()
    return (
        join_on(
            extract_observations(responses, col("logical_date")),
            countries,
            LOCATION_KEY,
        )
        .groupBy("iso3", utc_date(col("period")).alias("run_date"))
        .agg(
            count("*").alias("observations"),
            count_distinct(*LOCATION_KEY).alias("places"),
            F.min("temp").alias("min_temp"),
            avg("temp").alias("avg_temp"),
            F.max("temp").alias("max_temp"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def resample_hourly_temperatures(responses: DataFrame) -> DataFrame:
    """Resample each location's temperature hourly from its first observation to its last, forward-filling gaps."""
    observations = extract_observations(
        responses, floor_time(col("logical_date"), HOUR)
    )
    series = observations.select(
        "response_id", col("period").alias("run_hour"), *LOCATION_KEY, "temp"
    )
    return forward_fill(series, LOCATION_KEY, "run_hour", HOUR, age="age_hours")


def with_manual_interval(
    df: DataFrame, trigger_col: str, hour_range: tuple[int, int] = AFTERNOON_HOURS
) -> DataFrame:
    """Add the one-hour data interval of a run triggered manually at the timestamp in ``trigger_col``.

    The interval ends at the trigger time, except that for triggers within ``hour_range`` it starts in the first hour
    of that range. ``resume_at`` is when the hourly schedule resumes, never earlier than the row's ``logical_date``.
    """
    hour = utc_hour(col(trigger_col))
    start = col("interval_start")
    hours_back = when(hour.between(*hour_range), hour - hour_range[0]).otherwise(1)
    with_start = df.withColumns(
        {
            "trigger_hour": hour,
            "interval_start": shift_time(col(trigger_col), -HOUR, hours_back),
        }
    )
    return with_start.withColumns(
        {
            "interval_end": shift_time(start, HOUR),
            "start_date": utc_date(start),
            "resume_at": greatest("logical_date", floor_time(start, HOUR)),
        }
    )
