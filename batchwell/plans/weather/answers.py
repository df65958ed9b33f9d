"""Parsing and validation of weather service responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, create_map, lit, struct, when

from batchwell.functions.evaluation import evaluate_once
from batchwell.functions.json_values import get_json_root, with_json_object
from batchwell.functions.nested import merge_maps
from batchwell.functions.times import instant
from batchwell.functions.urls import get_failure_reason, is_success_status
from batchwell.operators.screening import REJECT_REASON, raise_on_rejects
from batchwell.sources.services import RecordedService

# Flattened response columns. The coordinates are the ones the service returns, not the ones requested.
WEATHER_COLUMNS = (
    "weather_descr",
    "weather",
    "temp",
    "feels_like",
    "wind_speed",
    "lat",
    "lng",
)


def build_request_parameters() -> dict[str, Column]:
    """Build the request parameters from a row's ``lat`` and ``lng``."""
    return {"lat": col("lat"), "lon": col("lng")}


def build_recorded_weather_service(
    responses: DataFrame, logical_date: datetime
) -> RecordedService:
    """Build a service that replays the logged responses of one run."""
    run_responses = responses.filter(col("logical_date") == instant(logical_date))
    return RecordedService(
        run_responses.withColumnRenamed("lng", "lon"), order="response_id"
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate rows with an ``http_status`` and a ``body``, adding the weather fields as the struct ``reading``.

    Failed requests and bodies that are not exactly one valid JSON object are rejected. Missing or wrongly typed
    values become null and do not cause a rejection.
    """
    status = col("http_status")
    body = get_json_root("_body")
    values = (
        body["weather"][0]["description"].text(),
        body["weather"][0]["main"].text(),
        body["main"]["temp"].number(),
        body["main"]["feels_like"].number(),
        body["wind"]["speed"].number(),
        body["coord"]["lat"].number(),
        body["coord"]["lon"].number(),
    )
    reading = struct(
        *(
            value.alias(name)
            for name, value in zip(WEATHER_COLUMNS, values, strict=True)
        )
    )
    reason = coalesce(
        get_failure_reason(status), when(col("_body").isNull(), "malformed")
    )
    parsed = with_json_object(
        responses, "_body", when(is_success_status(status), col("body"))
    )
    return parsed.withColumns({"reading": reading, REJECT_REASON: reason}).drop("_body")


def flatten_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten each successful response into the weather columns, with a ``parsed`` flag for its body.

    With ``strict``, raise ``RejectedRecordsError`` if any of these responses is missing a value.
    """
    validated = validate_responses(
        responses.filter(is_success_status(col("http_status")))
    )
    flattened = validated.select(
        "response_id", col(REJECT_REASON).isNull().alias("parsed"), "reading.*"
    )
    if strict:
        null_checks = [
            when(col(name).isNull(), f"missing_{name}") for name in WEATHER_COLUMNS
        ]
        raise_on_rejects(flattened.withColumn(REJECT_REASON, coalesce(*null_checks)))
    return flattened


def merge_with_request(responses: DataFrame) -> DataFrame:
    """Add a ``merged`` map of the request parameters, overridden by the body's ``coord`` and then ``main`` fields."""
    request = create_map(
        *(
            part
            for name, value in build_request_parameters().items()
            for part in (lit(name), value.cast("variant"))
        )
    )
    body = get_json_root("_body")
    parsed = with_json_object(responses, "_body", col("body")).withColumn(
        "_blocks", evaluate_once(array(body["coord"].members(), body["main"].members()))
    )
    merged = merge_maps(request, col("_blocks")[0], col("_blocks")[1])
    return parsed.withColumn("merged", evaluate_once(merged)).drop("_body", "_blocks")
