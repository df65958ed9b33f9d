"""Tables maintained from a stream of raw weather responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, struct, when

from batchwell.functions.times import run_key_column, shift_time
from batchwell.operators.screening import (
    REJECT_REASON,
    VERDICT,
    ValidationResult,
    split_by_verdict,
    with_verdict,
)
from batchwell.plans.weather.answers import validate_responses
from batchwell.plans.weather.reports import LOCATION_KEY
from batchwell.sources.tables import RUN_KEY
from batchwell.streaming.tables import StreamTable, upsert_stream, run_stream


def keep_latest_weather(
    responses: DataFrame, location: str, every: timedelta | None = None
) -> DataFrame:
    """Upsert the latest run's valid response per location. Stale, duplicate and invalid responses have no effect."""
    response_struct = struct(
        "logical_date",
        "response_id",
        "reading.weather",
        "reading.temp",
        "reading.wind_speed",
    )
    latest_df = (
        validate_responses(responses)
        .filter(col(REJECT_REASON).isNull())
        .select(*LOCATION_KEY, response_struct.alias("answer"))
        .groupBy(*LOCATION_KEY)
        .agg(F.max("answer").alias("answer"))
        .select(*LOCATION_KEY, "answer.*")
    )
    return upsert_stream(latest_df, LOCATION_KEY, location, every)


def ingest_weather(
    responses: DataFrame, location: str, every: timedelta | None = None
) -> ValidationResult:
    """Write each response once: flattened into its run's partition, or quarantined with its status, body and reason."""
    table = StreamTable(
        responses.sparkSession,
        location,
        _to_storage_rows(responses).schema,
        split_by=[VERDICT, RUN_KEY],
    )
    run_stream(
        responses,
        location,
        lambda batch_df, batch_id: table.add(_to_storage_rows(batch_df), batch_id),
        every,
    )
    return split_by_verdict(table.read(), evidence=["body"])


def summarise_ingestion(
    result: ValidationResult, late_after: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Count stored, failed and malformed responses per run, with the late count and mean temperature of those stored."""
    reason = col(REJECT_REASON)
    is_late = col("fetched_at") >= shift_time(col("logical_date"), late_after)
    return (
        result.accepted.unionByName(result.rejected, allowMissingColumns=True)
        .groupBy("logical_date")
        .agg(
            count_if(reason.isNull()).alias("stored"),
            count_if(reason != "malformed").alias("failed"),
            count_if(reason == "malformed").alias("malformed"),
            count_if(reason.isNull() & is_late).alias("late"),
            avg("temp").alias("avg_temp"),
        )
    )


def _to_storage_rows(responses: DataFrame) -> DataFrame:
    # Quarantined rows are always read in full, so they are not partitioned by run.
    run_partition = when(
        isnull(REJECT_REASON), run_key_column(col("logical_date"))
    ).otherwise("any")
    location_cols = [col(name).alias(f"requested_{name}") for name in LOCATION_KEY]
    output_cols = [
        "response_id",
        "logical_date",
        *location_cols,
        "fetched_at",
        "reading.*",
        "http_status",
        "body",
        REJECT_REASON,
    ]
    return with_verdict(
        validate_responses(responses).select(
            *output_cols, run_partition.alias(RUN_KEY)
        ),
        evidence=["body"],
    )
