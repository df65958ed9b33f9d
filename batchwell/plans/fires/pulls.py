"""Process logged responses from the paginated fire API: decode pages, find missing ranges, and upsert records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, when
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from batchwell.functions.urls import is_success_status
from batchwell.operators.dedup import first_per_key
from batchwell.operators.gaps import find_uncovered_ranges
from batchwell.operators.json_records import decode_pages, with_page_length
from batchwell.operators.reconcile import compute_upsert_changes
from batchwell.operators.retries import get_final_attempts
from batchwell.operators.screening import REJECT_REASON, ValidationResult
from batchwell.scratch import materialize_with_count
from batchwell.sources.screened import write_validated
from batchwell.sources.tables import Table

# The fire columns requested by API clients. The API returns these field names in upper case.
FIRE_RECORD_SCHEMA = StructType(
    [
        StructField("fod_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("county", StringType()),
        StructField("fire_year", IntegerType()),
        StructField("stat_cause_code", DoubleType()),
        StructField("stat_cause_descr", StringType()),
    ]
)


def summarize_requests(responses: DataFrame, retry_limit: int = 3) -> DataFrame:
    """Return each page request's ``attempts``, ``succeeded`` flag, and record count as ``data_length``."""
    request_keys = ["pull_id", "page_start", "page_limit"]
    # Compute page lengths first to keep the response bodies out of the shuffle.
    with_lengths = with_page_length(responses, "data_length")
    return get_final_attempts(
        with_lengths, request_keys, "fetch_id", retry_limit
    ).select(
        *request_keys,
        "attempts",
        is_success_status(col("http_status")).alias("succeeded"),
        "data_length",
    )


def store_records(responses: DataFrame, location: str) -> ValidationResult:
    """Write typed records from valid pages, and quarantine the other pages with their body and reject reason."""
    records = decode_pages(
        responses.select("fetch_id", "page_start", "http_status", "body"),
        FIRE_RECORD_SCHEMA,
        str.upper,
    )
    indexed = records.withColumn(
        "row_index", col("page_start") + col("record_no")
    ).drop("has_key")
    return write_validated(
        indexed, location, evidence=["page_start", "http_status", "body"]
    )


def find_missing_ranges(responses: DataFrame) -> DataFrame:
    """Return the row ranges within each pull's ``total_count`` that no valid page covers."""
    fetched_ranges = with_page_length(responses, "length").select(
        "pull_id",
        col("page_start").alias("start"),
        (col("page_start") + col("length")).alias("end"),
        col("total_count").alias("extent"),
    )
    return find_uncovered_ranges(fetched_ranges, ["pull_id"]).withColumn(
        "missing_rows", col("gap_end") - col("gap_start")
    )


def upsert_pages(
    responses: DataFrame, fires: Table, records_location: str
) -> DataFrame:
    """Upsert the latest fetched record for each fire, and return the table with a ``merge_action`` column.

    A record updates only the fields present in its JSON. Decoded records are written to ``records_location``, along
    with the rejected pages and any records missing an ID.
    """
    decoded = decode_pages(
        responses.select("fetch_id", "fetched_at", "http_status", "body"),
        FIRE_RECORD_SCHEMA,
        str.upper,
    )
    reject_reason = coalesce(
        col(REJECT_REASON), when(col("fod_id").isNull(), "missing_id")
    )
    records = write_validated(
        decoded.withColumn(REJECT_REASON, reject_reason),
        records_location,
        ["http_status", "body"],
    )
    latest_first = [desc("fetched_at"), desc("fetch_id"), desc("record_no")]
    existing = fires.read()
    latest = first_per_key(records.accepted, ["fod_id"], latest_first)
    changes, change_count = materialize_with_count(
        compute_upsert_changes(existing, latest, "fod_id")
    )
    if change_count:
        fires.replace(
            existing.join(changes, "fod_id", "anti").unionByName(
                changes.drop("merge_action")
            )
        )
    actions = changes.select("fod_id", "merge_action")
    return fires.read().join(actions, "fod_id", "left").fillna({"merge_action": "keep"})
