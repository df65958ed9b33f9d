"""Run completeness checks: find runs whose batches have all landed and runs with missing batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from batchwell.operators.csv_records import split_records
from batchwell.operators.gaps import find_uncovered_ranges
from batchwell.operators.joins import join_on
from batchwell.sources.tables import StoredTable

RUN_COLUMNS = ("dataset", "feed", "logical_date", "batch_count")


def is_planned_batch() -> Column:
    """Return whether an upload's batch number is within its run's expected range."""
    return (col("batch_no") >= 0) & (col("batch_no") < col("batch_count"))


def find_complete_runs(batches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the runs that have all their batches, with ``extra_aggs``. Expects one row per run and planned batch."""
    counts = batches.groupBy(*RUN_COLUMNS).agg(count("*").alias("_landed"), *extra_aggs)
    return counts.filter(col("_landed") == col("batch_count")).drop("_landed")


def find_missing_batches(uploads: DataFrame) -> DataFrame:
    """Return the inclusive ranges of missing batch numbers for each incomplete run."""
    batch_no = col("batch_no").cast("long")
    landed_ranges = uploads.withColumns(
        {"start": batch_no, "end": batch_no + 1, "extent": col("batch_count")}
    )
    return find_uncovered_ranges(landed_ranges, RUN_COLUMNS).select(
        *RUN_COLUMNS,
        col("gap_start").alias("first_missing"),
        (col("gap_end") - 1).alias("last_missing"),
    )


def release_complete_runs(
    uploads: DataFrame, incomplete_runs_location: str
) -> DataFrame:
    """Return the raw records of complete runs, and persist the incomplete runs with their missing batches.

    Re-uploaded batches are deduplicated to the latest upload. Uploads are selected using only their key columns,
    before any content is read.
    """
    missing_batches = find_missing_batches(uploads)
    StoredTable(
        uploads.sparkSession, incomplete_runs_location, missing_batches.schema
    ).replace(missing_batches)
    batches = (
        uploads.filter(is_planned_batch())
        .groupBy(*RUN_COLUMNS, "batch_no")
        .agg(F.max("put_id").alias("put_id"))
    )
    released_ids = join_on(batches, find_complete_runs(batches), RUN_COLUMNS).select(
        "put_id"
    )
    records = split_records(uploads.join(released_ids, "put_id", "semi"))
    return records.select(
        "put_id",
        "line_no",
        "dataset",
        "feed",
        "logical_date",
        "batch_no",
        "record_text",
    )
