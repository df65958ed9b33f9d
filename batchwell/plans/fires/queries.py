"""Fire jobs and reports over the input tables. The fire table, ordered by ID, simulates the paginated API."""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, get, lit

from batchwell.functions.numbers import ceil_div, is_finite
from batchwell.operators import (
    aggregates,
    json_records,
    mapping,
    positions,
    projection,
    sampling,
    sketches,
)
from batchwell.operators.json_inference import unpivot_inferred_columns
from batchwell.plans.dates import NOON_RUN
from batchwell.plans.fires import causes, geography, landing, pulls
from batchwell.plans.fires.pulls import FIRE_RECORD_SCHEMA
from batchwell.plans.inferred import land_with_inferred_schema
from batchwell.scratch import create_scratch_folder
from batchwell.sources.catalog import read_table
from batchwell.sources.paged import TablePages
from batchwell.sources.tables import RUN_KEY, StoredTable


def fire_pages_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all fires as CSV pages of 5,000 rows in the noon run's partition, and read them back."""
    dataset = landing.land_pages(
        _build_fire_page_source(spark, data_dir),
        5000,
        NOON_RUN,
        create_scratch_folder(spark),
    )
    return dataset.read([NOON_RUN]).drop("batch_id")


def csv_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fire records as CSV batches of 40,000, and return a manifest of the objects written."""
    source = _build_fire_page_source(spark, data_dir)
    dataset = landing.land_pages(
        source, 40_000, NOON_RUN, create_scratch_folder(spark), FIRE_RECORD_SCHEMA.names
    )
    return landing.build_object_manifest(dataset, "fod_id").drop("object_path")


def paged_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fire records in pages of 5,000, and count the landed fires per year and in total."""
    source = _build_fire_page_source(spark, data_dir)
    return landing.land_and_count_years(
        source, FIRE_RECORD_SCHEMA.names, 5000, NOON_RUN, create_scratch_folder(spark)
    )


def fire_sample_land_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a sample of 1,000 fires as one CSV, run the consumer, and return the rows of the consumed run."""
    scratch_dir = create_scratch_folder(spark)
    dataset = landing.land_sample(
        _read_fires(spark, data_dir),
        "fod_id",
        1000,
        NOON_RUN,
        f"{scratch_dir}/samples",
        seed=0,
    )
    consumed_runs = landing.consume_new_runs(dataset, "fod_id", f"{scratch_dir}/ledger")
    return dataset.read().join(consumed_runs, RUN_KEY, "semi")


def sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 100 fires."""
    return sampling.sample_n(_read_fires(spark, data_dir), "fod_id", 100, seed=0)


def page_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of up to 5,000 fire records starting at offset 500."""
    return _build_fire_page_source(spark, data_dir).page(
        500, 5000, FIRE_RECORD_SCHEMA.names
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fires with only the columns requested by API clients."""
    return projection.select_columns(
        _read_fires(spark, data_dir), FIRE_RECORD_SCHEMA.names
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of fires, as reported by the API."""
    return _read_fires(spark, data_dir).agg(count("*").alias("row_count"))


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two pandas steps on each batch of 1,000 fires: count fires per year, then add the counts to each row."""
    steps = [
        partial(_count_values, column="fire_year"),
        partial(_attach_counts, column="fire_year", to="year_fires"),
    ]
    schema = "fod_id bigint, batch_id bigint, fire_year int, batch_rows bigint, year_fires bigint"
    return mapping.map_batches(_batch_fire_years(spark, data_dir, 1000), steps, schema)


def batch_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fires per year within each batch of 5,000."""
    return aggregates.count_per_batch(
        _batch_fire_years(spark, data_dir, 5000), "fire_year", "fires"
    )


def merge_counts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the yearly counts across batches and add a grand total."""
    merged = aggregates.rollup_partial_sums(
        batch_key_counts(spark, data_dir), ["fire_year"], ["fires"]
    )
    return merged.select(
        (col("rolled_up") == 1).alias("is_total"), "fire_year", "fires"
    )


def batch_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's yearly counts as a JSON object, with the number of years and fires parsed back from it."""
    return (
        _round_trip_batch_counts(spark, data_dir)
        .groupBy("batch_id", "counts_json")
        .agg(
            count("fire_year").cast("int").alias("years"),
            aggregates.sum_or_zero("fires").alias("fires"),
        )
    )


def json_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fires per year from the JSON-encoded counts of each batch."""
    entries = _round_trip_batch_counts(spark, data_dir).where(
        col("fire_year").isNotNull()
    )
    return entries.groupBy("fire_year").agg(
        F.sum("fires").alias("fires"), count("*").alias("batches")
    )


def json_records_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the fire records as API pages of 1,000, with one JSON array per page."""
    page_size = 1000
    return (
        positions.assign_batches(_read_fires(spark, data_dir), "fod_id", page_size)
        .groupBy((col("batch_id") * page_size).alias("page_start"))
        .agg(
            *positions.build_key_range_aggs("fod_id"),
            json_records.encode_json_page(FIRE_RECORD_SCHEMA, str.upper).alias("body"),
        )
    )


def json_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all logged API pages into typed records, quarantining failed and invalid pages."""
    records = pulls.store_records(
        _read_api_pages(spark, data_dir), create_scratch_folder(spark)
    )
    return records.accepted.select(
        "fetch_id", "record_no", "row_index", *FIRE_RECORD_SCHEMA.names
    )


def api_inferred_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses from schemaless endpoints as one typed table, and return it unpivoted to one row per cell."""
    responses = read_table(spark, data_dir, "api_answers").select(
        "answer_id", "http_status", "body"
    )
    return unpivot_inferred_columns(
        land_with_inferred_schema(responses, create_scratch_folder(spark)).accepted,
        ["answer_id", "record_no"],
    )


def page_fetch_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and record count of each page request, allowing up to three attempts."""
    return pulls.summarize_requests(_read_api_pages(spark, data_dir), retry_limit=3)


def page_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ranges that each pull still has to fetch."""
    return pulls.find_missing_ranges(_read_api_pages(spark, data_dir))


def arithmetic_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's row range as a string, and the number of 1,000-row pages its pull would need."""
    last_row = col("page_start") + col("page_limit") - 1
    return read_table(spark, data_dir, "api_pages").select(
        "fetch_id",
        last_row.alias("last_row"),
        concat_ws("-", col("page_start").cast("string"), last_row.cast("string")).alias(
            "row_range"
        ),
        ceil_div(col("total_count"), 1000).alias("pages_needed"),
    )


def fire_pages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each fire from the logged API pages into a stored copy of the fire records."""
    scratch_dir = create_scratch_folder(spark)
    fires = StoredTable(spark, f"{scratch_dir}/fires", FIRE_RECORD_SCHEMA)
    fires.replace(_read_fires(spark, data_dir))
    return pulls.upsert_pages(
        _read_api_pages(spark, data_dir), fires, f"{scratch_dir}/records"
    )


def fire_year_cause_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fire counts and acres burned by year and cause, with yearly subtotals and a grand total."""
    keys = ["fire_year", "stat_cause_descr"]
    fires_with_year = _read_fires(spark, data_dir).where(col("fire_year").isNotNull())
    partial_sums = fires_with_year.groupBy(*keys).agg(
        count("*").alias("fires"), F.sum("fire_size").alias("acres")
    )
    grain = get(lit(["cause", "year", "total"]), col("rolled_up")).alias("grain")
    return aggregates.rollup_partial_sums(
        partial_sums, keys, ["fires", "acres"]
    ).select(grain, *keys, "fires", "acres")


def approx_fire_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of fire size per year."""
    quantile_aggs = sketches.build_approx_quantile_aggs(
        "fire_size", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, rank_error=0.001
    )
    valid_fires = _read_fires(spark, data_dir).where(
        col("fire_year").isNotNull() & is_finite(col("fire_size"))
    )
    return valid_fires.groupBy("fire_year").agg(
        count("*").alias("fires"), *quantile_aggs
    )


def nearest_city_to_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest city within 50 km of each fire."""
    return geography.find_nearest_cities(
        _read_fires(spark, data_dir), read_table(spark, data_dir, "world_cities")
    )


def fire_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fires into complexes: connected components of reports within 1 km and one day of each other."""
    return geography.assign_fire_complexes(_read_fires(spark, data_dir))


def fire_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store 20 region centroids, and assign each fire to a region."""
    fires = _read_fires(spark, data_dir)
    location = create_scratch_folder(spark)
    geography.fit_region_centroids(fires, regions=20, seed=0, location=location)
    return geography.assign_regions(fires, location)


def fire_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cause classifier on fires before 2019, and predict the causes of later and unlabelled fires."""
    predictions, _ = causes.train_and_evaluate_classifier(
        _read_fires(spark, data_dir), 2019, f"{create_scratch_folder(spark)}/model"
    )
    return predictions


def _read_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wildfires")


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def _build_fire_page_source(spark: SparkSession, data_dir: str) -> TablePages:
    return TablePages(_read_fires(spark, data_dir), "fod_id")


def _batch_fire_years(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    return positions.assign_batches(
        _read_fires(spark, data_dir).select("fod_id", "fire_year"), "fod_id", size
    )


def _round_trip_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each batch's yearly counts to ``counts_json``, then parse it back into one row per entry."""
    partial_counts = (
        _batch_fire_years(spark, data_dir, 5000)
        .groupBy("batch_id", "fire_year")
        .agg(count("*").alias("fires"))
    )
    encoded = partial_counts.groupBy("batch_id").agg(
        aggregates.counts_to_json("fire_year", "fires").alias("counts_json")
    )
    return aggregates.counts_from_json(
        encoded, "counts_json", "fire_year", "int", "fires"
    )


def _count_values(
    batch: pd.DataFrame, batch_id: int, column: str
) -> tuple[pd.DataFrame, pd.Series]:
    return batch, batch[column].value_counts()


def _attach_counts(
    counted: tuple[pd.DataFrame, pd.Series], batch_id: int, column: str, to: str
) -> pd.DataFrame:
    batch, counts = counted
    return batch.assign(
        batch_id=batch_id,
        batch_rows=len(batch),
        **{to: counts.reindex(batch[column]).array},
    )
