"""Land a paginated source as CSV objects and consume the completed runs.

A run is committed only after all of its rows have been written and counted. Consumers read only committed runs,
so they never see a partial one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    input_file_name,
    isnotnull,
    lit,
)
from pyspark.sql.types import LongType, StructField, StructType

from batchwell.operators.positions import (
    ROW_INDEX,
    compute_batch_id,
    build_key_range_aggs,
)
from batchwell.operators.sampling import sample_n
from batchwell.sources.formats import CSV
from batchwell.sources.paged import ApiPages, PagedSource
from batchwell.sources.tables import RUN_KEY, RunPartitionedTable

_PAGE_KEY = ("batch_id", "page_start")


def open_pages_table(
    spark: SparkSession, folder: str, schema: StructType
) -> RunPartitionedTable:
    """Open the table that :func:`land_pages` writes for records with the given ``schema``."""
    table_schema = StructType(
        [*(StructField(name, LongType()) for name in _PAGE_KEY), *schema]
    )
    return RunPartitionedTable(
        spark, folder, table_schema, file_format=CSV, split_by=_PAGE_KEY
    )


def land_pages(
    source: PagedSource,
    page_size: int,
    logical_date: datetime,
    folder: str,
    columns: Sequence[str] | None = None,
) -> RunPartitionedTable:
    """Fetch all pages and write each as one CSV with a header, partitioned by run, page number and start offset.

    Raises ``RowCountMismatchError`` if the number of rows written differs from the count reported by the source.
    Any previous output of the run is then left in place.
    """
    partition_cols = {
        "batch_id": compute_batch_id(page_size),
        "page_start": compute_batch_id(page_size) * page_size,
    }
    expected_rows = source.count()
    df = source.all_pages(page_size, columns)
    table = open_pages_table(df.sparkSession, folder, df.drop(ROW_INDEX).schema)
    pages = df.withColumns(partition_cols).sortWithinPartitions(*_PAGE_KEY, ROW_INDEX)
    table.replace(logical_date, pages, expected_rows=expected_rows)
    return table


def read_page(
    table: RunPartitionedTable, logical_date: datetime, batch_id: int
) -> DataFrame:
    """Read one landed page without opening or listing the objects of any other run or page."""
    return table.read_part(logical_date, batch_id).drop("page_start")


def land_sample(
    df: DataFrame,
    key: str,
    size: int,
    logical_date: datetime,
    folder: str,
    seed: int | None = None,
) -> RunPartitionedTable:
    """Sample exactly ``size`` rows, or all rows if there are fewer, and write them as the run's single CSV."""
    table = RunPartitionedTable(df.sparkSession, folder, df.schema, file_format=CSV)
    table.replace(logical_date, sample_n(df, key, size, seed))
    return table


def land_api_sample(
    api: ApiPages,
    size: int,
    logical_date: datetime,
    folder: str,
    seed: int | None = None,
) -> RunPartitionedTable:
    """Request a sample of ``size`` rows from the API and write it as the run's single page."""
    table = open_pages_table(api.spark, folder, api.schema)
    page = api.sample(size, seed).withColumns(dict.fromkeys(_PAGE_KEY, lit(0)))
    table.replace(
        logical_date, page.repartition(1).sortWithinPartitions(*_PAGE_KEY, ROW_INDEX)
    )
    return table


def build_object_manifest(
    table: RunPartitionedTable, key: str, run_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per non-empty landed object, with its run, page, path, ``row_count`` and ``key`` range."""
    return (
        table.read_keys(run_keys)
        .withColumn("object_path", input_file_name())
        .groupBy(RUN_KEY, *table.split_by, "object_path")
        .agg(*build_key_range_aggs(key))
    )


def consume_new_runs(
    table: RunPartitionedTable, key: str, checkpoint_location: str
) -> DataFrame:
    """Record and return the object manifest of the committed runs that have not been consumed yet.

    Manifests are stored by run at ``checkpoint_location``, tagged with the ``consumer_pass`` that created them.
    They are the consumer's only state, so it can be stopped and restarted at any time.
    """
    schema = (
        build_object_manifest(table, key, [])
        .drop(RUN_KEY)
        .withColumn("consumer_pass", lit(0))
        .schema
    )
    checkpoint = RunPartitionedTable(table.spark, checkpoint_location, schema)
    consumed_runs = checkpoint.run_keys()
    new_runs = sorted(set(table.run_keys()) - set(consumed_runs))
    if new_runs:
        last_pass = (
            checkpoint.read().agg(F.max("consumer_pass")).first()[0]
            if consumed_runs
            else None
        )
        manifest = build_object_manifest(table, key, new_runs)
        checkpoint.replace_runs(
            manifest.withColumn("consumer_pass", lit((last_pass or 0) + 1)), new_runs
        )
    return checkpoint.read_keys(new_runs)


def land_and_count_years(
    source: PagedSource,
    columns: Sequence[str],
    page_size: int,
    logical_date: datetime,
    folder: str,
) -> DataFrame:
    """Land the selected columns, count each page's fires by ``fire_year``, and roll up the counts.

    Each year has its number of ``fires`` and the number of ``pages`` that contain them. The ``is_total`` row has
    the number of fires with a non-null year and the number of pages landed.
    """
    landed = land_pages(source, page_size, logical_date, folder, columns).read(
        [logical_date]
    )
    page_counts = landed.groupBy("batch_id", "fire_year").agg(
        count("fire_year").alias("fires")
    )
    # A rollup over empty input produces no total row, so add a zero-count placeholder.
    placeholder_row = landed.sparkSession.range(0, 1, 1, 1).toDF("fires")
    is_total = (grouping("fire_year") == 1).alias("is_total")
    return (
        page_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("fire_year")
        .agg(
            is_total,
            F.sum("fires").alias("fires"),
            count_distinct("batch_id").alias("pages"),
        )
        .filter(col("is_total") | isnotnull("fire_year"))
        .select("is_total", "fire_year", "fires", "pages")
    )
