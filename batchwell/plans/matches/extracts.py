"""Paginated reads and SQL extracts from a source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from batchwell.operators.positions import (
    RowIndexer,
    compute_batch_bounds,
    compute_batch_id,
    validate_batch_size,
)
from batchwell.operators.projection import add_run_metadata
from batchwell.sources.formats import PARQUET
from batchwell.sources.jdbc import DatabaseTable
from batchwell.sources.tables import RunPartitionedTable

PAGE_SIZE = 80


class PagedRead:
    """Paginate a table ordered by a unique key. Each row is prefixed with its page's ``batch_id`` and row bounds."""

    def __init__(self, source: DataFrame, order_key: str, page_size: int = PAGE_SIZE):
        validate_batch_size(page_size)
        self._source = source
        self._positions = RowIndexer(source, order_key)
        self._page_size = page_size

    def ranges(self) -> DataFrame:
        """Count the table's rows and return the row range of each page."""
        pages = self._source.sparkSession.range(
            len(range(0, self._positions.count, self._page_size))
        )
        return pages.toDF("batch_id").select(
            "batch_id", *compute_batch_bounds(self._page_size)
        )

    def page(self, batch_id: int) -> DataFrame:
        """Read a single page."""
        return self._labelled(
            self._positions.between(batch_id * self._page_size, self._page_size)
        )

    def all_pages(self) -> DataFrame:
        """Read all pages in parallel."""
        return self._labelled(self._positions.indexed())

    def _labelled(self, indexed: DataFrame) -> DataFrame:
        batched = indexed.withColumn("batch_id", compute_batch_id(self._page_size))
        return batched.select(
            "batch_id", *compute_batch_bounds(self._page_size), *self._source.columns
        )


def extract_query(
    source: DataFrame | DatabaseTable,
    query: str,
    logical_date: datetime,
    location: str,
    chunk_rows: int | None = None,
    split_key: str | None = None,
) -> DataFrame:
    """Run SQL with a ``{source}`` placeholder, add run metadata, and write the result to the run's partition.

    For a database source the query is pushed down, and read over multiple connections if ``split_key`` is given.
    ``chunk_rows`` limits both the JDBC fetch size and the number of rows per output file.
    """
    if isinstance(source, DatabaseTable):
        result = source.query(query, chunk_rows, split_key)
    else:
        result = source.sparkSession.sql(query, source=source)
    with_metadata = add_run_metadata(result, logical_date)
    file_format = (
        PARQUET.with_options(maxRecordsPerFile=chunk_rows) if chunk_rows else PARQUET
    )
    target = RunPartitionedTable(
        result.sparkSession, location, with_metadata.schema, file_format=file_format
    )
    return target.read_write(target.replace(logical_date, with_metadata))
