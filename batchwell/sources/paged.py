"""Sources that report a total row count and support offset-based pagination."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_string, least, lit, when
from pyspark.sql.types import StructType

from batchwell.errors import PageFetchError
from batchwell.functions.urls import MIN_ERROR_STATUS
from batchwell.operators.json_records import decode_pages
from batchwell.operators.positions import (
    ROW_INDEX,
    RowIndexer,
    compute_batch_id,
    validate_page_bounds,
)
from batchwell.operators.projection import resolve_columns
from batchwell.operators.screening import REJECT_REASON
from batchwell.scratch import materialize_with_metrics
from batchwell.sources.http import HttpService
from batchwell.sources.services import RequestPolicy, LookupService


class PagedSource(Protocol):
    """A paginated source. Rows have a zero-based ``row_index`` and the requested columns (all columns by default)."""

    def count(self) -> int:
        """Return the row count reported by the source."""

    def page(
        self, start: int, limit: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return up to ``limit`` rows from offset ``start``."""

    def all_pages(
        self, page_size: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Fetch all pages in parallel. A page never spans partitions."""


class TablePages:
    """Paginates a table ordered by a unique key."""

    def __init__(self, rows: DataFrame, order_key: str):
        self._columns = rows.columns
        self._positions = RowIndexer(rows, order_key)

    def count(self) -> int:
        """Return the number of rows in the table."""
        return self._positions.count

    def page(
        self, start: int, limit: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one page, scanning only the key ranges it overlaps, regardless of its offset."""
        return self._positions.between(start, limit).select(
            ROW_INDEX, *resolve_columns(self._columns, columns)
        )

    def all_pages(
        self, page_size: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all pages from a single scan, regardless of page size."""
        return self._positions.in_whole_batches(page_size).select(
            ROW_INDEX, *resolve_columns(self._columns, columns)
        )


@dataclass
class ApiPages:
    """A paginated JSON API that accepts ``start``, ``limit`` and optional ``columns`` and returns an array of records.

    ``row_count`` is either an endpoint that returns the row count or a fixed number of rows to read. ``json_key``
    maps a column name to the API's field name. :class:`PageFetchError` is raised if a page fails, cannot be decoded,
    or has more or fewer records than the row count implies.
    """

    spark: SparkSession
    service: LookupService
    schema: StructType
    row_count: HttpService | int
    policy: RequestPolicy = field(default_factory=RequestPolicy)
    json_key: Callable[[str], str] = str

    def count(self) -> int:
        """Return the reported row count. It is fetched once and cached so that all pages use the same total."""
        return self._announced

    def page(
        self, start: int, limit: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Fetch one page, truncated at the reported row count."""
        validate_page_bounds(start, limit)
        return self._fetch(
            start, max(start, min(start + limit, self.count())), max(limit, 1), columns
        )

    def sample(self, limit: int, seed: int | None = None) -> DataFrame:
        """Fetch a server-side sample of ``limit`` rows, capped at the reported row count. A seed of 0 is valid."""
        validate_page_bounds(0, limit)
        size = min(limit, self.count())
        return self._records(
            fetch_sample(self.spark, self.service, size, seed, self.policy),
            self.schema.names,
            size,
        )

    def all_pages(
        self, page_size: int, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Fetch all pages from the executors, with one request per page."""
        page_id = compute_batch_id(page_size)
        return self._fetch(0, self.count(), page_size, columns).repartition(page_id)

    @cached_property
    def _announced(self) -> int:
        return (
            self.row_count
            if isinstance(self.row_count, int)
            else fetch_row_count(self.row_count, self.policy)
        )

    def _fetch(
        self, start: int, end: int, page_size: int, columns: Sequence[str] | None
    ) -> DataFrame:
        column_names = resolve_columns(self.schema.names, columns)
        json_keys = [self.json_key(name) for name in column_names] if columns else None
        responses_df = fetch_pages(
            self.spark,
            self.service,
            range(start, end, page_size),
            self.policy,
            json_keys,
        )
        return self._records(responses_df, column_names, end - start)

    def _records(
        self, responses_df: DataFrame, columns: Sequence[str], expected_count: int
    ) -> DataFrame:
        responses_df = responses_df.toDF("_start", "_limit", "http_status", "body")
        records_df = decode_pages(
            responses_df,
            StructType([self.schema[name] for name in columns]),
            self.json_key,
        )
        error = coalesce(
            col(REJECT_REASON),
            when(col("record_no") >= col("_limit"), "too_many_records"),
        )
        message = concat(format_string("the page at %d failed: ", "_start"), error)
        indexed_df = records_df.withColumns(
            {ROW_INDEX: col("_start") + col("record_no"), "_fault": message}
        )
        # Materialize the records so that later actions do not resend the requests.
        projected_df = indexed_df.select(ROW_INDEX, *columns, "_fault")
        result_df, metrics = materialize_with_metrics(
            projected_df, fault=F.min("_fault"), records=F.count("*")
        )
        if metrics["fault"]:
            raise PageFetchError(metrics["fault"])
        # Oversized pages were ruled out above, so the total matches only if every page is complete.
        if metrics["records"] != expected_count:
            raise PageFetchError(
                f"a page came short: {metrics['records']} of {expected_count} records arrived"
            )
        return result_df.drop("_fault")


def fetch_row_count(endpoint: HttpService, policy: RequestPolicy) -> int:
    """Fetch the total row count from an endpoint."""
    response = endpoint.call({}, policy)
    if response["http_status"] is None or response["http_status"] >= MIN_ERROR_STATUS:
        raise PageFetchError(
            f"the row count could not be fetched: status {response['http_status']}"
        )
    return int(response["body"])


def fetch_pages(
    spark: SparkSession,
    service: LookupService,
    offsets: range,
    policy: RequestPolicy,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Request one page per offset and return its ``page_start``, ``page_limit``, ``http_status`` and ``body``."""
    limit = least(lit(offsets.step), offsets.stop - col("id"))
    requests_df = (
        spark.range(offsets.start, offsets.stop, offsets.step)
        .select("id", limit)
        .toDF("page_start", "page_limit")
    )
    parameters = {"start": col("page_start"), "limit": col("page_limit")}
    if keys:
        parameters["columns"] = lit(list(keys))
    return service.ask(requests_df, parameters, policy).select(
        *requests_df.columns, "http_status", "body"
    )


def fetch_sample(
    spark: SparkSession,
    service: LookupService,
    limit: int,
    seed: int | None,
    policy: RequestPolicy,
) -> DataFrame:
    """Send one request for a server-side sample of ``limit`` rows. Returns the same columns as :func:`fetch_pages`."""
    request_df = (
        spark.range(1)
        .select("id", lit(limit).cast("long"))
        .toDF("page_start", "page_limit")
    )
    parameters = {"limit": col("page_limit")} | (
        {} if seed is None else {"seed": lit(seed)}
    )
    return service.ask(request_df, parameters, policy).select(
        *request_df.columns, "http_status", "body"
    )
