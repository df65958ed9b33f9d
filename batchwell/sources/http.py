"""HTTP client for calling a live endpoint from the executors.

Python handles only the network I/O. Response bodies are returned as strings and parsed in Spark. Delivery is
at-least-once, because Spark retries the tasks of a lost executor, so materialize the responses before reusing them.
"""

from __future__ import annotations

import base64
import json
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwell.functions.urls import MIN_ERROR_STATUS
from batchwell.sources.services import RESPONSE_SCHEMA, RequestPolicy

Transport = Callable[[Request, float], tuple[int, str]]


def send_request(request: Request, timeout: float) -> tuple[int, str]:
    """Send one request and return its status code and body. Raises only if no response is received."""
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True, repr=False)
class Credentials:
    """A basic auth ``login`` (username, password) and secret query ``parameters`` such as an API key.

    Credentials are attached at send time, so they never appear in a column or query plan.
    """

    login: tuple[str, str] | None = None
    parameters: Mapping[str, str] = field(default_factory=dict)

    @property
    def token(self) -> str | None:
        """The Base64-encoded login for the ``Authorization`` header."""
        return (
            base64.b64encode(":".join(self.login).encode()).decode()
            if self.login
            else None
        )

    def redact(self, text: str) -> str:
        """Mask secrets in their raw, URL-encoded and JSON-escaped forms, since services often echo them back."""
        secrets = [
            *self.parameters.values(),
            *((self.token, self.login[1]) if self.login else ()),
        ]
        for secret in filter(None, secrets):
            escaped = json.dumps(secret)[1:-1]
            for variant in (
                secret,
                quote_plus(secret),
                quote(secret),
                escaped,
                escaped.replace("/", "\\/"),
            ):
                text = text.replace(variant, "***")
        return text


@dataclass(frozen=True)
class HttpService:
    """An endpoint that takes its parameters as a query string (GET) or as a JSON object (POST)."""

    url: str
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    credentials: Credentials = field(default_factory=Credentials, repr=False)
    timeout: float = 30.0
    transport: Transport = field(default=send_request, repr=False)

    def __post_init__(self) -> None:
        if self.method not in ("GET", "POST"):
            raise ValueError(f"method must be GET or POST, not {self.method!r}")
        if not self.url.startswith(("http://", "https://")):
            raise ValueError("url must start with http:// or https://")

    def ask(
        self,
        df: DataFrame,
        parameters: Mapping[str, Column],
        policy: RequestPolicy,
        batch_col: str | None = None,
    ) -> DataFrame:
        """Send one request per row, within the policy's cluster-wide concurrency limit, and add response columns."""
        response_schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(response_schema)

        def fetch_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(policy.requests_per_task) as pool:
                for chunk in chunks:
                    batch_ids, results = (
                        chunk[batch_col].to_pylist()
                        if batch_col
                        else [None] * len(chunk)
                    ), []
                    for _, requests in groupby(
                        zip(batch_ids, chunk["_parameters"].to_pylist()), itemgetter(0)
                    ):
                        results += pool.map(
                            lambda request: self.call(request[1], policy), requests
                        )
                    responses = pa.RecordBatch.from_pylist(results, arrow_schema)
                    inputs = chunk.drop_columns("_parameters")
                    yield pa.record_batch(
                        inputs.columns + responses.columns,
                        inputs.schema.names + arrow_schema.names,
                    )

        params_struct = struct(
            *(value.alias(name) for name, value in parameters.items())
        )
        num_tasks = policy.tasks_at_once
        requests_df = df.withColumn("_parameters", params_struct)
        if batch_col:
            partitioned_df = requests_df.repartitionById(
                num_tasks, pmod(batch_col, lit(num_tasks)).cast("int")
            ).sortWithinPartitions(batch_col)
        else:
            partitioned_df = requests_df.repartition(num_tasks)
        return partitioned_df.mapInArrow(
            fetch_partition, StructType([*df.schema, *response_schema])
        )

    def call(
        self, parameters: Mapping[str, Any], policy: RequestPolicy
    ) -> dict[str, Any]:
        """Send one request, retrying failures up to the policy's limit, and return the last attempt's result."""
        for attempt in range(1, policy.retry_limit + 1):
            if attempt > 1:
                time.sleep(policy.retry_delay)
            try:
                status, body = self.transport(self._request(parameters), self.timeout)
            except (OSError, HTTPException):
                status, body = None, None
                continue
            body = self.credentials.redact(body)
            if status < MIN_ERROR_STATUS:
                break
        return {
            "attempts": attempt,
            "http_status": status,
            "body": body,
            "fetched_at": datetime.now(UTC),
        }

    def _request(self, parameters: Mapping[str, Any]) -> Request:
        query = dict(self.credentials.parameters)
        headers = dict(self.headers)
        payload = None
        if self.method == "GET":
            query = {
                name: value for name, value in parameters.items() if value is not None
            } | query
        else:
            payload = json.dumps(parameters, default=str).encode()
            headers.setdefault("Content-Type", "application/json")
        if self.credentials.login:
            headers["Authorization"] = f"Basic {self.credentials.token}"
        separator = "&" if "?" in self.url else "?"
        request = Request(
            self.url + (separator + urlencode(query, doseq=True) if query else ""),
            payload,
        )
        for name, value in headers.items():
            # Headers may contain secrets, so do not forward them on redirects.
            request.add_unredirected_header(name, value)
        return request
