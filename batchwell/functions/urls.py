"""Helpers for building request URLs and classifying HTTP status codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    url_encode,
    when,
)

MIN_ERROR_STATUS = 400


def is_success_status(status: Column) -> Column:
    """Check that an HTTP status is not an error. A null status indicates a timeout and returns false."""
    return status.isNotNull() & (status < MIN_ERROR_STATUS)


def get_failure_reason(status: Column) -> Column:
    """Return ``timeout`` or ``http_error`` for a failed request, or null for a successful one."""
    return when(status.isNull(), "timeout").when(
        status >= MIN_ERROR_STATUS, "http_error"
    )


def form_encode(text: Column) -> Column:
    """Percent-encode all but the RFC 3986 unreserved characters, using ``+`` for spaces. Null is treated as empty.

    Spark's ``url_encode`` follows an older standard that leaves ``*`` unescaped and escapes ``~``.
    """
    encoded = url_encode(coalesce(text.cast("string"), lit("")))
    return replace(replace(encoded, lit("*"), lit("%2A")), lit("%7E"), lit("~"))


def build_url(endpoint: str, parameters: Mapping[str, Column]) -> Column:
    """Append ``parameters`` to ``endpoint`` as a URL-encoded query string."""
    pairs = [
        concat(form_encode(lit(name)), lit("="), form_encode(value))
        for name, value in parameters.items()
    ]
    if not pairs:
        return lit(endpoint)
    return concat(
        lit(endpoint + ("&" if "?" in endpoint else "?")), concat_ws("&", *pairs)
    )


def strip_scheme(url: Column) -> Column:
    """Remove the leading ``scheme://`` from a URL."""
    return regexp_replace(url, r"\A[A-Za-z][A-Za-z0-9+.-]*://", "")
