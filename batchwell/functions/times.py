"""Timestamp arithmetic and formatting in UTC, independent of the session time zone.

Spark's date functions use the session time zone, and even ``date_format`` on a ``TIMESTAMP_NTZ`` value is shifted
by daylight saving gaps. These functions therefore operate on microseconds since the Unix epoch.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    replace,
    substring,
    timestamp_micros,
    try_make_timestamp_ntz,
    unix_micros,
    when,
)

from batchwell.functions.numbers import trunc_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maximum value of a signed 32-bit database timestamp.
MAX_EPOCH_SECONDS = 2147483647

# Options for Spark's JSON and CSV formats, which default to millisecond precision and the session time zone.
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def get_logical_dates(
    start: datetime, end: datetime, step: timedelta = HOUR
) -> list[datetime]:
    """Return the logical dates from ``start`` to ``end`` inclusive, or an empty list if ``end`` is earlier."""
    if step <= timedelta(0):
        raise ValueError(f"step must be positive, not {step}")
    start, end = as_utc(start), as_utc(end)
    return [start + step * index for index in range((end - start) // step + 1)]


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(moment) - _EPOCH)))


def shift_time(
    time: Column, interval: timedelta, num_intervals: Column | int = 1
) -> Column:
    """Shift a timestamp by ``num_intervals`` intervals of elapsed time."""
    return timestamp_micros(
        unix_micros(time) + lit(to_micros(interval)).cast("long") * num_intervals
    )


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def to_interval_index(time: Column, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned interval containing ``time``; negative before 1970."""
    return trunc_div(unix_micros(floor_time(time, interval)), to_micros(interval))


def from_interval_index(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the interval at ``index``; the inverse of :func:`to_interval_index`."""
    return timestamp_micros(index.cast("long") * to_micros(interval))


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_interval_index(time, DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(to_interval_index(time, HOUR), lit(24)).cast("int")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest microsecond, or null if out of range.

    The whole and fractional seconds are scaled separately because a double lacks the precision to hold their sum.
    """
    whole_seconds = floor(seconds)
    fraction_micros = floor((seconds - whole_seconds) * 1_000_000 + 0.5)
    return when(
        F.abs(seconds) < 9e12,
        timestamp_micros(whole_seconds * 1_000_000 + fraction_micros),
    )


def parse_day_first(text: Column) -> Column:
    """Parse ``DD/MM/YYYY`` as a ``TIMESTAMP_NTZ`` at midnight, returning null for other text or invalid dates."""
    day, month, year = (
        substring(text, start, length).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4))
    )
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(text.rlike(r"\A\d\d/\d\d/(?!0000)\d{4}\z"), midnight)


def plain_text(time: Column) -> Column:
    """Format a timestamp as ``2024-03-10 05:07:09``."""
    return concat(
        utc_date(time).cast("string"), lit(" "), _format_time_of_day(time, ":")
    )


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``2024-03-10T05:07:09+00:00``."""
    return concat(
        utc_date(time).cast("string"),
        lit("T"),
        _format_time_of_day(time, ":"),
        lit("+00:00"),
    )


def compact_text(time: Column) -> Column:
    """Format a timestamp as ``20240310T050709``."""
    return concat(
        replace(utc_date(time).cast("string"), lit("-")),
        lit("T"),
        _format_time_of_day(time, ""),
    )


def run_key(logical_date: datetime) -> str:
    """Return the run identifier used in paths: the compact timestamp, plus a microsecond suffix if non-zero."""
    moment = as_utc(logical_date)
    micros_suffix = f"_{moment.microsecond:06d}" if moment.microsecond else ""
    return f"{moment.year:04d}{moment:%m%dT%H%M%S}{micros_suffix}"


def run_key_column(logical_date: Column) -> Column:
    """Compute :func:`run_key` for each row, using ``undated`` where the logical date is null."""
    microsecond = pmod(unix_micros(logical_date), lit(1_000_000))
    micros_suffix = when(
        microsecond > 0, format_string("_%06d", microsecond)
    ).otherwise("")
    return coalesce(concat(compact_text(logical_date), micros_suffix), lit("undated"))


def _format_time_of_day(time: Column, separator: str) -> Column:
    second_of_day = trunc_div(pmod(unix_micros(time), lit(to_micros(DAY))), 1_000_000)
    parts = (
        trunc_div(second_of_day, 3600),
        trunc_div(second_of_day, 60) % 60,
        second_of_day % 60,
    )
    return concat_ws(separator, *(lpad(part.cast("string"), 2, "0") for part in parts))
