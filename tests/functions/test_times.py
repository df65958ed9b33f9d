from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, unix_micros

from batchwell.functions import times
from tests.support import assert_rows, at

TIMESTAMPS = [
    at(2, 30),
    at(5, 7, 9, 999_999),
    at(23, 59, 59),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_date_parts_and_formats_use_utc_in_any_session_time_zone(
    frame, configured, zone
):
    functions = (
        times.utc_date,
        times.utc_hour,
        times.iso_text,
        times.compact_text,
        times.plain_text,
    )
    formats = "%Y-%m-%dT%H:%M:%S+00:00", "%Y%m%dT%H%M%S", "%Y-%m-%d %H:%M:%S"
    df = frame("t timestamp", [(ts,) for ts in TIMESTAMPS])
    with configured({"spark.sql.session.timeZone": zone}):
        assert_rows(
            df.select(*(function(col("t")) for function in functions)),
            [(ts.date(), ts.hour, *map(ts.strftime, formats)) for ts in TIMESTAMPS],
        )


def test_run_keys_match_between_python_and_spark(frame):
    df = frame("t timestamp", [(ts,) for ts in [*TIMESTAMPS, None]])
    keys = [*map(times.run_key, TIMESTAMPS), "undated"]
    assert_rows(df.select(times.run_key_column(col("t"))), [(key,) for key in keys])
    assert keys[:2] == ["20240310T023000", "20240310T050709_999999"]


def test_run_key_accepts_aware_and_naive_datetimes():
    oslo_time = datetime(2024, 3, 10, 13, tzinfo=timezone(timedelta(hours=1)))
    assert (
        times.run_key(oslo_time)
        == times.run_key(datetime(2024, 3, 10, 12))
        == "20240310T120000"
    )


def test_from_epoch_rounds_to_nearest_microsecond(frame):
    epochs = [1710047229 + step * 2.0**-22 for step in range(40)] + [0.9999996, -1.25]
    df = frame(
        "epoch double", [(epoch,) for epoch in [*epochs, 1e300, float("nan"), None]]
    )
    expected = [(round(Fraction(epoch) * 10**6),) for epoch in epochs] + [(None,)] * 3
    assert_rows(df.select(unix_micros(times.from_epoch(col("epoch")))), expected)


def test_parse_day_first_requires_valid_zero_padded_dates(frame):
    valid = {
        "13/08/2021": date(2021, 8, 13),
        "29/02/2024": date(2024, 2, 29),
        "05/10/1582": date(1582, 10, 5),
    }
    invalid = dict.fromkeys(
        ["31/02/2024", "08/13/2021", "1/8/2021", "13/08/2021\n", "01/01/0000", "", None]
    )
    df = frame("text string", [(text,) for text in valid | invalid])
    assert_rows(
        df.select("text", times.parse_day_first(col("text")).cast("date")),
        (valid | invalid).items(),
    )


def test_logical_date_range_is_inclusive_and_ascending():
    assert times.get_logical_dates(at(10), at(12)) == [at(10), at(11), at(12)]
    assert times.get_logical_dates(at(10), at(10, 59)) == [at(10)]
    assert times.get_logical_dates(at(10), at(9, 30)) == []
    with pytest.raises(ValueError, match="positive"):
        times.get_logical_dates(at(10), at(12), timedelta(0))
