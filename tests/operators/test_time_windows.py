"""Tests for time windows and gap detection, checked against plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from batchwell.operators import time_windows
from batchwell.operators.gaps import find_uncovered_ranges
from batchwell.operators.series import build_time_index
from tests.support import assert_rows, at

MINUTE = timedelta(minutes=1)
TICKS = [at(20) + step * 5 * MINUTE for step in range(60)]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    return [
        (at(21) + rng.randrange(180) * MINUTE / 2, rng.choice([None, *range(9)]))
        for _ in range(120)
    ]


@pytest.mark.parametrize("minutes", [0, 3, 5, 7, 15])
def test_lookback_windows_of_any_length_end_on_interval_boundaries(
    frame, events, minutes
):
    lookback = minutes * MINUTE
    df = frame("t timestamp, who int", [*events, (None, 1)])
    counts = Counter(
        tick
        for tick in TICKS
        for event_time, _ in events
        if tick - lookback <= event_time < tick
    )
    result = time_windows.aggregate_lookback_windows(
        df, "t", 5 * MINUTE, lookback, [F.count("*").alias("n")]
    )
    assert_rows(
        result, [(tick, tick - lookback, count) for tick, count in counts.items()]
    )


def test_sliding_windows_count_distinct_entities(frame, events):
    ids_by_window = {
        tick: [
            entity_id
            for event_time, entity_id in events
            if tick - 15 * MINUTE <= event_time < tick
        ]
        for tick in TICKS
    }
    df = frame("t timestamp, who int", events)
    result = time_windows.count_distinct_sliding(
        df, col("t"), "who", 5 * MINUTE, 3, n=lit(1)
    )
    assert_rows(
        result,
        [
            (tick, len(set(ids) - {None}), len(ids))
            for tick, ids in ids_by_window.items()
            if ids
        ],
    )


def test_tumbling_windows_support_offset(frame):
    df = frame("t timestamp", [(at(21, 2),), (at(21, 6, 59),), (at(21, 7),)])
    result = time_windows.aggregate_tumbling_windows(
        df, "t", 5 * MINUTE, [F.count("*").alias("n")], offset=2 * MINUTE
    )
    assert_rows(result, [(at(21, 2), at(21, 7), 2), (at(21, 7), at(21, 12), 1)])


def test_exclude_hours_drops_given_hours_and_validates_range(frame):
    hourly_df = frame("t timestamp", [(at(hour, 59),) for hour in range(24)])
    assert_rows(
        time_windows.exclude_hours(hourly_df, "t", range(1, 23)),
        [(at(0, 59),), (at(23, 59),)],
    )
    with pytest.raises(ValueError, match="0 to 23"):
        time_windows.exclude_hours(hourly_df, "t", [24])


def test_time_index_finds_previous_timestamp_across_empty_months(frame):
    timestamps = [
        at(5) + timedelta(days=days) for days in (-30000, 0, 0.5, 1, 29, 31, 400, 401)
    ]
    df = frame("t timestamp", [(ts,) for ts in [*timestamps, *timestamps, None]])
    assert_rows(
        build_time_index(df, "t", "before"), zip(timestamps, [None, *timestamps])
    )


@pytest.mark.parametrize("segment_bits", [0, 3, 20])
def test_gaps_are_independent_of_segment_size(frame, segment_bits):
    rng = random.Random(3)
    ranges = [
        (key, start, start + rng.choice([0, 1, 4, 30]), rng.randrange(100))
        for key in [None, *range(20)]
        for start in rng.choices(range(-10, 110), k=rng.randrange(1, 14))
    ]
    expected = []
    for key, key_ranges in groupby(ranges, key=lambda row: row[0]):
        _, starts, ends, extents = zip(*key_ranges)
        covered = set().union(*map(range, starts, ends))
        gaps = (
            list(run)
            for is_covered, run in groupby(range(max(extents)), covered.__contains__)
            if not is_covered
        )
        expected += [(key, gap[0], gap[-1] + 1) for gap in gaps]
    df = frame("key int, start long, end long, extent long", ranges)
    assert_rows(find_uncovered_ranges(df, ["key"], segment_bits), expected)
