"""Hand-computed results for the edge cases of each report. All rows, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from batchwell.registry import discover_queries
from batchwell.sources.catalog import SCHEMAS
from tests.odd_tables import write_tables
from tests.support import assert_rows, at

NINTH, TENTH = date(2024, 3, 9), date(2024, 3, 10)
END_OF_DAY = at(23, 59, 59, 999_999, day=9)
RESPONSE_COLUMNS = "response_id logical_date lat lng http_status body"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables given as space-separated column names followed by rows. Omitted columns are null."""

    def pad_to_schema(table, columns, *rows):
        return [
            tuple(
                map(
                    dict(zip(columns.split(), row)).get,
                    StructType.fromDDL(SCHEMAS[table]).names,
                )
            )
            for row in rows
        ]

    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path,
            {table: pad_to_schema(table, *spec) for table, spec in tables.items()},
        )
        return discover_queries()[name](spark, data_dir)

    return run_query


def history(*rows):
    return ["id imdb_id movie_title avg_rating num_ratings logical_date", *rows]


def make_weather_body(temp, wind="null"):
    return f'{{"main":{{"temp":{temp}}},"wind":{{"speed":{wind}}}}}'


def test_poll_success_at_exactly_ten_minutes_is_within_timeout(run):
    start = at(5).timestamp()
    success_body = '{"code":208,"description":"Fine"}'
    polls = [
        (1, 1, start, 199, None),
        (1, 1, start, 199, None),
        (2, 1, start + 600, 208, success_body),
    ]
    polls += [
        (3, 2, start, 209, None),
        (4, 2, start + 1, None, None),
        (5, 2, start + 600.001, 200, success_body),
    ]
    polls += [(7, 3, start, 200, success_body), (6, 3, start, 200, '{"code":"200"}')]
    assert_rows(
        run(
            "poll_until_success",
            status_polls=["poll_id sensor_id polled_epoch http_status body", *polls],
        ),
        [
            (1, True, 2, 2, at(5, 10), 208, "Fine"),
            (2, False, 2, *[None] * 4),
            (3, True, 1, 6, at(5), None, None),
        ],
    )


def test_season_ends_on_june_30_and_uses_latest_record_per_match(run):
    june = datetime(2021, 6, 30)
    july = datetime(2021, 7, 1)
    matches = [
        (1, june, "A", "B", 0, 9),
        (5, june, "A", "B", 2, 1),
        (2, july, "A ", "A", 1, 1),
    ]
    matches += [(3, july, "A", "A", 1, 0), (6, june, "A", "B", None, 1)]
    expected = [(2020, "A", 1, 1, 0, 0, 2, 1, 3), (2020, "B", 1, 0, 0, 1, 1, 2, 0)]
    expected += [(2021, "A ", 1, 0, 1, 0, 1, 1, 1), (2021, "A", 1, 0, 1, 0, 1, 1, 1)]
    columns = "match_no match_date home_team away_team fthg ftag"
    assert_rows(run("team_season_totals", match_scores=[columns, *matches]), expected)


def test_snapshot_health_reports_missing_hours_duplicates_and_count_decreases(run):
    rows = [
        (None, None, "T", 1, 5, at(1)),
        (None, None, "T", 1, 5, at(1)),
        (1, "z", "T", 1, 9, at(1)),
    ]
    rows += [
        (None, None, "T", 1, 4, at(3, 30)),
        (1, "z", "T", 1, 2, at(4)),
        (None, None, "T", 1, 4, at(4)),
    ]
    assert_rows(
        run(
            "snapshot_health", rating_history=history(*rows, (2, "z", "T", 1, 1, None))
        ),
        [
            (at(1), 3, 2, 1, 0),
            (at(2), 0, 0, 0, 0),
            (at(3), 0, 0, 0, 0),
            (at(3, 30), 1, 1, 0, 1),
            (at(4), 2, 2, 0, 0),
        ],
    )


def test_history_range_spans_gaps_and_reverted_value_starts_new_range(run):
    counts = [(1, 2), (4, 2), (5, None), (5, 3), (6, 2)]
    rows = history(
        *((1, None, None, None, count, at(hour)) for hour, count in counts),
        (None, "z", "T", 1, 1, at(1)),
    )
    ranges = [(at(1), at(5), 2, 2), (at(5), at(6), 3, 1), (at(6), None, 2, 1)]
    expected = [
        (1, None, start, end, None, None, count, num_dates)
        for start, end, count, num_dates in ranges
    ]
    assert_rows(run("snapshot_history_ranges", rating_history=rows), expected)


def test_latest_snapshot_keeps_all_tied_rows_per_movie(run):
    old = (None, None, "A", 1.0, 1, at(1))
    tied = (None, None, "B", 2.0, 2, at(2))
    removed = (1, "z", "C", 3.0, 3, at(1))
    rows = history(old, tied, tied, removed, (1, "z", "D", 4.0, 4, None))
    assert_rows(
        run("latest_snapshot", rating_history=rows),
        [(*tied, True), (*tied, True), (*removed, False)],
    )


def test_shifts_afternoon_runs_to_noon_and_others_back_one_hour(run):
    timestamps = [at(0, 30), at(11, 59, 59), at(12), at(17, 59, 0, 7), at(18)]
    rows = [
        "response_id logical_date fetched_at",
        *((n, at(11), timestamp) for n, timestamp in enumerate(timestamps)),
    ]
    expected = [
        (0, 0, at(23, 30, day=9), at(0, 30), NINTH, at(11)),
        (1, 11, at(10, 59, 59), at(11, 59, 59), TENTH, at(11)),
        (2, 12, at(12), at(13), TENTH, at(12)),
        (3, 17, at(12, 59, 0, 7), at(13, 59, 0, 7), TENTH, at(12)),
        (4, 18, at(17), at(18), TENTH, at(17)),
    ]
    assert_rows(run("shift_timestamps", weather_responses=rows), expected)


def test_forward_fills_gaps_with_first_valid_response_per_hour(run):
    rows = [
        (1, at(1), 1, 1, 400, make_weather_body(9)),
        (2, at(1, 59), 1, 1, 399, make_weather_body(1)),
        (3, at(1), 1, 1, 200, make_weather_body(8)),
    ]
    rows += [
        (4, at(2), 1, 1, 200, make_weather_body('"7"')),
        (5, at(4), 1, 1, 200, make_weather_body(2)),
    ]
    rows += [(6, at(3), 1, 2, 200, make_weather_body(3))]
    expected = [(2, at(1 + age), 1.0, 1.0, 1.0, age) for age in range(3)]
    expected += [(5, at(4), 1.0, 1.0, 2.0, 0), (6, at(3), 1.0, 2.0, 3.0, 0)]
    assert_rows(
        run("weather_gap_fill", weather_responses=[RESPONSE_COLUMNS, *rows]), expected
    )


def test_observation_counts_once_per_country_at_its_location(run):
    cities = [
        "city_id lat lng iso3",
        (1, 1, 1, "AAA"),
        (2, 1, 1, "AAA"),
        (3, 1, 1, None),
        (4, 2, 2, "AAA"),
    ]
    rows = [
        (1, at(0), 1, 1, 200, make_weather_body(10)),
        (2, at(0), 1, 1, 200, make_weather_body(99)),
    ]
    rows += [
        (3, at(1), 2, 2, 200, make_weather_body(20, 4)),
        (4, END_OF_DAY, 2, 2, 200, make_weather_body(5)),
    ]
    rows += [(5, at(0), 7, 7, 200, make_weather_body(1))]
    expected = [
        ("AAA", TENTH, 2, 2, 10.0, 15.0, 20.0, 4.0),
        (None, TENTH, 1, 1, 10.0, 10.0, 10.0, None),
    ]
    expected += [("AAA", NINTH, 1, 1, 5.0, 5.0, 5.0, None)]
    assert_rows(
        run(
            "daily_weather_by_country",
            weather_responses=[RESPONSE_COLUMNS, *rows],
            world_cities=cities,
        ),
        expected,
    )


def test_schema_drift_uses_valid_records_of_latest_object_versions(run):
    objects = [
        ("a", "old\nx"),
        ("a", "n,x,n\n-1,,word\nword\n"),
        ("b", 'n\r\n1.5\r\n"word\r\n'),
    ]
    objects += [("c", ""), ("d", "N\n1.")]
    uploads = [
        "put_id dataset object_key csv_text",
        *((n, "d", *obj) for n, obj in enumerate(objects)),
    ]
    expected = [
        ("d", "n", 2, 1, "decimal", 1),
        ("d", "x", 1, 2, None, 0),
        ("d", "N", 1, 2, "text", 0),
    ]
    assert_rows(run("csv_schema_drift", landed_files=uploads), expected)


def test_daily_top_ten_requires_five_ratings_and_breaks_ties_by_count_then_id(run):
    counts = {**dict.fromkeys(range(1, 12), 5), 20: 6, 99: 9}
    ratings = [
        (movie_id, 4, at(0)) for movie_id, count in counts.items() for _ in range(count)
    ]
    ratings += [(30, 5, at(0))] * 4 + [(30, None, at(0)), (30, 5, END_OF_DAY)]
    movies = ["id", *((movie_id,) for movie_id in [*range(40), 20])]
    assert_rows(
        run(
            "top_rated_movies_daily",
            ratings=["movie_id rating rated_at", *ratings],
            movies_source=movies,
        ),
        [
            (TENTH, 1, 20, 6, 4.0),
            *((TENTH, movie_id + 1, movie_id, 5, 4.0) for movie_id in range(1, 10)),
        ],
    )


def test_point_in_time_totals_include_all_ratings_up_to_midnight(run):
    ratings = [
        (1, 4, at(0)),
        (1, 4, at(0)),
        (1, 1, END_OF_DAY),
        (1, None, at(0)),
        (1, 5, None),
        (None, 5, at(0)),
    ]
    result = run("rating_point_in_time", ratings=["movie_id rating rated_at", *ratings])
    assert_rows(result, [(1, NINTH, 1, 1, 1.0), (1, TENTH, 2, 3, 3.0)])


def test_failed_lookup_fails_only_its_own_batch(run):
    cities = [
        "city_id city_ascii lat lng",
        *((n, "C", 1, 1) for n in range(6)),
        (6, "C", 2, 2),
        (7, "C", None, None),
    ]
    rows = [
        (1, at(11), 1, 1, 500, "old"),
        (2, at(12), 1, 1, 399, "ok"),
        (3, at(12), 2, 2, 400, "no"),
    ]
    rows += [(4, at(12), 2, 2, 200, "retried")]
    expected = [(n, 0, "C", 399, True, "ok") for n in range(5)]
    expected += [
        (n, 1, "C", status, False, None)
        for n, status in ((5, 399), (6, 400), (7, None))
    ]
    assert_rows(
        run(
            "http_lookup_join",
            world_cities=cities,
            weather_responses=[RESPONSE_COLUMNS, *rows],
        ),
        expected,
    )


def test_positional_join_truncates_to_shorter_array_and_preserves_null_positions(run):
    elements = [None, {"number": 7}, {"number": 8}]
    task_lists = [
        "list_id elements replies",
        (1, elements, ["a", None]),
        (2, elements, None),
        (3, [], ["a"]),
    ]
    assert_rows(
        run("positional_join", task_lists=task_lists),
        [(1, 0, None, "a"), (1, 1, 7, None)],
    )


def test_numeric_codes_stay_strings_and_invalid_coordinates_become_null(run):
    csv_text = "city_ascii,lat,lng,country,iso2,iso3\n1,1,x,1.50,12,7\n2,2,y,2,13,8\n3,north,3.5,3,NA,NAM"
    assert_rows(
        run(
            "csv_inferred_scan",
            landed_files=[
                "put_id dataset object_key csv_text",
                (1, "cities", "k", csv_text),
            ],
        ),
        [
            ("k", "1", 1.0, None, "1.50", "12", "7"),
            ("k", "2", 2.0, None, "2", "13", "8"),
            ("k", "3", None, 3.5, "3", "NA", "NAM"),
        ],
    )
