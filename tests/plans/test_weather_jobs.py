"""Tests for publishing weather runs. The API responses, including malformed ones, are synthetic."""

import pytest

from batchwell.errors import RejectedRecordsError
from batchwell.plans.weather import answers, enrichment, queries
from batchwell.registry import get_expected_sql
from batchwell.sources.catalog import SCHEMAS, read_table
from batchwell.sources.http import HttpService
from batchwell.sources.services import RequestPolicy
from tests.support import assert_rows, at, list_data_files, run_sql

VALID_BODY = '{"coord":{"lat":1,"lon":0},"weather":[{"main":"Rain","description":"wet, cold"}],"main":{"temp":280}}'


@pytest.fixture
def cities(frame):
    schema = "city_id long, city_ascii string, country string, iso3 string, lat double, lng double"
    return frame(
        schema,
        [
            (city_id, f"City {city_id}", "NA", None, float(city_id), 0.0)
            for city_id in (4, 3, 2, 1)
        ],
    )


@pytest.fixture
def responses(frame):
    """Return responses where city 1 succeeds on attempt 2, city 2 on attempt 4, city 3 is truncated and city 4 times out."""
    attempts = [
        (1, None, None),
        (1, 200, VALID_BODY),
        *[(2, 503, "busy")] * 3,
        (2, 200, VALID_BODY),
        (3, 200, VALID_BODY[:-3]),
    ]
    rows = [
        (i, at(12), lat, 0, at(13, i), *response)
        for i, (lat, *response) in enumerate(attempts)
    ]
    return frame(SCHEMAS["weather_responses"], rows)


def test_run_publishes_successful_cities_once_and_reports_failures(
    spark, cities, responses, tmp_path
):
    service = answers.build_recorded_weather_service(responses, at(12))
    for _ in range(2):
        report_df = enrichment.publish_weather(
            cities, service, at(12), str(tmp_path), RequestPolicy(), batch_size=3
        )
    assert_rows(
        report_df.select("city_id", "attempts", "http_status", "reject_reason"),
        [
            (1, 2, 200, None),
            (2, 3, 503, "http_error"),
            (3, 1, 200, "malformed"),
            (4, 3, None, "timeout"),
        ],
    )
    assert enrichment.open_published_table(spark, str(tmp_path)).read().count() == 1
    assert list_data_files(tmp_path / "published", ".csv")[
        0
    ].read_text().splitlines() == [
        "city,country,iso3,weather_descr,weather,temp,feels_like,wind_speed,lat,lng,fetched_at",
        'City 1,NA,,"wet, cold",Rain,280.0,,,1.0,0.0,2024-03-10T13:01:00.000000Z',
    ]
    assert list_data_files(tmp_path / "staging", ".json") == []


def test_http_service_is_called_once_per_sampled_city(cities, tmp_path):
    request_log = tmp_path / "requests.log"

    def fake_transport(request, timeout):
        with request_log.open("a") as log_file:
            log_file.write(request.full_url + "\n")
        return 200, "{}"

    service = HttpService("https://weather.example", transport=fake_transport)
    report_df = enrichment.publish_weather_sample(
        cities, service, 3, 0, at(12), str(tmp_path)
    )
    expected_urls = [
        f"https://weather.example?lat={row.city_id}.0&lon=0.0"
        for row in report_df.collect()
    ]
    assert len(expected_urls) == 3
    assert sorted(request_log.read_text().split()) == sorted(expected_urls)
    assert len(list_data_files(tmp_path / "published", ".csv")) == 1


def test_sampled_city_is_published_iff_first_attempt_succeeds(spark, any_tables):
    rows_with_retries = run_sql(
        get_expected_sql(queries.enrich_all_cities_with_retry), any_tables
    ).to_pylist()
    first_attempt_successes = {
        city["city_id"]: city for city in rows_with_retries if city.pop("attempts") == 1
    }
    sampled_cities = queries.enrich_and_publish(spark, any_tables).toArrow().to_pylist()
    assert len({city["city_id"] for city in sampled_cities}) == min(
        25, read_table(spark, any_tables, "world_cities").count()
    )
    for city in sampled_cities:
        if city.pop("published"):
            assert city == first_attempt_successes[city["city_id"]]
        else:
            assert city["city_id"] not in first_attempt_successes
            assert list(city.values())[4:] == [None] * 8


def test_request_batches_keep_cities_and_parameters_in_same_order(cities):
    batches_df = enrichment.build_request_batches(cities, 3).select(
        "batch_id", "cities.city_id", "parameters.lat"
    )
    assert_rows(batches_df, [(0, [1, 2, 3], [1.0, 2.0, 3.0]), (1, [4], [4.0])])


def test_strict_mode_raises_instead_of_quarantining(responses, tmp_path):
    with pytest.raises(RejectedRecordsError, match="missing_feels_like"):
        answers.flatten_responses(responses.filter("response_id = 1"), strict=True)
    with pytest.raises(RejectedRecordsError, match="http_error"):
        enrichment.store_final_attempts(responses, 3, str(tmp_path), strict=True)
    assert (
        enrichment.store_final_attempts(
            responses, 4, str(tmp_path), strict=True
        ).accepted.count()
        == 3
    )
