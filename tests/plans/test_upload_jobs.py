"""Tests for loading CSV objects. The malformed records are synthetic."""

import pyarrow.parquet as pq
import pytest

from batchwell.errors import RejectedRecordsError
from batchwell.plans.uploads import backlogs, loads, runs, versions
from batchwell.sources.catalog import SCHEMAS
from batchwell.sources.tables import StoredTable
from tests.support import assert_rows, at, list_data_files


@pytest.fixture
def objects(frame):
    return lambda **csv_by_key: frame(
        "object_key string, csv_text string", list(csv_by_key.items())
    )


def test_load_accepts_or_rejects_each_record_once_across_reruns(objects, tmp_path):
    csv_text = 'any,header\r\n1,4.5,1710046800\r\n\r\n1,2\n"1,2,3\n1,x,5\n1,2,1710046800000\n,,'
    for _ in range(2):
        accepted_df, rejected_df = loads.load_ratings(
            objects(a=csv_text), str(tmp_path)
        )
    assert_rows(accepted_df, [("a", 1, 4.5, at(5)), ("a", None, None, None)])
    assert_rows(
        rejected_df.select("object_key", "line_no", "record_text", "reject_reason"),
        [
            ("a", 4, "1,2", "wrong_field_count"),
            ("a", 5, '"1,2,3', "bad_quotes"),
            ("a", 6, "1,x,5", "invalid_rating"),
            ("a", 7, "1,2,1710046800000", "invalid_rated_at"),
        ],
    )


@pytest.mark.parametrize(
    "load",
    [loads.load_movies, loads.load_ratings, loads.load_matches, loads.load_fires],
)
def test_strict_load_fails_before_writing_output(objects, tmp_path, load):
    with pytest.raises(RejectedRecordsError, match="bad_quotes"):
        load(objects(a='a,b,c\n1,1,1"'), str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []


def test_strict_load_accepts_valid_records(objects, tmp_path):
    result = loads.load_movies(
        objects(a="header\nNA,1, NULL "), str(tmp_path), strict=True
    )
    assert_rows(result.accepted, [("a", "NA", 1, " NULL ")])


def test_column_is_inferred_as_numeric_only_when_cast_is_lossless(objects, tmp_path):
    csv_a = f"n,x,code,iso2,id\n1,1.5,005,12,{2**64}\n2,2,10,13,1"
    csv_b = "id,iso2,code,x,n\n,NA,3,,"
    files_df = objects(a=csv_a, b=csv_b, c="n,x\n1,2\n3,4", d="")
    accepted_df, rejected_df = loads.load_with_inferred_schema(
        files_df, ["n", "x", "code", "iso2", "id"], str(tmp_path)
    )
    assert [data_type for _, data_type in accepted_df.dtypes[1:]] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    expected = [("a", 1, 1.5, "005", "12", str(2**64)), ("a", 2, 2.0, "10", "13", "1")]
    assert_rows(accepted_df, [*expected, ("b", None, None, "3", "NA", None)])
    assert_rows(
        rejected_df.select("object_key", "reject_reason"),
        [("c", "missing_columns"), ("d", "missing_columns")],
    )


def test_incomplete_runs_are_stored_with_missing_batch_ranges(spark, frame, tmp_path):
    batches = [("whole", 0, 1), ("short", 1, 2**31 - 1), ("short", 1, 2**31 - 1)]
    rows = [
        (n, "d", feed, at(5), batch_no, count, "key", at(6), "h\nrecord")
        for n, (feed, batch_no, count) in enumerate(batches)
    ]
    released_df = runs.release_complete_runs(
        frame(SCHEMAS["landed_files"], rows), str(tmp_path)
    )
    assert_rows(released_df.select("feed", "record_text"), [("whole", "record")])
    incomplete_df = (
        StoredTable(spark, tmp_path)
        .read()
        .select("feed", "first_missing", "last_missing")
    )
    assert_rows(incomplete_df, [("short", 0, 0), ("short", 2, 2**31 - 2)])


def test_expire_versions_purges_expired_content_and_is_idempotent(
    spark, frame, tmp_path
):
    puts = [
        (1, "a", at(1), "first"),
        (2, "a", at(11), "second"),
        (3, "a", at(12), ""),
        (4, "b", at(2), "old"),
    ]
    rows = [
        (put_id, "d", "f", landed_at, 0, 1, key, landed_at, text)
        for put_id, key, landed_at, text in puts
    ]
    store = versions.open_version_store(spark, str(tmp_path))
    versions.import_versions(frame(SCHEMAS["landed_files"], rows), store)
    unaffected_dirs = store.folders_of(at(2))
    assert versions.expire_versions(store, at(12)).freed_bytes > 0
    assert versions.expire_versions(store, at(12)) == (0, [])
    states_df = versions.compute_version_states(store, at(12)).select(
        "put_id", "state", "stored_bytes"
    )
    assert_rows(
        states_df,
        [
            (1, "expired", None),
            (2, "retained", 6),
            (3, "current", 0),
            (4, "current", 3),
        ],
    )
    arrow_tables = (
        pq.ParquetFile(path).read() for path in list_data_files(tmp_path, ".parquet")
    )
    assert {
        text for table in arrow_tables for text in table["csv_text"].to_pylist()
    } == {None, "second", "", "old"}
    assert store.folders_of(at(2)) == unaffected_dirs


def test_backlog_counts_only_uploads_strictly_inside_busy_period(frame):
    contiguous_intervals = [
        (at(5), at(5, 10)),
        (at(5), at(5, 10)),
        (at(5, 1), at(5, 2)),
        (at(5, 10), at(5, 20)),
    ]
    intervals = [
        *contiguous_intervals,
        (at(6), at(6)),
        (at(6), at(5)),
        (at(7), at(7, 1)),
        (at(8), None),
        (at(9), at(10)),
    ]
    runs_df = frame(
        SCHEMAS["consumer_runs"],
        [
            (run_id, "movies", "a", *interval)
            for run_id, interval in enumerate(intervals)
        ],
    )
    upload_times = [
        (at(5), at(0)),
        (at(5, 5), at(4)),
        (at(5, 10), at(2)),
        (at(5, 20), at(5)),
        (at(6), at(5)),
    ]
    rows = [("movies", "a", *times) for times in [*upload_times, (at(11), at(5))]] + [
        ("movies", "A", at(5, 5), at(1))
    ]
    uploads_df = frame(
        "dataset string, feed string, landed_at timestamp, logical_date timestamp", rows
    )
    assert_rows(
        backlogs.find_busy_periods(runs_df, uploads_df).drop("dataset", "feed"),
        [
            (at(5), at(5, 20), 4, 2, at(2), at(5), 900.0),
            (at(7), at(7, 1), 1, 0, None, None, None),
            (at(8), None, 2, 1, at(5), at(6), None),
        ],
    )
