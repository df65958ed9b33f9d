"""Streams must match a single-pass result when split into micro-batches, interrupted at any point and restarted."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from batchwell.folders import StoragePath
from batchwell.plans.uploads.store import UploadLog
from batchwell.sources.catalog import SCHEMAS, stream_table
from batchwell.sources.merge_rules import MergeRule
from batchwell.sources.tables import StoredTable
from batchwell.streaming import queries, ratings, uploads, weather
from batchwell.streaming.tables import StreamTable
from tests.odd_tables import make_arrow_table, generate_edge_case_rows
from tests.support import assert_rows, at, collect_rows

STREAMS = [
    (queries.tumbling_window_stream, "ratings"),
    (queries.lookback_window_stream, "ratings"),
    (queries.rating_totals_stream, "ratings"),
    (queries.first_match_stream, "status_polls"),
    (queries.latest_weather_stream, "weather_responses"),
    (queries.weather_ingest_stream, "weather_responses"),
    (queries.incremental_file_consumer, "landed_files"),
    (queries.run_completion_stream, "landed_files"),
    (queries.rewritten_object_changes, "landed_files"),
]
TOTALS_RULE = MergeRule(["key"], {"n": "sum(n)"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows as a new Parquet file to an input table in ``tmp_path``, and return the table as a stream."""

    def add_file(table, rows):
        table_dir = tmp_path / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return stream_table(spark, str(tmp_path), table)

    return add_file


def make_upload(batch_no, landed_at, logical_date=at(5), dataset="movies"):
    return 0, dataset, "feed", logical_date, batch_no, 2, "key", landed_at, ""


def test_compaction_preserves_totals_and_batch_idempotency(spark, frame, tmp_path):
    table = StreamTable(
        spark, tmp_path, "key int, n long", merge=TOTALS_RULE, compact_after=4
    )
    for batch_id in (*range(5), 0, *range(4, 9), 8):
        table.add(frame("key int, n long", [(None, 1), (batch_id % 2, 10)]), batch_id)
    assert_rows(table.read(), [(None, 9), (0, 50), (1, 40)])
    # Batches 0 to 3 were compacted, then 4 to 6 without rereading the earlier ones.
    stored_df = spark.read.parquet(*table.read().inputFiles()).filter("key IS NULL")
    assert_rows(stored_df.select("n"), [(4,), (3,), (1,), (1,)])


def test_table_with_merge_rule_rejects_other_writers(spark, frame, tmp_path):
    StreamTable(spark, tmp_path, "key int, n long", merge=TOTALS_RULE)
    assert_rows(StoredTable(spark, tmp_path).read().select("key", "n"), [])
    with pytest.raises(ValueError, match="partial results"):
        StoredTable(spark, tmp_path).append(frame("key int, n long", [(1, 1)]))
    with pytest.raises(ValueError, match="another job"):
        StreamTable(
            spark,
            tmp_path,
            "key int, n long",
            merge=MergeRule(["key"], {"n": "max(n)"}),
        )


def test_marker_rollover_and_expiry_preserve_totals(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("batchwell.streaming.tables._BATCHES_PER_GENERATION", 3)
    table = StreamTable(
        spark, tmp_path, "key int, n long", merge=TOTALS_RULE, compact_after=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 5, 6):
        table.add(frame("key int, n long", [(1, 1)]), batch_id)
    assert table.expire(None, at(0)).freed_bytes > 0
    assert_rows(StoredTable(spark, tmp_path).read(), [(1, 7)])


def test_marker_listing_stays_bounded_across_triggers(spark, tmp_path, monkeypatch):
    table = StreamTable(spark, tmp_path, "key int, n long", merge=TOTALS_RULE)
    listings = []
    list_names = StoragePath.names
    # Stub out data reads and writes so that hundreds of triggers run in seconds.
    for cls, method in (
        (StreamTable, "_write"),
        (StreamTable, "_scan"),
        (MergeRule, "merge"),
    ):
        monkeypatch.setattr(cls, method, lambda *args: None)
    monkeypatch.setattr(
        StoragePath,
        "names",
        lambda folder: listings.append(names := list_names(folder)) or names,
    )
    for batch_id in range(350):
        table.add(None, batch_id)
    assert max(map(len, listings)) <= 110


def test_opt_in_watermark_drops_late_rows_for_closed_ticks(deliver, tmp_path):
    def run(*event_times):
        stream = deliver(
            "ratings", [(1, 4.0, event_time) for event_time in event_times]
        )
        window = timedelta(minutes=5), timedelta(minutes=3)
        return ratings.maintain_lookback_windows(
            stream, *window, f"{tmp_path}/job", max_lateness=timedelta(hours=1)
        )

    run(at(1, 3), at(8, 33), at(9, 3))
    ticks_df = run(at(1, 4), at(8, 34)).select("tick", "row_count")
    assert_rows(ticks_df, [(at(1, 5), 1), (at(8, 35), 2), (at(9, 5), 1)])


def test_closed_window_is_written_once_and_never_updated(deliver, tmp_path):
    def run(*event_times):
        stream = deliver(
            "ratings", [(1, 4.0, event_time) for event_time in event_times]
        )
        hour = timedelta(hours=1)
        return ratings.append_closed_windows(
            stream, hour, hour, f"{tmp_path}/job"
        ).select("window_start", "row_count")

    assert_rows(run(at(1), at(1, 59), at(2), at(3, 30)), [(at(1), 2)])
    assert_rows(run(at(1, 30), at(2, 30), at(4, 1)), [(at(1), 2), (at(2), 2)])


def test_latest_weather_is_idempotent_on_redelivery(deliver, tmp_path):
    rows = generate_edge_case_rows()["weather_responses"]
    expected = collect_rows(
        weather.keep_latest_weather(
            deliver("weather_responses", rows), f"{tmp_path}/job"
        )
    )
    assert_rows(
        weather.keep_latest_weather(
            deliver("weather_responses", rows[::2]), f"{tmp_path}/job"
        ),
        expected,
    )


def test_run_completion_is_signalled_once_after_all_batches_arrive(
    spark, deliver, tmp_path
):
    def run(*rows):
        signals_df = uploads.signal_complete_runs(
            deliver("landed_files", rows), f"{tmp_path}/job"
        )
        return signals_df.select("started_at", "completed_at", "signalled_in")

    assert_rows(
        run(make_upload(0, at(6)), make_upload(0, at(7)), make_upload(2, at(7))), []
    )
    assert_rows(run(make_upload(1, at(8))), [(at(6), at(8), 1)])
    assert_rows(run(make_upload(1, at(9))), [(at(6), at(8), 1)])
    assert_rows(run(make_upload(1, at(7))), [(at(6), at(7), 1)])
    assert StoredTable(spark, f"{tmp_path}/job").count() == 1


def test_consumes_new_and_overwritten_files_incrementally(spark, tmp_path):
    def land_and_consume(key, text):
        path = tmp_path / "store" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        upload_log = UploadLog(spark, str(tmp_path))
        assert upload_log.record_folder(f"{tmp_path}/store", batches_per_run=1) == 1
        return uploads.summarise_feeds(
            uploads.keep_consumed_objects(upload_log.stream(), f"{tmp_path}/job")
        )

    land_and_consume("movies/north/20240310T020000/batch_0.csv", "header\none\ntwo\n")
    summary_df = land_and_consume(
        "movies/north/20240310T050000/batch_0.csv", "header\nthree"
    )
    assert_rows(summary_df, [("movies", "north", 2, 2, 3, at(2), at(6))])
    summary_df = land_and_consume("movies/north/20240310T020000/batch_0.csv", "")
    assert_rows(summary_df, [("movies", "north", 3, 2, 1, at(2), at(6))])
    with pytest.raises(Exception, match="unexpected key: notes.csv"):
        land_and_consume("notes.csv", "notes")


def test_updates_arriving_during_run_are_coalesced_into_next_run(deliver, tmp_path):
    consumed_batches = []

    def consumer(batch_df):
        consumed_batches.append(
            sorted(
                collect_rows(
                    batch_df.select(
                        "dataset", "updates", "interval_start", "interval_end"
                    )
                )
            )
        )
        if len(consumed_batches) == 2:
            raise RuntimeError("stopped on purpose")
        for dataset, hour in (("movies", 8), ("cities", 7), ("movies", 6)):
            deliver("landed_files", [make_upload(0, at(9), at(hour), dataset)])

    stream = deliver("landed_files", [make_upload(0, at(6))])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        uploads.coalesce_updates(
            stream, f"{tmp_path}/job", consumer, every=timedelta(0)
        )
    assert consumed_batches == [
        [("movies", 1, at(5), at(6))],
        [("cities", 1, at(7), at(8)), ("movies", 2, at(6), at(9))],
    ]
