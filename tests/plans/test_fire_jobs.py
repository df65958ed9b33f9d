"""Tests for landing, consuming and upserting pages of fire records. The malformed pages are synthetic."""

import json
import math

import pytest

from batchwell.errors import RowCountMismatchError
from batchwell.plans.fires import landing, pulls, queries
from batchwell.plans.fires.pulls import FIRE_RECORD_SCHEMA
from batchwell.sources.catalog import read_table
from batchwell.sources.paged import TablePages
from batchwell.sources.tables import StoredTable
from tests.support import assert_rows, at, list_data_files, collect_rows

ELEVEN = "20240310T110000"
NOON = "20240310T120000"


@pytest.fixture
def source(frame):
    return TablePages(
        frame(
            "id long, name string",
            [(50, "e"), (10, "a,"), (40, None), (20, "b"), (30, "c")],
        ),
        "id",
    )


def test_each_page_lands_as_one_csv_with_header_in_its_partition(source, tmp_path):
    landing.land_pages(source, 2, at(12), str(tmp_path))
    assert {
        path.parts[-4:-1]: path.read_text()
        for path in list_data_files(tmp_path, ".csv")
    } == {
        (f"run_key={NOON}", "batch_id=0", "page_start=0"): 'id,name\n10,"a,"\n20,b\n',
        (f"run_key={NOON}", "batch_id=1", "page_start=2"): "id,name\n30,c\n40,\n",
        (f"run_key={NOON}", "batch_id=2", "page_start=4"): "id,name\n50,e\n",
    }


def test_rerun_overwrites_only_its_own_pages(source, tmp_path):
    for logical_date, page_size in ((at(11), 3), (at(12), 2), (at(12), 5)):
        dataset = landing.land_pages(source, page_size, logical_date, str(tmp_path))
    manifest_df = landing.build_object_manifest(dataset, "id").select(
        "run_key", "batch_id", "row_count"
    )
    assert_rows(manifest_df, [(ELEVEN, 0, 3), (ELEVEN, 1, 2), (NOON, 0, 5)])


def test_read_page_prunes_other_partitions(source, tmp_path):
    for logical_date in (at(11), at(12)):
        dataset = landing.land_pages(source, 2, logical_date, str(tmp_path))
    for path in list_data_files(tmp_path, ".csv"):
        if f"{NOON}/batch_id=2" not in path.as_posix():
            path.write_text("id\nspoilt,on,purpose\n")
    assert_rows(landing.read_page(dataset, at(12), 2), [(NOON, 2, 50, "e")])
    assert_rows(landing.read_page(dataset, at(12), 3), [])


def test_consumer_lists_each_completed_run_once(source, tmp_path, monkeypatch):
    def consume():
        consumed_df = landing.consume_new_runs(dataset, "id", f"{tmp_path}/ledger")
        return consumed_df.select("run_key", "consumer_pass", "last_id")

    dataset = landing.land_pages(source, 3, at(11), f"{tmp_path}/pages")
    first_page = source.page(0, 3)
    with monkeypatch.context() as patched, pytest.raises(RowCountMismatchError):
        patched.setattr(source, "all_pages", lambda page_size, columns: first_page)
        landing.land_pages(source, 3, at(12), f"{tmp_path}/pages")
    assert_rows(consume(), [(ELEVEN, 1, 30), (ELEVEN, 1, 50)])

    landing.land_pages(source, 3, at(12), f"{tmp_path}/pages")
    assert_rows(consume(), [(NOON, 2, 30), (NOON, 2, 50)])
    assert_rows(consume(), [])


def test_sample_lands_as_one_file_and_is_overwritten_on_rerun(spark, tmp_path):
    for seed in (1, 2):
        dataset = landing.land_sample(
            spark.range(5000, numPartitions=7), "id", 40, at(12), str(tmp_path), seed
        )
    assert_rows(
        landing.build_object_manifest(dataset, "id").select("row_count"), [(40,)]
    )


def test_landed_sample_matches_source_rows(spark, any_tables):
    fires_df = read_table(spark, any_tables, "wildfires").replace("", None)
    sample_df = queries.fire_sample_land_and_consume(spark, any_tables)
    sampled_ids = {fod_id for (fod_id,) in collect_rows(sample_df.select("fod_id"))}
    assert len(sampled_ids) == min(1000, fires_df.count())
    assert_rows(
        sample_df,
        [(NOON, *fire) for fire in collect_rows(fires_df) if fire[0] in sampled_ids],
    )


def test_sample_n_returns_subset_of_requested_size(spark, any_tables):
    fires_df = read_table(spark, any_tables, "wildfires")
    sample_df = queries.sample_n(spark, any_tables)
    assert (
        sample_df.count()
        == sample_df.intersect(fires_df).count()
        == min(100, fires_df.count())
    )


def test_json_pages_round_trip_to_source_rows(spark, any_tables):
    def to_json_value(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    fires = collect_rows(
        read_table(spark, any_tables, "wildfires")
        .select(*FIRE_RECORD_SCHEMA.names)
        .orderBy("fod_id")
    )
    records = [
        [
            (name.upper(), to_json_value(value))
            for name, value in zip(FIRE_RECORD_SCHEMA.names, fire)
        ]
        for fire in fires
    ]
    pages = sorted(collect_rows(queries.json_records_encode(spark, any_tables)))
    assert [page[0] for page in pages] == list(range(0, len(fires), 1000))
    for start, count, first_id, last_id, body in pages:
        assert json.loads(body, object_pairs_hook=list) == records[start : start + 1000]
        assert (first_id, last_id) == (fires[start][0], fires[start + count - 1][0])


def test_upsert_quarantines_invalid_input_and_is_idempotent(spark, frame, tmp_path):
    fires_table = StoredTable(spark, f"{tmp_path}/fires", FIRE_RECORD_SCHEMA)
    fires_table.replace(
        frame(FIRE_RECORD_SCHEMA.toDDL(), [(1, 1.0, 2.0, "Old", 2000, 3.0, "Play")])
    )
    page = '[{"FOD_ID":1,"COUNTY":null,"FIRE_YEAR":2001},{"COUNTY":"X"},{"FOD_ID":2}]'
    responses = [(200, page), (200, "[{"), (500, "")]
    schema = "fetch_id long, fetched_at timestamp, http_status int, body string"
    responses_df = frame(
        schema,
        [(fetch_id, at(5), *response) for fetch_id, response in enumerate(responses)],
    )

    for expected_actions in (["update", "insert"], ["keep", "keep"]):
        merged_df = pulls.upsert_pages(responses_df, fires_table, f"{tmp_path}/records")
        assert_rows(
            merged_df.select("fod_id", "merge_action"), zip((1, 2), expected_actions)
        )
        assert_rows(
            fires_table.read(),
            [(1, 1.0, 2.0, None, 2001, 3.0, "Play"), (2, *[None] * 6)],
        )
    rejected_df = (
        StoredTable(spark, f"{tmp_path}/records")
        .read()
        .select("fetch_id", "reject_reason")
        .dropna()
    )
    assert_rows(
        rejected_df, [(0, "missing_id"), (1, "not_a_json_array"), (2, "http_error")]
    )
