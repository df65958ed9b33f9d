"""Tests for listing and reading the files in a directory. The malformed records are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from batchwell.plans.uploads.loads import load_with_inferred_schema, load_movies
from batchwell.sources.objects import list_objects, read_splits
from tests.support import assert_rows, collect_rows


def test_lists_and_loads_objects_regardless_of_name_or_size(spark, tmp_path):
    store_dir = tmp_path / "the 100% store"
    objects = {
        "run 1/a.csv": "h\nz1,1,é\nbroken\n",
        "_b.csv": "h\nz2,2,b",
        ".x/y/empty.csv": "",
        "notes.txt": "notes",
    }
    for key, text in {
        **objects,
        "_temporary/0/part.csv": "h\nz3,3,unfinished",
        ".notes.txt.crc": "",
    }.items():
        (store_dir / key).parent.mkdir(parents=True, exist_ok=True)
        (store_dir / key).write_bytes(text.encode())
    assert_rows(
        list_objects(spark, str(store_dir)).drop("landed_at"),
        [(k, len(t.encode())) for k, t in objects.items()],
    )
    result = load_movies(
        read_splits(spark, str(store_dir), "*.csv"), f"{tmp_path}/movies"
    )
    assert_rows(
        result.accepted, [("run 1/a.csv", "z1", 1, "é"), ("_b.csv", "z2", 2, "b")]
    )


@pytest.mark.parametrize("split_bytes", [3, 100])
def test_split_read_matches_whole_file_records_and_line_numbers(
    spark, frame, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    lines = ["z,1,é火", "", "too,few", '"open,1,x', "a\rb,2,c", "z,3," + "long " * 60]
    text = "imdb_id,id,title" + "".join(
        rng.choice(["\n", "\r\n"]) + rng.choice(lines) for _ in range(120)
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(text.encode())
    splits_df = read_splits(spark, f"{tmp_path}/in", split_bytes=split_bytes)
    whole_file_df = frame("object_key string, csv_text string", [("a.csv", text)])
    assert splits_df.select(spark_partition_id()).distinct().count() > 1
    for actual_df, expected_df in zip(
        load_movies(splits_df, f"{tmp_path}/splits"),
        load_movies(whole_file_df, f"{tmp_path}/whole"),
    ):
        assert_rows(actual_df, collect_rows(expected_df))
    rejected_df = load_with_inferred_schema(
        splits_df, ["id", "absent"], f"{tmp_path}/named"
    ).rejected
    assert_rows(
        rejected_df.select("line_no", "reject_reason"), [(1, "missing_columns")]
    )
