"""Tests for importing and exporting files. The malformed files are synthetic."""

import random

import pytest
from pyspark.sql.types import StructType

from batchwell.plans.uploads.loads import parse_epoch_seconds
from batchwell.sources import files
from tests.odd_tables import TEXTS
from tests.support import assert_rows, at, list_data_files, random_text


@pytest.mark.parametrize("seed", range(3))
def test_tsv_round_trip_preserves_all_values(spark, frame, tmp_path, seed):
    rng = random.Random(seed)

    def make_edge_case_text():
        special_chars = "".join(
            rng.choices('\t\n\r"\\N #,\0\ufeffé', k=rng.randint(0, 5))
        )
        return rng.choice([None, special_chars, special_chars, random_text(rng)])

    rows = [
        (make_edge_case_text(), rng.choice([None, -9, 0]), make_edge_case_text())
        for _ in range(500)
    ]
    rows = [("\ufefffirst", None, ""), *rows, (None, None, None)]
    source_df = frame("a string, n long, b string", rows)
    output_dir = f"{tmp_path}/export"
    files.write_tsv(source_df, output_dir)
    assert_rows(files.read_tsv(spark, output_dir, source_df.schema), rows)


def test_export_fails_if_directory_exists(frame, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        files.write_tsv(frame("n int", [(1,)]), str(tmp_path))
    assert (tmp_path / "kept.txt").exists()


def test_typed_csv_maps_columns_by_position_and_fails_on_invalid_value(spark, tmp_path):
    def read():
        schema = StructType.fromDDL("title string, seen timestamp")
        return files.read_typed_csv(
            spark, str(tmp_path), schema, {"seen": parse_epoch_seconds}
        )

    (tmp_path / "a.csv").write_text('x,y\n"A, ""B""",1710046800\nNA,\n')
    assert_rows(read(), [('A, "B"', at(5)), ("NA", None)])
    (tmp_path / "b.csv").write_text("x,y\nC,yesterday\n")
    with pytest.raises(Exception, match="invalid seen: yesterday"):
        read().collect()


def test_inferred_csv_keeps_na_as_string(spark, tmp_path):
    (tmp_path / "cities.csv").write_text("city,lat,iso2\nOne,-22.5,NA\nTwo,3,\n")
    assert_rows(
        files.read_inferred_csv(spark, str(tmp_path), ["iso2", "lat"]),
        [("NA", -22.5), (None, 3.0)],
    )


def test_staging_writes_one_file_per_batch_and_cleans_up_only_its_own_files(
    frame, tmp_path
):
    unrelated_file = tmp_path / "20240310T120000" / "foreign.json"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("{}")
    rows = [(i % 3, text) for i, text in enumerate(TEXTS)]
    with files.staged_as_json(
        frame("batch_id long, text string", rows), str(tmp_path), at(12)
    ) as staged_df:
        assert_rows(staged_df, rows)
        assert len(list_data_files(tmp_path, ".json")) == 3
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]
