import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from batchwell import folders
from batchwell.errors import RowCountMismatchError
from batchwell.folders import StoragePath
from batchwell.sources.formats import CSV, JSON_LINES, PARQUET
from batchwell.sources.tables import RunPartitionedTable, StoredTable
from tests.odd_tables import TEXTS
from tests.support import assert_rows, at, list_data_files, failing


@pytest.fixture
def numbers(frame):
    return lambda *values: frame("n long", [(value,) for value in values])


@pytest.fixture
def table(spark, tmp_path, numbers):
    stored_table = StoredTable(spark, tmp_path / "a table", "n long")
    stored_table.replace(numbers(1, 1, None))
    return stored_table


def test_write_resolves_columns_by_name_and_casts_to_table_schema(
    spark, frame, tmp_path
):
    StoredTable(spark, tmp_path, "a long, b string").append(
        frame("extra int, b string, a int", [(0, "x", 1)])
    )
    reopened_df = StoredTable(spark, tmp_path).read()
    assert reopened_df.dtypes == [("a", "bigint"), ("b", "string")]
    assert_rows(reopened_df, [(1, "x")])


def test_read_snapshot_is_isolated_from_later_writes(table, numbers):
    snapshot_df = table.read()
    assert table.replace(numbers(2)) == 1
    assert table.append(numbers(3, 4)) == 2
    assert_rows(snapshot_df, [(1,), (1,), (None,)])
    assert_rows(table.read(), [(2,), (3,), (4,)])


def test_failed_write_leaves_table_unchanged(table, numbers):
    for write in (table.replace, table.append, lambda _: table.rewrite(failing)):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(failing(numbers(2)))
    assert_rows(table.read(), [(1,), (1,), (None,)])


def test_interrupt_between_write_and_commit_leaves_table_unchanged(table, monkeypatch):
    def interrupt(folder, name):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(StoragePath, "touch", interrupt)
        table.rewrite(lambda df: df.distinct())
    assert table.count() == 3
    table.rewrite(lambda df: df.distinct())
    assert_rows(table.read(), [(1,), (None,)])


@pytest.mark.parametrize(
    ("write", "expected"), [("append", [1, None, 9]), ("replace", [9])]
)
def test_rewrite_preserves_concurrent_write(table, numbers, write, expected):
    def deduplicate_with_concurrent_write(df):
        getattr(table, write)(numbers(9))
        return df.distinct()

    table.rewrite(deduplicate_with_concurrent_write)
    assert_rows(table.read(), [(n,) for n in expected])


def test_rewrite_rejects_schema_change(table):
    with pytest.raises(ValueError, match="keep the columns"):
        table.rewrite(lambda df: df.withColumn("n", col("n").cast("string")))


def test_superseded_directories_are_listed_but_not_deleted(table, numbers):
    (first_write_dir,) = Path(table.location, "data").iterdir()
    assert table.superseded() == []
    table.replace(numbers())
    assert table.superseded() == [
        str(first_write_dir),
        str(min(Path(table.location, "markers").glob("0*"))),
    ]
    assert list_data_files(first_write_dir, ".parquet")
    assert table.count() == 0


def get_cutoff_time():
    """Return a timestamp strictly between earlier and later writes, allowing for coarse file system clocks."""
    time.sleep(0.05)
    cutoff = datetime.now(UTC)
    time.sleep(0.05)
    return cutoff


def test_expire_deletes_writes_superseded_or_failed_before_cutoff(
    table, numbers, monkeypatch
):
    def write_without_commit():
        with monkeypatch.context() as patched:
            patched.setattr(StoragePath, "touch", lambda folder, name: None)
            table.replace(numbers(2))

    data_dir = Path(table.location, "data")
    write_without_commit()
    expired_dirs = set(data_dir.iterdir())
    (data_dir / "write=foreign").mkdir()
    table.replace(numbers(3))
    cutoff = get_cutoff_time()
    snapshot_df = table.read()
    table.replace(numbers(4))
    write_without_commit()
    retained_dirs = set(data_dir.iterdir()) - expired_dirs

    freed_bytes, skipped_paths = table.expire(cutoff, cutoff)
    assert (
        len(expired_dirs) == 2
        and set(data_dir.iterdir()) == retained_dirs
        and freed_bytes > 0
        and skipped_paths == []
    )
    assert_rows(snapshot_df.union(table.read()), [(3,), (4,)])
    assert table.expire(cutoff, cutoff) == (0, [])


def test_expire_reports_but_keeps_files_from_earlier_process(
    table, numbers, monkeypatch
):
    monkeypatch.setattr(folders, "_MADE", set())
    table.replace(numbers(2))
    assert table.expire(None, get_cutoff_time()) == (0, table.superseded())
    assert all(Path(path).exists() for path in table.superseded())


def test_run_partitions_are_replaced_appended_and_deleted_independently(
    spark, tmp_path, numbers
):
    run_table = RunPartitionedTable(spark, tmp_path, "n long")
    for logical_date in (at(1), at(2), at(3), at(4), at(4, 0, 0, 1)):
        run_table.replace(logical_date, numbers(0))
    run_table.replace(at(1), numbers(1))
    assert_rows(run_table.read_write(run_table.append(at(2), numbers(2))), [(2,)])
    run_table.replace(at(3), numbers())
    for logical_date in (at(4), at(4), at(9)):
        run_table.delete(logical_date)

    key_1 = "20240310T010000"
    key_2 = "20240310T020000"
    key_3 = "20240310T030000"
    micros_key = "20240310T040000_000001"
    assert run_table.run_keys() == [key_1, key_2, key_3, micros_key]
    assert_rows(run_table.read(), [(key_1, 1), (key_2, 0), (key_2, 2), (micros_key, 0)])
    assert all(
        f"run_key={key_2}" in path for path in run_table.read([at(2)]).inputFiles()
    )


def test_run_with_too_few_rows_is_not_committed(spark, tmp_path, numbers):
    run_table = RunPartitionedTable(spark, tmp_path, "n long")
    with pytest.raises(RowCountMismatchError):
        run_table.replace(at(1), numbers(1, 2), expected_rows=3)
    assert run_table.run_keys() == []


@pytest.mark.parametrize(
    "file_format", [PARQUET, JSON_LINES, CSV], ids=lambda file_format: file_format.name
)
def test_values_round_trip_in_every_format(spark, frame, tmp_path, file_format):
    dst_gap_time = at(2, 30, 0, 123_456)
    doubles = [0.1, -1e-300, float("inf"), float("nan"), None]
    rows = [
        (text, double, dst_gap_time, dst_gap_time.replace(tzinfo=None))
        for text in TEXTS
        if text != ""
        for double in doubles
    ]
    rows.append((None, None, None, None))
    source_df = frame(
        "text string, real double, moment timestamp, clock timestamp_ntz", rows
    )
    run_table = RunPartitionedTable(
        spark, tmp_path, source_df.schema, file_format=file_format
    )
    assert_rows(run_table.read_write(run_table.replace(at(1), source_df)), rows)


def test_single_column_csv_preserves_null_rows(spark, tmp_path, numbers):
    run_table = RunPartitionedTable(spark, tmp_path, "n long", file_format=CSV)
    assert_rows(
        run_table.read_write(run_table.replace(at(1), numbers(None, 1, None))),
        [(None,), (1,), (None,)],
    )
