"""Tests for JDBC tables, using the embedded Derby bundled with Spark. It runs in the test JVM and opens no port."""

import pytest
from pyspark.sql.functions import spark_partition_id

from batchwell.errors import RowCountMismatchError
from batchwell.operators.dedup import distinct_rows
from batchwell.plans.matches.extracts import PagedRead, extract_query
from batchwell.plans.transfer import CopyReport, copy_table
from batchwell.sources.jdbc import Database, DatabaseTable
from tests.odd_tables import TEXTS
from tests.support import assert_rows, at, failing

MOVIES = [(i**3, title) for i, title in enumerate(TEXTS)] + [(None, "No id")]


@pytest.fixture(scope="module")
def database(tmp_path_factory):
    return Database(
        f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/db;create=true",
        max_connections=4,
        chunk_rows=5,
    )


@pytest.fixture(scope="module")
def source(spark, frame, database):
    table = DatabaseTable(spark, database, "source_movies", split_key='"id"')
    table.replace(frame("id long, title string", MOVIES))
    return table


def test_partitioned_read_returns_each_row_once(source):
    df = source.read()
    assert df.select(spark_partition_id()).distinct().count() == 4
    assert_rows(df, MOVIES)
    assert source.count() == len(MOVIES)


def test_paginates_table_in_key_order(source):
    paged_read = PagedRead(source.read().filter("id IS NOT NULL"), "id", 10)
    expected = [(i // 10, i**3) for i in range(len(TEXTS))]
    assert_rows(paged_read.ranges(), [(0, 0, 10), (1, 10, 20), (2, 20, 30)])
    assert_rows(paged_read.all_pages().select("batch_id", "id"), expected)
    assert_rows(paged_read.page(1).select("batch_id", "id"), expected[10:20])


def test_extract_query_is_pushed_down_to_database(source, tmp_path):
    query = 'SELECT "id" AS small FROM {source} WHERE "id" < 9'
    extract_df = extract_query(
        source, query, at(12), str(tmp_path), chunk_rows=2, split_key="small"
    )
    assert_rows(extract_df, [(0, at(12)), (1, at(12)), (8, at(12))])


def test_copy_replaces_or_appends_and_rewrite_deduplicates(
    spark, frame, database, source
):
    target = DatabaseTable(spark, database, "copies")
    column_map = {"id": "movie_id", "title": "name"}
    num_rows = len(MOVIES)
    target.replace(frame("name string, movie_id long", [("Old", 0)]))
    assert copy_table(source.read(), column_map, target) == CopyReport(
        num_rows, 1, num_rows, 0
    )
    assert copy_table(source.read(), column_map, target, append=True) == CopyReport(
        num_rows, num_rows, 2 * num_rows, 0
    )
    target.rewrite(distinct_rows)
    assert_rows(target.read(), [(title, movie_id) for movie_id, title in MOVIES])


def test_failed_rewrite_does_not_truncate_table(source):
    with pytest.raises(Exception, match="stopped on purpose"):
        source.rewrite(failing)
    assert source.count() == len(MOVIES)


def test_rejected_load_keeps_existing_rows_and_drops_staging_table(
    spark, frame, database
):
    existing_df = frame("CODE string", [("old",)])
    existing_df.write.option("createTableColumnTypes", "CODE VARCHAR(3)").jdbc(
        database.url, "short_codes"
    )
    table = DatabaseTable(spark, database, "short_codes")
    with pytest.raises(Exception, match="truncation"):
        table.replace(frame("code string", [("new",), ("too long",)]))
    assert_rows(table.read(), [("old",)])
    assert table.query(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE 'BATCHWELL%'"
    ).isEmpty()
    table.replace(frame("code string", [("new",), (None,)]))
    assert_rows(table.read(), [("new",), (None,)])


def test_duplicate_inserts_from_task_retry_are_not_committed(source, monkeypatch):
    original_write = source._write
    monkeypatch.setattr(
        source,
        "_write",
        lambda df, table, mode: original_write(df.union(df), table, mode),
    )
    with pytest.raises(RowCountMismatchError):
        source.append(source.read())
    assert source.count() == len(MOVIES)


def test_database_repr_omits_password():
    # These are dummy credentials.
    assert "hunter2" not in repr(
        Database("jdbc:x://user:hunter2@db.example", {"password": "hunter2"})
    )
