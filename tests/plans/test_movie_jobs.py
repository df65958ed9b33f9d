from dataclasses import replace

import pytest

from batchwell.plans.movies import snapshots
from batchwell.plans.movies.snapshots import SnapshotTables
from batchwell.plans.transfer import merge_into
from batchwell.sources.catalog import SCHEMAS
from batchwell.sources.tables import StoredTable
from tests.support import assert_rows, at, failing, collect_rows

OLD_ROWS = [
    (7, "z7", "Old", 1.0, 1, logical_date) for logical_date in (at(5), at(5, 30), None)
]


def make_snapshot(logical_date, count=2):
    return [
        (1, "z1", "One", 4.5, count, logical_date),
        (2, "z2", "Two", None, 0, logical_date),
    ]


def assert_history(tables, expected):
    assert_rows(tables.history.read().drop("run_key"), expected)


@pytest.fixture
def tables(spark, frame, tmp_path):
    """Return tables where movie 1 is duplicated, movie 2 has no ratings, and movie 9 has only an orphaned rating."""
    history = snapshots.open_history_table(spark, f"{tmp_path}/history")
    snapshots.import_snapshots(frame(SCHEMAS["rating_history"], OLD_ROWS), history)
    return SnapshotTables(
        source=frame(
            SCHEMAS["movies_source"],
            [(1, "z1", "One"), (1, "z1", "One"), (2, "z2", "Two")],
        ),
        ratings=frame(
            "movie_id long, rating float", [(1, 4.0), (1, 5.0), (1, None), (9, 3.0)]
        ),
        movies=StoredTable(spark, f"{tmp_path}/movies", SCHEMAS["movies_sink"]),
        history=history,
    )


def test_replace_snapshot_is_idempotent_and_preserves_other_dates(tables):
    for _ in range(2):
        snapshots.replace_snapshot(tables, at(5))
    assert_history(tables, make_snapshot(at(5)) + OLD_ROWS[1:])
    assert tables.movies.count() == 3


def test_empty_snapshot_clears_its_logical_date(tables):
    snapshots.replace_snapshot(replace(tables, source=tables.source.limit(0)), at(5))
    assert_history(tables, OLD_ROWS[1:])


def test_failed_run_preserves_previous_snapshot(tables):
    with pytest.raises(Exception, match="stopped on purpose"):
        snapshots.replace_snapshot(
            replace(tables, ratings=failing(tables.ratings)), at(5)
        )
    assert_history(tables, OLD_ROWS)


def test_append_snapshot_counts_duplicates_and_is_not_idempotent(tables):
    for _ in range(2):
        assert_rows(
            snapshots.append_snapshot(tables, at(5)), make_snapshot(at(5), count=4)
        )
    assert_history(tables, OLD_ROWS + 2 * make_snapshot(at(5), count=4))


def test_catch_up_deduplicates_movie_table_only_on_completion(tables, monkeypatch):
    original_replace = tables.history.replace

    def fail_at_seven(logical_date, df):
        return original_replace(
            logical_date, failing(df) if logical_date == at(7) else df
        )

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patched.setattr(tables.history, "replace", fail_at_seven)
        snapshots.catch_up(tables, at(6), at(8))
    assert tables.movies.count() == 3

    assert snapshots.catch_up(tables, at(6), at(8)) == {at(6): 3, at(7): 3, at(8): 2}
    assert_history(
        tables,
        OLD_ROWS + make_snapshot(at(6)) + make_snapshot(at(7)) + make_snapshot(at(8)),
    )


def test_concurrent_runs_each_read_source_movies_exactly_once(tables):
    dates = [at(hour) for hour in range(6, 14)]
    assert snapshots.run_concurrent_snapshots(
        tables, dates, runs_at_once=8
    ) == dict.fromkeys(dates, 3)
    assert_history(
        tables, OLD_ROWS + [row for date in dates for row in make_snapshot(date)]
    )


def test_backfill_processes_each_missing_date_once(tables):
    with pytest.raises(Exception, match="stopped on purpose"):
        snapshots.backfill(
            replace(tables, ratings=failing(tables.ratings)), at(4), at(7)
        )
    assert snapshots.backfill(tables, at(4), at(7), catch_up=False) == [at(7)]
    assert snapshots.backfill(tables, at(4), at(7)) == [at(4), at(6)]
    assert snapshots.backfill(tables, at(4), at(7)) == []
    assert_history(
        tables,
        OLD_ROWS + make_snapshot(at(4)) + make_snapshot(at(6)) + make_snapshot(at(7)),
    )


def test_merge_applies_changes_and_is_idempotent(spark, frame, tmp_path):
    schema = "key int, title string"
    source = frame(schema, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "n")])
    target = StoredTable(spark, tmp_path, schema)
    target.replace(frame(schema, [(1, "b"), (2, None), (3, "c"), (3, "c"), (4, "d")]))

    actions_df = merge_into(source, target, ["key"]).select("key", "merge_action")
    assert_rows(
        actions_df,
        [(1, "update"), (2, "keep"), (3, "update"), (4, "delete"), (None, "insert")],
    )
    assert_rows(target.read(), [(1, "a"), (2, None), (3, "c"), (None, "n")])
    assert set(
        collect_rows(merge_into(source, target, ["key"]).select("merge_action"))
    ) == {("keep",)}
    # Expect one directory for the initial load and one for the first merge; the second merge is a no-op.
    assert len(list((tmp_path / "data").iterdir())) == 2
