"""Tests for projections, joins, deduplication, aggregation and table reconciliation."""

import pytest
from pyspark.sql import functions as F

from batchwell.operators import aggregates, dedup, joins, projection, reconcile
from batchwell.operators.running import with_running_extreme
from tests.support import LARGE_DATA_CONF, assert_rows, get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_columns_are_selected_by_exact_name(frame):
    df = frame("a int, `b.c` int", [(1, 2)])
    assert projection.select_columns(df).columns == ["a", "b.c"]
    assert_rows(
        projection.project(df, {"b.c": "x", "a": "y"}).select("x", "y"), [(2, 1)]
    )
    with pytest.raises(ValueError, match="unknown columns"):
        projection.select_columns(df, ["A"])


@pytest.mark.parametrize("values", [[], [1], [None], [1, None], [1, 2, 9]])
def test_filter_and_exclude_values_are_complementary(frame, values):
    numbers = [1, 1, 2, None]
    df = frame("n int", [(n,) for n in numbers])
    assert_rows(
        projection.filter_by_values(df, "n", values),
        [(n,) for n in numbers if n in values],
    )
    assert_rows(
        projection.exclude_values(df, "n", values),
        [(n,) for n in numbers if n not in values],
    )


def test_null_safe_join_is_opt_in(frame):
    df = frame("key int", [(0,), (None,)])
    lookup_df = frame("key int, name string", [(None, "none"), (0, "zero")])
    assert_rows(
        joins.left_join_lookup(df, lookup_df, ["key"]), [(0, "zero"), (None, None)]
    )
    assert_rows(
        joins.left_join_lookup(df, lookup_df, ["key"], nulls_match=True),
        [(0, "zero"), (None, "none")],
    )


def test_lookup_join_to_own_aggregate_uses_skew_join(skewed, configured):
    with configured(LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            joins.left_join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_left_join_to_skewed_facts_uses_skew_join(spark, skewed, configured):
    with configured(LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(
            joins.left_join_facts(spark.range(100).toDF("key"), skewed, ["key"])
        )


def test_left_join_facts_uses_dimension_as_build_side(frame, configured):
    dim_df = frame("key int, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")])
    fact_df = frame("key int, value int", [(0, 7), (0, 7), (2, 8), (None, 9)])
    with configured(LARGE_DATA_CONF):
        joined_df = joins.left_join_facts(dim_df, fact_df, ["key"])
        (inner_join,) = (
            line for line in get_final_plan(joined_df).splitlines() if ", Inner" in line
        )
        assert "ShuffledHashJoin" in inner_join and "BuildLeft" in inner_join
        assert_rows(
            joined_df,
            [(0, "a", 7), (0, "b", 7)] * 2 + [(1, "c", None), (None, "d", None)],
        )


def test_first_per_key_discards_rows_before_shuffle(skewed):
    pre_shuffle_plan = get_final_plan(dedup.first_per_key(skewed, ["key"])).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_dedup_keeps_first_row_in_requested_order(frame):
    df = frame(
        "key int, title string",
        [(1, "b"), (1, None), (1, "a"), (None, None), (None, None)],
    )
    assert_rows(dedup.dedup_by_key(df, ["key"]), [(1, "a", 3), (None, None, 2)])
    assert_rows(
        dedup.dedup_by_key(df, ["key"], ["title"], descending=True),
        [(1, "b", 3), (None, None, 2)],
    )
    assert_rows(dedup.dedup_by_key(df.select("key"), ["key"]), [(1, 3), (None, 2)])


def test_dedup_uses_one_scan_and_one_shuffle(skewed, configured):
    with configured(LARGE_DATA_CONF):
        plan = get_final_plan(dedup.dedup_by_key(skewed, ["key"]))
    assert (plan.count("Range"), plan.count("Exchange")) == (1, 1)


def test_drop_superseded_keeps_latest_versions_without_shuffling_payload(frame):
    df = frame(
        "key string, version long, content string",
        [("a", 1, "old"), ("a", 3, "new"), ("b", 2, "only")],
    )
    latest_df = dedup.drop_superseded(df, ["key"], "version")
    assert_rows(latest_df, [("a", 3, "new"), ("b", 2, "only")])
    assert "hashpartitioning" not in get_final_plan(latest_df)


def test_running_min_and_max_handle_sparse_ids(frame):
    df = frame(
        "key int, id long, n int",
        [(1, -(2**40), 4), (1, 5, 2), (1, 6, 9), (1, 2**50, 3), (None, 7, 1)],
    )
    min_df = with_running_extreme(df, "key", "id", "least", F.min, "n", later=True)
    min_max_df = with_running_extreme(min_df, "key", "id", "most", F.max, "n").select(
        "n", "least", "most"
    )
    assert_rows(
        min_max_df, [(4, 2, None), (2, 3, 4), (9, 3, 4), (3, None, 9), (1, None, None)]
    )


def test_collation_ignores_case_and_accents_but_not_spaces(frame):
    titles = ["Caf\u00e9", "Cafe\u0301", "CAFE", "CAFE", "cafe ", "", None]
    result = dedup.distinct_by_collation(
        frame("title string", [(title,) for title in titles]), "title"
    )
    assert_rows(result, [("CAFE", 4, 3), ("cafe ", 1, 1), ("", 1, 1), (None, 1, 0)])


def test_rollup_distinguishes_null_keys_from_totals_and_handles_empty_input(frame):
    partials = frame("year int, n long", [(2001, 2), (2001, 1), (None, 4)])
    assert_rows(
        aggregates.rollup_partial_sums(partials, ["year"], ["n"]),
        [(2001, 0, 3), (None, 0, 4), (None, 1, 7)],
    )
    assert_rows(
        aggregates.rollup_partial_sums(partials.limit(0), ["year"], ["n"]),
        [(None, 1, 0)],
    )


def test_diff_rows_detects_mismatches_when_row_counts_are_equal(frame):
    source = frame("t string", [("a",), ("a",), (None,)])
    sink = frame("t string", [("a",), ("",), ("",)])
    assert_rows(reconcile.compare_row_counts(source, sink), [(3, 3, 0)])
    assert_rows(
        reconcile.diff_rows(source, sink),
        [
            ("a", 2, 1, "count_differs"),
            (None, 1, 0, "missing"),
            ("", 0, 2, "unexpected"),
        ],
    )
