import random

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from batchwell.operators.positions import (
    RowIndexer,
    assign_batches,
    compute_batch_ranges,
)
from batchwell.operators.sampling import sample_n
from tests.support import assert_rows, at, get_final_plan, collect_rows

# Two distant, dense key ranges plus the min and max long values, so equal-width range partitions would be heavily skewed.
KEYS = [-(2**63), *range(0, 1800, 3), *range(2**62, 2**62 + 398), 2**63 - 1]


@pytest.fixture(scope="module")
def table(frame):
    return frame(
        "id long", [(key,) for key in random.Random(1).sample(KEYS, len(KEYS))]
    )


@pytest.mark.parametrize("rows_per_task", [30, 10_000])
def test_row_index_follows_key_order(table, rows_per_task):
    assert_rows(
        RowIndexer(table, "id", rows_per_task).indexed().select("row_index", "id"),
        enumerate(KEYS),
    )


@pytest.mark.parametrize(
    ("data_type", "keys"),
    [
        ("string", sorted(["", " ", "10", "9", "A", "a", 'q"\\', "é", "\uffff", "🔥"])),
        (
            "double",
            [float("-inf"), -1.5, 0.1, 0.1 + 1e-16, 1e300, float("inf"), float("nan")],
        ),
        # Daylight saving time ends on this date in the session time zone, so one local hour repeats.
        (
            "timestamp",
            [
                at(hour, minute, day=3).replace(month=11)
                for hour in (3, 4, 5)
                for minute in range(0, 60, 5)
            ],
        ),
    ],
)
def test_supports_any_orderable_key_type(frame, data_type, keys):
    df = frame(f"key {data_type}", [(key,) for key in reversed(keys)])
    assert_rows(
        RowIndexer(df, "key").in_whole_batches(2).select("row_index", "key"),
        enumerate(keys),
    )


def test_partition_sizes_stay_close_to_rows_per_task(table):
    partition_sizes_df = (
        RowIndexer(table, "id", rows_per_task=50)
        .indexed()
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) <= 60


def test_batches_do_not_span_partitions(table):
    batched_df = (
        RowIndexer(table, "id")
        .in_whole_batches(70)
        .select("row_index", spark_partition_id())
    )
    batch_partitions = {
        (index // 70, partition) for index, partition in batched_df.collect()
    }
    assert sorted(batch for batch, _ in batch_partitions) == list(range(15))


@pytest.mark.parametrize("size", [1, 7, 999, 5000])
def test_batching_keeps_each_row_once_and_uses_single_sort(table, size):
    batched_df = (
        RowIndexer(table, "id", rows_per_task=30)
        .in_whole_batches(size)
        .select("row_index", "id")
    )
    assert_rows(batched_df, enumerate(KEYS))
    assert get_final_plan(batched_df).count("Sort ") == 1


def test_duplicate_key_raises_instead_of_dropping_rows(spark):
    with pytest.raises(Exception, match="not unique"):
        RowIndexer(
            spark.range(100).withColumn("key", lit(1)), "key", rows_per_task=10
        ).in_whole_batches(5).collect()


@pytest.mark.parametrize(
    ("start", "limit"),
    [(0, 1), (0, 0), (125, 125), (590, 30), (990, 50), (1000, 5), (5000, 5)],
)
def test_page_contains_exactly_the_requested_rows(table, start, limit):
    page_df = RowIndexer(table, "id").between(start, limit)
    assert_rows(
        page_df.select("row_index", "id"), list(enumerate(KEYS))[start : start + limit]
    )


def test_large_offset_page_pushes_down_key_range_filter(spark, table, tmp_path):
    table.write.parquet(f"{tmp_path}/table")
    plan = get_final_plan(
        RowIndexer(spark.read.parquet(f"{tmp_path}/table"), "id").between(900, 10)
    )
    assert "GreaterThanOrEqual(id," in plan


def test_last_batch_range_end_is_not_clamped_to_row_count(spark):
    ranges = collect_rows(compute_batch_ranges(spark.range(0, 760, 2), "id", 80))
    assert len(ranges) == 5
    assert max(ranges) == (4, 320, 400, 60, 640, 758)


def test_rejects_invalid_page_bounds_and_batch_size(table):
    with pytest.raises(ValueError, match="negative"):
        RowIndexer(table, "id").between(-1, 5)
    with pytest.raises(ValueError, match="negative"):
        RowIndexer(table, "id").between(0, -5)
    with pytest.raises(ValueError, match="at least one row"):
        assign_batches(table, "id", 0)


def test_seeded_sample_is_deterministic_regardless_of_partitioning(table):
    sampled_rows = collect_rows(sample_n(table, "id", 25, seed=0))
    assert len(set(sampled_rows)) == 25
    assert_rows(sample_n(table.repartition(13), "id", 25, seed=0), sampled_rows)
    assert set(collect_rows(sample_n(table, "id", 25, seed=1))) != set(sampled_rows)
    assert set(collect_rows(sample_n(table, "id", 25))) != set(
        collect_rows(sample_n(table, "id", 25))
    )


def test_sample_larger_than_table_returns_all_rows(table):
    assert_rows(sample_n(table, "id", 2**40, seed=3), [(key,) for key in KEYS])


def test_sample_is_uniformly_distributed(spark):
    decile_counts_df = (
        sample_n(spark.range(1_000_000), "id", 1000, seed=0)
        .groupBy(floor(col("id") / 100_000))
        .count()
    )
    counts = [count for _, count in decile_counts_df.collect()]
    assert sum(counts) == 1000
    assert len(counts) == 10 and all(55 <= count <= 145 for count in counts)
