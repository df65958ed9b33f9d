"""Reconcile two tables and compute the changes that make one match the other. Comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when


def compare_row_counts(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return a single row with ``source_rows``, ``sink_rows`` and their ``difference`` (sink minus source)."""
    is_source = col("_from_source")
    return (
        _union_for_comparison(source.select(), sink.select())
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(~is_source).alias("sink_rows"),
        )
        .withColumn("difference", col("sink_rows") - col("source_rows"))
    )


def diff_rows(source: DataFrame, sink: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two tables, with both counts and a ``verdict``."""
    is_source = col("_from_source")
    source_count = col("source_copies")
    sink_count = col("sink_copies")
    verdict = (
        when(sink_count == 0, "missing")
        .when(source_count == 0, "unexpected")
        .otherwise("count_differs")
    )
    return (
        _union_for_comparison(source, sink)
        .groupBy(*source.columns)
        .agg(
            count_if(is_source).alias("source_copies"),
            count_if(~is_source).alias("sink_copies"),
        )
        .filter(source_count != sink_count)
        .withColumn("verdict", verdict)
    )


def build_merge_plan(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Plan a merge that leaves the target with exactly one row per source key.

    Returns one row per key in either table. Non-key columns hold the source values; duplicates are resolved by
    taking the first row in ascending order, nulls last. ``rows_before`` is the key's row count in the target, and
    ``merge_action`` is ``insert``, ``delete``, ``keep`` or ``update``.
    """
    value_cols = [name for name in source.columns if name not in keys]
    sort_key = struct(
        *(
            field
            for name in value_cols
            for field in (isnull(name).alias(f"_no_{name}"), col(name))
        )
    )
    is_source = col("_from_source")
    source_values = col("_wanted")
    target_count = col("rows_before")
    action = (
        when(target_count == 0, "insert")
        .when(source_values.isNull(), "delete")
        .when((target_count == 1) & (source_values == col("_held")), "keep")
        .otherwise("update")
    )
    return (
        _union_for_comparison(source, target)
        .groupBy(*keys)
        .agg(
            F.min(when(is_source, sort_key)).alias("_wanted"),
            F.min(when(~is_source, sort_key)).alias("_held"),
            count_if(~is_source).alias("rows_before"),
        )
        .select(
            *keys,
            *(source_values[name].alias(name) for name in value_cols),
            target_count,
            action.alias("merge_action"),
        )
    )


def compute_upsert_changes(
    target: DataFrame, patches: DataFrame, key: str
) -> DataFrame:
    """Return the rows changed by upserting partial records, with a ``merge_action`` of ``insert`` or ``update``.

    Both inputs must have one row per non-null ``key``. A patch overwrites a column, even with null, when that
    column's field in its ``has_key`` struct is true.
    """
    value_cols = [name for name in target.columns if name != key]
    old_values = col("_old")
    new_values = [
        when(col("has_key")[name], col(name)).otherwise(old_values[name]).alias(name)
        for name in value_cols
    ]
    return (
        patches.join(target.select(key, struct(*value_cols).alias("_old")), key, "left")
        .filter(~old_values.eqNullSafe(struct(*new_values)))
        .select(
            key,
            *new_values,
            when(old_values.isNull(), "insert")
            .otherwise("update")
            .alias("merge_action"),
        )
    )


def _union_for_comparison(source: DataFrame, other: DataFrame) -> DataFrame:
    """Union both tables with an origin flag, so one aggregation with map-side combine replaces a full outer join."""
    return source.withColumn("_from_source", lit(True)).unionByName(
        other.withColumn("_from_source", lit(False))
    )
