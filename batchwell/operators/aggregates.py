"""Counts, means and totals, including the partial aggregates exchanged between batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    from_json,
    grouping,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)


def mean_and_count(value_col: str, mean_col: str, count_col: str) -> list[Column]:
    """Return aggregates for the count and mean of the non-null values, which are 0 and null if there are none."""
    return [count(value_col).alias(count_col), avg(value_col).alias(mean_col)]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def count_per_batch(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Count rows per ``batch_id`` and non-null ``key_col``, as the first phase of a two-phase aggregation."""
    return (
        df.filter(col(key_col).isNotNull())
        .groupBy("batch_id", key_col)
        .agg(count("*").alias(count_col))
    )


def rollup_partial_sums(
    partials: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Roll up partial sums into per-key totals, subtotals for each key prefix, and a grand total.

    ``rolled_up`` is the number of key columns a row aggregates over, which distinguishes a subtotal from a null key.
    Unlike a plain rollup, this returns the grand total even for empty input.
    """
    dtypes = dict(partials.dtypes)
    filler_df = partials.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("_filler")
    )
    rollup_level = sum(grouping(key).cast("int") for key in keys)
    return (
        partials.select(*keys, *sum_cols, lit(False).alias("_filler"))
        .unionByName(filler_df, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            rollup_level.alias("rolled_up"),
            *(sum_or_zero(name).cast(dtypes[name]).alias(name) for name in sum_cols),
            bool_and("_filler").alias("_filler"),
        )
        .filter(~col("_filler") | (col("rolled_up") == len(keys)))
        .drop("_filler")
    )


def counts_to_json(key_col: str, count_col: str) -> Column:
    """Aggregate one batch's counts into a JSON object in ascending key order, excluding the null key."""
    entries = collect_list(when(col(key_col).isNotNull(), struct(key_col, count_col)))
    return to_json(map_from_entries(sort_array(entries)))


def counts_from_json(
    df: DataFrame, json_col: str, key_col: str, key_type: str, count_col: str
) -> DataFrame:
    """Explode a JSON object of counts into rows, casting keys to ``key_type``. ``{}`` yields one row of nulls."""
    entries = explode_outer(from_json(json_col, "map<string,bigint>")).alias(
        key_col, count_col
    )
    return df.select("*", entries).withColumn(key_col, col(key_col).cast(key_type))
