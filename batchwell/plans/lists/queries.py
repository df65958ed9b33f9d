"""Queries that apply the list operators to the input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, size

from batchwell.functions import nested
from batchwell.functions.numbers import WIDE_INTEGER_TYPE
from batchwell.operators import aggregates, joins, mapping
from batchwell.sources.catalog import read_table

_INCREMENT = 42


def mapped_numbers_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 42 to each element's number, then count and sum the results per list."""
    steps = [_extract_number, partial(_add, amount=_INCREMENT)]
    list_totals = mapping.sum_mapped_elements(
        _read_task_lists(spark, data_dir), "elements", steps
    )
    return list_totals.select("list_id", "logical_date", "mapped", "total")


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of the mapped numbers across all lists, or zeros if there are none."""
    sum_aggs = (
        aggregates.sum_or_zero(name).alias(name) for name in ("mapped", "total")
    )
    return mapped_numbers_sum(spark, data_dir).agg(*sum_aggs)


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each list to one row per element, and map a partially applied function that adds 42 to its number."""
    elements = mapping.explode_with_index(
        _read_task_lists(spark, data_dir), "elements", _extract_number
    )
    mapped = mapping.map_rows(elements, "element", "result", _add, amount=_INCREMENT)
    return mapped.select(
        "list_id",
        "map_index",
        col("element").alias("number"),
        col("result").cast("long"),
    )


def pull_mapped_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select elements from each list by index: 1 and 4 for reader ``a``, 2 and 3 for reader ``b``."""
    selected = mapping.select_elements_by_index(
        _read_task_lists(spark, data_dir), "elements", {"a": [1, 4], "b": [2, 3]}
    )
    return selected.select("list_id", "reader", "map_index", "element.number")


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each element's number with the reply at the same index."""
    pairs = joins.zip_explode_arrays(
        _read_task_lists(spark, data_dir), "elements", "replies"
    )
    return pairs.select(
        "list_id", "map_index", "elements.number", col("replies").alias("reply")
    )


def array_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 42 to each number, cast the results to strings, and split each list into slices of five."""
    steps = [_extract_number, partial(_add, amount=_INCREMENT), _cast_to_string]
    transformed = _read_task_lists(spark, data_dir).select(
        "list_id",
        size("elements").alias("length"),
        nested.map_elements(col("elements"), steps).alias("texts"),
    )
    return mapping.explode_with_index(
        transformed, "texts", partial(nested.slices, length=5)
    ).select(
        "list_id",
        col("map_index").alias("slice_no"),
        col("length").alias("list_length"),
        size("element").alias("slice_length"),
        array_join("element", ",").alias("slice_text"),
    )


def _read_task_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_lists")


def _extract_number(element: Column) -> Column:
    return element["number"]


def _add(number: Column, amount: Column | int) -> Column:
    return number.cast(WIDE_INTEGER_TYPE) + amount


def _cast_to_string(number: Column) -> Column:
    return coalesce(number.cast("string"), lit("null"))
