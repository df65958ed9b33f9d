"""Row-level transformations of array and map columns that require no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    sequence,
    size,
    when,
)

from batchwell.functions.numbers import WIDE_INTEGER_TYPE

ColumnTransform = Callable[[Column], Column]


def apply_transforms(value: Column, transforms: Sequence[ColumnTransform]) -> Column:
    """Apply ``transforms`` to a column in order. Use ``functools.partial`` to bind any extra arguments."""
    return reduce(lambda acc, transform: transform(acc), transforms, value)


def map_elements(elements: Column, transforms: Sequence[ColumnTransform]) -> Column:
    """Apply ``transforms`` to each element of an array, preserving its order and length."""
    return F.transform(elements, lambda element: apply_transforms(element, transforms))


def exact_sum(integers: Column) -> Column:
    """Sum an integer array without intermediate overflow. Null elements are ignored, and a null array gives 0."""
    zero = lit(0).cast(WIDE_INTEGER_TYPE)
    total = aggregate(
        integers, zero, lambda acc, x: (acc + coalesce(x, zero)).cast(WIDE_INTEGER_TYPE)
    )
    return coalesce(total, zero).cast("long")


def slices(elements: Column, length: int) -> Column:
    """Split an array into chunks of ``length``. The last may be shorter; a null or empty array gives null."""
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")
    start_indices = sequence(lit(1), size(elements), lit(length))
    return when(
        size(elements) > 0,
        F.transform(start_indices, lambda start: F.slice(elements, start, length)),
    )


def merge_maps(first: Column, *others: Column) -> Column:
    """Merge maps from left to right, skipping null maps. Later values override earlier ones, even when null."""

    def merge(left: Column, right: Column) -> Column:
        left_only = map_filter(left, lambda key, _: ~map_contains_key(right, key))
        return coalesce(map_concat(left_only, right), right, left)

    return reduce(merge, others, first)
