"""Skew-tolerant joins for data where one join key accounts for a large share of the rows.

Adaptive query execution broadcasts a side that turns out to be small, and otherwise splits a skewed partition across
tasks. Splitting requires both sides to come directly from a shuffle, which does not hold in the most common case:
a join to an aggregate on the same key reuses the aggregate's partitioning. Null-safe equality partitions by different
expressions, so these joins always use it and filter out null keys beforehand when nulls must not match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    least,
    lit,
    posexplode,
)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``semi`` or ``anti`` join on keys that have the same names on both sides."""
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    right_aliases = {key: f"_right_{key}" for key in keys}
    if not nulls_match:
        for key in keys:
            right = right.filter(col(key).isNotNull())
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Left join a lookup table that has one row per key. Its columns are null for unmatched rows."""
    return join_on(df, lookup, keys, "left", nulls_match)


def left_join_facts(
    dimension: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a dimension to its facts. A dimension row without facts appears once, with null fact columns.

    Spark cannot split a skewed key on the right side of a left join, but it can in an inner join. This therefore
    unions an inner join with the unmatched rows, found by an anti join against the distinct fact keys.

    The facts are always shuffled but never sorted: a shuffled hash join streams them against a hash table built from
    each dimension partition. That table must fit in a task's memory, while a key may have any number of facts.
    """
    unmatched = join_on(dimension, facts.select(*keys).distinct(), keys, "anti")
    return join_on(dimension.hint("shuffle_hash"), facts, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def zip_explode_arrays(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Zip and explode two array columns into one row per ``map_index``, truncating to the shorter array."""
    min_length = least(
        *(coalesce(array_size(name), lit(0)) for name in (left_col, right_col))
    )
    pairs = F.slice(arrays_zip(left_col, right_col), 1, min_length)
    other_cols = [name for name in df.columns if name not in (left_col, right_col)]
    return df.select(*other_cols, posexplode(pairs).alias("map_index", "_pair")).select(
        *other_cols, "map_index", "_pair.*"
    )
