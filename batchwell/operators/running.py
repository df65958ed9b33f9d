"""Running minima and maxima per key, ordered by id, without sorting all rows of a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, greatest, least, shiftright

from batchwell.operators.joins import left_join_lookup

BUCKET_BITS = 20


def with_running_extreme(
    df: DataFrame,
    key: str,
    order_col: str,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    later: bool = False,
) -> DataFrame:
    """Add ``output_col``: the min or max of ``value_col`` over the key's preceding rows, or following rows if ``later``.

    ``agg_func`` is ``F.min`` or ``F.max``. ``order_col`` is a unique integer whose range is split into buckets of
    about a million ids. One window runs within each bucket, and a second runs over the per-bucket aggregates.
    """

    def build_window(sort_col: str, *partition_cols: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(sort_col) if later else asc(sort_col)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucketed = df.withColumn("_stretch", shiftright(order_col, BUCKET_BITS))
    bucket_extremes = bucketed.groupBy(key, "_stretch").agg(
        agg_func(value_col).alias("_own")
    )
    across_buckets = bucket_extremes.select(
        key,
        "_stretch",
        agg_func("_own").over(build_window("_stretch", key)).alias("_outside"),
    )
    within_bucket = bucketed.withColumn(
        output_col, agg_func(value_col).over(build_window(order_col, key, "_stretch"))
    )
    running_extreme = (
        least(output_col, "_outside")
        if agg_func is F.min
        else greatest(output_col, "_outside")
    )
    joined = left_join_lookup(
        within_bucket, across_buckets, [key, "_stretch"], nulls_match=True
    )
    return joined.withColumn(output_col, running_extreme).drop("_stretch", "_outside")
