"""Find gaps in a set of ranges without exploding the ranges into individual positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from batchwell.operators.joins import left_join_lookup

_MAX_LONG = 2**63 - 1


def find_uncovered_ranges(
    ranges: DataFrame, keys: Sequence[str], segment_bits: int = 20
) -> DataFrame:
    """Return the maximal intervals ``[gap_start, gap_end)`` per key that no range covers.

    Each row covers ``[start, end)``, or nothing if either bound is null. A key is expected to be covered from 0 up to
    its maximum ``extent``.

    A gap ends where a range starts beyond the maximum end of all preceding ranges. That running maximum is computed
    within segments of ``2**segment_bits`` positions and then across the segment maxima, so a single task never has
    to process all the ranges of a key.
    """
    is_non_empty = col("start") < col("end")
    input_range = struct(when(is_non_empty, col("start")).alias("start"), col("end"))
    # Add an empty sentinel range past each key's extent to close its trailing gap.
    sentinel_range = struct(lit(_MAX_LONG).alias("start"), lit(None).alias("end"))
    starts = (
        ranges.select(*keys, "extent", inline(array(input_range, sentinel_range)))
        .filter(col("start").isNotNull())
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.max("extent").alias("extent"))
        .withColumn("_segment", shiftright("start", segment_bits))
    )
    segments = (
        starts.groupBy(*keys, "_segment")
        .agg(F.max("end").alias("end"), F.max("extent").alias("extent"))
        .select(
            *keys,
            "_segment",
            _max_preceding_end(keys, "_segment").alias("_reach_of_segments"),
            F.max("extent").over(Window.partitionBy(*keys)).alias("extent"),
        )
    )
    with_running_max = starts.select(
        *keys,
        "_segment",
        "start",
        _max_preceding_end([*keys, "_segment"], "start").alias("_reach"),
    )
    candidates = with_running_max.filter(
        col("_reach").isNull() | (col("_reach") < col("start"))
    )
    return (
        left_join_lookup(candidates, segments, [*keys, "_segment"], nulls_match=True)
        .select(
            *keys,
            greatest("_reach", "_reach_of_segments", lit(0))
            .cast("long")
            .alias("gap_start"),
            least("start", coalesce("extent", lit(0))).alias("gap_end"),
        )
        .filter(col("gap_start") < col("gap_end"))
    )


def _max_preceding_end(keys: Sequence[str], order_col: str) -> Column:
    return F.max("end").over(
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
