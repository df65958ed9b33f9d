"""Sketch-based aggregations whose memory use does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from batchwell.scratch import materialize

# 2**14 registers: 16 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_hll_sketches(
    df: DataFrame, keys: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of the distinct values for each key."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(value_col, _REGISTER_BITS).alias("sketch"),
    )


def merge_hll_sketches(
    sketches: DataFrame, keys: Sequence[Column | str], estimate_col: str
) -> DataFrame:
    """Roll up the output of :func:`build_hll_sketches` to coarser keys and estimate the distinct counts."""
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(estimate_col),
    )


def build_approx_quantile_aggs(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build named approximate quantile aggregates, accurate in rank to within ``rank_error`` times the group size."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def find_heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the non-null keys that account for at least ``share`` of the rows, with ``rows`` and ``total_rows``.

    The first pass keeps ``2 / share`` counters per task, which retains every heavy hitter (Misra and Gries, 1982).
    The second pass counts only those candidates, so the result is exact while memory and shuffle stay bounded.
    """
    non_null_keys = df.select(key).filter(col(key).isNotNull())
    frequent_items = non_null_keys.freqItems([key], share / 2)
    # Safe to broadcast: at most 2 / share rows, regardless of input size.
    candidates = broadcast(
        frequent_items.select(explode(frequent_items.columns[0]).alias("_candidate"))
    )
    joined = non_null_keys.join(candidates, col(key) == col("_candidate"), "left")
    counts = materialize(
        joined.groupBy(col("_candidate").alias(key)).agg(count("*").alias("rows"))
    )
    return counts.withColumn("total_rows", counts.agg(F.sum("rows")).scalar()).filter(
        col(key).isNotNull() & (col("rows") * (1 / share) >= col("total_rows"))
    )
