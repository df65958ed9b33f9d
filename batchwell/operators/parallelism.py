"""Partition workloads whose compute cost Spark cannot estimate from their size in bytes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64


def bin_pack_groups(
    df: DataFrame, keys: Sequence[str], total_rows: int, rows_per_task: int
) -> GroupedData:
    """Hash groups that are known to be small into bins of about ``rows_per_task`` rows, with one task per bin.

    A vectorised function can then process thousands of groups per call, avoiding per-group call overhead.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / rows_per_task),
    )
    binned_df = df.withColumn(
        "_bin", pmod(xxhash64(*keys), lit(num_partitions)).cast("int")
    )
    return binned_df.repartitionById(num_partitions, "_bin").groupBy("_bin")
