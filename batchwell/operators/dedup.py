"""Deduplicate rows or select the latest rows per key. Null keys compare as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
)

from batchwell.operators.joins import join_on
from batchwell.scratch import materialize

CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits below 1,000 Spark applies the limit in every input partition before the shuffle, so a hot key shuffles
    at most that many rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Return the first row per key by ``order_by``, which defaults to the non-key columns ascending, nulls last."""
    order_by = order_by or [
        col(name).asc_nulls_last() for name in rows.columns if name not in keys
    ]
    return (
        top_n_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")
        if order_by
        else rows.distinct()
    )


def dedup_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    descending: bool = False,
) -> DataFrame:
    """Deduplicate by key in a single aggregation, adding each key's row count as ``copies``.

    Keeps the first row when sorted by ``order_by`` and then by the non-key columns, with nulls last.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    nulls_last, first_by = (isnotnull, max_by) if descending else (isnull, min_by)
    sort_key = struct(
        *(
            part
            for column in (*order_by, *value_cols)
            for part in (nulls_last(column), column)
        )
    )
    deduped = rows.groupBy(*keys).agg(
        first_by(struct(*value_cols), sort_key).alias("_first"),
        count("*").alias("copies"),
    )
    return deduped.select(*keys, "_first.*", "copies").select(*rows.columns, "copies")


def drop_superseded(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep the row with the highest ``version_col`` per key. Versions must be unique across the table.

    Superseded versions are computed from the key and version columns alone and materialized, so Spark knows their size
    when it plans the join. Large columns are then never sorted, and are shuffled only if very many rows are superseded.
    """
    latest_versions = rows.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    superseded_versions = materialize(
        rows.select(version_col).join(latest_versions, version_col, "anti")
    )
    return rows.join(superseded_versions, version_col, "anti").select(*rows.columns)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing strings exactly. Can be passed directly to ``Table.rewrite``."""
    return rows.distinct()


def distinct_with_counts(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count as ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def distinct_by_collation(
    rows: DataFrame, spelled: str, collation: str = CASE_ACCENT_INSENSITIVE_COLLATION
) -> DataFrame:
    """Deduplicate rows, comparing strings by ``collation`` and keeping each string column's minimum value per group.

    ``copies`` is the group's row count and ``spellings`` its number of distinct raw values in column ``spelled``. Exact
    duplicates are merged first, so the expensive collation comparison runs once per variant.
    """
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    keys = [
        (
            collate(name, collation).alias(f"_folded_{name}")
            if name in string_cols
            else name
        )
        for name in rows.columns
    ]
    return (
        distinct_with_counts(rows)
        .groupBy(*keys)
        .agg(
            *(F.min(name).alias(name) for name in string_cols),
            F.sum("copies").alias("copies"),
            count_distinct(spelled).alias("spellings"),
        )
        .select(*rows.columns, "copies", "spellings")
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return all rows with the latest ``time_col`` for their key, excluding rows where it is null.

    Any number of rows can tie, so this joins to the per-key maximum instead of ranking each key in a single task.
    """
    timestamped = rows.filter(col(time_col).isNotNull())
    latest_times = timestamped.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return join_on(
        timestamped, latest_times, [*keys, time_col], "semi", nulls_match=True
    )
