"""Helpers for selecting, renaming and adding columns, and null-safe filters."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from batchwell.functions.times import instant


def resolve_columns(
    available: Sequence[str], requested: Sequence[str] | None
) -> list[str]:
    """Return the requested column names, or all available names if none are requested. Names must match exactly."""
    unknown = [name for name in requested or () if name not in available]
    if unknown:
        raise ValueError(f"unknown columns {unknown}; there are {list(available)}")
    return list(requested or available)


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select the given columns, or all columns if none are specified."""
    return df.select(*(f"`{name}`" for name in resolve_columns(df.columns, columns)))


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns using a mapping from old name to new name."""
    return select_columns(df, list(column_mapping)).toDF(*column_mapping.values())


def add_run_metadata(
    df: DataFrame, logical_date: datetime, **constants: Any
) -> DataFrame:
    """Add the run's ``logical_date`` and any other constants as literal columns."""
    literal_cols = {name: lit(value) for name, value in constants.items()}
    return df.withColumns({"logical_date": instant(logical_date), **literal_cols})


def filter_by_values(df: DataFrame, column: str, values: Collection[Any]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``. Nulls are kept only if ``values`` contains ``None``."""
    in_values = col(column).isin([value for value in values if value is not None])
    return df.filter(in_values | col(column).isNull() if None in values else in_values)


def exclude_values(df: DataFrame, column: str, values: Collection[Any]) -> DataFrame:
    """Keep exactly the rows that :func:`filter_by_values` drops. A plain ``NOT IN`` would always drop nulls."""
    not_in_values = ~col(column).isin([value for value in values if value is not None])
    return df.filter(
        not_in_values & col(column).isNotNull()
        if None in values
        else not_in_values | col(column).isNull()
    )


def in_range(value: Column, bounds: tuple[int, int]) -> Column:
    """Return whether ``value`` is within the inclusive ``bounds``, or false if it is null."""
    return value.isNotNull() & value.between(*bounds)
