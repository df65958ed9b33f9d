"""Apply user-defined functions to rows, array elements and batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwell.functions.evaluation import evaluate_once
from batchwell.functions.nested import ColumnTransform, exact_sum, map_elements

BatchStep = Callable[[Any, int], Any]


def map_rows(
    df: DataFrame,
    input_col: str,
    output_col: str,
    func: Callable[..., Column],
    **kwargs: Any,
) -> DataFrame:
    """Add ``func(input_col, **kwargs)`` as column ``output_col``.

    Keyword arguments are passed as literal columns, so ``func`` may be a column expression or a pandas UDF.
    """
    return df.withColumn(
        output_col,
        func(col(input_col), **{name: lit(value) for name, value in kwargs.items()}),
    )


def sum_mapped_elements(
    df: DataFrame, input_col: str, steps: Sequence[ColumnTransform]
) -> DataFrame:
    """Apply ``steps`` to each element of an array column and sum the results, which must be integers or null.

    Adds ``mapped``, the count of non-null results per array, and ``total``, their sum. Both are 0 if there are none.
    """
    results_df = df.withColumn(
        "_results", array_compact(map_elements(col(input_col), steps))
    )
    mapped_count = coalesce(array_size("_results"), lit(0)).cast("long")
    return results_df.withColumns(
        {"mapped": mapped_count, "total": exact_sum(col("_results"))}
    ).drop("_results")


def explode_with_index(
    df: DataFrame, input_col: str, to_array: Callable[[Column], Column]
) -> DataFrame:
    """Explode ``to_array(input_col)`` into one row per ``element`` and drop ``input_col``.

    Adds the zero-based ``map_index`` and the array size as ``list_length``. Null and empty arrays produce no rows.
    """
    array_df = df.withColumn("_list", evaluate_once(to_array(col(input_col)))).drop(
        input_col
    )
    with_length_df = array_df.withColumn("list_length", size("_list"))
    return with_length_df.select(
        "*", posexplode("_list").alias("map_index", "element")
    ).drop("_list")


def select_elements_by_index(
    df: DataFrame, input_col: str, reader_indexes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Replace an array column with one ``element`` row per ``reader`` and requested ``map_index``.

    Out-of-range indexes produce no rows. The arrays are not exploded, so their length does not matter.
    """
    pairs = [
        (reader, index)
        for reader, indexes in reader_indexes.items()
        for index in sorted(set(indexes))
    ]
    if any(index < 0 for _, index in pairs):
        raise ValueError("indexes must not be negative")
    requests = array(*(struct(lit(reader), lit(index)) for reader, index in pairs))
    return (
        df.select(
            "*", inline(requests.cast("array<struct<reader: string, map_index: int>>"))
        )
        .where(col("map_index") < size(input_col))
        .withColumn("element", get(input_col, col("map_index")))
        .drop(input_col)
    )


def map_batches(
    batched_df: DataFrame, steps: Sequence[BatchStep], schema: StructType | str
) -> DataFrame:
    """Pass each batch through a chain of ``step(value, batch_id)``, and keep the columns of ``schema``.

    The first step gets the batch as a pandas frame, each later step the result of the one before, and the last
    returns a frame. Fix a step's other arguments with ``functools.partial``.

    A batch is the rows of one ``batch_id``, as cut by ``positions.assign_batches``, so the batch size bounds the
    memory of a call. Frames are backed by Arrow, which keeps 64-bit integers exact beside nulls.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run_steps(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        value = batch.to_pandas(types_mapper=pd.ArrowDtype)
        for step in steps:
            value = step(value, key[0].as_py())
        return pa.Table.from_pandas(
            value, arrow_schema, preserve_index=False, nthreads=1
        )

    return batched_df.groupBy("batch_id").applyInArrow(run_steps, schema)
