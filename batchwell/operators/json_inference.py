"""Schema inference for JSON records with no declared schema. Types are inferred from all values, without sampling."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    lit,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructType

from batchwell.functions.json_values import JsonAccessor

MAX_COLUMNS = 10_000
# Maps each inferred type to its Spark type. Values of mixed or nested types are stored as JSON strings.
SPARK_TYPES = {
    "integer": "bigint",
    "decimal": "double",
    "boolean": "boolean",
    "text": "string",
    "json": "string",
}


class InferredColumn(NamedTuple):
    """The column ``name`` and type inferred for a JSON ``key``."""

    name: str
    key: str
    inferred_type: str


def infer_json_columns(
    records: DataFrame, record_col: str, taken: Collection[str] = ()
) -> list[InferredColumn]:
    """Infer a column with the narrowest lossless type for each key of the map column ``record_col``, in key order.

    A key that is always null is inferred as text. Column names are sanitized keys, with a numeric suffix if they would
    collide case-insensitively with another column or a name in ``taken``. Raises ``ValueError`` if there are more
    than ``MAX_COLUMNS`` distinct keys.
    """
    variant_type = schema_of_variant("value")
    value_type = (
        when(variant_type == "BIGINT", "integer")
        .when(
            (variant_type == "DOUBLE") | variant_type.startswith("DECIMAL"), "decimal"
        )
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "text")
        .when(variant_type != "VOID", "json")
    )
    key_types = (
        records.select(explode(record_col))
        .groupBy("key")
        .agg(collect_set(value_type))
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(key_types) > MAX_COLUMNS:
        raise ValueError(
            f"the records have over {MAX_COLUMNS} different keys, which are data rather than columns"
        )
    used_names = {name.lower() for name in taken}
    columns = []
    for key, observed_types in sorted(key_types):
        base_name = re.sub("[^0-9A-Za-z_]", "_", key) or "_"
        name = next(
            name
            for n in count(1)
            if (name := base_name if n == 1 else f"{base_name}_{n}").lower()
            not in used_names
        )
        used_names.add(name.lower())
        columns.append(
            InferredColumn(name, key, _resolve_common_type(set(observed_types)))
        )
    return columns


def extract_typed_columns(
    record: Column, columns: Sequence[InferredColumn]
) -> list[Column]:
    """Extract typed columns from a record. Each has its key and inferred type as metadata, which Parquet preserves."""

    def extract_value(column: InferredColumn) -> Column:
        value = JsonAccessor(record[column.key])
        if column.inferred_type == "text":
            return value.text()
        return value.spelling().cast(SPARK_TYPES[column.inferred_type])

    return [
        extract_value(c).alias(
            c.name, metadata={"key": c.key, "inferred_type": c.inferred_type}
        )
        for c in columns
    ]


def get_inferred_columns(schema: StructType) -> list[InferredColumn]:
    """Return the inferred columns from the schema of a table built with :func:`extract_typed_columns`."""
    return [
        InferredColumn(field.name, **field.metadata)
        for field in schema
        if "inferred_type" in field.metadata
    ]


def unpivot_inferred_columns(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null value: ``id_cols``, ``column_name``, ``inferred_type`` and ``<type>_value``."""
    value_fields_ddl = ", ".join(
        f"{name}_value: {spark_type}" for name, spark_type in SPARK_TYPES.items()
    )

    def build_entry(column: InferredColumn) -> Column:
        value_cols = (
            col(column.name) if name == column.inferred_type else lit(None)
            for name in SPARK_TYPES
        )
        entry = when(
            isnotnull(column.name),
            struct(lit(column.key), lit(column.inferred_type), *value_cols),
        )
        return entry.cast(entry_type)

    entry_type = (
        f"struct<column_name: string, inferred_type: string, {value_fields_ddl}>"
    )
    entries = array(*map(build_entry, get_inferred_columns(df.schema))).cast(
        f"array<{entry_type}>"
    )
    return df.select(*id_cols, inline(entries)).filter(isnotnull("column_name"))


def _resolve_common_type(observed_types: set[str]) -> str:
    if observed_types == {"integer", "decimal"}:
        return "decimal"
    return "json" if len(observed_types) > 1 else min(observed_types, default="text")
