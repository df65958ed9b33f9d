"""Object store inventory and schema drift detection across the files of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    max_by,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from batchwell.functions.csv_text import count_records
from batchwell.operators import csv_records
from batchwell.operators.dedup import drop_superseded
from batchwell.operators.joins import left_join_lookup
from batchwell.operators.screening import REJECT_REASON
from batchwell.scratch import materialize

# Column types ordered from narrowest to widest; a column is inferred as the widest type among its values.
_TYPES = ("integer", "decimal", "text")


def list_latest_objects(uploads: DataFrame) -> DataFrame:
    """Return each object key's upload count, and the timestamp, size and record count of its latest upload.

    Sizes and record counts are computed before the aggregation, so file contents are never shuffled.
    """
    size_bytes = octet_length("csv_text").cast("long")
    record_count = count_records(col("csv_text"))
    metadata = struct(
        "dataset",
        "landed_at",
        size_bytes.alias("size_bytes"),
        record_count.alias("records"),
    )
    return (
        uploads.select("object_key", "put_id", metadata.alias("upload"))
        .groupBy("object_key")
        .agg(count("*").alias("uploads"), max_by("upload", "put_id").alias("latest"))
        .select(
            "object_key",
            "latest.dataset",
            "uploads",
            "latest.landed_at",
            "latest.size_bytes",
            "latest.records",
        )
    )


def detect_schema_drift(uploads: DataFrame) -> DataFrame:
    """Report each dataset column's inferred type, and how many objects have it, lack it or use a different type."""
    latest_objects = drop_superseded(
        uploads, ["dataset", "object_key"], "put_id"
    ).filter(col("csv_text") != "")
    column_types = _infer_column_types(
        latest_objects.select("dataset", "put_id", "csv_text")
    )
    type_counts = materialize(
        column_types.groupBy("dataset", "column_name", "type").count()
    )
    object_counts = type_counts.filter(col("column_name").isNull()).select(
        "dataset", col("count").alias("objects")
    )
    typed_object_count = F.sum(when(col("type").isNotNull(), col("count")))
    column_stats = (
        type_counts.filter(col("column_name").isNotNull())
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("count").alias("objects_with"),
            get(lit(list(_TYPES)), F.max("type")).alias("inferred_type"),
            coalesce(typed_object_count - max_by("count", "type"), lit(0)).alias(
                "objects_differing"
            ),
        )
    )
    missing_count = (col("objects") - col("objects_with")).alias("objects_without")
    return left_join_lookup(column_stats, object_counts, ["dataset"]).select(
        "dataset",
        "column_name",
        "objects_with",
        missing_count,
        "inferred_type",
        "objects_differing",
    )


def _infer_column_types(objects: DataFrame) -> DataFrame:
    """Infer the type of each object's named columns as an index into ``_TYPES``, or null if a column has no values.

    Each object also gets a sentinel row with a null column name, which is used to count objects.
    """
    with_headers = csv_records.with_header(objects)
    column_name = col("column_name")
    value = col("value")
    distinct_names = array_distinct(array_remove(coalesce("header", array()), ""))
    names_with_sentinel = array_append(distinct_names, lit(None).cast("string"))
    header_columns = with_headers.withColumn(
        "column_name", explode(names_with_sentinel)
    ).select(
        "dataset",
        "put_id",
        column_name,
        (array_position("header", column_name) - 1).cast("int").alias("place"),
    )
    type_index = when(
        value.rlike(r"\A-?\d++(?:\.\d++)?\z"), value.contains(".").cast("int")
    ).when(value != "", 2)
    types_by_position = (
        csv_records.split_fields(
            csv_records.split_records(with_headers), size("header")
        )
        .filter(isnull(REJECT_REASON))
        .select("put_id", posexplode("fields").alias("place", "value"))
        .groupBy("put_id", "place")
        .agg(F.max(type_index).alias("type"))
    )
    return left_join_lookup(header_columns, types_by_position, ["put_id", "place"])
