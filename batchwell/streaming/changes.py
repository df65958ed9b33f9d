"""Record-level change data capture between successive versions of an object, from a stream of uploads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    struct,
)

from batchwell.operators.csv_records import split_records
from batchwell.operators.joins import join_on
from batchwell.operators.running import with_running_extreme
from batchwell.scratch import materialize, release_materialized
from batchwell.sources.merge_rules import MergeRule
from batchwell.streaming.tables import StreamTable, run_stream

_UPLOAD_INDEX_SCHEMA = "put_id bigint, object_key string, micro_batch bigint"
_FIRST_ARRIVAL_RULE = MergeRule(
    ["put_id", "object_key"], {"micro_batch": "min(micro_batch)"}
)
_CHANGES_SCHEMA = (
    "put_id bigint, object_key string, previous_put_id bigint, micro_batch bigint, "
    "changes array<struct<record_text: string, copies_before: bigint, copies_after: bigint>>"
)
_LATEST_COMPARISON_RULE = MergeRule(
    keys=["put_id", "object_key"],
    columns={
        name: f"max_by({name}, micro_batch)"
        for name in ("previous_put_id", "micro_batch", "changes")
    },
    shown=["put_id", "object_key", "previous_put_id", "inline(changes)"],
)


def keep_object_changes(
    uploads: DataFrame, location: str, every: timedelta | None = None
) -> DataFrame:
    """Diff each upload against the previous version of its key, storing one row per record whose count changed.

    The first upload of a key inserts all of its records, and an empty upload deletes all records. An out-of-order
    upload is placed at its position in the version history, and the diff of the next version is recomputed. To
    support this, the content of every upload is retained in ``<location>/versions``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_table.add(batch_df, batch_id)
        new_uploads = versions_table.added_by(batch_id)
        index_table.add(new_uploads.withColumn("micro_batch", lit(batch_id)), batch_id)
        index_df = index_table.read()
        pairs = materialize(_get_affected_pairs(index_df, new_uploads))
        # Scan only the micro-batches that contain a version being compared.
        required_uploads = index_df.join(
            _explode_pair_sides(pairs).select(col("side").alias("put_id")),
            "put_id",
            "semi",
        )
        versions_df = versions_table.added_by(
            *(
                row[0]
                for row in required_uploads.select("micro_batch").distinct().collect()
            )
        )
        changes_table.add(
            _diff_pairs(pairs, versions_df).withColumn("micro_batch", lit(batch_id)),
            batch_id,
        )
        release_materialized(pairs)

    spark = uploads.sparkSession
    contents = uploads.select("put_id", "object_key", "csv_text")
    versions_table = StreamTable(spark, f"{location}/versions", contents.schema)
    index_table = StreamTable(
        spark, f"{location}/directory", _UPLOAD_INDEX_SCHEMA, merge=_FIRST_ARRIVAL_RULE
    )
    changes_table = StreamTable(
        spark, location, _CHANGES_SCHEMA, merge=_LATEST_COMPARISON_RULE
    )
    run_stream(contents, location, process_batch, every)
    return changes_table.read()


def _get_affected_pairs(index_df: DataFrame, new_uploads: DataFrame) -> DataFrame:
    """Pair each upload with its ``previous_put_id`` where either is new, without reading object contents."""
    upload_ids = join_on(
        index_df.select("put_id", "object_key"),
        new_uploads.select("object_key").distinct(),
        ["object_key"],
        "semi",
    )
    pairs = with_running_extreme(
        upload_ids, "object_key", "put_id", "previous_put_id", F.max, "put_id"
    )
    return (
        _explode_pair_sides(pairs)
        .join(new_uploads.select(col("put_id").alias("side")), "side", "semi")
        .drop("side")
        .distinct()
    )


def _explode_pair_sides(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, with the current or the previous upload id in ``side``."""
    return pairs.withColumn("side", explode(array("put_id", "previous_put_id")))


def _diff_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add a ``changes`` array to each pair. Its size is bounded by the combined record count of both versions."""
    records = split_records(
        _explode_pair_sides(pairs).join(
            contents.select(col("put_id").alias("side"), "csv_text"), "side"
        )
    )
    is_new = col("side") == col("put_id")
    changes_df = (
        records.groupBy("put_id", "record_text")
        .agg(
            count_if(~is_new).alias("copies_before"),
            count_if(is_new).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
        .groupBy("put_id")
        .agg(
            collect_list(struct("record_text", "copies_before", "copies_after")).alias(
                "changes"
            )
        )
    )
    return pairs.join(changes_df, "put_id", "left")
