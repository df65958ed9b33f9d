"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row per distinct text seen so far. Each batch is
reduced to one candidate per digest, and a sort-merge anti-join finds the new candidates to append. Neither the index
nor the document text is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from batchwell.folders import StoragePath
from batchwell.llm.texts import text_or_empty
from batchwell.operators.joins import left_join_lookup
from batchwell.scratch import materialize, release_materialized

_ENTRY_SCHEMA = "digest binary, keep_id bigint"
_LAYOUT_PREFIX = "buckets-"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text with spaces, tabs and line breaks removed."""
    return unhex(sha2(regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256))


class DigestIndex:
    """A digest index stored at ``location``. Supports only one writer at a time.

    The bucket count is fixed when the index is created and defaults to the session's number of shuffle partitions.
    Allow one bucket per few million texts, and use :meth:`compact_into` to increase the count as the index grows.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        root = StoragePath(spark, location)
        existing_bucket_counts = [
            int(name.removeprefix(_LAYOUT_PREFIX))
            for name in root.names()
            if name.startswith(_LAYOUT_PREFIX)
        ]
        if existing_bucket_counts and buckets not in (None, *existing_bucket_counts):
            raise ValueError(
                f"the index at {location} has {existing_bucket_counts[0]} buckets, not {buckets}"
            )
        self.buckets = (
            existing_bucket_counts[0]
            if existing_bucket_counts
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._folder = root.child(f"{_LAYOUT_PREFIX}{self.buckets}")
        self._spark = spark
        if not existing_bucket_counts:
            self._folder.touch("_CREATED")

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every indexed text."""
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._folder.path)

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Add a batch of documents (``doc_id``, ``text``) and return the deduplication result for each row.

        An already indexed text retains its original document. Among new duplicates, the row with the most code points
        is kept, with ties broken by lowest id, nulls last. At most one of several identical rows is marked ``kept``.
        Null text is treated as empty. The other output columns are ``doc_id``, ``keep_id``, ``text_sha256`` and
        ``group_size``, the number of rows in this batch with the same digest. Adding a batch is idempotent, even after
        a partial failure: a rerun gives the same results and leaves one entry per digest. An empty batch is a no-op.
        """
        text = text_or_empty("text")
        hashed_df = materialize(
            docs_df.select(
                col("doc_id").cast("long").alias("doc_id"),
                text_digest(text).alias("digest"),
                length(text).alias("length"),
                monotonically_increasing_id().alias("row_no"),
            )
        )
        sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "row_no")
        groups_df = hashed_df.groupBy("digest").agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        candidates_df = materialize(
            groups_df.select("digest", "best.doc_id", "best.row_no", "group_size")
        )
        with self.as_table() as table_name:
            self.unseen(candidates_df, table_name).select(
                "digest", "doc_id"
            ).write.insertInto(table_name)
            matched_df = self._by_bucket(candidates_df).join(
                self._spark.table(table_name), "digest"
            )
            kept_row = when(col("doc_id").eqNullSafe(col("keep_id")), col("row_no"))
            results_df = materialize(
                matched_df.select(
                    "digest", "keep_id", "group_size", kept_row.alias("kept_row")
                )
            )
        release_materialized(candidates_df)
        return left_join_lookup(hashed_df, results_df, ["digest"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            col("row_no").eqNullSafe(col("kept_row")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def compact_into(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new location, compacting the per-batch files into one sorted file per bucket.

        The source index is unchanged. A rerun, even after a partial failure, copies only the missing entries.
        """
        compacted_index = DigestIndex(self._spark, location, buckets or self.buckets)
        with compacted_index.as_table() as table_name:
            compacted_index.unseen(self.entries(), table_name).write.insertInto(
                table_name
            )
        return compacted_index

    def unseen(self, candidates_df: DataFrame, table_name: str) -> DataFrame:
        """Return the candidates (one per ``digest``) not yet indexed. ``table_name`` comes from :meth:`as_table`."""
        return self._by_bucket(candidates_df).join(
            self._spark.table(table_name), "digest", "anti"
        )

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table, since Spark reads bucketing only from the catalog."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._folder.qualified_path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket so that the join needs no further shuffle and an append writes one file per bucket."""
        return df.repartition(self.buckets, "digest").hint("merge")
