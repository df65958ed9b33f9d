"""Tests that queries tolerate lost shuffle files, disabled broadcast joins and skew caused by duplicates."""

import pytest
from pyspark.sql.functions import col, sha1, when, xxhash64

from batchwell.llm import queries
from batchwell.llm.digest_index import DigestIndex
from batchwell.llm.simhash import find_near_duplicate_groups
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    get_final_plan,
    losing_shuffle_output,
    collect_rows,
)


@pytest.mark.parametrize(
    "query",
    [queries.archived_captures, queries.exact_duplicates, queries.near_duplicates],
)
def test_query_recovers_from_lost_shuffle_output(
    spark, configured, supplied_tables, query
):
    expected = collect_rows(query(spark, supplied_tables))
    with configured(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), losing_shuffle_output(spark, every_seconds=1.5):
        assert_rows(query(spark, supplied_tables), expected)


def test_deduplication_uses_skew_join_when_a_third_of_rows_are_duplicates(
    spark, configured, tmp_path
):
    text = when(col("id") % 3 == 0, "copy").otherwise(sha1(col("id").cast("string")))
    docs_df = spark.range(30_000, numPartitions=8).select(
        xxhash64("id").alias("doc_id"), text.alias("text")
    )
    with configured(
        {**LARGE_DATA_CONF, "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    ):
        exact_df = DigestIndex(spark, str(tmp_path)).add(docs_df)
        near_df = find_near_duplicate_groups(docs_df)
        assert "skew=true" in get_final_plan(
            exact_df
        ) and "skew=true" in get_final_plan(near_df)
    assert (
        exact_df.filter("kept").count()
        == near_df.filter("doc_id = component_id").count()
        == 20_001
    )
