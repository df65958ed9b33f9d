import hashlib
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from batchwell.llm import queries
from batchwell.llm.digest_index import DigestIndex
from batchwell.registry import get_expected_sql
from tests.support import assert_rows, list_data_files, get_final_plan, collect_rows


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_matches_reference_sql(spark, supplied_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{supplied_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_expected_sql(queries.exact_duplicates)).fetchall()
    assert_rows(queries.exact_duplicates(spark, supplied_tables), expected)


def test_deduplication_keeps_longest_text_then_lowest_id(spark, documents, tmp_path):
    long_text = "word " * 400_000
    rows = [
        (5, "ab"),
        (7, "a\t\x0bb"),
        (6, "a b\n"),
        (8, "a\xa0b"),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    rows += [(9, long_text), (9, long_text), (None, "c"), (4, "c"), (None, "d")]
    expected = [(5, 6, 3, False), (7, 6, 3, False), (6, 6, 3, True), (8, 8, 1, True)]
    expected += [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (9, 9, 2, True),
        (9, 9, 2, False),
    ]
    expected += [(None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)]
    digests = [sha256_hex(re.sub("[ \t-\r]", "", text or "")) for _, text in rows]
    result_df = DigestIndex(spark, str(tmp_path)).add(documents(rows))
    assert_rows(result_df, [(*row, digest) for row, digest in zip(expected, digests)])


def test_adding_batches_is_incremental_and_idempotent(spark, documents, tmp_path):
    index_path = str(tmp_path / "it's an index")
    assert_rows(DigestIndex(spark, index_path, buckets=3).add(documents([])), [])
    DigestIndex(spark, index_path).add(
        documents((doc_id, f"text {doc_id}") for doc_id in range(40))
    )
    for _ in range(2):
        result_df = DigestIndex(spark, index_path).add(
            documents([(100, "text   7"), (101, "new"), (102, "new")])
        )
        assert_rows(
            result_df.drop("text_sha256"),
            [(100, 7, 1, False), (101, 101, 2, True), (102, 101, 2, False)],
        )
    assert_rows(
        DigestIndex(spark, index_path).entries().select("keep_id"),
        [(n,) for n in [*range(40), 101]],
    )
    for path in list_data_files(index_path, ".parquet"):
        digests = pq.read_table(path)["digest"].to_pylist()
        assert digests == sorted(digests) and re.search(r"_0000[0-2]\.", path.name)
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, index_path, buckets=4)


def test_compaction_writes_one_file_per_bucket_and_preserves_results(
    spark, documents, tmp_path
):
    index = DigestIndex(spark, f"{tmp_path}/grown", buckets=2)
    for start_id in (0, 30):
        index.add(
            documents(
                (doc_id, f"text {doc_id}") for doc_id in range(start_id, start_id + 30)
            )
        )
    for _ in range(2):
        compacted_index = index.compact_into(f"{tmp_path}/compacted", buckets=3)
    assert [
        len(list_data_files(tmp_path / name, ".parquet"))
        for name in ("grown", "compacted")
    ] == [4, 3]
    assert_rows(compacted_index.entries(), collect_rows(index.entries()))
    result_df = compacted_index.add(
        documents([(100, "text 7"), (101, "text 47"), (102, "new")])
    )
    assert_rows(
        result_df.select("doc_id", "keep_id"), [(100, 7), (101, 47), (102, 102)]
    )


def test_bucketed_anti_join_does_not_shuffle_index(spark, documents, frame, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(documents([(1, "known")]))
    with index.as_table() as table_name:
        plan = get_final_plan(
            index.unseen(frame("digest binary", [(b"other",)]), table_name)
        )
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert not spark.catalog.tableExists(table_name)
