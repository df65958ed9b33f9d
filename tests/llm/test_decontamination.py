import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from batchwell import scratch
from batchwell.llm import postings, queries
from batchwell.llm.decontamination import find_contamination
from batchwell.llm.postings import PostingsIndex
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    collect_rows,
    measure_shuffle_bytes,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_phrase_match(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end in range(start, min(len(words), start + len(phrase) + slop)):
            if words[end] == remaining[0]:
                remaining.pop(0)
            if not remaining:
                yield start, end + 1, end + 1 - start - len(phrase)
                break


def test_benchmark_overlap_matches_sliding_window_reference(
    spark, supplied, supplied_tables
):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in supplied("benchmark", "item_id", "text"):
        words = tokenize(text)
        for pos in range(len(words) - 9):
            item_ids_by_ngram[words[pos : pos + 10]].add(str(item_id))
    expected = []
    for doc_id, text in supplied("documents", "doc_id", "text"):
        words = tokenize(text)
        starts = [
            pos
            for pos in range(len(words))
            if words[pos : pos + 10] in item_ids_by_ngram
        ]
        matched_positions = {pos + offset for pos in starts for offset in range(10)}
        item_ids = sorted(
            {
                item
                for pos in starts
                for item in item_ids_by_ngram[words[pos : pos + 10]]
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, supplied_tables).drop("n_near_items"), expected
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_brute_force(documents, frame, tmp_path, slop):
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcdé", [9, 5, 3, 1, 1], k=rng.randint(0, 40)) for _ in range(60)
    ]
    phrases = [rng.choices("abcdéz", k=rng.randint(1, 5)) for _ in range(50)]
    docs_df = documents(enumerate(map(" ".join, tokenized_docs)))
    index = PostingsIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=300)
    phrases_df = frame(
        "phrase_id long, words array<string>",
        [*enumerate(phrases), (98, []), (99, None)],
    )
    expected = [
        (doc_id, phrase_id, *match)
        for doc_id, words in enumerate(tokenized_docs)
        for phrase_id, phrase in enumerate(phrases)
        for match in brute_force_phrase_match(words, phrase, slop)
    ]
    assert_rows(
        index.search(phrases_df, slop, words_per_pass=100).drop("segment", "doc_no"),
        expected,
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record the shuffle bytes of each DataFrame that a search materializes."""
    shuffle_bytes = []
    original_materialize = scratch.materialize

    def materialize_spy(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_materialize(df)

    for module in (scratch, postings):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return shuffle_bytes


@pytest.mark.parametrize("divided", [False, True])
def test_shuffles_only_segments_split_across_partitions(
    spark, documents, frame, configured, tmp_path, shuffled, divided
):
    rng = random.Random(0)
    index_path = tmp_path / "index"
    conf = {}
    texts = [" ".join([*rng.choices("ab", k=5000), "a b rare"]) for _ in range(41)]
    PostingsIndex.build(
        documents(enumerate(texts)).coalesce(1), str(index_path), segment_bytes=12_000
    )
    if divided:
        table = pq.read_table(index_path)
        index_path = tmp_path / "two_row_groups.parquet"
        pq.write_table(table, index_path, row_group_size=len(table) // 2)
        conf = {"spark.sql.files.maxPartitionBytes": index_path.stat().st_size // 2 + 1}
    phrases_df = frame("phrase_id long, words array<string>", [(1, ["a", "b", "rare"])])
    with configured(conf):
        matches_df = PostingsIndex(spark, str(index_path)).search(phrases_df)
    assert_rows(
        matches_df.select("doc_id", "start"), [(doc_id, 5000) for doc_id in range(41)]
    )
    assert shuffled and (
        0 < sum(shuffled) < 40_000 if divided else sum(shuffled) < 2_000
    )


@pytest.mark.parametrize(
    "order, settings", [("segment", {}), ("segment", LARGE_DATA_CONF), ("term", {})]
)
def test_split_segments_return_each_match_exactly_once(
    spark, documents, frame, configured, tmp_path, order, settings
):
    rng = random.Random(0)
    rows = [
        (i % 25 or None, " ".join(rng.choices("abcdefgh", k=30))) for i in range(60)
    ]
    rows += [*rows[:5], (70, None), (71, ""), (None, None)]
    phrases = [
        (i or None, rng.choices("abcdefgh", k=rng.randint(1, 3))) for i in range(20)
    ]
    PostingsIndex.build(documents(rows), str(tmp_path / "index"), segment_bytes=300)
    index_path = str(tmp_path / "small_row_groups.parquet")
    pq.write_table(
        pq.read_table(tmp_path / "index").sort_by(order), index_path, row_group_size=13
    )
    expected = [
        (doc_id, phrase_id, *match)
        for doc_id, text in rows
        for phrase_id, phrase in phrases
        for match in brute_force_phrase_match(tokenize(text), phrase, 1)
    ]
    with configured({**settings, "spark.sql.files.maxPartitionBytes": "3k"}):
        segment_partitions = collect_rows(
            spark.read.parquet(index_path)
            .selectExpr("segment", "spark_partition_id()")
            .distinct()
        )
        matches_df = PostingsIndex(spark, index_path).search(
            frame("phrase_id long, words array<string>", phrases), 1
        )
    assert len(segment_partitions) > len(dict(segment_partitions))
    assert_rows(matches_df.drop("segment", "doc_no"), expected)


def test_find_contamination_handles_edge_case_rows(documents, cluttered):
    items = [
        (10, "one two three four five"),
        (9, "Two, three; FOUR"),
        (9, "tiny é"),
        (1, None),
        (2, "?!"),
    ]
    benchmark_df = cluttered(
        "item_id long, text string", [*items, (None, "no id"), (3, "la la la")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "x ONE two-three four x three four five"),
        (4, "Tiny é"),
        (4, "Tiny é"),
    ]
    rows += [
        (5, "tiny É"),
        (None, "no id"),
        (6, "one two and three"),
        (7, "x " * 300_000 + "la " * 1000),
    ]
    expected = [
        (1, 0, 0, False, [], [], []),
        (2, 0, 0, False, [], [], []),
        (3, 9, 7, True, [(1, 5), (6, 9)], ["10", "9"], ["10", "9"]),
        *[(4, 2, 2, True, [(0, 2)], ["9"], ["9"])] * 2,
        (5, 2, 0, False, [], [], []),
        (None, 2, 2, True, [(0, 2)], [], []),
        (6, 4, 0, False, [], [], ["10"]),
        (7, 301_000, 1000, True, [(300_000, 301_000)], ["3"], ["3"]),
    ]
    assert_rows(find_contamination(documents(rows), benchmark_df, window=3), expected)


def test_find_contamination_handles_empty_inputs(documents, frame):
    ddl = "item_id long, text string"
    assert_rows(find_contamination(documents([]), frame(ddl, [(1, "a b")])), [])
    assert_rows(
        find_contamination(documents([(1, "a b")]), frame(ddl, [])),
        [(1, 2, 0, False, [], [], [])],
    )
