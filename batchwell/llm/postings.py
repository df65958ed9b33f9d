"""A positional inverted index over a corpus, with phrase and proximity search.

The corpus is indexed in segments, each a few megabytes of whole documents. Each index row holds the posting list of
one term in one segment, so the build needs no shuffle and posting lists stay short even for the most frequent terms.
A search fetches only the posting lists of the query terms. Within each segment it starts from a phrase's rarest term
and intersects its positions with the other lists, rarest first, shifting each by its term's offset in the phrase.

A segment's rows are stored contiguously, so the task that reads them can search them locally. A segment spans tasks
only when Spark splits a large file, and only the posting lists of those segments are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, starmap
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwell.llm.texts import (
    NON_ASCII,
    TEXT_BATCH_BYTES,
    TokenizedBatch,
    slice_by_size,
    limit_arrow_batch_size,
    lower_ascii,
    indices_within_groups,
    sizes_to_offsets,
    split_words,
    slice_texts_by_bytes,
    select_key_and_text,
)
from batchwell.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

PHRASE_WORDS_PER_PASS = 2_000_000

_ALPHABET = (ascii_lowercase + digits).encode() + NON_ASCII
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel term that can never be a word. Its row stores the offsets and IDs of the segment's documents.
_DOC_LIST_TERM = ""
_POSTING_COLUMNS = "term string, positions array<int>, doc_ids array<long>"
_INDEX_SCHEMA = f"segment long, {_POSTING_COLUMNS}"
_MATCH_SCHEMA = "segment long, doc_no int, doc_id long, phrase_id long, start long, end long, gaps long"
# Parquet v2 data pages delta-encode ascending integers and sorted strings.
_COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_CANDIDATE_BATCH_SIZE = 500_000
_POSITION_BITS = 32


def tokenize_for_index(text: Column) -> Column:
    """Tokenize text as the index does: into runs of digits, lowercased ASCII letters and non-ASCII characters."""
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0)


class PostingsIndex:
    """An inverted index stored at ``location``. Documents are uniquely identified by ``segment`` and ``doc_no``."""

    def __init__(self, spark: SparkSession, location: str):
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(location)

    @classmethod
    def build(
        cls, docs: DataFrame, location: str, segment_bytes: int = TEXT_BATCH_BYTES
    ) -> PostingsIndex:
        """Build an index from the ``doc_id`` and ``text`` columns and write it to a new location.

        Every row is indexed as a document, even if its ID is null or duplicated. Null text has no words.
        """
        postings = select_key_and_text(docs, "doc_id", "long").mapInArrow(
            partial(_index_partition, segment_bytes), _INDEX_SCHEMA
        )
        postings.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(location)
        return cls(docs.sparkSession, location)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``doc_no``, ``doc_id`` and ``n_words`` for every indexed document."""
        offsets = col("positions")
        doc_structs = transform(
            "doc_ids",
            lambda doc_id, i: struct(
                i.alias("doc_no"),
                doc_id.alias("doc_id"),
                (offsets[i + 1] - offsets[i]).cast("long").alias("n_words"),
            ),
        )
        return self._rows.where(col("term") == _DOC_LIST_TERM).select(
            "segment", inline(doc_structs)
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        words_per_pass: int = PHRASE_WORDS_PER_PASS,
    ) -> DataFrame:
        """Find in-order occurrences of each phrase's ``words``, allowing at most ``slop`` intervening words.

        Returns the document, ``phrase_id``, and the nearest exclusive ``end`` for each ``start``, as word offsets.
        ``gaps`` counts the intervening words, so 0 is an exact match. Empty phrases match nothing. Phrases are
        broadcast in blocks of about ``words_per_pass`` words, and the index is scanned once per block.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        non_empty_phrases = phrases.select(
            col("phrase_id").cast("long").alias("phrase_id"), "words"
        ).where(size("words") > 0)
        materialized, metrics = materialize_with_metrics(
            non_empty_phrases, words=F.sum(size("words"))
        )
        num_passes = max(1, math.ceil((metrics["words"] or 0) / words_per_pass))
        block_id = pmod(xxhash64("phrase_id", "words"), lit(num_passes))
        block_matches = [
            self._search_block(materialized.where(block_id == i), slop)
            for i in range(num_passes)
        ]
        release_materialized(materialized)
        return reduce(DataFrame.unionByName, block_matches)

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        table = phrases.toArrow()
        encoded = (
            pc.list_flatten(table["words"])
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        offsets = sizes_to_offsets(pc.list_value_length(table["words"]).to_numpy())
        block = (
            table["phrase_id"].combine_chunks(),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
        )
        broadcast_block = spark.sparkContext.broadcast(block)
        terms = phrases.select(
            explode(array_append("words", _DOC_LIST_TERM)).alias("term")
        ).distinct()
        reads_to_end = expr(
            "_metadata.file_block_start + _metadata.file_block_length = _metadata.file_size"
        )
        postings = self._rows.withColumn("reads_to_end", reads_to_end).join(
            broadcast(terms), "term", "semi"
        )
        matches = _search_fetched_postings(postings, broadcast_block, slop)
        broadcast_block.unpersist()
        return matches


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        batch[doc_slice]
        for batch in batches
        for doc_slice in slice_texts_by_bytes(batch["text"], segment_bytes)
    )
    return starmap(
        _build_segment_postings,
        enumerate(segments, TaskContext.get().partitionId() << 32),
    )


def _build_segment_postings(segment: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, codes, doc_offsets = split_words(docs["text"], _ALPHABET)
    sort_order = pc.sort_indices(vocabulary).to_numpy()
    term_ranks = np.argsort(sort_order)[codes]
    positions = (
        np.sort(_keys(term_ranks, np.arange(len(term_ranks))))
        & (1 << _POSITION_BITS) - 1
    )
    sizes = np.concatenate(
        [[len(doc_offsets)], np.bincount(term_ranks, minlength=len(sort_order))]
    )
    doc_ids = pa.ListArray.from_arrays([0, docs.num_rows], docs["doc_id"])
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment),
            "term": pa.concat_arrays(
                [pa.array([_DOC_LIST_TERM]), vocabulary.take(sort_order)]
            ),
            "positions": pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32),
                np.concatenate([doc_offsets, positions], dtype=np.int32),
            ),
            "doc_ids": pa.concat_arrays(
                [doc_ids, pa.nulls(len(sort_order), doc_ids.type)]
            ),
        }
    )


def _keys(terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack postings into int64 sort keys that order by term, then by position."""
    return (terms.astype(np.int64) << _POSITION_BITS) + positions


class _PostingLists:
    """Posting lists from one segment, indexed in input order and followed by an empty sentinel list."""

    def __init__(self, position_lists: pa.ChunkedArray):
        self.sizes = np.append(pc.list_value_length(position_lists).to_numpy(), 0)
        self._starts = sizes_to_offsets(self.sizes)
        self._positions = pc.list_flatten(position_lists).to_numpy()
        keys = _keys(np.repeat(np.arange(len(self.sizes)), self.sizes), self._positions)
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[
            np.repeat(self._starts[terms], self.sizes[terms])
            + indices_within_groups(self.sizes[terms])
        ]

    def next_from(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        return self._keys[
            np.searchsorted(self._keys, _keys(terms, min_positions.clip(min=0)))
        ] - _keys(terms, 0)


def _search_fetched_postings(
    postings: DataFrame, block: Broadcast, slop: int
) -> DataFrame:
    """Match a block of phrases against its fetched postings, however they are partitioned, and materialize the result."""

    def search_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_segment(pa.Table.from_batches(list(batches)), block, slop)

    def search_with_shuffle(rows: DataFrame) -> DataFrame:
        posting_lists = rows.select("segment", "term", "positions", "doc_ids")
        return materialize(
            posting_lists.groupBy("segment").applyInArrow(search_segment, _MATCH_SCHEMA)
        )

    limit_arrow_batch_size(postings.sparkSession)
    schema = StructType.fromDDL(f"{_MATCH_SCHEMA}, {_POSTING_COLUMNS}")
    partition_results = postings.mapInArrow(
        partial(_search_partition, block, slop, to_arrow_schema(schema)), schema
    )
    materialized, metrics = materialize_with_metrics(
        partition_results, unsearched=count("term")
    )
    matches = materialized.where(isnull("term")).drop("term", "positions", "doc_ids")
    if not metrics["unsearched"]:
        return matches
    unsearched = materialized.where(isnotnull("term"))
    if unsearched.select(count_distinct("segment") == count("doc_ids")).first()[0]:
        return matches.unionByName(search_with_shuffle(unsearched))
    # A partial segment was treated as complete, which means the index rows have been reordered since the build.
    release_materialized(materialized)
    return search_with_shuffle(postings)


def _search_partition(
    block: Broadcast, slop: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matches for complete segments and pass through the rows of partial ones, null-padded to ``schema``."""
    for rows, is_complete in _iter_segments(batches):
        for batch in (
            _search_segment(rows, block, slop) if is_complete else rows.to_batches()
        ):
            columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(len(batch), field.type))
                    for field in schema
                ],
                schema,
            )


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield each run of rows from one segment, and whether the run is complete.

    A complete run starts with the document list row and extends to the next segment or the end of the file.
    """
    chunks = (
        (batch["segment"][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["segment"]).run_ends.to_pylist()]
        )
    )
    buffered = []
    for (segment, chunk), (next_segment, _) in pairwise(chain(chunks, [(None, None)])):
        buffered.append(chunk)
        if next_segment != segment:
            reached_end = (
                next_segment == segment + 1 or chunk["reads_to_end"][-1].as_py()
            )
            yield pa.Table.from_batches(buffered), reached_end and buffered[0][
                "doc_ids"
            ][0].is_valid
            buffered = []


def _search_segment(
    rows: pa.Table, block: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    phrase_ids, *encoded = block.value
    phrases = TokenizedBatch(*encoded)
    doc_list = rows.filter(pc.is_valid(rows["doc_ids"]))
    doc_offsets = doc_list["positions"][0].values.to_numpy()
    doc_ids = doc_list["doc_ids"][0].values
    rows = rows.filter(pc.is_null(rows["doc_ids"]))
    postings = _PostingLists(rows["positions"])
    code_to_list_idx = (
        pc.index_in(phrases.vocabulary, rows["term"].combine_chunks())
        .fill_null(rows.num_rows)
        .to_numpy()
    )
    phrase_lengths = np.diff(phrases.bounds)
    for length in np.unique(phrase_lengths):
        selected_idx = np.flatnonzero(phrase_lengths == length)
        terms = code_to_list_idx[
            phrases.codes[phrases.bounds[selected_idx, None] + np.arange(length)]
        ]
        for chunk in slice_by_size(
            postings.sizes[terms].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_idx, first_pos, last_pos = _verify_phrase_matches(
                postings,
                terms[chunk],
                *_intersect_postings(postings, terms[chunk], slop),
                slop,
            )
            doc_no = np.searchsorted(doc_offsets, first_pos, "right") - 1
            matches = {
                "segment": pa.repeat(doc_list["segment"][0], len(doc_no)),
                "doc_no": doc_no.astype(np.int32),
                "doc_id": doc_ids.take(doc_no),
                "phrase_id": phrase_ids.take(selected_idx[chunk][phrase_idx]),
                "start": first_pos - doc_offsets[doc_no],
                "end": last_pos + 1 - doc_offsets[doc_no],
                "gaps": last_pos + 1 - first_pos - length,
            }
            yield pa.record_batch(matches).filter(last_pos < doc_offsets[doc_no + 1])


def _intersect_postings(
    postings: _PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate phrases (row indices into ``terms``) and starts where every term is near its expected offset."""
    rarity_order = np.argsort(postings.sizes[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), rarity_order[:, 0]]
    phrase_idx = np.repeat(np.arange(len(terms)), postings.sizes[rarest_terms])
    start = postings.positions(rarest_terms) - rarity_order[phrase_idx, 0]
    for rank in range(1, terms.shape[1]):
        offset = rarity_order[phrase_idx, rank]
        within_slop = (
            postings.next_from(terms[phrase_idx, offset], start + offset - slop)
            <= start + offset + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    candidate_starts = (start[:, None] - np.arange(slop + 1)).clip(min=0)
    return np.divmod(
        np.unique(_keys(phrase_idx[:, None], candidate_starts)), 1 << _POSITION_BITS
    )


def _verify_phrase_matches(
    postings: _PostingLists,
    terms: np.ndarray,
    phrase_idx: np.ndarray,
    first_pos: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates whose words occur in order within ``slop``, along with the last word's position."""
    last_pos = first_pos - 1
    for offset in range(terms.shape[1]):
        last_pos = postings.next_from(terms[phrase_idx, offset], last_pos + 1)
        within_slop = last_pos <= first_pos + offset + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        first_pos = first_pos[within_slop]
        last_pos = last_pos[within_slop]
    return phrase_idx, first_pos, last_pos
