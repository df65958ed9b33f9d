"""Sequence packing for tokenised documents, using best-two-fit bin packing (Friesen and Langston, 1991).

Only documents longer than a sequence are split. Full-length chunks form their own sequences and are never shuffled.
The remaining chunks are hash-partitioned into shards of bounded size, so every shard has a similar length
distribution. Packing the shards independently wastes about half a sequence per shard.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from batchwell.llm.texts import (
    TEXT_BATCH_BYTES,
    indices_within_groups,
    sizes_to_offsets,
    slice_texts_by_bytes,
    select_key_and_text,
)
from batchwell.llm.token_ids import TokenEncoder
from batchwell.scratch import materialize_with_metrics

MAX_SEQUENCE_LENGTH = 2048
CHUNKS_PER_SHARD = 50_000

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Only the first chunk of a document can be shorter than ``capacity``. Returns ``doc_id``, the zero-based chunk index
    ``piece``, the chunk's ``start`` in its document, ``length``, ``ids_crc32`` over the ids as little-endian 32-bit
    integers, and ``ids`` if ``with_ids`` is true. A null or empty text yields only ``end_id``. Every row is treated as
    a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = TokenEncoder(tokenizer_path)
    texts_df = select_key_and_text(docs, "doc_id", "long")
    schema = f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA
    return texts_df.mapInArrow(
        partial(_chunk_partition, encoder, capacity, end_id, with_ids), schema
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk from :func:`chunk_documents` a ``sequence_id`` and an ``offset`` within that sequence.

    Chunks are laid out contiguously from offset 0, and those of equal length are packed in document order. Sequence
    ids are unique but not consecutive. Empty input yields no rows.
    """
    is_short = col("length") < capacity
    indexed_df = chunks_df.drop("offset").withColumn(
        "sequence_id", monotonically_increasing_id()
    )
    materialized_df, metrics = materialize_with_metrics(
        indexed_df, short=count_if(is_short), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of {metrics['longest']} tokens does not fit a sequence of {capacity}"
        )
    unpacked_df = materialized_df.withColumn("offset", lit(0).cast("long"))
    num_shards = max(1, math.ceil(metrics["short"] / pieces_per_shard))
    sharded_df = unpacked_df.filter(is_short).repartitionById(
        num_shards, pmod(xxhash64("sequence_id"), lit(num_shards)).cast("int")
    )
    return unpacked_df.filter(~is_short).unionByName(
        sharded_df.mapInArrow(partial(_pack_shard, capacity), unpacked_df.schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Combine packed chunks with ``ids`` into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield each bin as indices into ``lengths``. Lengths must be from 1 to ``capacity``.

    Each bin is filled greedily with the longest item that fits. Its smallest item is then swapped for the best-fitting
    pair of unpacked items, if that leaves less unused space.
    """
    pool = _UnpackedItemPool(lengths, capacity)
    while pool.longest_within(capacity):
        items, remaining = [], capacity
        while length := pool.longest_within(remaining):
            items.append(pool.take(length))
            remaining -= length
        min_length = lengths[items[-1]]
        # Never swap out a bin's first item: it would fit no better later, once the small items are used up.
        if len(items) > 1 and (
            pair := pool.best_pair(min_length + 1, min_length + remaining)
        ):
            pool.put(items.pop(), min_length)
            items += map(pool.take, pair)
        yield items


class _UnpackedItemPool:
    """Unpacked items indexed by length. Two bitsets of available lengths, one reversed, reduce searches to bit shifts."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._capacity = capacity
        self._items: dict[int, list[int]] = {}
        self._present = self._mirrored = 0
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items.setdefault(length, []):
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length that is at most ``max_length``, or 0 if there is none."""
        return (self._present & (2 << max_length) - 1 | 1).bit_length() - 1

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two item lengths with the largest sum in ``[min_total, max_total]``, preferring an even split."""
        for total in range(max_total, min_total - 1, -1):
            half = total // 2
            if 2 * half == total and len(self._items.get(half, ())) < 2:
                half -= 1
            if (
                candidate_mask := self._present
                & self._mirrored >> self._capacity - total
                & (2 << half) - 1
            ):
                length = candidate_mask.bit_length() - 1
                return total - length, length
        return None

    def _toggle(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << self._capacity - length


def _chunk_partition(
    encoder: TokenEncoder,
    capacity: int,
    end_id: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_texts_by_bytes(batch["text"], TEXT_BATCH_BYTES):
            chunks = _chunk_batch(batch[batch_slice], encoder, capacity, end_id)
            yield chunks if with_ids else chunks.drop_columns("ids")


def _chunk_batch(
    docs: pa.RecordBatch, encoder: TokenEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, text_offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, text_offsets[1:], end_id)
    num_full_chunks, remainder = np.divmod(np.diff(text_offsets), capacity)
    doc_indices = np.repeat(np.arange(len(docs)), num_full_chunks + 1)
    chunk_indices = indices_within_groups(num_full_chunks + 1)
    first_length = remainder[doc_indices] + 1
    lengths = np.where(chunk_indices == 0, first_length, capacity)
    chunk_offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": first_length + chunk_indices * capacity - lengths,
            "length": lengths,
            "ids_crc32": pa.array(
                [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(chunk_offsets)
                ],
                pa.int64(),
            ),
            "ids": pa.ListArray.from_arrays(
                chunk_offsets.astype(np.int32), ids.view(np.int32)
            ),
        }
    )


def _pack_shard(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one shard. Each input chunk has a unique ``sequence_id``, and each bin reuses the id of its first chunk."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    shard = pa.Table.from_batches(buffered_batches).sort_by(
        [("doc_id", "ascending"), ("sequence_id", "ascending")]
    )
    lengths = shard["length"].to_pylist()
    sequence_ids = shard["sequence_id"].to_pylist()
    offsets = [0] * len(lengths)
    for items in best_two_fit(lengths, capacity):
        for previous, item in pairwise(items):
            sequence_ids[item], offsets[item] = (
                sequence_ids[previous],
                offsets[previous] + lengths[previous],
            )
    for name, values in (("sequence_id", sequence_ids), ("offset", offsets)):
        shard = shard.set_column(
            shard.schema.get_field_index(name), name, pa.array(values, pa.int64())
        )
    yield from shard.to_batches()
