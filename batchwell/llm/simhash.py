"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant halfway between them. Each distinct fingerprint
therefore emits its Hamming ball of radius ``r // 2``, and colliding fingerprints are verified and linked. An odd ``r``
requires one extra flip. One of the two fingerprints has more than half of the ``r`` differing bits set and can make
that flip, so the outermost layer only needs variants that clear bits, with no loss of recall.

Variants are generated in the task that detects their collisions and are never shuffled. With the bits divided into
``r + 1`` blocks, at least one block is identical in both fingerprints and their shared variant. Each fingerprint is
therefore shuffled once per block, to a shard chosen by hashing that block's bits, where it emits the variants that
leave the block unchanged.

Identical fingerprints are deduplicated first. Near-duplicates can still skew a shard, which is then split into
subshards by the parity bits of each variant. A flip changes only one parity bit, so a ball spans few subshards.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log2,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from batchwell.llm.texts import select_key_and_text
from batchwell.operators.components import connected_components
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.scratch import materialize, materialize_with_count, release_materialized

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
VARIANTS_PER_SHARD = 2_000_000

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_SHARD_KEYS = ["block", "shard"]
_SUBSHARD_KEYS = [*_SHARD_KEYS, "splits", "part"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, the hex ``fingerprint`` of its ``text``, and its ``component_id``.

    Fingerprints within ``max_distance`` bits are linked transitively, and ``component_id`` is the minimum ID in the
    connected component. Text with no words, including null, has fingerprint zero and is linked like any other.
    Duplicate rows are preserved. A null ID is assigned to a component, but ``component_id`` is null only if all of
    the component's IDs are null.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words)
    doc_nodes = materialize(
        select_key_and_text(docs, "doc_id", "long").select(
            "doc_id", fingerprint_col.alias("node")
        )
    )
    nodes, node_count = materialize_with_count(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(
        link_similar_fingerprints(nodes.select("node"), node_count, max_distance)
    )
    linked_nodes = materialize(left_join_lookup(components, nodes, ["node"]))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labeled_nodes = left_join_lookup(
        nodes,
        left_join_lookup(linked_nodes, component_ids, ["component"]).select(
            "node", "component_id"
        ),
        ["node"],
    )
    groups = materialize(
        labeled_nodes.select(
            "node", coalesce("component_id", "least_id").alias("component_id")
        )
    )
    release_materialized(nodes, linked_nodes)
    fingerprint_hex = lower(lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0"))
    return left_join_lookup(doc_nodes, groups, ["node"]).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def link_similar_fingerprints(
    fingerprints: DataFrame,
    count: int,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_variants: int = VARIANTS_PER_SHARD,
) -> DataFrame:
    """Return edges (``a``, ``b``) of at most ``max_distance`` bits that transitively connect every pair that close.

    The input holds ``count`` distinct fingerprints. Those that share a variant are linked to the one nearest to it
    rather than pairwise, so the edge count grows linearly even in a dense cluster of near-duplicates. Each task holds
    one shard of variants in memory at a time.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("ball hashing is practical for distances from 0 to 6 bits")
    block_masks = _blocks(max_distance)
    free_bits = _FINGERPRINT_BITS - _FINGERPRINT_BITS // len(block_masks)
    radius, extra_flip = divmod(max_distance, 2)
    ball_size = sum(math.comb(free_bits, num_flips) for num_flips in range(radius + 1))
    variants_by_set_bits = [
        ball_size + extra_flip * math.comb(set_bits, radius + 1)
        for set_bits in range(free_bits + 1)
    ]
    # Size shards and subshards at half capacity to leave headroom for hash skew.
    target_size = shard_variants / 2
    num_shards = max(
        1, math.ceil(count * variants_by_set_bits[free_bits // 2] / target_size)
    )
    num_partitions = min(
        len(block_masks) * num_shards,
        int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    origin, block = col("origin"), col("block")
    sharded = fingerprints.toDF("origin").withColumn(
        "block", explode(lit(block_masks).cast("array<long>"))
    )
    sharded = sharded.withColumn(
        "shard", pmod(xxhash64(origin.bitwiseAND(block)), lit(num_shards))
    )
    variant_count = lit(variants_by_set_bits)[
        bit_count(origin.bitwiseAND(bitwise_not(block)))
    ]
    skewed_shards = (
        sharded.groupBy(*_SHARD_KEYS)
        .agg(F.sum(variant_count).alias("variants"))
        .where(col("variants") > shard_variants)
    )
    shard_splits = skewed_shards.select(
        *_SHARD_KEYS,
        ceil(log2(col("variants") / target_size)).cast("int").alias("splits"),
    )

    def find_candidate_pairs(rows: pa.Table) -> pa.Table:
        return _collide(*_generate_variants(max_distance, rows))

    subshards = (
        _split_shards(sharded, shard_splits, radius + extra_flip)
        .repartition(num_partitions, *_SUBSHARD_KEYS)
        .groupBy(*_SUBSHARD_KEYS)
    )
    candidate_pairs = subshards.applyInArrow(find_candidate_pairs, "a long, b long")
    return candidate_pairs.distinct().where(
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        np.uint64,
        len(words) - shingle_size + 1,
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _blocks(max_distance: int) -> list[int]:
    """Return signed masks for ``max_distance + 1`` bit blocks, so ``max_distance`` flips leave at least one intact."""
    bit_blocks = np.array_split(
        np.int64(1) << np.arange(_FINGERPRINT_BITS), max_distance + 1
    )
    return [int(bits.sum()) for bits in bit_blocks]


def _split_shards(
    sharded: DataFrame, shard_splits: DataFrame, max_flips: int
) -> DataFrame:
    """Replicate each row of a skewed shard to every subshard (``part``) reachable within ``max_flips`` bit flips.

    A skewed shard is halved ``splits`` times, and a variant's subshard is its :func:`_xor_fold`. Every other shard
    remains a single subshard with zero splits.
    """
    part_mask = expr("shiftleft(1L, splits) - 1")
    parity_deltas = shard_splits.withColumn(
        "change", explode(sequence(lit(0), part_mask))
    )
    replicated = join_on(
        sharded,
        materialize(parity_deltas.where(bit_count("change") <= max_flips)),
        _SHARD_KEYS,
        "left",
    )
    xor_folded = expr(
        f"aggregate(sequence(0, {_FINGERPRINT_BITS - 1}, splits), 0L, (bits, shift) -> bits ^ (origin >>> shift))"
    )
    part = xor_folded.bitwiseAND(part_mask).bitwiseXOR(col("change"))
    return replicated.select(
        "origin", *_SHARD_KEYS, "splits", part.alias("part")
    ).fillna(0, ["splits", "part"])


def _xor_fold(values: np.ndarray, width: int) -> np.ndarray:
    """Split each value into ``width``-bit chunks and XOR them together."""
    if not width:
        return np.zeros_like(values)
    return (
        reduce(
            np.bitwise_xor,
            (values >> shift for shift in range(0, _FINGERPRINT_BITS, width)),
        )
        & (1 << width) - 1
    )


def _build_flip_masks(max_distance: int, block: int) -> np.ndarray:
    """Return all masks that flip up to ``ceil(max_distance / 2)`` bits outside ``block``, ordered by flip count."""
    free_bits = [1 << bit for bit in range(_FINGERPRINT_BITS) if not block >> bit & 1]
    bit_combinations = (
        bits
        for num_flips in range((max_distance + 1) // 2 + 1)
        for bits in combinations(free_bits, num_flips)
    )
    return np.array([sum(bits) for bits in bit_combinations], np.uint64)


def _generate_variants(
    max_distance: int, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variants in one subshard and the source fingerprint of each, ordered by flip count."""
    block, splits, part = (
        rows[name][0].as_py() for name in ("block", "splits", "part")
    )
    fingerprints = rows["origin"].to_numpy().view(np.uint64)
    masks = _build_flip_masks(max_distance, block)
    required_bits = np.where(
        np.bitwise_count(masks) > max_distance // 2, masks, np.uint64(0)
    )
    required_deltas = _xor_fold(fingerprints, splits) ^ part
    mask_deltas = _xor_fold(masks, splits)
    fingerprints_by_delta = {
        delta: fingerprints[required_deltas == delta]
        for delta in np.unique(mask_deltas)
    }
    origins_per_mask = [
        group.compress(group & bits == bits)
        for group, bits in zip(
            map(fingerprints_by_delta.get, mask_deltas), required_bits
        )
    ]
    origins = np.concatenate(origins_per_mask)
    return origins ^ np.repeat(masks, list(map(len, origins_per_mask))), origins


def _collide(variants: np.ndarray, origins: np.ndarray) -> pa.Table:
    """Pair each fingerprint that collides on a variant with the fingerprint that is the fewest flips from that variant."""
    sorted_variants = np.sort(variants)
    duplicate_variants = sorted_variants[1:][
        sorted_variants[1:] == sorted_variants[:-1]
    ]
    collision_idx = np.flatnonzero(
        pd.Series(variants, copy=False).isin(duplicate_variants)
    )
    collision_idx = collision_idx[np.argsort(variants[collision_idx], kind="stable")]
    members = origins[collision_idx].view(np.int64)
    nearest = members[np.searchsorted(variants[collision_idx], variants[collision_idx])]
    pairs = np.sort(np.stack([members, nearest])[:, members != nearest], axis=0)
    return pa.table({"a": pairs[0], "b": pairs[1]})
