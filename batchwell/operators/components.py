"""Connected components by iterative graph contraction.

Each iteration assigns the nodes random priorities. Every task finds the components of its local edges and proposes
each component's lowest-priority member as the label for its nodes. Each node adopts its lowest-priority proposal, and
nodes with the same label are merged (based on Łącki, Mirrokni and Włodarczyk, 2018).
Each iteration removes a constant fraction of the nodes, so even a long chain converges in logarithmically many
iterations, and no step collects all the neighbors of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from batchwell.operators.joins import left_join_lookup
from batchwell.scratch import materialize, materialize_with_count, release_materialized

EDGE_BATCH_SIZE = 500_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Label each ``node`` that has an edge with the smallest node in its ``component``.

    ``edges`` has two columns of the same type. Direction, duplicates, self-loops and edges with a null endpoint are
    ignored. Each task processes its edges in batches of ``edges_at_once`` to bound memory use.
    """
    mappings = list(_iter_contractions(edges, edges_at_once))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        # A merged node missing from the next iteration had no edges left, so it is already a complete component.
        next_labels = labels
        joined = left_join_lookup(
            mapping, next_labels.toDF("merged", "last"), ["merged"]
        )
        labels = materialize(
            joined.select("node", coalesce("last", "merged").alias("merged"))
        )
        release_materialized(mapping, next_labels)
    component_ids = labels.groupBy("merged").agg(F.min("node").alias("component"))
    return left_join_lookup(labels, component_ids, ["merged"]).select(
        "node", "component"
    )


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph of nodes 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _iter_contractions(edges: DataFrame, edges_at_once: int) -> Iterator[DataFrame]:
    """Yield each iteration's materialized mapping from ``node`` to ``merged`` node, until no edges remain."""
    remaining_edges = _normalize_edges(edges)
    to_release = []
    seed = 0
    while True:
        proposals = materialize(_propose_merges(remaining_edges, seed, edges_at_once))
        best_proposal = min_by("offer", xxhash64(lit(seed), "offer"))
        mapping = materialize(
            proposals.groupBy("node").agg(best_proposal.alias("merged"))
        )
        relabeled = left_join_lookup(
            left_join_lookup(proposals, mapping, ["node"]),
            mapping.toDF("offer", "merged_offer"),
            ["offer"],
        )
        remaining_edges, edge_count = materialize_with_count(
            _normalize_edges(relabeled.select("merged", "merged_offer"))
        )
        release_materialized(proposals, *to_release)
        yield mapping
        if not edge_count:
            release_materialized(remaining_edges)
            return
        to_release, seed = [remaining_edges], seed + 1


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _propose_merges(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    with_priorities = edges.select(
        "a",
        "b",
        *(
            xxhash64(lit(seed), endpoint).alias(f"{endpoint}_priority")
            for endpoint in "ab"
        ),
    )
    return with_priorities.mapInArrow(
        partial(_contract_partition, edges_at_once), edges.toDF("node", "offer").schema
    )


def _contract_partition(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_at_once):
            buffer.append(batch.slice(start, edges_at_once))
            edge_count += buffer[-1].num_rows
            if edge_count >= edges_at_once:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return an edge from each node to the lowest-priority member of its component, preserving connectivity."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(order)
    roots = find_local_components(len(nodes), *np.split(np.argsort(order)[codes], 2))
    return pa.record_batch({"node": nodes, "offer": nodes.take(roots)})
