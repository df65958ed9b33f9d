"""Cluster events by spatial and temporal proximity without enumerating all nearby pairs.

Grid cubes are small enough that all events in the same cube and day, a *cell*, are linked to each other (Gan and
Tao, 2015). Regardless of event density, only edges between neighbouring cells need to be found, and one edge per
cell pair is enough. Cells are compared within space-time tiles, whose size is bounded by geometry alone. Nearly all
pairs are resolved there using a representative event per cell, bounding boxes, or existing connectivity. Only the
remaining pairs require event-level comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
)

from batchwell.functions import geo
from batchwell.functions.geo import AXES, GRID_CELL_COLUMNS, DISTANCE_TOLERANCE_KM
from batchwell.operators.components import connected_components, find_local_components
from batchwell.operators.joins import left_join_lookup, join_on
from batchwell.operators.nearest import find_nearest_within_radius
from batchwell.operators.parallelism import bin_pack_groups
from batchwell.scratch import materialize_with_count, materialize_with_metrics

_GRID_COLUMNS = ("day", *GRID_CELL_COLUMNS)
_CELL_KEY = ("season", *_GRID_COLUMNS)
# The radius equals a cube's diagonal, so linked events are at most this many cubes apart along any axis.
_NEIGHBOUR_RADIUS_CUBES = 2
_CUBES_PER_TILE = 64
_DAYS_PER_TILE = 8
_CELLS_PER_TASK = 150_000


def cluster_by_proximity(
    events: DataFrame, radius_km: float, max_days: int = 1, dense_threshold: int = 64
) -> DataFrame:
    """Return each ``event_id`` with its cluster's minimum id as ``group_id`` and size as ``group_size``.

    ``events`` has five columns: a unique integer id, latitude, longitude, a season such as the year, and a day
    number. Two events are linked if they share a season and are within ``max_days`` and ``radius_km`` of each
    other. An event with a null or invalid value forms a singleton cluster. Two cells are compared by brute force
    only if one of them has at most ``dense_threshold`` events.
    """
    if radius_km < 1e-6 or max_days < 0:
        raise ValueError(
            f"radius_km must be at least a millimetre and max_days at least 0: {radius_km}, {max_days}"
        )
    events = events.toDF("event_id", "lat", "lng", "season", "day")
    lat = col("lat")
    lng = col("lng")
    chord_km = geo.chord_length_km(radius_km)
    grid_events = (
        events.where(
            geo.is_valid_coordinate(lat, lng)
            & col("season").isNotNull()
            & col("day").isNotNull()
        )
        .withColumns(geo.to_cartesian(lat, lng))
        .withColumns(
            {
                **geo.to_grid_cell(
                    (chord_km - DISTANCE_TOLERANCE_KM) / math.sqrt(len(AXES))
                ),
                "day": col("day").cast("long"),
            }
        )
    )
    cells, cell_count = materialize_with_count(_compute_cell_stats(grid_events))

    is_unresolved = ~col("linked")
    is_dense = col("smaller_size") > dense_threshold
    pairs, pair_counts = materialize_with_metrics(
        _compare_in_tiles(cells, cell_count, chord_km, max_days),
        small=count_if(is_unresolved & ~is_dense),
        crowded=count_if(is_unresolved & is_dense),
    )
    edges = pairs.where("linked").select("a", "b")
    if pair_counts["small"]:
        edges = edges.union(
            _link_sparse_cells(
                pairs.where(is_unresolved & ~is_dense), cells, grid_events, radius_km
            )
        )
    if pair_counts["crowded"]:
        edges = edges.union(
            _link_dense_cells(
                pairs.where(is_unresolved & is_dense), cells, grid_events, radius_km
            )
        )

    # Most events are singletons. Filter them out here; the final coalesce fills in their id and size.
    clustered_cells = (
        left_join_lookup(cells, connected_components(edges), ["node"])
        .where(col("component").isNotNull() | (col("size") > 1))
        .select(*_CELL_KEY, "size", coalesce("component", "node").alias("group_id"))
    )
    groups = left_join_lookup(
        clustered_cells,
        clustered_cells.groupBy("group_id").agg(F.sum("size").alias("group_size")),
        ["group_id"],
    )
    members = join_on(grid_events, groups, _CELL_KEY).select(
        "event_id", "group_id", "group_size"
    )
    return left_join_lookup(
        events.select("event_id"), members, ["event_id"]
    ).withColumns(
        {
            "group_id": coalesce("group_id", "event_id"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _compute_cell_stats(grid_events: DataFrame) -> DataFrame:
    """Compute each cell's minimum event id (``node``), that event's position, and the cell's ``size`` and bounding box."""
    return grid_events.groupBy(*_CELL_KEY).agg(
        F.min("event_id").cast("long").alias("node"),
        count("*").alias("size"),
        *(min_by(axis, "event_id").alias(axis) for axis in AXES),
        # Store the bounding box as offsets from that position: they are mostly zero and compress well.
        *(
            (F.min(axis) - min_by(axis, "event_id")).alias(f"low_{axis}")
            for axis in AXES
        ),
        *(
            (F.max(axis) - min_by(axis, "event_id")).alias(f"high_{axis}")
            for axis in AXES
        ),
    )


def _compare_in_tiles(
    cells: DataFrame, cell_count: int, chord_km: float, max_days: int
) -> DataFrame:
    """Return the node pairs ``a`` and ``b`` that are ``linked`` or need event-level comparison.

    Cells near a tile boundary are replicated to the next tiles, so any two neighbours share a tile.
    """
    max_offsets = (max_days, *[_NEIGHBOUR_RADIUS_CUBES] * len(GRID_CELL_COLUMNS))
    widths = (
        max(_DAYS_PER_TILE, max_days),
        *[_CUBES_PER_TILE] * len(GRID_CELL_COLUMNS),
    )
    tile_cols = [f"tile_{name}" for name in _GRID_COLUMNS]
    for name, tile_col, max_offset, width in zip(
        _GRID_COLUMNS, tile_cols, max_offsets, widths
    ):
        tile_indices = sequence(
            *(floor((col(name) + offset) / width) for offset in (0, max_offset))
        )
        cells = cells.withColumn(tile_col, explode(tile_indices))
    local_coords = {
        name: col(name) - col(tile_col) * width
        for name, tile_col, width in zip(_GRID_COLUMNS, tile_cols, widths)
    }

    def compare_cells(pdf: pd.DataFrame) -> pd.DataFrame:
        with_tile_id = pdf.assign(
            tile=pdf.groupby(["season", *tile_cols], sort=False).ngroup()
        )
        return _classify_cell_pairs(with_tile_id, max_offsets, chord_km)

    tiles = bin_pack_groups(
        cells.withColumns(local_coords),
        ["season", *tile_cols],
        cell_count,
        _CELLS_PER_TASK,
    )
    return tiles.applyInPandas(
        compare_cells, "a long, b long, linked boolean, smaller_size long"
    )


def _classify_cell_pairs(
    cells: pd.DataFrame, max_offsets: tuple[int, ...], chord_km: float
) -> pd.DataFrame:
    """Return an edge from each non-root cell to the root of its local component, plus the unresolved pairs."""
    positions = cells[list(AXES)].to_numpy()
    bbox_min, bbox_max = (
        positions + cells[[f"{bound}_{axis}" for axis in AXES]].to_numpy()
        for bound in ("low", "high")
    )
    linked, candidates = [], []
    for pairs in _iter_neighbour_pairs(
        cells[["tile", *_GRID_COLUMNS]].to_numpy(), (0, *max_offsets)
    ):
        a, b = pairs
        is_linked = (
            np.linalg.norm(positions[a] - positions[b], axis=1)
            <= chord_km - DISTANCE_TOLERANCE_KM
        )
        bbox_distance = np.linalg.norm(
            np.maximum(bbox_min[a] - bbox_max[b], bbox_min[b] - bbox_max[a]).clip(
                min=0
            ),
            axis=1,
        )
        linked.append(pairs[:, is_linked])
        candidates.append(
            pairs[:, ~is_linked & (bbox_distance <= chord_km + DISTANCE_TOLERANCE_KM)]
        )

    roots = find_local_components(len(cells), *np.hstack(linked))
    non_roots = np.flatnonzero(roots != np.arange(len(cells)))
    unresolved = np.hstack(
        [pairs[:, roots[pairs[0]] != roots[pairs[1]]] for pairs in candidates]
    )
    a, b = np.hstack([[non_roots, roots[non_roots]], unresolved])
    nodes = cells["node"].to_numpy()
    sizes = cells["size"].to_numpy()
    return pd.DataFrame(
        {
            "a": nodes[a],
            "b": nodes[b],
            "linked": roots[a] == roots[b],
            "smaller_size": np.minimum(sizes[a], sizes[b]),
        }
    )


def _iter_neighbour_pairs(
    grid: np.ndarray, max_offsets: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs whose distinct integer coordinates differ by at most ``max_offsets``.

    Each pair appears once. Coordinates are linearized into a single sorted key, so neighbours along the last axis
    are contiguous and one binary search per offset along the other axes finds them all.
    """
    padded = grid - grid.min(axis=0) + max_offsets
    shape = padded.max(axis=0) + max_offsets + 1
    strides = np.cumprod([1, *shape[:0:-1]])[::-1]
    order = np.argsort(padded @ strides)
    keys = padded[order] @ strides
    for offset in product(
        *(range(-max_offset, max_offset + 1) for max_offset in max_offsets[:-1])
    ):
        key_offset = np.dot(offset, strides[:-1])
        if key_offset >= 0:
            starts = np.searchsorted(keys, keys + max(1, key_offset - max_offsets[-1]))
            counts = (
                np.searchsorted(keys, keys + key_offset + max_offsets[-1], side="right")
                - starts
            )
            rows = np.repeat(np.arange(len(keys)), counts)
            yield order[
                np.stack(
                    [
                        rows,
                        starts[rows]
                        + np.arange(len(rows))
                        - (np.cumsum(counts) - counts)[rows],
                    ]
                )
            ]


def _link_sparse_cells(
    pairs: DataFrame, cells: DataFrame, grid_events: DataFrame, radius_km: float
) -> DataFrame:
    coords = _get_node_coordinates(pairs, cells, grid_events)
    coords_a = coords.toDF("a", "lat", "lng")
    coords_b = coords.toDF("b", "other_lat", "other_lng")
    distance = geo.haversine_km(*map(col, ("lat", "lng", "other_lat", "other_lng")))
    return (
        join_on(join_on(pairs, coords_a, ["a"]), coords_b, ["b"])
        .where(distance <= radius_km)
        .select("a", "b")
    )


def _link_dense_cells(
    pairs: DataFrame, cells: DataFrame, grid_events: DataFrame, radius_km: float
) -> DataFrame:
    coords = _get_node_coordinates(pairs, cells, grid_events)
    points = join_on(pairs, coords.toDF("a", "lat", "lng"), ["a"])
    matches = find_nearest_within_radius(
        points.select(struct("a", "b", "lat", "lng"), "lat", "lng", "b"),
        coords.select("node", "lat", "lng", col("node").alias("b")),
        radius_km,
    )
    return matches.select("point_id.a", "point_id.b")


def _get_node_coordinates(
    pairs: DataFrame, cells: DataFrame, grid_events: DataFrame
) -> DataFrame:
    """Return the distinct event ``lat`` and ``lng`` for every ``node`` that appears in ``pairs``."""
    paired_cells = join_on(
        cells, pairs.select(explode(array("a", "b")).alias("node")), ["node"], "semi"
    )
    return (
        join_on(grid_events, paired_cells.select(*_CELL_KEY, "node"), _CELL_KEY)
        .select("node", "lat", "lng")
        .distinct()
    )
