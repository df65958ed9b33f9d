"""Exact geospatial nearest-neighbour join that scales linearly even in dense areas.

Points and sites are bucketed into a grid of cubes, with each site replicated to every cube within the search
radius. A cube with few points or few sites is evaluated by matrix multiplication, in slices if the other input is
large. A cube with many of both is split into octants, each of which keeps only the sites that could still be
nearest to some location in it (the filtering algorithm of Kanungo et al., 2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    getbit,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from batchwell.functions import geo
from batchwell.functions.geo import AXES, GRID_CELL_COLUMNS, DISTANCE_TOLERANCE_KM
from batchwell.operators.joins import join_on
from batchwell.operators.parallelism import bin_pack_groups
from batchwell.scratch import materialize, materialize_with_metrics

_POINT_COLUMNS = ("point_id", "lat", "lng")
_SITE_COLUMNS = ("site_id", "site_lat", "site_lng")
_ROWS_PER_SLICE = 100_000
_ROWS_PER_TASK = 500_000
_MAX_DISTANCES_PER_CHUNK = 200_000
_MIN_CUBE_SIDE_KM = 1e-4


def find_nearest_within_radius(
    points_df: DataFrame,
    sites_df: DataFrame,
    radius_km: float,
    split_threshold: int = 2000,
) -> DataFrame:
    """Return the nearest ``site_id`` and its ``distance_km`` for each ``point_id`` with a site within the radius.

    The first three columns of both inputs must be id, latitude and longitude. Any further columns are equi-join
    keys and must have the same names on both sides. Invalid coordinates never match, and ties go to the lowest
    site id. A cube is split if its point and site counts both exceed ``split_threshold``.
    """
    if radius_km <= 0:
        raise ValueError(f"radius_km must be positive, not {radius_km}")
    scope = points_df.columns[len(_POINT_COLUMNS) :]
    unique_sites_df = (
        sites_df.toDF(*_SITE_COLUMNS, *scope)
        .groupBy(*scope, *_SITE_COLUMNS[1:])
        .agg(F.min("site_id").alias("site_id"))
    )
    max_chord_km = geo.chord_length_km(radius_km) + DISTANCE_TOLERANCE_KM
    pairs_df = _find_candidate_pairs(
        _with_cartesian_coordinates(
            points_df.toDF(*_POINT_COLUMNS, *scope), _POINT_COLUMNS
        ),
        _with_cartesian_coordinates(unique_sites_df, _SITE_COLUMNS),
        scope,
        max_chord_km,
        split_threshold,
    )
    return (
        pairs_df.withColumn(
            "distance_km",
            geo.haversine_km(*map(col, _POINT_COLUMNS[1:] + _SITE_COLUMNS[1:])),
        )
        .groupBy("point_id")
        .agg(F.min(struct("distance_km", "site_id")).alias("best"))
        .select("point_id", "best.site_id", "best.distance_km")
        .where(col("distance_km") <= radius_km)
    )


def _with_cartesian_coordinates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    lat, lng = map(col, columns[1:])
    return rows.where(geo.is_valid_coordinate(lat, lng)).withColumns(
        geo.to_cartesian(lat, lng)
    )


def _find_candidate_pairs(
    points_df: DataFrame,
    sites_df: DataFrame,
    scope: Sequence[str],
    max_chord_km: float,
    split_threshold: int,
) -> DataFrame:
    """Pair each point with its nearest site within ``max_chord_km``, and with any sites tied within tolerance."""
    side, keys, candidates_df = 2 * max_chord_km, [*scope, *GRID_CELL_COLUMNS], sites_df
    for cell_col, axis in zip(GRID_CELL_COLUMNS, AXES):
        cell_bounds = (
            floor((col(axis) + offset) * (1 / side))
            for offset in (-max_chord_km, max_chord_km)
        )
        candidates_df = candidates_df.withColumn(
            cell_col, explode(sequence(*cell_bounds))
        )

    pair_dfs = []
    while True:
        points_df = points_df.withColumns(geo.to_grid_cell(side))
        is_dense = (least("points", "sites") > split_threshold) & lit(
            side > _MIN_CUBE_SIDE_KM
        )
        cubes_df, metrics = materialize_with_metrics(
            _compute_cube_stats(points_df, candidates_df, keys, side),
            crowded=count_if(is_dense),
            rows=F.sum(when(~is_dense, col("points") + col("sites"))),
        )
        if metrics["rows"] or not metrics["crowded"]:
            pair_dfs.append(
                _compare_within_cubes(
                    points_df,
                    candidates_df,
                    cubes_df.where(~is_dense),
                    keys,
                    metrics["rows"] or 0,
                    max_chord_km,
                )
            )
        if not metrics["crowded"]:
            return reduce(DataFrame.union, pair_dfs)
        dense_cubes_df, side = cubes_df.where(is_dense), side / 2
        points_df = materialize(
            join_on(points_df, dense_cubes_df, keys, "semi").drop(*GRID_CELL_COLUMNS)
        )
        candidates_df = materialize(
            _assign_sites_to_octants(
                join_on(candidates_df, dense_cubes_df, keys), side, max_chord_km
            ).select(*candidates_df.columns)
        )


def _compute_cube_stats(
    points_df: DataFrame, candidates_df: DataFrame, keys: list[str], side: float
) -> DataFrame:
    """Count ``points`` and ``sites`` for each cube that has both, and pick a reference site for pruning.

    The reference site is the one nearest the cube's centre. Its coordinates are in the ``rival_*`` columns.
    """
    sites_by_cube = candidates_df.withColumn(
        "from_centre", _squared_distance_to_centre(side)
    ).groupBy(*keys)
    reference_coords = (
        min_by(axis, "from_centre").alias(f"rival_{axis}") for axis in AXES
    )
    point_counts_df = points_df.groupBy(*keys).agg(count("*").alias("points"))
    return point_counts_df.join(
        sites_by_cube.agg(count("*").alias("sites"), *reference_coords), keys
    )


def _assign_sites_to_octants(
    candidates_df: DataFrame, side: float, max_chord_km: float
) -> DataFrame:
    """Replicate each site to its cube's octants, pruning those where the reference site is nearer everywhere.

    ``side`` is the side length of an octant.
    """
    octants_df = candidates_df.withColumn(
        "eighth", explode(sequence(lit(0), lit(7)))
    ).withColumns(
        {
            cell_col: 2 * col(cell_col) + getbit("eighth", lit(bit))
            for bit, cell_col in enumerate(GRID_CELL_COLUMNS)
        }
    )
    squared_distance_gap = _squared_distance_to_centre(
        side
    ) - _squared_distance_to_centre(side, "rival_")
    max_gap_reduction = side * sum(
        F.abs(col(axis) - col(f"rival_{axis}")) for axis in AXES
    )
    return octants_df.where(
        squared_distance_gap
        <= max_gap_reduction + 2 * max_chord_km * DISTANCE_TOLERANCE_KM
    )


def _squared_distance_to_centre(side: float, prefix: str = "") -> Column:
    return sum(
        F.pow(col(prefix + axis) - (col(cell_col) + 0.5) * side, 2)
        for cell_col, axis in zip(GRID_CELL_COLUMNS, AXES)
    )


def _compare_within_cubes(
    points_df: DataFrame,
    candidates_df: DataFrame,
    cubes_df: DataFrame,
    keys: list[str],
    rows: int,
    max_chord_km: float,
) -> DataFrame:
    """Compare every point slice with every site slice in each cube, packing many slice pairs into each task."""

    def group_by_slice_pair(
        df: DataFrame, columns: Sequence[str], count_col: str, other_count_col: str
    ) -> GroupedData:
        num_slices = {
            name: ceil(col(name) / _ROWS_PER_SLICE)
            for name in (count_col, other_count_col)
        }
        replicated_df = (
            join_on(df, cubes_df, keys)
            .withColumn(
                f"slice_of_{count_col}", pmod(xxhash64(*columns), num_slices[count_col])
            )
            .withColumn(
                f"slice_of_{other_count_col}",
                explode(sequence(lit(0), num_slices[other_count_col] - 1)),
            )
            .select(
                xxhash64(*keys, "slice_of_points", "slice_of_sites").alias("meeting"),
                *columns,
                *AXES,
            )
        )
        return bin_pack_groups(replicated_df, ["meeting"], rows, _ROWS_PER_TASK)

    def match_nearest(points: pa.Table, sites: pa.Table) -> pa.Table:
        point_indices, site_indices = _find_nearest_indices(points, sites, max_chord_km)
        columns = (
            points.select(_POINT_COLUMNS).take(point_indices).columns
            + sites.select(_SITE_COLUMNS).take(site_indices).columns
        )
        return pa.table(columns, _POINT_COLUMNS + _SITE_COLUMNS)

    schema = StructType(
        [
            *points_df.select(*_POINT_COLUMNS).schema,
            *candidates_df.select(*_SITE_COLUMNS).schema,
        ]
    ).toNullable()
    cogrouped = group_by_slice_pair(
        points_df, _POINT_COLUMNS, "points", "sites"
    ).cogroup(group_by_slice_pair(candidates_df, _SITE_COLUMNS, "sites", "points"))
    return cogrouped.applyInArrow(match_nearest, schema)


def _find_nearest_indices(
    points: pa.Table, sites: pa.Table, max_chord_km: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of points and of their nearest sites within each slice pair (``meeting``)."""
    pdfs = [table.select(["meeting", *AXES]).to_pandas() for table in (points, sites)]
    point_coords, site_coords = (pdf[list(AXES)].to_numpy() for pdf in pdfs)
    point_groups, site_groups = (pdf.groupby("meeting").indices for pdf in pdfs)
    matches = [np.empty((2, 0), np.int64)]
    for group_key in point_groups.keys() & site_groups.keys():
        site_indices = site_groups[group_key]
        # Translate to a nearby origin to preserve the floating-point precision needed to distinguish close sites.
        origin = site_coords[site_indices[0]]
        site_vectors = site_coords[site_indices] - origin
        squared_norms = np.square(site_vectors).sum(axis=1)
        chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // len(site_indices))
        for start in range(0, len(point_groups[group_key]), chunk_size):
            point_indices = point_groups[group_key][start : start + chunk_size]
            point_vectors = point_coords[point_indices] - origin
            # Squared distances minus the point's squared norm, which is the same for every site.
            scores = point_vectors @ (-2 * site_vectors.T) + squared_norms
            threshold = (
                np.minimum(
                    scores.min(axis=1),
                    max_chord_km**2 - np.square(point_vectors).sum(axis=1),
                )
                + 2 * max_chord_km * DISTANCE_TOLERANCE_KM
            )
            matched_points, matched_sites = np.divmod(
                np.flatnonzero(scores <= threshold[:, None]), len(site_indices)
            )
            matches.append([point_indices[matched_points], site_indices[matched_sites]])
    return tuple(np.concatenate(matches, axis=1))
