"""Two-dimensional k-means clustering with few passes over the data.

Almost all iterations run on a fixed-size weighted grid summary. Lloyd's algorithm then refines the centroids on
the full dataset until each is at the mean of its cluster, which typically takes one or two passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    struct,
)

from batchwell.errors import ConvergenceError
from batchwell.scratch import materialize_with_count

Centroid = tuple[float, float]

_GRID_CELLS_PER_AXIS = 512
_MAX_ITERATIONS = 300


def fit_centroids(
    points_df: DataFrame, k: int, seed: int, tolerance: float
) -> list[Centroid]:
    """Fit ``k`` centroids to points in two non-null columns, or one per distinct point if there are fewer.

    Every centroid has a non-empty cluster and lies within ``tolerance`` of that cluster's mean.
    """
    if k < 1:
        raise ValueError(f"count must be at least 1, not {k}")
    points_df = points_df.toDF("x", "y")
    centroids = _fit_grid_centroids(points_df, k, seed, tolerance)
    if not centroids:
        return []
    for _ in range(_MAX_ITERATIONS):
        means_df = points_df.groupBy(
            find_nearest_centroid("x", "y", centroids)["number"]
        ).agg(avg("x"), avg("y"))
        means = {
            cluster_id: (mean_x, mean_y)
            for cluster_id, mean_x, mean_y in means_df.collect()
        }
        active_centroids = [centroids[cluster_id] for cluster_id in sorted(means)]
        new_centroids = _find_farthest_points(
            points_df, active_centroids, k - len(active_centroids)
        )
        if new_centroids:
            centroids = active_centroids + new_centroids
        elif all(
            math.dist(centroids[cluster_id], mean) <= tolerance
            for cluster_id, mean in means.items()
        ):
            return active_centroids
        else:
            centroids = sorted(means.values())
    raise ConvergenceError(
        f"centres still moved by more than {tolerance} after {_MAX_ITERATIONS} passes"
    )


def find_nearest_centroid(x: str, y: str, centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid's ``squared_distance`` and index (``number``); lowest index on ties."""
    distances = array(
        *(
            expr(f"pow({x} - {cx!r}D, 2) + pow({y} - {cy!r}D, 2)")
            for cx, cy in centroids
        )
    )
    min_distance = array_min(distances.cast("array<double>"))
    cluster_id = (
        array_position(distances.cast("array<double>"), min_distance) - 1
    ).cast("int")
    return struct(min_distance.alias("squared_distance"), cluster_id.alias("number"))


def _fit_grid_centroids(
    points_df: DataFrame, k: int, seed: int, tolerance: float
) -> list[Centroid]:
    extent = points_df.agg(
        greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    ).first()[0]
    cell_size = max(
        (extent or 0) / _GRID_CELLS_PER_AXIS, tolerance / _GRID_CELLS_PER_AXIS
    )
    cells_df, cell_count = materialize_with_count(
        points_df.groupBy(
            floor(col("x") / cell_size).alias("row"),
            floor(col("y") / cell_size).alias("column"),
        )
        .agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("weight"))
        .orderBy("row", "column")
    )
    if k == 1 or cell_count <= k:
        return [tuple(cell) for cell in cells_df.select("x", "y").take(k)]
    features_df = cells_df.select(
        array_to_vector(array("x", "y")).alias("features"), "weight"
    )
    model = KMeans(
        k=k, seed=seed, weightCol="weight", tol=tolerance / 2, maxIter=_MAX_ITERATIONS
    ).fit(features_df)
    return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())


def _find_farthest_points(
    points_df: DataFrame, centroids: Sequence[Centroid], limit: int
) -> list[Centroid]:
    """Return up to ``limit`` distinct points farthest from their nearest centroid, to reseed missing clusters."""
    if limit == 0:
        return []
    distance = find_nearest_centroid("x", "y", centroids)["squared_distance"]
    ranked_df = (
        points_df.distinct().filter(distance > 0).orderBy(distance.desc(), "x", "y")
    )
    return [tuple(point) for point in ranked_df.take(limit)]
