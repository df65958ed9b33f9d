"""Geospatial analysis of fires: nearest cities, fire complexes and region assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, inline, lit, struct

from batchwell.functions.geo import is_valid_coordinate
from batchwell.operators.joins import left_join_lookup
from batchwell.operators.kmeans import fit_centroids, find_nearest_centroid
from batchwell.operators.nearest import find_nearest_within_radius
from batchwell.operators.proximity import cluster_by_proximity
from batchwell.sources.tables import StoredTable

# Maximum distance, in degrees, between a region's centroid and the mean position of its fires.
_CENTROID_TOLERANCE = 0.05


def find_nearest_cities(
    fires: DataFrame, cities: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Return each fire's nearest city within the radius and its distance, or nulls if there is none."""
    points = fires.select("fod_id", "latitude", "longitude")
    sites = cities.select("city_id", "lat", "lng")
    nearest = find_nearest_within_radius(points, sites, radius_km).toDF(
        "fod_id", "city_id", "distance_km"
    )
    with_city_name = left_join_lookup(
        nearest, cities.select("city_id", col("city_ascii").alias("city")), ["city_id"]
    )
    return left_join_lookup(
        fires.select("fod_id"),
        with_city_name.select("fod_id", "city_id", "city", "distance_km"),
        ["fod_id"],
    )


def assign_fire_complexes(
    fires: DataFrame, radius_km: float = 1.0, max_days: int = 1
) -> DataFrame:
    """Assign each fire to a complex: a cluster of same-year reports transitively linked by proximity in space and time."""
    events = fires.select(
        "fod_id", "latitude", "longitude", "fire_year", "discovery_doy"
    )
    return cluster_by_proximity(events, radius_km, max_days).toDF(
        "fod_id", "complex_id", "complex_size"
    )


def fit_region_centroids(
    fires: DataFrame, regions: int, seed: int, location: str
) -> None:
    """Fit region centroids with k-means, treating degrees as planar coordinates, and save them at ``location``."""
    centroids = fit_centroids(
        _filter_valid_coordinates(fires).select("latitude", "longitude"),
        regions,
        seed,
        _CENTROID_TOLERANCE,
    )
    table = _open_centroid_table(fires.sparkSession, location)
    centroid_array = array(
        *(
            struct(*map(lit, (region_no, *centroid)))
            for region_no, centroid in enumerate(centroids)
        )
    )
    single_row = fires.sparkSession.range(1, numPartitions=1)
    table.replace(
        single_row.select(
            inline(centroid_array.cast(f"array<{table.schema.simpleString()}>"))
        )
    )


def assign_regions(fires: DataFrame, location: str) -> DataFrame:
    """Assign each fire with valid coordinates to the nearest centroid stored at ``location``."""
    centroid_rows = sorted(
        _open_centroid_table(fires.sparkSession, location).read().collect()
    )
    centroids = [(row.centre_lat, row.centre_lng) for row in centroid_rows]
    region_no = find_nearest_centroid("latitude", "longitude", centroids)["number"]
    centroid_cols = {
        name: get(
            lit([row[name] for row in centroid_rows]).cast("array<double>"),
            col("region_no"),
        )
        for name in ("centre_lat", "centre_lng")
    }
    return (
        _filter_valid_coordinates(fires)
        .select("fod_id", region_no.alias("region_no"))
        .withColumns(centroid_cols)
    )


def _filter_valid_coordinates(fires: DataFrame) -> DataFrame:
    return fires.filter(is_valid_coordinate(col("latitude"), col("longitude")))


def _open_centroid_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(
        spark, location, "region_no int, centre_lat double, centre_lng double"
    )
