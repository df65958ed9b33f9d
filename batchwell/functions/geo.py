"""Great-circle distances and Cartesian coordinates on a spherical Earth.

Grids use 3D Cartesian coordinates rather than latitude and longitude, so the poles and the antimeridian need no
special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
GRID_CELL_COLUMNS = ("cube_x", "cube_y", "cube_z")

# Chord distances within this tolerance are treated as ties and resolved by haversine distance.
DISTANCE_TOLERANCE_KM = 1e-9


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that latitude and longitude are in range. The result is null or false if either is null."""
    return lat.between(-90, 90) & lng.between(-180, 180)


def haversine_km(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lng_term = (
        F.pow(sin(radians(other_lng - lng) / 2), 2)
        * cos(radians(lat))
        * cos(radians(other_lat))
    )
    # For antipodal points, floating-point error can push the sum slightly above 1, making asin return NaN.
    return (
        2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(lat_term + lng_term)), lit(math.pi / 2))
    )


def chord_length_km(arc_length_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(arc_length_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def to_cartesian(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` columns, in kilometres."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": xy_radius * cos(lng_rad),
        "y": xy_radius * sin(lng_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def to_grid_cell(cell_size_km: float) -> dict[str, Column]:
    """Return grid cell index columns for :func:`to_cartesian` output. Halving the size splits a cell into eight."""
    return {
        name: floor(col(axis) * (1 / cell_size_km))
        for name, axis in zip(GRID_CELL_COLUMNS, AXES)
    }
