"""Tests for nearest-neighbour search, proximity clustering and k-means, checked against brute force."""

import math
import random
from itertools import combinations

import pytest

from batchwell.operators import nearest
from batchwell.operators.kmeans import fit_centroids
from batchwell.operators.proximity import cluster_by_proximity
from tests.support import assert_rows, groups_of

# An ordinary location, the antimeridian, the North Pole, and a point where grid cell boundaries intersect.
CLUSTER_CENTRES = [(45.0, 7.0), (-20.0, 180.0), (90.0, 0.0), (0.0, 0.0)]
INVALID_COORDINATES = [(None, 1.0), (91.0, 0.0), (0.0, float("nan"))]


def distance_km(point_a, point_b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*point_a, *point_b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def generate_nearby_points(rng, centres, degrees, count):
    def jitter(lat, lng):
        if lat == 90:
            return lat - rng.uniform(0, degrees), rng.uniform(-180, 180)
        return (
            min(90, lat + rng.uniform(-degrees, degrees)),
            (lng + rng.uniform(-degrees, degrees) + 180) % 360 - 180,
        )

    return [jitter(*rng.choice(centres)) for _ in range(count)]


@pytest.mark.parametrize(("crowd", "rows_per_slice"), [(2000, 100_000), (12, 7)])
def test_nearest_site_matches_brute_force(frame, monkeypatch, crowd, rows_per_slice):
    monkeypatch.setattr(nearest, "_ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(5)
    points = (
        generate_nearby_points(rng, CLUSTER_CENTRES, 1.2, 500)
        + generate_nearby_points(rng, CLUSTER_CENTRES[:1], 0.1, 100)
        + [(45.01, 7.01)] * 200
    )
    sites = (
        generate_nearby_points(rng, CLUSTER_CENTRES, 0.6, 200)
        + generate_nearby_points(rng, CLUSTER_CENTRES[:1], 0.1, 60) * 2
    )
    nearest_sites = [
        min((distance_km(point, site), site_id) for site_id, site in enumerate(sites))
        for point in points
    ]
    expected = [
        (point_id, site_id)
        for point_id, (distance, site_id) in enumerate(nearest_sites)
        if distance <= 50
    ]
    assert 0 < len(expected) < len(points)

    input_dfs = (
        frame(
            "id long, lat double, lng double",
            [
                (row_id, *coord)
                for row_id, coord in enumerate(coords + INVALID_COORDINATES)
            ],
        )
        for coords in (points, sites)
    )
    assert_rows(
        nearest.find_nearest_within_radius(*input_dfs, 50, crowd).drop("distance_km"),
        expected,
    )


@pytest.mark.parametrize("rows_per_slice", [100_000, 1])
def test_distance_ties_are_broken_by_lowest_site_id(frame, monkeypatch, rows_per_slice):
    monkeypatch.setattr(nearest, "_ROWS_PER_SLICE", rows_per_slice)
    points = frame(
        "id long, lat double, lng double", [(1, 10.0, 20.0), (2, 30.0, 20.0)]
    )
    sites = frame(
        "id long, lat double, lng double",
        [(8, 10, 20.25), (7, 10, 19.75), (5, 30, 20.25), (6, 30, 19.75)],
    )
    assert_rows(
        nearest.find_nearest_within_radius(points, sites, 50).drop("distance_km"),
        [(1, 7), (2, 5)],
    )


@pytest.mark.parametrize(("crowd", "max_days"), [(64, 1), (1, 1), (64, 0), (64, 10)])
def test_proximity_clusters_match_brute_force_connected_components(
    frame, crowd, max_days
):
    rng = random.Random(6)
    # Generate dense clusters about one radius apart, so connectivity often depends on a single pair of events.
    centres = [
        (centre, rng.choice([-1, 0, 7, 8, 9, 20]))
        for centre in generate_nearby_points(rng, CLUSTER_CENTRES, 0.025, 220)
    ]
    events = [
        (*coord, 2020, day)
        for centre, day in centres
        for coord in generate_nearby_points(rng, [centre], 0.002, 4)
    ]
    events += [(45.0, 7.0, 2021, 8)] * 30
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(events), 2)
        if left[2] == right[2]
        and abs(left[3] - right[3]) <= max_days
        and distance_km(left[:2], right[:2]) <= 1
    ]
    events += [(*coord, 2020, 8) for coord in INVALID_COORDINATES * 2] + [
        (45.0, 7.0, None, 8),
        (45.0, 7.0, 2021, None),
    ] * 2
    components = groups_of(
        edges + [(event_id, event_id) for event_id in range(len(events))]
    )

    df = frame(
        "id long, lat double, lng double, year int, day int",
        [(n, *event) for n, event in enumerate(events)],
    )
    result = cluster_by_proximity(df, 1.0, max_days, crowd)
    assert_rows(
        result,
        [
            (event_id, min(component), len(component))
            for event_id, component in components.items()
        ],
    )


def test_kmeans_returns_one_centroid_per_distinct_point_when_fewer_than_k(frame):
    points = [(0.0, 0.0), (0.0, 1e-9), (80.0, 170.0)]
    assert (
        sorted(
            fit_centroids(
                frame("x double, y double", points * 4), 20, seed=0, tolerance=0.05
            )
        )
        == points
    )


def test_kmeans_returns_k_centroids_for_points_below_grid_resolution(frame):
    points = [(i * 1e-6, 0.0) for i in range(30)] + [(80.0, 170.0)]
    centroids = fit_centroids(
        frame("x double, y double", points), 5, seed=0, tolerance=0.05
    )
    assert (
        len(
            {
                min(centroids, key=lambda centroid: math.dist(centroid, point))
                for point in points
            }
        )
        == 5
    )
