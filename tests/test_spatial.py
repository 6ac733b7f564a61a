from math import nan

import numpy as np
import pytest

from furrow.functions.geometry import EARTH_RADIUS_MILES
from furrow.operators.containment import find_containing_region
from furrow.operators.nearest import find_nearest_site
from furrow.sources.schemas import SHAPE
from furrow.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


def points(spark, key_col, coordinates):
    rows = [(i, lat, lon) for i, (lat, lon) in enumerate(coordinates)]
    return create_small_dataframe(spark, rows, f"{key_col} INT, lat DOUBLE, lon DOUBLE")


def make_box(west, south, east, north):
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return [{"x": float(x), "y": float(y)} for x, y in corners]


def assert_nearest_matches_brute_force(spark, n_sites):
    rng = np.random.default_rng(0)
    uniform_points = rng.uniform([-90, -180], [90, 180], (n_sites + 200, 2))
    dense_points = rng.normal([42, -93], 1e-4, (n_sites, 2))
    sites = np.vstack(
        [uniform_points[:n_sites], dense_points, dense_points[:20], [[0, 179.99]]]
    )
    queries = np.vstack(
        [
            uniform_points[n_sites:],
            dense_points[:5] + 1e-6,
            [[0, -179.99], [90, 0], [-90, 0]],
        ]
    )

    (lat, lon), (site_lat, site_lon) = np.radians(queries.T)[..., None], np.radians(
        sites.T
    )
    lon_term = np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
    miles = (
        2
        * EARTH_RADIUS_MILES
        * np.arcsin(np.sqrt(np.sin((lat - site_lat) / 2) ** 2 + lon_term))
    )

    result_df = find_nearest_site(
        points(spark, "place", queries), points(spark, "id", sites), "id"
    )
    _, ids, distances = zip(
        *collect_sorted_rows(result_df, "place", "site.id", "distance_miles")
    )
    assert list(ids) == miles.argmin(axis=1).tolist()
    assert distances == pytest.approx(miles.min(axis=1))


def test_nearest_matches_brute_force_with_dense_cluster_poles_and_antimeridian(spark):
    assert_nearest_matches_brute_force(spark, 2500)


def test_nearest_matches_brute_force_without_broadcast(spark, as_if_large):
    assert_nearest_matches_brute_force(spark, 200)


def test_nearest_breaks_ties_by_smallest_key_and_ignores_missing_coordinates(spark):
    sites_df = points(
        spark, "id", [(nan, -93.0), (40.0, None), (40.0, -92.7), (40.0, -93.3)]
    )
    queries_df = points(spark, "place", [(40.0, -93.0), (None, 0.0)])
    assert collect_sorted_rows(
        find_nearest_site(queries_df, sites_df, "id"), "place", "site.id"
    ) == [(0, 2)]
    assert find_nearest_site(queries_df, sites_df.limit(0), "id").isEmpty()


def test_containment_handles_holes_multipolygons_boundaries_and_overlaps(spark):
    shapes = [
        (1, [[make_box(0, 0, 4, 4), make_box(1, 1, 3, 3)]]),
        (2, [[make_box(4, 0, 8, 4)[::-1]], [make_box(1.9, 1.9, 2.1, 2.1)]]),
        (3, [[make_box(7, 3, 60, 60)]]),
        (4, None),
        (5, []),
    ]
    expected = {
        (0.5, 0.5): 1,
        (1.5, 1.5): None,
        (2.0, 2.0): 2,
        (2.0, 4.0): 1,
        (1.0, 0.5): 1,
        (3.5, 7.5): 2,
        (50.0, 50.0): 3,
        (4.0, -1.0): None,
        (None, 1.0): None,
        (nan, 1.0): None,
    }
    regions_df = create_small_dataframe(spark, shapes, f"code INT, shape {SHAPE}")
    result_df = find_containing_region(
        points(spark, "id", expected), regions_df, "id", ["code"]
    )
    assert collect_sorted_rows(result_df) == list(enumerate(expected.values()))
