"""County boundary reprojection, centroids, geometry statistics and station-to-county matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline_outer, struct

from furrow.functions.geometry import centroid, mercator_to_degrees, flatten_vertices
from furrow.operators.containment import find_containing_region


def reproject_to_degrees(shapes: DataFrame) -> DataFrame:
    """Reproject Web Mercator shapes to longitude/latitude, preserving nesting and attributes."""
    return shapes.withColumn("shape", mercator_to_degrees("shape"))


def centroids(shapes: DataFrame) -> DataFrame:
    """Replace each Web Mercator shape with the ``lon`` and ``lat`` of its area centroid."""
    # The generator blocks predicate pushdown, so downstream filters do not recompute the centroid.
    centroid_expr = inline_outer(array(centroid("shape"))).alias("lon", "lat")
    return reproject_to_degrees(shapes).select("*", centroid_expr).drop("shape")


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Explode lon/lat shapes to one row per vertex, with 0-based polygon/ring/vertex indices."""
    return (
        shapes.selectExpr("fips_int", "posexplode(shape) AS (polygon_no, polygon)")
        .selectExpr("*", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (vertex_no, v)")
        .selectExpr(
            "fips_int", "polygon_no", "ring_no", "vertex_no", "v.x AS lon", "v.y AS lat"
        )
    )


def describe_shapes(shapes: DataFrame) -> DataFrame:
    """Replace each shape with its polygon, hole and vertex counts and its bounding box."""
    return (
        shapes.withColumn("points", flatten_vertices("shape"))
        .selectExpr(
            "*",
            "coalesce(array_size(shape), 0) AS n_polygons",
            "coalesce(aggregate(shape, 0, (n, p) -> n + greatest(size(p) - 1, 0)), 0) AS n_holes",
            "size(points) AS n_vertices",
            "array_min(points.x) AS min_x",
            "array_min(points.y) AS min_y",
            "array_max(points.x) AS max_x",
            "array_max(points.y) AS max_y",
        )
        .drop("shape", "points")
    )


def find_enclosing_counties(stations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each ``stid`` with its containing county's ``fips_int`` and ``countyname``, or nulls."""
    county_columns = ["fips_int", "countyname"]
    # Deduplicate identical shapes: ties go to the lowest FIPS code, so only that one can match.
    unique_shapes = shapes.groupBy("shape").agg(
        F.min(struct(*county_columns)).alias("county")
    )
    regions = reproject_to_degrees(unique_shapes.select("county.*", "shape"))
    return find_containing_region(stations, regions, "stid", county_columns)
