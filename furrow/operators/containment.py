"""Point-in-polygon join, implemented as an equi-join between points and nearby polygon edges.

Uses ray casting: a point is inside a ring if an eastward ray crosses an odd number of its edges.
Each ring is indexed on a grid whose columns are about as wide as the ring and are split into thin
latitude bands, so a point joins only to the few edges of nearby rings at its latitude. The grid
resolution adapts to each ring's size, so there is no cell size to tune.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from furrow.functions.sql import array
from furrow.operators.joins import join_lookup
from furrow.sources.scratch import materialize

BANDS_PER_CELL = 64

# Points within this many degrees of an edge (about a micrometre) are treated as on the edge.
EDGE_TOLERANCE = 1e-11

_CELL_KEY = ["cell_size", "cell_column", "cell_band"]


def find_containing_region(
    points: DataFrame, regions: DataFrame, point_key: str, region_columns: Sequence[str]
) -> DataFrame:
    """Return one row per point with the columns of its containing region, or nulls if unmatched.

    ``points`` must have a unique key, ``lon`` and ``lat``; ``regions`` must have a ``shape`` in
    degrees. Boundary points count as inside. If several regions contain a point, the first in
    ascending order of ``region_columns`` is returned.
    """
    rings = materialize(_explode_rings(regions, region_columns))
    edges = _edges_by_cell(rings)
    # Safe to collect: under 20 cell sizes exist (powers of four, from centimetres to global scale).
    edge_counts = dict(edges.groupBy("cell_size").count().collect())

    point_cells = (
        points.filter("abs(lon) <= 720 AND abs(lat) <= 90")
        .select(point_key, "lon", "lat")
        .withColumn(
            "cell_size", expr(f"explode({array(f'{size!r}D' for size in edge_counts)})")
        )
        .selectExpr(
            "*",
            f"{_cell_column_sql('lon')} AS cell_column",
            f"{_cell_band_sql('lat')} AS cell_band",
        )
    )
    cross_product_sql = (
        "(high.x - low.x) * (lat - low.y) - (high.y - low.y) * (lon - low.x)"
    )
    edge_tests = join_lookup(
        point_cells, edges, _CELL_KEY, at_most=sum(edge_counts.values())
    ).selectExpr(
        point_key,
        "region",
        "polygon_no",
        "ring_no",
        f"lat >= low.y AND lat < high.y AND {cross_product_sql} > 0 AS crosses",
        f"""abs({cross_product_sql}) <= {EDGE_TOLERANCE} * hypot(high.x - low.x, high.y - low.y)
            AND lat BETWEEN low.y - {EDGE_TOLERANCE} AND high.y + {EDGE_TOLERANCE}
            AND lon BETWEEN least(low.x, high.x) - {EDGE_TOLERANCE}
                AND greatest(low.x, high.x) + {EDGE_TOLERANCE} AS touches""",
    )
    matches = (
        edge_tests.filter("crosses OR touches")
        .repartition(point_key)
        .groupBy(point_key, "region", "polygon_no", "ring_no")
        .agg(
            expr("count_if(crosses) % 2 = 1 AS inside"),
            expr("any(touches) AS on_border"),
        )
        .filter("IF(ring_no = 0, inside OR on_border, inside AND NOT on_border)")
        .groupBy(point_key, "region", "polygon_no")
        .agg(expr("max(ring_no) > 0 AS in_hole"))
        .filter("NOT in_hole")
        .groupBy(point_key)
        .agg(expr("min(region) AS region"))
    )
    return (
        points.select(point_key)
        .join(matches, point_key, "left")
        .select(point_key, "region.*")
    )


def _explode_rings(regions: DataFrame, region_columns: Sequence[str]) -> DataFrame:
    """Explode regions to one row per ring, with its longitude bounds and grid cell size."""
    extent_sql = "greatest(east - west, array_max(ring.y) - array_min(ring.y), 1e-6)"
    return (
        regions.select(struct(*region_columns).alias("region"), "shape")
        .selectExpr("region", "posexplode(shape) AS (polygon_no, polygon)")
        .selectExpr("region", "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .filter("size(ring) >= 4")
        .selectExpr("*", "array_min(ring.x) AS west", "array_max(ring.x) AS east")
        .selectExpr("*", f"pow(4, round(log(4, {extent_sql}))) AS cell_size")
    )


def _edges_by_cell(rings: DataFrame) -> DataFrame:
    """Replicate each edge for every latitude band it overlaps and grid column its ring spans."""
    # Orient edges northward so adjacent polygons compute identical results for a shared edge.
    edges_sql = """zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) ->
                   IF(a.y <= b.y, struct(a AS low, b AS high), struct(b AS low, a AS high)))"""
    columns_sql = f"sequence({_cell_column_sql(f'west - {EDGE_TOLERANCE}')}, {_cell_column_sql(f'east + {EDGE_TOLERANCE}')})"
    bands_sql = f"sequence({_cell_band_sql(f'low.y - {EDGE_TOLERANCE}')}, {_cell_band_sql(f'high.y + {EDGE_TOLERANCE}')})"
    return (
        rings.selectExpr("*", f"inline({edges_sql})")
        .selectExpr("*", f"explode({columns_sql}) AS cell_column")
        .selectExpr("*", f"explode({bands_sql}) AS cell_band")
        .drop("ring", "west", "east")
    )


def _cell_column_sql(x: str) -> str:
    return f"floor(({x}) / cell_size)"


def _cell_band_sql(y: str) -> str:
    return f"floor(({y}) / cell_size * {BANDS_PER_CELL})"
