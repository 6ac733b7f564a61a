"""Geometry functions over nested array columns.

A shape is an array of polygons. A polygon is an array of closed rings: the exterior ring followed
by any holes. A ring is an array of ``struct<x, y>`` vertices.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from furrow.functions.sql import quote_identifier

# The radius of the Web Mercator sphere in metres, and the Earth's mean radius in miles.
MERCATOR_RADIUS = 6378137.0
EARTH_RADIUS_MILES = 3958.761458

_CURVE_BITS = 26


def map_vertices(shape: str, vertex_sql: str) -> Column:
    """Apply a SQL expression to every vertex of a shape. The vertex is bound to ``v``."""
    return expr(f"""transform({quote_identifier(shape)}, polygon ->
                transform(polygon, ring -> transform(ring, v -> {vertex_sql})))""")


def mercator_to_degrees(shape: str) -> Column:
    """Reproject a shape from Web Mercator metres to longitude (x) and latitude (y)."""
    return map_vertices(
        shape,
        f"""struct(degrees(v.x / {MERCATOR_RADIUS}D) AS x,
                   degrees(atan(sinh(v.y / {MERCATOR_RADIUS}D))) AS y)""",
    )


def flatten_vertices(shape: str) -> Column:
    """Flatten a shape into a single vertex array. A null shape returns an empty array."""
    return expr(f"coalesce(flatten(flatten({quote_identifier(shape)})), array())")


def centroid(shape: str) -> Column:
    """Return the planar centroid as ``struct<x, y>``, or null for a zero-area shape.

    Each ring is fan-triangulated from its first vertex to avoid catastrophic cancellation with
    large coordinates. Exterior rings add area and holes subtract it, regardless of winding order.
    """
    triangles_sql = """
        transform(slice(ring, 2, greatest(size(ring) - 2, 0)), (v, i) -> struct(
            (v.x - ring[0].x) * (ring[i + 2].y - ring[0].y)
                - (ring[i + 2].x - ring[0].x) * (v.y - ring[0].y) AS area,
            (ring[0].x + v.x + ring[i + 2].x) / 3 AS x,
            (ring[0].y + v.y + ring[i + 2].y) / 3 AS y))"""
    rings_sql = f"""
        flatten(transform({quote_identifier(shape)}, polygon -> transform(polygon, (ring, ring_no) ->
            aggregate(
                {triangles_sql},
                struct(0D AS area, 0D AS x, 0D AS y),
                (s, t) -> struct(s.area + t.area, s.x + t.area * t.x, s.y + t.area * t.y),
                s -> struct(IF(ring_no = 0, 1, -1) * signum(s.area) AS sign, s AS sums)))))"""
    return expr(f"""aggregate(
                {rings_sql},
                struct(0D AS area, 0D AS gross_area, 0D AS x, 0D AS y),
                (s, r) -> struct(s.area + r.sign * r.sums.area, s.gross_area + abs(r.sums.area),
                                 s.x + r.sign * r.sums.x, s.y + r.sign * r.sums.y),
                s -> IF(s.area > 1e-12 * s.gross_area,
                        struct(s.x / s.area AS x, s.y / s.area AS y), NULL))""")


def great_circle_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in miles between two points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(quote_identifier, (lat_a, lon_a, lat_b, lon_b))
    haversine_sql = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))
            * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return expr(
        f"2 * {EARTH_RADIUS_MILES}D * atan2(sqrt(abs({haversine_sql})), sqrt(abs(1 - ({haversine_sql}))))"
    )


def unit_vector(lat: str, lon: str) -> Column:
    """Convert latitude and longitude to a ``struct<x, y, z>`` on the unit sphere.

    Euclidean distance between these vectors gives the same ordering as great-circle distance,
    without special handling at the poles or the antimeridian.
    """
    lat = f"radians({quote_identifier(lat)})"
    lon = f"radians({quote_identifier(lon)})"
    return expr(
        f"struct(cos({lat}) * cos({lon}) AS x, cos({lat}) * sin({lon}) AS y, sin({lat}) AS z)"
    )


def z_order(lat: str, lon: str) -> Column:
    """Return a point's Z-order (Morton) code, a sort key that preserves spatial locality."""

    def spread_bits(angle: str) -> str:
        quantized_sql = (
            f"bigint(pmod({quote_identifier(angle)}, 360) / 360 * {2**_CURVE_BITS})"
        )
        # Parsing binary digits as base 4 spreads them to every other bit, ready for interleaving.
        return f"bigint(conv(bin({quantized_sql}), 4, 10))"

    return expr(f"{spread_bits(lat)} + 2 * {spread_bits(lon)}")
