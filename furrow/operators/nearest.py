"""Exact nearest-neighbour join on the sphere, without a cross join.

Sites are sorted along a Z-order curve and packed into a tree of bounding boxes. Each query point
descends the tree by branch and bound, pruning nodes whose box is farther than the nearest site
found so far. Nodes are split by site count rather than area, so dense clusters cost no more than
uniformly distributed sites, and no maximum search radius is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from furrow.functions.geometry import great_circle_miles, unit_vector, z_order
from furrow.functions.numbers import all_finite
from furrow.operators.joins import join_lookup
from furrow.operators.ordered import number_rows
from furrow.operators.parallelism import repartition_for_compute

BRANCHING_FACTOR = 16

# Unit-sphere distances within this tolerance are treated as equal to allow for rounding error.
_DISTANCE_TOLERANCE = 1e-14
_UNIT_SPHERE_DIAMETER = 2.0

_SAMPLE_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(f"pow(point.{axis} - sample.{axis}, 2)" for axis in "xyz")
)
_BOX_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(
        f"pow(greatest(low_{axis} - point.{axis}, point.{axis} - high_{axis}, 0D), 2)"
        for axis in "xyz"
    )
)


def find_nearest_site(
    points: DataFrame, sites: DataFrame, site_key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find each point's nearest site at any distance, breaking ties by the lowest ``site_key``.

    Both inputs must have ``lat`` and ``lon``; the remaining columns of ``points`` form its key.
    Points match only sites with the same ``by`` values. The result contains the key columns, the
    site's row as the ``site`` struct, and ``distance_miles``. Rows without finite coordinates and
    points with no candidate site are dropped.
    """
    point_keys = [column for column in points.columns if column not in ("lat", "lon")]
    locations, n_locations = _index_site_locations(sites, site_key, by)
    # Every step below reuses this partitioning as long as the tree nodes can be broadcast.
    frontier = (
        repartition_for_compute(
            points.filter(all_finite(["lat", "lon"])),
            point_keys,
            expected_rows=n_locations,
        ).withColumns(
            {"point": unit_vector("lat", "lon"), "reach": lit(_UNIT_SPHERE_DIAMETER)}
        )
        # Start at the root (run 0). Catalyst would constant-fold a literal join key away.
        .withColumn("run", expr("explode(array(0L))"))
    )

    def expand_and_prune(
        frontier: DataFrame, children: DataFrame, distance_sql: str
    ) -> DataFrame:
        """Expand frontier nodes and prune children farther than the nearest site found so far."""
        within_bound_sql = f"{distance_sql} <= reach + {_DISTANCE_TOLERANCE}"
        best_distance = expr(f"min(least(reach, {_SAMPLE_DISTANCE_SQL}))").over(
            Window.partitionBy(point_keys)
        )
        candidates = join_lookup(
            frontier, children, [*by, "run"], at_most=n_locations
        ).filter(within_bound_sql)
        return candidates.withColumn("reach", best_distance).filter(within_bound_sql)

    node_size = 1
    while node_size * BRANCHING_FACTOR < n_locations:
        node_size *= BRANCHING_FACTOR
    while node_size > 1:
        nodes = expand_and_prune(
            frontier, _build_bounding_boxes(locations, node_size, by), _BOX_DISTANCE_SQL
        )
        frontier = nodes.selectExpr(
            *point_keys, "lat", "lon", "point", "reach", "part AS run"
        )
        node_size //= BRANCHING_FACTOR

    leaves = locations.selectExpr(
        *by, f"position DIV {BRANCHING_FACTOR} AS run", "site", "sample"
    )
    return (
        expand_and_prune(frontier, leaves, _SAMPLE_DISTANCE_SQL)
        .groupBy(*point_keys, "lat", "lon")
        .agg(expr("min(site) AS site"))
        .selectExpr("*", "site.lat AS site_lat", "site.lon AS site_lon")
        .withColumn(
            "distance_miles", great_circle_miles("lat", "lon", "site_lat", "site_lon")
        )
        .select(*point_keys, "site", "distance_miles")
    )


def _index_site_locations(
    sites: DataFrame, site_key: str, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Deduplicate sites by location within each ``by`` group, keeping the lowest ``site_key``.

    Return the locations with their ``position`` along the Z-order curve, and the location count.
    """
    site = struct(site_key, *(column for column in sites.columns if column != site_key))
    locations = (
        sites.filter(all_finite(["lat", "lon"]))
        .groupBy(*by, "lat", "lon")
        .agg(F.min(site).alias("site"))
        .withColumns(
            {"curve": z_order("lat", "lon"), "sample": unit_vector("lat", "lon")}
        )
    )
    return number_rows(locations, [*by, "curve", "lat", "lon"], "position")


def _build_bounding_boxes(
    locations: DataFrame, node_size: int, by: Sequence[str]
) -> DataFrame:
    """Build one tree level, with up to ``node_size`` locations per node.

    Each node (``part``) has a bounding box, a representative ``sample`` and a parent (``run``).
    """
    bounds = [
        expr(f"{agg_func}(sample.{axis}) AS {prefix}_{axis}")
        for axis in "xyz"
        for agg_func, prefix in (("min", "low"), ("max", "high"))
    ]
    return (
        locations.groupBy(*by, expr(f"position DIV {node_size} AS part"))
        .agg(
            *bounds,
            expr(
                f"min_by(sample, abs(position % {node_size} - {node_size // 2})) AS sample"
            ),
        )
        .withColumn("run", expr(f"part DIV {BRANCHING_FACTOR}"))
    )
