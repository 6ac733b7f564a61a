"""Spatial jobs on county boundaries and station coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, when

from furrow.functions.calendar import season_end, season_start
from furrow.functions.names import name_key
from furrow.functions.sql import array
from furrow.operators import boundaries
from furrow.operators.folds import get_distinct_years
from furrow.operators.nearest import find_nearest_site
from furrow.operators.stations import extract_geocoded_names, is_in_service, is_active
from furrow.settings import STUDY_PERIOD, DateRange
from furrow.sources.geojson import to_geojson_geometry, write_features
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import materialize
from furrow.sources.tables import read_boundary_files, read_table

__all__ = [
    "export_boundaries",
    "reproject_boundaries",
    "county_centroids",
    "stations_in_counties",
    "geocoder_boundary_check",
    "nearest_station_per_county",
    "nearest_station_by_season",
]


def export_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the county layer as GeoJSON, then read it back and summarise each shape.

    Writes ``county_boundaries``. Use the polygon, hole and vertex counts and the bounding box to
    check that a mapping tool will receive the complete layer.
    """
    path = Outputs(spark, out_dir, data_dir).path("county_boundaries")
    shapes = read_table(spark, data_dir, "county_shapes")
    features = shapes.withColumn("geometry", to_geojson_geometry("shape"))
    write_features(features, path, ["fips_int", "countyname"])
    return boundaries.describe_shapes(read_boundary_files(spark, path))


def reproject_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject the county layer from Web Mercator to degrees to match the station coordinates.

    Writes the nested layer as ``county_shapes_degrees`` and returns its vertices.
    """
    layer = boundaries.reproject_to_degrees(
        read_table(spark, data_dir, "county_shapes")
    )
    stored_layer = Outputs(spark, out_dir, data_dir).table(
        "county_shapes_degrees", layer
    )
    return boundaries.explode_vertices(stored_layer)


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's centroid in degrees, along with its within-state FIPS code."""
    return boundaries.centroids(
        read_table(spark, data_dir, "county_shapes")
    ).selectExpr("fips_int", "fips_int % 1000 AS countyfp", "countyname", "lon", "lat")


def stations_in_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to counties with a point-in-polygon join, without a geocoding service."""
    return boundaries.find_enclosing_counties(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "county_shapes"),
    )


def geocoder_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station's geocoded county against its enclosing county polygon."""
    has_both_names = (length("geocoded_name") > 0) & (length("countyname") > 0)
    names_match = name_key("geocoded_name") == name_key("countyname")
    match_status = (
        when(has_both_names & names_match, "agree")
        .when(has_both_names, "differ")
        .otherwise("unknown")
    )
    return (
        stations_in_counties(spark, data_dir)
        .join(
            extract_geocoded_names(read_table(spark, data_dir, "geocode_replies")),
            "stid",
            "left",
        )
        .select(
            "stid",
            "geocoded_name",
            "fips_int",
            "countyname",
            match_status.alias("verdict"),
        )
        .withColumnRenamed("countyname", "boundary_name")
    )


def nearest_station_per_county(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Find the nearest station to each county centroid among those active throughout ``period``."""
    candidates = read_table(spark, data_dir, "stations").filter(is_active(period))
    return _join_nearest(_load_centroids(spark, data_dir), candidates)


def nearest_station_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's nearest station per surveyed season, so short-lived stations qualify."""
    years = get_distinct_years(read_table(spark, data_dir, "crop_yields"))
    exploded_years = expr(f"explode({array(map(str, years), 'INT')})")
    candidates = (
        read_table(spark, data_dir, "stations")
        .withColumn("crop_year", exploded_years)
        .filter(is_in_service(season_start("crop_year"), season_end("crop_year")))
    )
    centroids = _load_centroids(spark, data_dir).withColumn("crop_year", exploded_years)
    return _join_nearest(centroids, candidates, "crop_year")


def _load_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = county_centroids(spark, data_dir).filter("lat IS NOT NULL")
    return materialize(centroids.select("fips_int", "lat", "lon"))


def _join_nearest(
    centroids: DataFrame, candidates: DataFrame, *group_keys: str
) -> DataFrame:
    """Left join each centroid to its nearest candidate station, with nulls if there is none."""
    join_keys = ["fips_int", *group_keys]
    nearest = find_nearest_site(
        centroids,
        candidates.select("stid", "lat", "lon", *group_keys),
        "stid",
        group_keys,
    )
    return centroids.join(nearest, join_keys, "left").select(
        *join_keys, "site.stid", "distance_miles"
    )
