"""Crop yield jobs: survey ingestion, trends by year and county, and map exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, size

from furrow.functions.geometry import flatten_vertices
from furrow.functions.names import name_key
from furrow.functions.numbers import pearson
from furrow.operators.distributions import describe
from furrow.operators.joins import salted_join
from furrow.operators.panel import PANEL_KEY, last_year
from furrow.operators.yields import (
    current_yields,
    build_latest_yield_merge,
    find_invalid_yields,
)
from furrow.plans.training_set import load_prepared_rows, load_training_rows
from furrow.sources.geojson import to_geojson_geometry, write_features
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import materialize
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_table

__all__ = [
    "yield_survey_upsert",
    "mean_yield_by_year",
    "mean_yield_by_county",
    "county_yield_trend",
    "attach_county_mean",
    "yield_map_export",
    "average_yield_map",
]


def load_latest_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest yield for each county and crop year directly from the survey."""
    return current_yields(
        read_table(spark, data_dir, "crop_yields"),
        read_table(spark, data_dir, "county_codes"),
    )


def yield_survey_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of survey records into the ``current_yields`` table.

    Run on each release with the same ``out_dir`` to insert new county-years and update revised
    ones. The upsert is idempotent, and releases can be loaded in any order.
    Invalid rows are deduplicated and appended to ``yield_quarantine`` with a rejection reason.
    """
    survey = read_table(spark, data_dir, "crop_yields")
    county_codes = read_table(spark, data_dir, "county_codes")
    outputs = Outputs(spark, out_dir, data_dir)
    quarantine = StoredTable(spark, outputs.path("yield_quarantine"))
    quarantine.append_distinct(
        find_invalid_yields(survey, county_codes), "published_at"
    )
    table = StoredTable(spark, outputs.path("current_yields"), "crop_year")
    table.upsert(current_yields(survey, county_codes), build_latest_yield_merge())
    return table.read()


def mean_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean yield across counties for each training year."""
    return (
        load_training_rows(spark, data_dir)
        .groupBy("crop_year")
        .agg(expr("count(*) AS n_counties"), expr("avg(yield_value) AS mean_yield"))
    )


def mean_yield_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's mean yield and year range over the training set."""
    return (
        load_training_rows(spark, data_dir)
        .groupBy("county")
        .agg(
            expr("count(*) AS n_years"),
            expr("min(crop_year) AS first_year"),
            expr("max(crop_year) AS last_year"),
            expr("max(crop_year) - min(crop_year) + 1 AS span_years"),
            expr("avg(yield_value) AS mean_yield"),
        )
    )


def county_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each county's training yields and return its slope and R-squared.

    Both are null for a county with a single year. R-squared is also null for constant yields.
    """
    return (
        load_training_rows(spark, data_dir)
        .groupBy("county")
        .agg(
            expr("count(*) AS n_years"),
            expr("regr_slope(yield_value, crop_year) AS yearly_gain"),
            F.pow(pearson("crop_year", "yield_value"), 2).alias("r_squared"),
        )
    )


def attach_county_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the county's mean yield across all years to each county-year row."""
    county_mean = (
        avg("yield_value").over(Window.partitionBy("county")).alias("avg_yield")
    )
    return load_prepared_rows(spark, data_dir).select(
        *PANEL_KEY, "yield_value", county_mean
    )


def yield_map_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export county-year yields with their county geometries as the GeoJSON layer ``yield_map``.

    Counties are joined to shapes by name, and unmatched counties get a null geometry. Also reports
    summary statistics of the exported yields.
    """
    yields = materialize(
        load_prepared_rows(spark, data_dir).select(*PANEL_KEY, "yield_value")
    )
    layer = _join_geometries(yields, read_table(spark, data_dir, "county_shapes"))
    outputs = Outputs(spark, out_dir, data_dir)
    write_features(
        layer, outputs.path("yield_map"), [*PANEL_KEY, "yield_value", "fips_int"]
    )
    summary = describe(layer, ["yield_value"]).drop("column_name").first()
    outputs.report("yield_map", **(summary.asDict() if summary else {"n": 0}))
    return layer.selectExpr(
        *PANEL_KEY,
        "name_key",
        "yield_value",
        "fips_int",
        "coalesce(n_vertices, 0) AS n_vertices"
    )


def average_yield_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    map_year: int | None = None,
) -> DataFrame:
    """Export each county's mean and ``map_year`` yields as the GeoJSON layer ``average_yield_map``.

    ``map_year`` defaults to the latest crop year.
    """
    panel = load_prepared_rows(spark, data_dir)
    county_yields = (
        panel.withColumn(
            "map_year", last_year(panel) if map_year is None else lit(map_year)
        )
        .groupBy("county", "map_year")
        .agg(
            expr("count(*) AS n_years"),
            expr("avg(yield_value) AS avg_yield"),
            expr("max(IF(crop_year = map_year, yield_value, NULL)) AS year_yield"),
        )
    )
    layer = _join_geometries(
        materialize(county_yields), read_table(spark, data_dir, "county_shapes")
    )
    columns = ["county", "fips_int", "n_years", "avg_yield", "map_year", "year_yield"]
    write_features(
        layer, Outputs(spark, out_dir, data_dir).path("average_yield_map"), columns
    )
    return layer.select(*columns)


def _join_geometries(rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Left join each shape's FIPS code, vertex count and GeoJSON on the normalised county name."""
    geometries = shapes.select(
        name_key("countyname").alias("name_key"),
        "fips_int",
        size(flatten_vertices("shape")).alias("n_vertices"),
        to_geojson_geometry("shape").alias("geometry"),
    )
    keyed = rows.withColumn("name_key", name_key("county"))
    # Use an anti join plus an inner join: unlike an outer join, an inner join can split skewed
    # keys where many shapes share a name.
    unmatched = keyed.join(
        geometries.select("name_key").distinct(), "name_key", "left_anti"
    )
    matched = salted_join(keyed, geometries, ["name_key"], "inner")
    return matched.unionByName(unmatched, allowMissingColumns=True)
