"""Evaluate logged forecasts against surveyed yields to build the tables for the error charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from furrow.operators.binning import N_BINS, Bins
from furrow.operators.folds import get_distinct_years
from furrow.operators.joins import join_lookup
from furrow.operators.ordered import with_running
from furrow.operators.residuals import (
    mse_by,
    residual_band_by,
    with_residual,
    yearly_residuals,
)
from furrow.operators.stations import normalize_county_names
from furrow.plans.yields import load_latest_yields
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import materialize
from furrow.sources.tables import read_table

__all__ = [
    "prediction_residuals",
    "prediction_density",
    "train_test_mse",
    "mse_by_year",
    "mse_by_county",
    "worst_forecasts",
    "residual_spread_by_county",
    "residual_matrix",
    "logged_ensemble_error",
]


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals of distinct forecasts against the latest yields, where both are finite."""
    forecasts = read_table(spark, data_dir, "forecast_log").distinct()
    return (
        with_residual(forecasts, load_latest_yields(spark, data_dir))
        .filter("y_true IS NOT NULL AND residual IS NOT NULL")
        .select(
            "experiment",
            "fips",
            "crop_year",
            "data_split",
            "y_true",
            "y_pred",
            "residual",
        )
    )


def prediction_density(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Build a 2D histogram of predicted and actual yields, avoiding scatter plot overplotting.

    Returns one row per experiment, year and non-empty bin, identified by its two lower edges. All
    experiments share the same bins, so their plots are comparable.
    """
    residuals = materialize(prediction_residuals(spark, data_dir))
    bins = Bins.over(residuals, ["y_true", "y_pred"], n_bins)
    lower_edges = [
        expr(
            f"{bins.edge(str(index), bins.bin_no(str(index), column))} AS {column}_low"
        )
        for index, column in enumerate(bins.columns)
    ]
    return residuals.groupBy("experiment", "crop_year", *lower_edges).agg(
        expr("count(*) AS n")
    )


def train_test_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's mean squared error on the train and test splits."""
    return mse_by(prediction_residuals(spark, data_dir), ["experiment", "data_split"])


def mse_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test MSE per experiment and crop year."""
    return mse_by(_get_test_residuals(spark, data_dir), ["experiment", "crop_year"])


def mse_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counties by test MSE within each experiment."""
    errors = mse_by(_get_test_residuals(spark, data_dir), ["experiment", "fips"])
    county_errors = errors.join(
        normalize_county_names(read_table(spark, data_dir, "county_codes")), "fips"
    )
    # Round the MSE so that floating-point noise does not affect the ranking.
    county_errors = county_errors.withColumn("rounded", F.round("mse", 8))
    ranked = with_running(
        county_errors, ["experiment"], ["rounded", "fips"], "place", "1"
    )
    return ranked.select("experiment", "fips", "county", "n", "mse", "place")


def worst_forecasts(spark: SparkSession, data_dir: str, n_worst: int = 5) -> DataFrame:
    """Return each experiment's top ``n_worst`` test forecasts by absolute error, largest first.

    Ties are broken by FIPS code and year. Spark applies the top-N limit within each task before
    the shuffle, so no task receives a whole experiment.
    """
    if n_worst < 0:
        raise ValueError(f"The number of forecasts cannot be {n_worst}")
    rank_window = Window.partitionBy("experiment").orderBy(
        -F.abs("residual"), "fips", "crop_year"
    )
    return (
        _get_test_residuals(spark, data_dir)
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {n_worst}")
        .join(
            normalize_county_names(read_table(spark, data_dir, "county_codes")), "fips"
        )
        .select(
            "experiment",
            "place",
            "fips",
            "county",
            "crop_year",
            "y_true",
            "y_pred",
            "residual",
        )
        .orderBy("experiment", "place")
    )


def residual_spread_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's bias (mean test residual) with a band of one standard deviation."""
    return residual_band_by(
        _get_test_residuals(spark, data_dir), ["experiment", "fips"]
    )


def residual_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot each experiment's test residuals into a full county-by-year grid for a heat map.

    Writes ``residual_matrix`` with a column per year, and returns one row per cell.
    """
    residuals = materialize(
        yearly_residuals(_get_test_residuals(spark, data_dir), ["experiment", "fips"])
    )
    observed_years = residuals.selectExpr(
        "experiment", "explode(map_keys(residuals)) AS crop_year"
    )
    years = get_distinct_years(observed_years)
    wide_df = residuals.selectExpr(
        "experiment", "fips", *(f"residuals[{y}] AS `{y}`" for y in years)
    )
    Outputs(spark, out_dir, data_dir).table("residual_matrix", wide_df)

    years_by_experiment = observed_years.groupBy("experiment").agg(
        expr("collect_set(crop_year) AS years")
    )
    return (
        join_lookup(
            residuals, years_by_experiment, ["experiment"], extra_bytes=4 * len(years)
        )
        .selectExpr("*", "explode(years) AS crop_year")
        .selectExpr(
            "experiment", "fips", "crop_year", "residuals[crop_year] AS residual"
        )
    )


def logged_ensemble_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MSE of an equal-weight ensemble of all logged experiments with their mean MSE.

    Includes only county-years that have a forecast from every experiment.
    """
    experiments = (
        read_table(spark, data_dir, "forecast_log").select("experiment").distinct()
    )
    return (
        prediction_residuals(spark, data_dir)
        .groupBy("fips", "crop_year", "data_split")
        .agg(
            expr("count(*) AS n_members"),
            expr("pow(avg(residual), 2) AS vote_error"),
            expr("var_pop(residual) AS disagreement"),
        )
        .filter(col("n_members") == experiments.select(count("*")).scalar())
        .groupBy("data_split", "n_members")
        .agg(
            expr("count(*) AS n"),
            expr("avg(vote_error) AS ensemble_mse"),
            expr("avg(vote_error) + avg(disagreement) AS member_mse"),
        )
    )


def _get_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_residuals(spark, data_dir).filter("data_split = 'test'")
