"""Yield forecast residuals and error metrics. A positive residual is an underprediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from furrow.functions.numbers import finite_or_null
from furrow.operators.yields import YIELD_KEY

# Means and standard deviations this close to zero are treated as rounding error.
NOISE_TOLERANCE = 1e-9


def with_residual(forecasts: DataFrame, yields: DataFrame) -> DataFrame:
    """Add ``y_true`` and the ``residual``, which is null if the forecast cannot be scored."""
    actuals = yields.selectExpr(*YIELD_KEY, "yield_value AS y_true")
    return forecasts.join(actuals, list(YIELD_KEY), "left").withColumn(
        "residual", col("y_true") - finite_or_null("y_pred")
    )


def mse_by(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and mean squared error per key."""
    return scored_df.groupBy(*keys).agg(
        expr("count(*) AS n"), expr("avg(residual * residual) AS mse")
    )


def residual_band_by(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean residual per key, with a band of +/- one sample standard deviation."""
    agg_exprs = [
        expr(f"IF(abs({statistic}) <= {NOISE_TOLERANCE}, 0D, {statistic}) AS {name}")
        for name, statistic in (
            ("mean_residual", "avg(residual)"),
            ("std_residual", "stddev_samp(residual)"),
        )
    ]
    return (
        scored_df.groupBy(*keys)
        .agg(expr("count(*) AS n"), *agg_exprs)
        .selectExpr(
            "*",
            "mean_residual - std_residual AS band_low",
            "mean_residual + std_residual AS band_high",
        )
    )


def yearly_residuals(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect a ``residuals`` map by crop year for each key. Duplicate years raise an error."""
    return scored_df.groupBy(*keys).agg(
        expr("map_from_entries(collect_list(struct(crop_year, residual))) AS residuals")
    )


def mse_by_split(predictions: DataFrame) -> dict[str, float]:
    """Return the mean squared error of ``y_pred`` per data split, with keys like ``test_mse``."""
    scored_df = predictions.selectExpr("data_split", "y_true - y_pred AS residual")
    return {
        f"{row.data_split}_mse": row.mse
        for row in mse_by(scored_df, ["data_split"]).collect()
    }
