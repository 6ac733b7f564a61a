"""End-to-end pipeline: run all four stages, from raw tables to yield predictions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from furrow.functions.numbers import all_finite
from furrow.models.experiments import Experiment
from furrow.models.selection import select_on_training
from furrow.models.yield_model import YieldModel, resolve_learner
from furrow.operators.panel import materialized_split, prepare_panel, with_lagged_yield
from furrow.operators.residuals import mse_by_split
from furrow.operators.season_features import (
    FeatureTable,
    validate_feature_options,
    build_county_features,
    build_station_seasons,
    compute_feature_completeness,
)
from furrow.plans.features import build_features
from furrow.plans.selection import build_coefficient_table
from furrow.plans.stations import chosen_stations
from furrow.plans.yields import load_latest_yields
from furrow.settings import SETTLED_PERIOD, TEST_YEARS, DateRange
from furrow.sources.outputs import Outputs
from furrow.sources.tables import (
    validate_table_schemas,
    compute_input_fingerprint,
    read_table,
)

__all__ = ["raw_to_forecast", "forecast_open_season", "select_weekly_features"]

RAW_TABLES = ("stations", "county_codes", "county_shapes", "daily_obs", "crop_yields")
OPTIONAL_TABLES = ("geocode_replies",)
OPEN_SEASON_EXPERIMENT = 20


def raw_to_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "week",
    algo: str = "linear",
    test_years: int = TEST_YEARS,
) -> DataFrame:
    """Select stations, build features, prepare the training set, fit a model and predict.

    Each stage is checkpointed in ``out_dir``: ``stations``, ``features``, ``examples``, ``model``
    and ``predictions``. A rerun resumes after the last completed stage, and fails if an input file
    has changed. Reports the train and test MSE.
    """
    learner = resolve_learner(algo)
    validate_feature_options(level)
    validate_table_schemas(spark, data_dir, RAW_TABLES, OPTIONAL_TABLES)
    outputs = Outputs(spark, out_dir, data_dir)
    fingerprint = compute_input_fingerprint(
        spark, data_dir, RAW_TABLES + OPTIONAL_TABLES
    )
    outputs.claim(input=fingerprint, level=level, algo=algo, test_years=test_years)

    chosen = outputs.table_stage("stations", lambda: chosen_stations(spark, data_dir))
    features = outputs.table_stage(
        "features", lambda: build_features(spark, data_dir, chosen, level)[0].wide()
    )
    examples = outputs.table_stage(
        "examples",
        lambda: _build_training_set(FeatureTable.from_wide(features), test_years),
    )

    def train(path: str) -> None:
        YieldModel.on_fold(select_on_training(examples), learner).publish(spark, path)

    model = YieldModel.latest(spark, outputs.stage("model", train))

    def predict() -> DataFrame:
        return model.transform(examples).selectExpr(
            "bigint(county) AS fips",
            "crop_year",
            "data_split",
            "lag_value",
            "yield_value AS y_true",
            "y_pred",
        )

    predictions = outputs.table_stage("predictions", predict)
    outputs.report("forecast", **mse_by_split(predictions))
    return predictions


def forecast_open_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: date = SETTLED_PERIOD.end,
    algo: str = "linear",
    experiment: int = OPEN_SEASON_EXPERIMENT,
) -> DataFrame:
    """Forecast yields for the open (unharvested) season from its weather up to ``last_day``.

    The open season is the latest one reported by any selected station. The model is trained on all
    earlier harvested seasons, using only weekly features also available in the open season. The
    prediction is null for counties without a lagged yield or a station location. Saves the model
    to the experiment, writes ``open_season_forecasts`` and reports the training MSE.
    """
    learner = resolve_learner(algo)
    outputs = Outputs(spark, out_dir, data_dir)
    chosen = chosen_stations(spark, data_dir)
    raw = read_table(spark, data_dir, "daily_obs")
    seasons = build_station_seasons(
        raw, chosen, "week", period=DateRange(SETTLED_PERIOD.start, last_day)
    )
    open_year = seasons.rows.select(F.max("crop_year")).first()[0]
    if open_year is None:
        raise ValueError(
            f"No chosen station has reported a day of a season by {last_day}"
        )

    past_yields = load_latest_yields(spark, data_dir).filter(f"crop_year < {open_year}")
    open_season_keys = chosen.selectExpr("fips", f"{open_year} AS crop_year")
    county_years = past_yields.unionByName(open_season_keys, allowMissingColumns=True)
    table = build_county_features(
        seasons, compute_feature_completeness(seasons), chosen, county_years
    )

    past_features = replace(table, rows=table.rows.filter(f"crop_year < {open_year}"))
    fold = select_on_training(_build_training_set(past_features, test_years=0))
    model = YieldModel.on_fold(fold, learner)
    Experiment(outputs, experiment, RAW_TABLES + OPTIONAL_TABLES).save_model(model)
    train_mse, _ = learner.errors(model.regressor, fold)
    outputs.report("open_season", crop_year=open_year, train_mse=train_mse)

    current_features = replace(
        table,
        rows=with_lagged_yield(_use_fips_as_county(table.rows)).filter(
            f"crop_year = {open_year}"
        ),
    )
    forecasts = model.transform(current_features.wide()).select(
        col("county").cast("long").alias("fips"),
        "crop_year",
        "lag_value",
        when(all_finite(["lag_value", "lat", "lon", "elev"]), col("y_pred")).alias(
            "y_pred"
        ),
    )
    county_forecasts = chosen.select("fips", "county", "stid").join(forecasts, "fips")
    return outputs.table("open_season_forecasts", county_forecasts)


def select_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run L1 feature selection on the hundreds of weekly features built from the raw tables."""
    table, _ = build_features(spark, data_dir, chosen_stations(spark, data_dir))
    return build_coefficient_table(
        spark, select_on_training(_build_training_set(table, TEST_YEARS))
    )


def _build_training_set(table: FeatureTable, test_years: int) -> DataFrame:
    """Add the lagged yield and train/test split, converting to wide format only at the end."""
    return replace(
        table,
        rows=materialized_split(
            prepare_panel(_use_fips_as_county(table.rows)), test_years
        ),
    ).wide()


def _use_fips_as_county(rows: DataFrame) -> DataFrame:
    """Use the FIPS code as the county key, since names are not unique across states."""
    return rows.selectExpr("string(fips) AS county", "* EXCEPT (fips, county)")
