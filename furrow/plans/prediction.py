"""Stage four: individual models and their ensemble, each fitted on the training split only."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from furrow.functions.numbers import all_finite
from furrow.models.classifier import SelectiveClassifier
from furrow.models.encoding import Design
from furrow.models.experiments import Experiment
from furrow.models.learner import Params
from furrow.models.linear import fit_with_all_indicators
from furrow.models.yield_model import VotingModel, YieldModel, resolve_learner
from furrow.operators.panel import PANEL_KEY, numeric_columns, filter_split, with_split
from furrow.operators.parallelism import run_concurrently
from furrow.operators.residuals import mse_by_split
from furrow.plans.selection import fit_panel_selection
from furrow.plans.training_set import materialize_split_rows
from furrow.plans.tuning import finished_experiment, train_linear_grid
from furrow.settings import EXPERIMENT_NUMBERS, TEST_YEARS, VALIDATION_YEARS
from furrow.sources.outputs import Outputs
from furrow.sources.tables import read_panel

__all__ = [
    "baseline_linear_model",
    "batch_predict_saved_model",
    "predict_with_experiment",
    "lasso_regression",
    "random_forest_regression",
    "boosted_tree_regression",
    "model_error_breakdown",
    "voting_ensemble",
    "l1_select_classifier",
]

_LABELLED = (*PANEL_KEY, "data_split", "yield_value AS y_true")


def baseline_linear_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a least-squares baseline on all counties and columns, without lag or feature selection.

    Trains on the years before the validation and test splits, returns the fitted values and
    reports the training MSE.
    """
    panel = read_panel(spark, data_dir)
    train_df = filter_split(with_split(panel, TEST_YEARS, VALIDATION_YEARS), "train")
    complete_df = train_df.filter(all_finite(numeric_columns(panel)))
    fitted_df = fit_with_all_indicators(complete_df, Design.of(panel), PANEL_KEY)
    metrics = mse_by_split(fitted_df.withColumn("data_split", lit("train")))
    Outputs(spark, out_dir, data_dir).report("baseline", **metrics)
    return fitted_df


def load_or_fit_model(store: Experiment, data_dir: str) -> YieldModel:
    """Load an experiment's model, first fitting and saving a least-squares model if none exists."""
    if store.describe_model() is None:
        fold = fit_panel_selection(store.spark, data_dir)
        store.save_model(YieldModel.on_fold(fold, resolve_learner("linear")))
    return store.load_model()


def batch_predict_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: int = EXPERIMENT_NUMBERS["linear"],
) -> DataFrame:
    """Fit a least-squares model, save it to an experiment, then reload it and score all rows.

    Writes ``predictions`` to the experiment directory.
    """
    store = Experiment(Outputs(spark, out_dir, data_dir), experiment)
    fold = fit_panel_selection(spark, data_dir)
    store.save_model(YieldModel.on_fold(fold, resolve_learner("linear")))
    return _write_predictions(store, fold.rows)


def predict_with_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: int = EXPERIMENT_NUMBERS["lasso"],
) -> DataFrame:
    """Score all prepared rows with an experiment's saved model, even one trained on another panel.

    Runs a grid search first only if the experiment has no saved model. Writes ``predictions`` to
    the experiment directory.
    """
    outputs = Outputs(spark, out_dir, data_dir)
    store = Experiment(outputs, experiment)
    if store.describe_model() is None:
        finished_experiment(outputs, experiment, train_linear_grid)
    return _write_predictions(store, materialize_split_rows(spark, data_dir))


def _write_predictions(store: Experiment, rows: DataFrame) -> DataFrame:
    scored_df = store.load_model().transform(rows)
    return store.folder.table("predictions", scored_df.selectExpr(*_LABELLED, "y_pred"))


def lasso_regression(
    spark: SparkSession, data_dir: str, params: Params | None = None
) -> DataFrame:
    """Predict yield with an L1-regularised linear model on the selected features."""
    return _fit_and_predict(spark, data_dir, "lasso", params)


def random_forest_regression(
    spark: SparkSession, data_dir: str, params: Params | None = None
) -> DataFrame:
    """Predict yield with a random forest on the selected features."""
    return _fit_and_predict(spark, data_dir, "forest", params)


def boosted_tree_regression(
    spark: SparkSession, data_dir: str, params: Params | None = None
) -> DataFrame:
    """Predict yield with gradient-boosted trees on the selected features."""
    return _fit_and_predict(spark, data_dir, "boosted", params)


def model_error_breakdown(
    spark: SparkSession,
    data_dir: str,
    algo: str = "linear",
    params: Params | None = None,
) -> DataFrame:
    """Fit a model and compute its test error metrics by county, by year and overall.

    ``scope`` identifies each row's aggregation level; rolled-up key columns are null.
    """
    scope_sql = """CASE WHEN grouping(county) = 0 THEN 'county'
                    WHEN grouping(crop_year) = 0 THEN 'year' ELSE 'overall' END"""
    return (
        filter_split(_fit_and_predict(spark, data_dir, algo, params), "test")
        .selectExpr(*PANEL_KEY, "y_true - y_pred AS residual")
        .groupingSets([["county"], ["crop_year"], []], *PANEL_KEY)
        .agg(
            expr(f"{scope_sql} AS scope"),
            expr("count(*) AS n"),
            expr("avg(residual * residual) AS mse"),
            expr("avg(residual) AS mean_residual"),
            expr("stddev_samp(residual) AS std_residual"),
        )
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, algo: str, params: Params | None
) -> DataFrame:
    fold = fit_panel_selection(spark, data_dir)
    model = YieldModel.on_fold(fold, resolve_learner(algo), params)
    return model.transform(fold.rows).selectExpr(*_LABELLED, "y_pred")


def voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    members: Mapping[str, int] = EXPERIMENT_NUMBERS,
) -> DataFrame:
    """Refit the given experiments' saved models and average their predictions with equal weights.

    ``members`` maps each algorithm to its experiment in ``out_dir``. Missing models are fitted
    with default hyperparameters and saved. Writes ``ensemble_predictions`` and reports their MSE.
    """
    fold = fit_panel_selection(spark, data_dir)
    outputs = Outputs(spark, out_dir, data_dir)

    def refit(algo: str) -> YieldModel:
        experiment = Experiment(outputs, members[algo])
        metadata = experiment.describe_model()
        if metadata is None:
            # The new model is fitted on the current training rows, so it needs no refit.
            experiment.save_model(YieldModel.on_fold(fold, resolve_learner(algo)))
            return experiment.load_model()
        if metadata["algo"] != algo:
            raise ValueError(
                f"Experiment {members[algo]} holds {metadata['algo']}, not {algo}"
            )
        return YieldModel.on_fold(fold, resolve_learner(algo), metadata["settings"])

    ensemble = VotingModel(
        dict(zip(members, run_concurrently(spark, refit, members), strict=True))
    )
    prediction_columns = [f"pred_{algo}" for algo in members]
    scored_df = ensemble.transform(fold.rows).selectExpr(
        *_LABELLED, *prediction_columns, "y_pred"
    )
    predictions = outputs.table("ensemble_predictions", scored_df)
    outputs.report("ensemble", **mse_by_split(predictions))
    return predictions


def l1_select_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    penalty: float = 0.01,
    n_trees: int = 100,
    max_depth: int = 6,
) -> DataFrame:
    """Predict whether a county's yield increased, using a random forest.

    Selects features with an L1-regularised classifier and reports their names.
    """
    df = materialize_split_rows(spark, data_dir)
    design = replace(Design.of(df), label="rose")
    df = df.selectExpr("*", "yield_value > lag_value AS rose")
    train_df = filter_split(df, "train")
    classifier = SelectiveClassifier.fit(train_df, design, penalty, n_trees, max_depth)
    selected_features = [feature.name for feature in classifier.features]
    Outputs(spark, out_dir, data_dir).report("classifier", features=selected_features)
    return classifier.transform(df).select(
        *PANEL_KEY, "data_split", "rose", "probability", "predicted"
    )
