"""Test feature selection and linear models against a dense fit with all counties one-hot encoded."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression

from furrow.models import solvers
from furrow.models.yield_model import YieldRegressor
from furrow.operators.moments import Moments
from furrow.plans import prediction, selection
from furrow.plans.training_set import load_training_rows
from tests import by_hand
from tests.support import report, read_input_table


def close(expected):
    return pytest.approx(expected, rel=1e-6, abs=1e-6)


@pytest.fixture(scope="module")
def rows(planted):
    return by_hand.load_prepared_rows(planted)


@pytest.fixture(scope="module")
def training(rows):
    return by_hand.split_train_test(rows)[0]


def test_lasso_selection_matches_reference(spark, odd):
    actual = dict(selection.lasso_select_features(spark, odd).collect())
    assert actual == close(
        by_hand.selection(by_hand.split_train_test(by_hand.load_prepared_rows(odd))[0])
    )


def test_lasso_selection_recovers_informative_features(spark, planted, training):
    actual = dict(selection.lasso_select_features(spark, planted).collect())
    assert actual == close(by_hand.selection(training))
    assert {"onehot__county_O'Hara", "onehot__county_${x}\\", "std__rain"} <= set(
        actual
    )
    assert not {"onehot__county_Ash", "std__noise", "std__constant"} & set(actual)


def test_selection_by_fold(spark, planted, training, as_if_large):
    actual = selection.selection_by_fold(spark, planted).toPandas()
    for fold, (train_pdf, _) in enumerate(by_hand.make_expanding_folds(training)):
        weights = actual[actual.fold == fold].set_index("feature").coefficient.to_dict()
        assert weights == close(by_hand.selection(train_pdf))
    assert list(actual.n_folds) == list(
        actual.groupby("feature").fold.transform("size")
    )


def test_select_source_columns(spark, planted, training, out):
    actual = selection.select_source_columns(spark, planted, out).toPandas()
    features = by_hand.selection(training)
    expected = {
        "county" if "onehot" in name else name.removeprefix("std__")
        for name in features
    }
    assert set(actual.column_name[actual.selected]) == expected
    output_df = spark.read.parquet(f"{out}/selected_features")
    assert set(output_df.columns) == expected | {"county", "crop_year", "data_split"}
    with pytest.raises(ValueError, match="lasso"):
        selection.select_source_columns(spark, planted, method="ridge")


def test_baseline_matches_least_squares(spark, odd, out):
    panel = by_hand.sort_by_time(read_input_table(odd, "season_panel").to_pandas())
    train_pdf = panel[panel.crop_year <= panel.crop_year.max() - 10].assign(
        data_split="train"
    )
    train_pdf = train_pdf.replace([np.inf, -np.inf], np.nan).dropna()
    x = by_hand.encode(train_pdf, train_pdf).to_numpy()
    intercept, weights = by_hand.fit_least_squares(x, train_pdf.yield_value)
    actual = by_hand.sort_by_time(
        prediction.baseline_linear_model(spark, odd, out).toPandas()
    )
    assert actual.y_pred.to_numpy() == close(intercept + x @ weights)
    assert report(out, "baseline") == close(
        {"train_mse": by_hand.mse(actual.y_true, actual.y_pred)}
    )


@pytest.mark.parametrize(
    "job, model",
    [
        (prediction.batch_predict_saved_model, {}),
        (prediction.lasso_regression, {"solve": by_hand.lasso, "alpha": 0.1}),
    ],
)
def test_predictions_match_reference(spark, planted, rows, training, job, model):
    actual = by_hand.sort_by_time(job(spark, planted).toPandas())
    assert list(actual.data_split) == list(rows.data_split)
    assert actual.y_pred.to_numpy() == close(
        by_hand.ReferenceModel(training, **model).predict(rows)
    )


def test_error_breakdown(spark, planted, rows, training):
    test_pdf = by_hand.split_train_test(rows)[1]
    residuals = test_pdf.yield_value - by_hand.ReferenceModel(training).predict(
        test_pdf
    )
    actual = prediction.model_error_breakdown(spark, planted).toPandas()
    assert list(actual.mse[actual.scope == "overall"]) == close([(residuals**2).mean()])
    for scope, key in (("county", "county"), ("year", "crop_year")):
        bias = actual[actual.scope == scope].set_index(key).mean_residual.to_dict()
        assert bias == close(residuals.groupby(test_pdf[key]).mean().to_dict())


def test_lasso_solver_matches_mllib(spark, planted):
    fold = selection.fit_panel_selection(spark, planted)
    estimator = LinearRegression(
        regParam=0.1, elasticNetParam=1, standardization=False, tol=1e-14, maxIter=5000
    )
    expected = estimator.fit(fold.training_vectors()).coefficients.toArray()
    assert solvers.lasso(fold.training, 0.1).weights == pytest.approx(
        expected, abs=1e-3
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6), st.integers(2, 60), st.integers(1, 80), st.floats(0.01, 10)
)
def test_lasso_is_optimal_with_duplicate_columns_and_more_features_than_rows(
    seed, n, k, alpha
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, k)) + 5 * rng.normal(size=(n, 1))
    x = np.column_stack([x, x[:, 0], -x[:, -1], np.full(n, 0.1)])
    y = 20 * x[:, 0] + 10 * rng.normal(size=n)
    model = solvers.lasso(Moments.of(np.column_stack([x, y])), alpha)
    neg_gradient = x.T @ (y - model.intercept - x @ model.weights) / n
    active = model.weights != 0
    assert np.all(np.abs(neg_gradient) <= alpha + 1e-5)
    assert neg_gradient[active] == pytest.approx(
        alpha * np.sign(model.weights[active]), abs=1e-5
    )


def test_regressor_works_as_pipeline_stage(spark, planted, training):
    train_df = load_training_rows(spark, planted)
    model = Pipeline(stages=[YieldRegressor("linear", fit_intercept=False)]).fit(
        train_df
    )
    actual = by_hand.sort_by_time(
        model.transform(train_df).toPandas()
    ).y_pred.to_numpy()
    assert actual == close(
        by_hand.ReferenceModel(training, fit_intercept=False).predict(training)
    )


def test_pipeline_save_and_load_preserves_params(spark, planted, training, out):
    regressor = YieldRegressor("lasso")
    param_map = {
        regressor.settings: {"alpha": 2.0},
        regressor.predictionCol: "a forecast",
    }
    Pipeline(stages=[regressor]).copy(param_map).save(f"{out}/unfitted")
    train_df = load_training_rows(spark, planted)
    Pipeline.load(f"{out}/unfitted").fit(train_df).save(f"{out}/fitted")
    loaded_model = PipelineModel.load(f"{out}/fitted")
    actual = by_hand.sort_by_time(loaded_model.transform(train_df).toPandas())
    expected = by_hand.ReferenceModel(training, by_hand.lasso, alpha=2.0).predict(
        training
    )
    assert actual["a forecast"].to_numpy() == close(expected)


def test_regressor_accepts_numeric_category_column(spark):
    df = spark.range(40).selectExpr(
        "id % 4 AS fips", "IF(id % 4 = 1, 100D, 0D) AS harvest"
    )
    model = YieldRegressor("linear", label="harvest", category="fips").fit(df)
    assert [feature.name for feature in model.features] == ["onehot__fips_1"]
    assert model.transform(df).where("abs(y_pred - harvest) < 1e-9").count() == 40


@pytest.mark.parametrize(
    "rain, error", [(2.0, "No feature was selected"), (None, "missing")]
)
def test_fit_raises_on_constant_label_or_missing_values(spark, rain, error):
    train_pdf = pd.DataFrame(
        {"county": ["a", "b"], "rain": [1.0, rain], "yield_value": 5.0}
    )
    with pytest.raises(ValueError, match=error):
        YieldRegressor("linear").fit(spark.createDataFrame(train_pdf))
