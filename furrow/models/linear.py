"""Linear regressors, fitted from a fold's precomputed moments without scanning the data."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.functions.sql import array, number, quote_identifier
from furrow.models.encoding import Design
from furrow.models.learner import Trial, Learner, Params, TrialResult
from furrow.models.selection import Fold, linear_prediction_sql
from furrow.models.solvers import Line, lasso, least_squares
from furrow.operators.moments import compute_moments_by
from furrow.sources import files
from furrow.sources.scratch import materialize


class LinearLearner(Learner):
    """Base class for learners that fit a linear model (:class:`Line`)."""

    def predict(self, regressor: Line, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "y_pred", expr(_array_prediction_sql(regressor, "encoded"))
        )

    def explain(self, regressor: Line, df: DataFrame, n_features: int) -> DataFrame:
        means = df.selectExpr(
            *(f"avg(encoded[{i}])" for i in range(n_features))
        ).first()
        shapley_sql = array(
            f"{number(weight)} * (encoded[{i}] - {number(mean or 0)})"
            for i, (weight, mean) in enumerate(zip(regressor.weights, means))
        )
        return df.withColumn("shapley_values", expr(shapley_sql))

    def save(self, regressor: Line, spark: SparkSession, path: str) -> None:
        content = {
            "intercept": regressor.intercept,
            "weights": regressor.weights.tolist(),
        }
        files.write_json(spark, files.join(path, "line.json"), content)

    def load(self, spark: SparkSession, path: str) -> Line:
        content = files.read_json(spark, files.join(path, "line.json"))
        return Line(content["intercept"], np.array(content["weights"]))

    def errors(self, regressor: Line, fold: Fold) -> tuple[float, float | None]:
        return regressor.mse(fold.training), fold.validation and regressor.mse(
            fold.validation
        )

    def score_all(
        self, folds: Sequence[Fold], trials: Sequence[Trial]
    ) -> Iterator[list[TrialResult]]:
        """Yield all results in one batch, since these fits are faster than a single log write."""
        yield [self.score(folds[trial.fold], trial) for trial in trials]


class LeastSquares(LinearLearner):
    """Ordinary least squares."""

    algo = "linear"
    default_params = {"fit_intercept": True}

    def fit(self, fold: Fold, params: Params) -> Line:
        return least_squares(fold.training, **self.settings(params))


class Lasso(LinearLearner):
    """L1-penalised least squares with an unpenalised intercept."""

    algo = "lasso"
    default_params = {"alpha": 0.1}

    def fit(self, fold: Fold, params: Params) -> Line:
        return lasso(fold.training, **self.settings(params))


def fit_with_all_indicators(
    df: DataFrame, design: Design, keep_cols: Sequence[str]
) -> DataFrame:
    """Fit least squares on all indicators and numeric columns, returning ``y_true`` and ``y_pred``.

    Demeaning within each county is equivalent to fitting county indicators (the Frisch-Waugh-Lovell
    theorem), so the problem size depends on the number of numeric columns, not of counties. Each
    county's window partition is bounded by the number of time periods.
    """
    columns = [quote_identifier(column) for column in (*design.numeric, design.label)]
    means_sql = array(
        f"avg({c}) OVER (PARTITION BY {quote_identifier(design.category)})"
        for c in columns
    )
    # Zero out rounding error so that a column constant within counties does not appear informative.
    demean_sql = "(x, mean) -> IF(abs(x - mean) <= 1e-13 * abs(x), 0D, x - mean)"
    centred_df = materialize(
        df.selectExpr("*", f"{means_sql} AS means").selectExpr(
            *keep_cols,
            f"{columns[-1]} AS y_true",
            f"zip_with({array(columns)}, means, {demean_sql}) AS centred",
        )
    )
    moments = compute_moments_by(
        centred_df, [f"centred[{i}]" for i in range(len(columns))]
    ).get(0)
    if moments is None:
        raise ValueError("There are no training rows to fit")

    scales = np.append(
        np.where(moments.deviation > 0, moments.deviation, 1.0)[:-1], 1.0
    )
    weights = least_squares(moments.rescaled(range(len(columns)), 0.0, scales)).weights
    # Appending a weight of -1 for the label makes the expression evaluate to y_pred - y_true.
    error_sql = _array_prediction_sql(
        Line(0.0, np.append(weights, -1.0) / scales), "centred"
    )
    return centred_df.selectExpr(
        *keep_cols, "y_true", f"y_true + {error_sql} AS y_pred"
    )


def _array_prediction_sql(model: Line, column: str) -> str:
    return linear_prediction_sql(
        model, [f"{column}[{i}]" for i in range(len(model.weights))]
    )
