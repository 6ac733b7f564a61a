"""Reference implementations of the linear models, on a dense matrix with one-hot encoded counties."""

import numpy as np
import pandas as pd

from furrow.plans.training_set_sql import PREPARE_TRAINING_SET
from tests.support import run_duckdb_query

SORT_KEY = ["crop_year", "county"]


def load_prepared_rows(data_dir) -> pd.DataFrame:
    """Load the prepared dataset in chronological order."""
    return sort_by_time(run_duckdb_query(data_dir, PREPARE_TRAINING_SET).to_pandas())


def sort_by_time(df) -> pd.DataFrame:
    return df.sort_values(SORT_KEY, ignore_index=True)


def split_train_test(df):
    return df[df.data_split == "train"], df[df.data_split == "test"]


def make_expanding_folds(training, n_folds=5):
    fold_size = len(training) // (n_folds + 1)
    starts = [len(training) - (n_folds - fold) * fold_size for fold in range(n_folds)]
    return [
        (training.iloc[:start], training.iloc[start : start + fold_size])
        for start in starts
    ]


def encode(training, df) -> pd.DataFrame:
    """Standardize and one-hot encode ``df`` using statistics and categories from ``training``."""
    numeric = training.drop(columns=["county", "yield_value", "data_split"])
    scale = numeric.std(ddof=0).where(numeric.nunique() > 1, 1.0)
    z_scores = ((df[numeric.columns] - numeric.mean()) / scale).add_prefix("std__")
    counties = sorted(set(training.county))
    one_hot = pd.DataFrame(
        {f"onehot__county_{c}": 1.0 * (df.county == c) for c in counties}
    )
    return pd.concat([one_hot, z_scores], axis=1)


def lasso(x, y, alpha, tolerance=1e-10):
    """Fit a lasso model by cyclic coordinate descent and return its intercept and weights."""
    x, y = np.asarray(x), np.asarray(y)
    centered = x - x.mean(axis=0)
    gram = centered.T @ centered / len(y)
    xty = centered.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    prev_weights = np.full(x.shape[1], np.inf)
    while np.abs(weights - prev_weights).max() > tolerance:
        prev_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram) > 1e-20):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / gram[j, j]
    return y.mean() - x.mean(axis=0) @ weights, weights


def fit_least_squares(x, y, fit_intercept=True):
    design = np.column_stack([np.full(len(y), float(fit_intercept)), x])
    intercept, *weights = np.linalg.lstsq(design, y)[0]
    return intercept, np.array(weights)


def selection(training) -> dict[str, float]:
    """Return the features selected by lasso, mapped to their weights."""
    x = encode(training, training)
    _, weights = lasso(x, training.yield_value, 1.0)
    return {name: weight for name, weight in zip(x, weights) if abs(weight) >= 1e-5}


class ReferenceModel:
    """A pipeline of encoding, feature selection and linear regression, all fitted on ``training``."""

    def __init__(self, training, solve=fit_least_squares, **settings):
        self.training = training
        self.features = list(selection(training))
        self.intercept, self.weights = solve(
            self.x(training), training.yield_value, **settings
        )

    def x(self, df):
        return encode(self.training, df)[self.features].to_numpy()

    def predict(self, df):
        return self.intercept + self.x(df) @ self.weights

    def mse(self, df):
        return mse(df.yield_value, self.predict(df))


def mse(y_true, y_pred) -> float:
    return float(np.mean((np.asarray(y_true) - np.asarray(y_pred)) ** 2))
