"""The model interface used by hyperparameter searches and backtests."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.models.selection import Fold
from furrow.operators.parallelism import (
    CONCURRENT_JOBS,
    run_as_completed,
    run_concurrently,
)

Params = Mapping[str, Any]
SearchSpace = Mapping[str, Sequence]


@dataclass(frozen=True)
class Trial:
    """One hyperparameter candidate to evaluate on one fold."""

    candidate: int
    fold: int
    params: Params


@dataclass(frozen=True)
class TrialResult:
    """A trial's error metrics, with its training and scoring times in seconds."""

    fit: Trial
    train_mse: float | None
    validation_mse: float | None
    fit_time: float
    score_time: float


class Learner(ABC):
    """Base class for regression algorithms trained on a fold's selected features."""

    algo: str
    default_params: Params
    concurrent_fits = CONCURRENT_JOBS

    def check_names(self, names: Iterable[str]) -> None:
        """Raise ``ValueError`` if any name is not a known hyperparameter."""
        if unknown := sorted(set(names) - set(self.setting_names())):
            raise ValueError(f"{self.algo} has no setting named {', '.join(unknown)}")

    def setting_names(self) -> Iterable[str]:
        """Return the names of the tunable hyperparameters."""
        return self.default_params

    def settings(self, params: Params | None) -> dict[str, Any]:
        """Return the default hyperparameters, overridden by ``params``."""
        self.check_names(params or {})
        return {**self.default_params, **(params or {})}

    @abstractmethod
    def fit(self, fold: Fold, params: Params) -> Any:
        """Fit a regressor on the fold's training rows."""

    @abstractmethod
    def predict(self, regressor: Any, df: DataFrame) -> DataFrame:
        """Add a ``y_pred`` column, predicted from the ``encoded`` feature array."""

    @abstractmethod
    def explain(self, regressor: Any, df: DataFrame, n_features: int) -> DataFrame:
        """Add a ``shapley_values`` array to a materialized ``df``, also used as background data."""

    @abstractmethod
    def save(self, regressor: Any, spark: SparkSession, path: str) -> None:
        """Save a regressor to a new directory."""

    @abstractmethod
    def load(self, spark: SparkSession, path: str) -> Any:
        """Load a saved regressor."""

    def errors(self, regressor: Any, fold: Fold) -> tuple[float, float | None]:
        """Return the training and validation mean squared errors for the fold."""
        predictions_df = self.predict(regressor, fold.examples)
        mse_df = predictions_df.groupBy("validates").agg(
            expr("avg(pow(label - y_pred, 2))")
        )
        mse = dict(mse_df.collect())
        return mse[False], mse.get(True)

    def score(self, fold: Fold, trial: Trial) -> TrialResult:
        """Train a candidate exactly as a refit would, and return its errors and timings."""
        fit_start = time.perf_counter()
        regressor = self.fit(fold, trial.params)
        fit_end = time.perf_counter()
        errors = self.errors(regressor, fold)
        return TrialResult(
            trial, *errors, fit_end - fit_start, time.perf_counter() - fit_end
        )

    def score_all(
        self, folds: Sequence[Fold], trials: Sequence[Trial]
    ) -> Iterator[list[TrialResult]]:
        """Run trials with bounded concurrency, yielding results as they complete."""
        spark = folds[0].rows.sparkSession
        # Trials share a fold's examples, so materialize them first to exclude that from the timings.
        list(
            run_concurrently(
                spark, lambda i: folds[i].examples, {trial.fold for trial in trials}
            )
        )
        yield from run_as_completed(
            spark,
            lambda trial: [self.score(folds[trial.fold], trial)],
            trials,
            self.concurrent_fits,
        )
