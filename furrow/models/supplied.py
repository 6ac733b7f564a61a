"""Adapter for using any ``pyspark.ml`` regressor in hyperparameter searches and backtests."""

from collections.abc import Iterable
from functools import partial
from pkgutil import resolve_name

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from furrow.models.encoding import with_feature_vector
from furrow.models.learner import Learner, Params
from furrow.models.sampled_shapley import with_sampled_shapley_values
from furrow.models.selection import Fold


class CustomLearner(Learner):
    """Wraps an estimator that reads ``features`` and ``label`` and whose model adds ``prediction``.

    Accepts an instance or a fully qualified class name, and uses its ``Param``s as hyperparameters.
    Fitted models must be ``MLWritable``; scoring with a saved model does not require the estimator.
    """

    def __init__(self, estimator: Estimator | str) -> None:
        if isinstance(estimator, str):
            self.algo = estimator
            self.default_params = {}
            self._instance = None
            return
        self.algo = f"{type(estimator).__module__}.{type(estimator).__qualname__}"
        explicit_params = filter(estimator.isSet, estimator.params)
        self.default_params = {
            param.name: estimator.getOrDefault(param) for param in explicit_params
        }
        self._instance = estimator

    def setting_names(self) -> Iterable[str]:
        return [param.name for param in self._estimator().params]

    def fit(self, fold: Fold, params: Params) -> PipelineModel:
        estimator = self._estimator()
        for name, value in self.settings(params).items():
            estimator.set(estimator.getParam(name), value)
        return Pipeline(stages=[estimator]).fit(fold.training_vectors())

    def predict(self, regressor: PipelineModel, df: DataFrame) -> DataFrame:
        predictions_df = regressor.transform(with_feature_vector(df)).drop("features")
        return predictions_df.withColumnRenamed("prediction", "y_pred")

    def explain(
        self, regressor: PipelineModel, df: DataFrame, n_features: int
    ) -> DataFrame:
        return with_sampled_shapley_values(
            df, partial(self.predict, regressor), n_features
        )

    def save(self, regressor: PipelineModel, spark: SparkSession, path: str) -> None:
        regressor.save(path)

    def load(self, spark: SparkSession, path: str) -> PipelineModel:
        return PipelineModel.load(path)

    def _estimator(self) -> Estimator:
        return self._instance.copy() if self._instance else resolve_name(self.algo)()
