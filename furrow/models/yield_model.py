"""``pyspark.ml`` stages that bundle feature encoding, feature selection and a regressor."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from furrow.functions.numbers import all_finite
from furrow.functions.sql import quote_identifier, total
from furrow.models.boosting import BoostedTrees
from furrow.models.encoding import Design, Feature, encoded
from furrow.models.forest import RandomForest
from furrow.models.learner import Learner, Params
from furrow.models.linear import Lasso, LeastSquares
from furrow.models.selection import Fold, select_on_training
from furrow.models.supplied import CustomLearner
from furrow.sources import files
from furrow.sources.scratch import materialize

LEARNERS: dict[str, Learner] = {
    learner.algo: learner
    for learner in (LeastSquares(), RandomForest(), BoostedTrees(), Lasso())
}


def resolve_learner(algo: str | Estimator) -> Learner:
    """Return the learner for a built-in algorithm name, estimator or fully qualified class name."""
    if isinstance(algo, Estimator) or "." in algo:
        return CustomLearner(algo)
    if algo not in LEARNERS:
        raise ValueError(
            f"Unknown algorithm {algo!r}; choose one of {', '.join(LEARNERS)}"
        )
    return LEARNERS[algo]


class YieldModel(Model, HasPredictionCol, MLWritable, MLReadable):
    """Fitted model that adds a ``y_pred`` column to panel data.

    Only the source columns of the selected features are used. Rows with a null or non-finite
    numeric feature get a null prediction. Counties unseen in training are scored with all one-hot
    indicators set to 0.
    """

    def __init__(
        self,
        learner: Learner,
        settings: Params,
        features: Sequence[Feature],
        regressor: Any,
    ) -> None:
        super().__init__()
        self._setDefault(predictionCol="y_pred")
        self.learner = learner
        self.settings = settings
        self.features = features
        self.regressor = regressor

    @classmethod
    def on_fold(
        cls, fold: Fold, learner: Learner, params: Params | None = None
    ) -> "YieldModel":
        """Fit a learner on a fold's training rows and selected features."""
        settings = learner.settings(params)
        return cls(learner, settings, fold.features, learner.fit(fold, settings))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _predict(dataset, {self.getPredictionCol(): self})

    def write(self) -> MLWriter:
        return _YieldModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _YieldModelReader()

    def publish(self, spark: SparkSession, path: str, **extra_metadata: Any) -> None:
        """Save a new model version. If interrupted, the previous version remains current."""
        metadata = {
            **extra_metadata,
            "algo": self.learner.algo,
            "settings": self.settings,
            "features": [asdict(feature) for feature in self.features],
            "regressor": f"regressor-{uuid.uuid4().hex}",
        }
        self.learner.save(
            self.regressor, spark, files.join(path, metadata["regressor"])
        )
        versions_path = files.join(path, "versions")
        latest_version, _ = files.read_latest_version(spark, versions_path)
        files.publish_version(spark, versions_path, latest_version + 1, metadata)

    @staticmethod
    def describe(spark: SparkSession, path: str) -> dict | None:
        """Return the latest metadata written by :meth:`publish`, or None if there is no model."""
        return files.read_latest_version(spark, files.join(path, "versions"))[1]

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "YieldModel":
        """Load the latest model version published under ``path``."""
        metadata = cls.describe(spark, path)
        if metadata is None:
            raise FileNotFoundError(f"No model is saved in {path}")
        learner = resolve_learner(metadata["algo"])
        features = [Feature(**fields) for fields in metadata["features"]]
        regressor = learner.load(spark, files.join(path, metadata["regressor"]))
        return cls(learner, metadata["settings"], features, regressor)


class _YieldModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.publish(self.sparkSession, path)


class _YieldModelReader(MLReader):
    def load(self, path: str) -> YieldModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = YieldModel.latest(self.sparkSession, path)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class VotingModel(Model):
    """Ensemble that adds ``pred_<name>`` per member and their unweighted mean as ``y_pred``."""

    def __init__(self, members: Mapping[str, YieldModel]) -> None:
        super().__init__()
        if len({tuple(model.features) for model in members.values()}) != 1:
            raise ValueError(
                "The members of a vote must be fitted to the same features"
            )
        self.members = members

    def _transform(self, dataset: DataFrame) -> DataFrame:
        models_by_column = {
            f"pred_{name}": model for name, model in self.members.items()
        }
        mean = expr(f"{total(list(models_by_column))} / {len(models_by_column)}")
        return _predict(dataset, models_by_column).withColumn("y_pred", mean)


class YieldRegressor(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsWritable,
    DefaultParamsReadable,
):
    """Estimator that fits feature encoding, feature selection and a regressor on all input rows."""

    algo = Param(
        Estimator._dummy(), "algo", "the algorithm's name", TypeConverters.toString
    )
    settings = Param(
        Estimator._dummy(), "settings", "the algorithm's settings, by name"
    )
    categoryCol = Param(
        Estimator._dummy(),
        "categoryCol",
        "the column with indicators",
        TypeConverters.toString,
    )

    def __init__(
        self,
        algo: str = "linear",
        label: str = "yield_value",
        category: str = "county",
        **settings: Any,
    ) -> None:
        super().__init__()
        resolve_learner(algo).check_names(settings)
        self._setDefault(predictionCol="y_pred")
        self._set(algo=algo, labelCol=label, categoryCol=category, settings=settings)

    def _fit(self, dataset: DataFrame) -> YieldModel:
        algo, settings, category = map(
            self.getOrDefault, ("algo", "settings", "categoryCol")
        )
        design = Design.of(dataset, self.getLabelCol(), category)
        train_df = materialize(dataset).withColumn("data_split", lit("train"))
        model = YieldModel.on_fold(
            select_on_training(train_df, design), resolve_learner(algo), settings
        )
        return model._set(predictionCol=self.getPredictionCol())


def _predict(dataset: DataFrame, models: Mapping[str, YieldModel]) -> DataFrame:
    """Add a prediction column per model, named by its key. All models must share their features."""
    features = next(iter(models.values())).features
    numeric_columns = [feature.column for feature in features if feature.level is None]
    # Regressors reject missing values, so zero-fill incomplete rows, then null their predictions.
    encoded_sql = f"IF(_complete, {encoded(features)}, array_repeat(0D, {len(features)})) AS encoded"
    df = dataset.withColumn("_complete", all_finite(numeric_columns)).selectExpr(
        "*", encoded_sql
    )
    for name, model in models.items():
        df = model.learner.predict(model.regressor, df).withColumnRenamed(
            "y_pred", name
        )
    passthrough_columns = [
        quote_identifier(column) for column in dataset.columns if column not in models
    ]
    prediction_exprs = [
        f"IF(_complete, {name}, NULL) AS {name}"
        for name in map(quote_identifier, models)
    ]
    return df.selectExpr(*passthrough_columns, *prediction_exprs)
