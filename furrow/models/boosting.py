"""Gradient-boosted tree regression using MLlib."""

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from furrow.models.encoding import with_feature_vector
from furrow.models.forest import reserve_cache_memory
from furrow.models.learner import Learner, Params
from furrow.models.selection import Fold
from furrow.models.shapley import with_shapley_values
from furrow.models.trees import read_trees
from furrow.settings import SEED
from furrow.sources.scratch import new_scratch_dir


class BoostedTrees(Learner):
    """Squared-error gradient boosting: the first tree fits the label, later trees the residuals.

    The hyperparameters are the minimum rows per leaf (``min_child_weight``), the minimum split gain
    (``gamma``), the fraction of rows sampled per tree (``subsample``), the fraction of features
    sampled per split (``colsample_bytree``) and ``max_depth``. Split gain is the reduction in the
    node's mean squared error, multiplied by the number of rows sampled for the tree.
    """

    algo = "boosted"
    default_params = {
        "min_child_weight": 5,
        "gamma": 1.0,
        "subsample": 1.0,
        "colsample_bytree": 1.0,
        "max_depth": 3,
    }

    def __init__(self, n_trees: int = 100, learning_rate: float = 0.3) -> None:
        self.n_trees = n_trees
        self.learning_rate = learning_rate

    def fit(self, fold: Fold, params: Params) -> GBTRegressionModel:
        settings = self.settings(params)
        # MLlib fits trees to twice the residual, which doubles the step size and quadruples the
        # gain.
        estimator = GBTRegressor(
            maxIter=self.n_trees,
            stepSize=self.learning_rate / 2,
            minInfoGain=4
            * settings["gamma"]
            / (settings["subsample"] * fold.training.n),
            minInstancesPerNode=settings["min_child_weight"],
            subsamplingRate=settings["subsample"],
            featureSubsetStrategy=str(float(settings["colsample_bytree"])),
            maxDepth=settings["max_depth"],
            seed=SEED,
            predictionCol="y_pred",
        )
        train_df = fold.training_vectors()
        # Each row is cached with one bin per feature, again with its residual, and with two
        # predictions.
        with reserve_cache_memory(fold, row_bytes=220 + 4 * len(fold.features)):
            return estimator.fit(train_df)

    def predict(self, regressor: GBTRegressionModel, df: DataFrame) -> DataFrame:
        return regressor.transform(with_feature_vector(df)).drop("features")

    def save(
        self, regressor: GBTRegressionModel, spark: SparkSession, path: str
    ) -> None:
        regressor.save(path)

    def load(self, spark: SparkSession, path: str) -> GBTRegressionModel:
        return GBTRegressionModel.load(path)

    def explain(
        self, regressor: GBTRegressionModel, df: DataFrame, n_features: int
    ) -> DataFrame:
        regressor.save(path := new_scratch_dir(df.sparkSession))
        trees = read_trees(df.sparkSession, [path], regressor.treeWeights)
        return with_shapley_values(df, trees, n_features)
