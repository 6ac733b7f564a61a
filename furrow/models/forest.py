"""Random forest regression with MLlib."""

import uuid
from contextlib import AbstractContextManager

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.functions.sql import total
from furrow.models.encoding import with_feature_vector
from furrow.models.learner import Learner, Params
from furrow.models.selection import Fold
from furrow.models.shapley import with_shapley_values
from furrow.models.trees import read_trees
from furrow.operators.parallelism import ResourceBudget, run_concurrently, n_cores
from furrow.settings import SEED
from furrow.sources import files
from furrow.sources.scratch import new_scratch_dir

# MLlib parallelizes training by rows only, but per-node work dominates for deep trees. Trees are
# independent, so a large forest is trained as concurrent subforests, sized by a leaf budget and a
# minimum tree count.
LEAVES_PER_GROVE = 10_240
MIN_TREES_PER_SUBFOREST = 10

# Every task shuffles one histogram per node, each the size of a few hundred rows. Deeper trees
# therefore need larger tasks: this many rows per leaf of a full tree.
TASK_ROWS_PER_LEAF = 1000

# MLlib caches a copy of the training rows for each subforest and spills to disk when memory is full.
# All concurrent subforest and boosting fits share this per-core cache budget.
CACHED_BYTES_PER_CORE = 320 * 2**20
_CACHE_BUDGET = ResourceBudget()

Subforests = list[RandomForestRegressionModel]


class RandomForest(Learner):
    """Squared-error trees trained on bootstrap samples, considering all features at each split.

    Training is deterministic for the same data and hyperparameters, regardless of core count.
    """

    algo = "forest"
    default_params = {"n_estimators": 50, "max_depth": 10}
    concurrent_fits = 5

    def fit(self, fold: Fold, params: Params) -> Subforests:
        settings = self.settings(params)
        train_df = fold.training_vectors(TASK_ROWS_PER_LEAF << settings["max_depth"])
        subforest_size = max(
            MIN_TREES_PER_SUBFOREST, LEAVES_PER_GROVE >> settings["max_depth"]
        )

        def fit_subforest(tree_offset: int) -> RandomForestRegressionModel:
            n_trees = min(subforest_size, settings["n_estimators"] - tree_offset)
            estimator = RandomForestRegressor(
                numTrees=n_trees,
                maxDepth=settings["max_depth"],
                featureSubsetStrategy="all",
                # MLlib adds the partition index to the seed, so space the subforest seeds far apart.
                seed=SEED + (tree_offset << 24),
                predictionCol=f"_grove_{tree_offset}",
            )
            # Cached row size: object overhead, plus one bin per feature and one count per tree.
            with reserve_cache_memory(
                fold, row_bytes=100 + 4 * (len(fold.features) + n_trees)
            ):
                return estimator.fit(train_df)

        tree_offsets = range(0, settings["n_estimators"], subforest_size)
        return list(
            run_concurrently(train_df.sparkSession, fit_subforest, tree_offsets)
        )

    def predict(self, regressor: Subforests, df: DataFrame) -> DataFrame:
        tree_counts = {
            model.getPredictionCol(): model.getNumTrees for model in regressor
        }
        df = with_feature_vector(df)
        for model in regressor:
            df = model.transform(df)
        weighted_sum = total(
            [f"{n_trees} * {column}" for column, n_trees in tree_counts.items()]
        )
        mean = expr(f"{weighted_sum} / {sum(tree_counts.values())}")
        return df.withColumn("y_pred", mean).drop("features", *tree_counts)

    def save(self, regressor: Subforests, spark: SparkSession, path: str) -> None:
        # Unique names avoid collisions with files left by an interrupted run.
        subforests = {
            f"grove-{i}-{uuid.uuid4().hex}": model for i, model in enumerate(regressor)
        }

        def save_subforest(name: str) -> str:
            subforests[name].save(files.join(path, name))
            return name

        saved_names = list(run_concurrently(spark, save_subforest, subforests))
        files.write_json(spark, files.join(path, "groves.json"), saved_names)

    def load(self, spark: SparkSession, path: str) -> Subforests:
        return list(
            run_concurrently(
                spark,
                RandomForestRegressionModel.load,
                _list_subforest_paths(spark, path),
            )
        )

    def explain(
        self, regressor: Subforests, df: DataFrame, n_features: int
    ) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_dir(df.sparkSession)
        self.save(regressor, spark, path)
        return with_shapley_values(
            df, read_trees(spark, _list_subforest_paths(spark, path)), n_features
        )


def reserve_cache_memory(fold: Fold, row_bytes: int) -> AbstractContextManager[None]:
    """Reserve cache memory for one copy of the fold's training rows, blocking until available."""
    budget_bytes = CACHED_BYTES_PER_CORE * n_cores(fold.rows.sparkSession)
    return _CACHE_BUDGET.take(fold.training.n * row_bytes / budget_bytes)


def _list_subforest_paths(spark: SparkSession, path: str) -> list[str]:
    names = files.read_json(spark, files.join(path, "groves.json"))
    return [files.join(path, name) for name in names]
