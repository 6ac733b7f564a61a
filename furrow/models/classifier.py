"""Random forest classifier with feature selection by L1-regularized logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from furrow.functions.sql import quote_identifier
from furrow.models.encoding import (
    Design,
    Feature,
    encoded,
    standard_scores,
    with_feature_vector,
)
from furrow.models.selection import SELECTION_THRESHOLD
from furrow.operators.moments import compute_moments_by
from furrow.settings import SEED


@dataclass(frozen=True)
class SelectiveClassifier:
    """The selected features and the random forest trained on them."""

    features: Sequence[Feature]
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        design: Design,
        penalty: float,
        n_trees: int,
        max_depth: int,
    ) -> "SelectiveClassifier":
        """Fit a classifier for the design's boolean label on materialized training data."""
        train_df = train_df.withColumn("label", col(design.label).cast("double"))
        candidates = _screen_features(train_df, design, penalty)
        selector = LogisticRegression(
            regParam=penalty, elasticNetParam=1.0, standardization=False
        )
        weights = selector.fit(
            with_feature_vector(train_df, encoded(candidates))
        ).coefficients.toArray()
        selected = [
            f
            for f, weight in zip(candidates, weights)
            if abs(weight) >= SELECTION_THRESHOLD
        ]
        if not selected:
            raise ValueError(f"No feature was selected at the penalty {penalty}")
        forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=SEED)
        return cls(
            selected, forest.fit(with_feature_vector(train_df, encoded(selected)))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` and the boolean ``predicted`` label."""
        scored = self.forest.transform(with_feature_vector(df, encoded(self.features)))
        probability = vector_to_array(col("probability"))[1].alias("probability")
        return scored.select(
            *map(quote_identifier, df.columns), probability
        ).withColumn("predicted", expr("probability > 0.5"))


def _screen_features(
    train_df: DataFrame, design: Design, penalty: float
) -> list[Feature]:
    """Return all standardized features and the one-hot features that could survive the L1 penalty.

    The logistic loss gradient for a one-hot feature is bounded by its county's fraction of the
    rows. Counties with a fraction below the penalty always get a zero coefficient, which leaves at
    most 1 / penalty candidates.
    """
    if penalty <= 0:
        raise ValueError(f"The selection penalty must be positive, not {penalty}")
    moments = compute_moments_by(
        train_df, [quote_identifier(column) for column in design.numeric]
    ).get(0)
    if moments is None:
        raise ValueError("There are no training rows to fit")
    levels = []
    if design.category:
        level_counts = (
            train_df.groupBy(quote_identifier(design.category)).count().dropna()
        )
        levels = sorted(
            row[0]
            for row in level_counts.filter(f"count > {penalty * moments.n}").collect()
        )
    one_hot_features = [Feature(design.category, str(level)) for level in levels]
    return one_hot_features + standard_scores(design.numeric, moments)
