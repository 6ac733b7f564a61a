"""Ridge regression as a standard ``pyspark.ml`` estimator, usable as a custom estimator."""

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame


class Ridge(Estimator):
    """Minimises the mean squared error plus ``alpha`` times the sum of squared coefficients."""

    alpha = Param(
        Params._dummy(), "alpha", "the weight of the penalty", TypeConverters.toFloat
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(alpha=1.0)

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        # Compensate for MLlib dividing its L2 penalty by the label's standard deviation.
        label_std = dataset.selectExpr("stddev_pop(label)").first()[0]
        penalty = self.getOrDefault(self.alpha) * label_std
        return LinearRegression(regParam=penalty, standardization=False).fit(dataset)
