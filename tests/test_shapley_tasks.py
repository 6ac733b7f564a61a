"""Test Shapley values when the fixed per-model setup cost is amortized across batches."""

import numpy as np
from furrow.models.shapley import with_shapley_values
from furrow.models.trees import TreeEnsemble


def test_shapley_values_are_correct_when_batches_share_lookup_tables(
    spark, as_if_large
):
    children = np.array([[1, 2], [1, 1], [2, 2]])
    stump = TreeEnsemble(
        np.zeros(1, int), np.zeros(3, int), np.ones(3), children, np.array([0, 0, 1.0])
    )
    df = spark.range(0, 1010, 1, 1).selectExpr("array(double(id % 7)) AS encoded")
    actual = with_shapley_values(df, stump, 1).toPandas()
    predictions = np.stack(actual.encoded) > 1
    assert len(actual) == 1010
    np.testing.assert_allclose(
        np.stack(actual.shapley_values), predictions - predictions.mean()
    )
