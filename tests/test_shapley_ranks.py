"""Test that tree Shapley values stay exact when features are encoded as split-threshold ranks."""

import numpy as np
import pytest

from furrow.models.shapley import LeafGroup, with_shapley_values
from furrow.models.trees import TreeEnsemble


def test_leaf_bitmask_with_few_features_fits_in_one_byte():
    lower, upper = np.array([[[0, 1]], [[1, 3]]], np.uint8)
    leaves = LeafGroup(np.array([[0, 1]]), lower, upper, np.ones(1))
    patterns = leaves.patterns(np.array([[2, 1, 2, 1], [1, 4, 2, 3]], np.uint8))
    assert patterns.tolist() == [[0, 1, 2, 3]] and patterns.nbytes == 4


@pytest.mark.parametrize("n_stumps", [3, 254, 255, 300])
def test_value_equal_to_threshold_takes_left_branch_for_any_threshold_count(
    spark, n_stumps
):
    roots = 3 * np.arange(n_stumps)
    stumps = TreeEnsemble(
        roots=roots,
        feature=np.ones(3 * n_stumps, int),
        threshold=np.repeat(np.arange(n_stumps, dtype=float), 3),
        children=(roots[:, None, None] + [[1, 2], [1, 1], [2, 2]]).reshape(-1, 2),
        value=np.tile([0.0, 0.0, 1.0], n_stumps),
    )
    df = spark.range(-1, 2 * n_stumps, 1, 2).selectExpr("array(7D, id / 2) AS encoded")
    actual = with_shapley_values(df, stumps, 2).toPandas()
    predictions = np.ceil(np.stack(actual.encoded)[:, 1])
    expected = np.column_stack([0 * predictions, predictions - predictions.mean()])
    np.testing.assert_allclose(np.stack(actual.shapley_values), expected, atol=1e-9)
