"""Test tree models using holdout accuracy and brute-force reference calculations."""

from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from furrow.models.boosting import BoostedTrees
from furrow.models.encoding import encoded
from furrow.models.forest import RandomForest
from furrow.models.selection import select_on_training
from furrow.plans import prediction
from tests import by_hand
from tests.support import report


def make_partitioned_fold(spark, num_partitions):
    """Build a fold with three low-cardinality features and an interaction term in the target."""
    df = spark.range(0, 600, 1, num_partitions).selectExpr(
        *(f"double(pmod(hash(id, {i}), 7)) AS {name}" for i, name in enumerate("abc")),
        "9 * a + 7 * b + 3 * a * c + 4 * sin(id) AS yield_value",
        "IF(id < 560, 'train', 'test') AS data_split",
    )
    return select_on_training(df)


@pytest.fixture(scope="module")
def errors_of_the_mean(small):
    train_pdf, test_pdf = by_hand.split_train_test(by_hand.load_prepared_rows(small))
    return [
        by_hand.mse(pdf.yield_value, train_pdf.yield_value.mean())
        for pdf in (train_pdf, test_pdf)
    ]


def compute_mse_by_split(predictions, column="y_pred"):
    assert np.isfinite(predictions[column]).all()
    return [
        by_hand.mse(pdf.y_true, pdf[column])
        for pdf in by_hand.split_train_test(predictions)
    ]


@pytest.mark.parametrize(
    "job", [prediction.random_forest_regression, prediction.boosted_tree_regression]
)
def test_trees_learn_synthetic_signal_and_score_unseen_county(spark, planted, job):
    predictions = job(spark, planted).toPandas()
    train_pdf, test_pdf = by_hand.split_train_test(predictions)
    train_mse, test_mse = compute_mse_by_split(predictions)
    assert len(predictions) == len(
        by_hand.load_prepared_rows(planted)
    ) and "New" in set(test_pdf.county)
    assert train_mse < train_pdf.y_true.var() / 10
    assert test_mse < by_hand.mse(test_pdf.y_true, train_pdf.y_true.mean()) / 4


def test_ensemble_and_members_outperform_mean_baseline(
    spark, small, out, errors_of_the_mean
):
    predictions = prediction.voting_ensemble(spark, small, out).toPandas()
    member_mse = {
        column: compute_mse_by_split(predictions, column)
        for column in predictions
        if "pred_" in column
    }
    np.testing.assert_allclose(
        predictions.y_pred, predictions[list(member_mse)].mean(axis=1)
    )
    assert np.all(
        np.divide(list(member_mse.values()), errors_of_the_mean) < [0.25, 0.5]
    )
    assert member_mse["pred_boosted"][0] < member_mse["pred_linear"][0]
    train_labels = by_hand.split_train_test(predictions)[0].y_true
    assert predictions.pred_forest.between(train_labels.min(), train_labels.max()).all()
    expected_metrics = dict(
        zip(["train_mse", "test_mse"], compute_mse_by_split(predictions))
    )
    assert report(out, "ensemble") == pytest.approx(expected_metrics)


def test_classifier_outperforms_majority_class_baseline(spark, small, out):
    train_pdf, test_pdf = by_hand.split_train_test(
        prediction.l1_select_classifier(spark, small, out).toPandas()
    )
    baseline_accuracy = train_pdf.rose.value_counts(normalize=True).max()
    assert (train_pdf.predicted == train_pdf.rose).mean() > baseline_accuracy + 0.1
    assert (
        test_pdf.probability[test_pdf.rose].mean()
        > test_pdf.probability[~test_pdf.rose].mean()
    )
    assert "std__lag_value" in report(out, "classifier")["features"]
    assert "std__yield_value" not in report(out, "classifier")["features"]


@pytest.mark.parametrize(
    "learner, params",
    [
        (RandomForest(), {"n_estimators": 12}),
        (BoostedTrees(n_trees=8), {"subsample": 0.7}),
    ],
)
def test_multi_partition_fit_is_independent_of_core_count(
    spark, monkeypatch, learner, params
):
    monkeypatch.setattr("furrow.models.selection.EXAMPLES_PER_TASK", 200)
    monkeypatch.setattr("furrow.models.forest.LEAVES_PER_GROVE", 0)
    errors = []
    for num_cores in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        monkeypatch.setattr("furrow.operators.parallelism.CONCURRENT_JOBS", num_cores)
        fold = make_partitioned_fold(spark, num_cores)
        assert fold.examples.rdd.getNumPartitions() == 3
        errors.append(
            learner.errors(learner.fit(fold, params | {"max_depth": 4}), fold)
        )
    assert errors[0] == pytest.approx(errors[1], rel=1e-9)
    assert errors[0][1] < fold.training.covariance[-1, -1] / 10


@pytest.mark.parametrize(
    "learner, params, patterns_per_batch",
    [
        (RandomForest(), {"n_estimators": 11, "max_depth": 3}, 100),
        (BoostedTrees(3), {}, 2**20),
    ],
)
def test_shapley_values_match_average_over_all_permutations(
    spark, monkeypatch, learner, params, patterns_per_batch
):
    monkeypatch.setattr("furrow.models.shapley.PATTERNS_PER_BATCH", patterns_per_batch)
    monkeypatch.setattr("furrow.models.forest.LEAVES_PER_GROVE", 0)
    fold = make_partitioned_fold(spark, 1)
    regressor = learner.fit(fold, params)
    validation_df = (
        fold.validation_rows()
        .selectExpr(f"{encoded(fold.features)} AS encoded")
        .repartition(3)
    )
    explanations = learner.explain(regressor, validation_df, 3).toPandas()

    # For each row and feature subset, fix those features and average MLlib's predictions over the rest.
    x = np.stack(explanations.encoded)
    subsets = list(product([False, True], repeat=3))
    masked_inputs = np.where(np.array(subsets)[:, None, None], x[:, None], x).reshape(
        -1, 3
    )
    masked_inputs = spark.createDataFrame(pa.table({"encoded": masked_inputs.tolist()}))
    predictions = (
        learner.predict(regressor, masked_inputs).toArrow()["y_pred"].to_numpy()
    )
    coalition_values = dict(
        zip(subsets, predictions.reshape(8, len(x), len(x)).mean(axis=2))
    )

    expected = np.zeros(x.shape)
    for ranks in map(np.array, permutations(range(3))):
        for feature, rank in enumerate(ranks):
            expected[:, feature] += (
                coalition_values[tuple(ranks <= rank)]
                - coalition_values[tuple(ranks < rank)]
            ) / 6
    np.testing.assert_allclose(
        np.stack(explanations.shapley_values), expected, atol=1e-9
    )


@pytest.mark.parametrize("max_depth, n_tasks", [(1, 6), (3, 2), (4, 1)])
def test_deeper_trees_train_on_all_rows_in_fewer_partitions(
    spark, monkeypatch, max_depth, n_tasks
):
    monkeypatch.setattr("furrow.models.selection.EXAMPLES_PER_TASK", 100)
    monkeypatch.setattr("furrow.models.forest.TASK_ROWS_PER_LEAF", 40)
    monkeypatch.setattr(
        "furrow.models.forest.RandomForestRegressor.fit", lambda _, df: df
    )
    [train_df] = RandomForest().fit(
        make_partitioned_fold(spark, 4), {"n_estimators": 2, "max_depth": max_depth}
    )
    assert (train_df.rdd.getNumPartitions(), train_df.count()) == (n_tasks, 560)
