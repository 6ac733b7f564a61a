"""Tests that large folds cluster similar examples, which speeds up tree training."""

import numpy as np

from tests.test_tree_models import make_partitioned_fold


def collect_ordered_labels(fold):
    return (
        fold.training_vectors(rows_per_task=1000)
        .select("label")
        .toArrow()["label"]
        .to_numpy()
    )


def test_large_fold_clusters_similar_examples_without_dropping_rows(spark, monkeypatch):
    shuffled_labels = collect_ordered_labels(make_partitioned_fold(spark, 1))
    monkeypatch.setattr("furrow.models.selection.EXAMPLES_PER_TASK", 100)
    clustered_labels = collect_ordered_labels(make_partitioned_fold(spark, 1))
    assert sorted(clustered_labels) == sorted(shuffled_labels)
    assert (
        np.abs(np.diff(clustered_labels)).mean()
        < np.abs(np.diff(shuffled_labels)).mean() / 3
    )
    assert list(collect_ordered_labels(make_partitioned_fold(spark, 7))) == list(
        clustered_labels
    )
