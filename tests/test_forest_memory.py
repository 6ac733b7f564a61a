"""Tests that concurrent random forest fits share a memory budget for cached rows."""

import time

import pytest

from furrow.models.forest import RandomForest
from furrow.operators.parallelism import run_concurrently, n_cores
from tests.test_tree_models import make_partitioned_fold


@pytest.mark.parametrize("room, at_once", [(1, 1), (200_000, 2)])
def test_memory_budget_limits_concurrent_subforest_fits(
    spark, monkeypatch, room, at_once
):
    active_fits, concurrency_samples = [], []

    def fake_fit(estimator, df):
        active_fits.append(estimator)
        concurrency_samples.append(len(active_fits))
        time.sleep(0.3)
        active_fits.remove(estimator)
        return estimator.getNumTrees()

    monkeypatch.setattr("furrow.models.forest.RandomForestRegressor.fit", fake_fit)
    monkeypatch.setattr(
        "furrow.models.forest.CACHED_BYTES_PER_CORE", room / n_cores(spark)
    )
    fold = make_partitioned_fold(spark, 1)
    forests = run_concurrently(
        spark,
        lambda n_trees: RandomForest().fit(fold, {"n_estimators": n_trees}),
        [20, 30],
    )
    assert list(map(sum, forests)) == [20, 30]
    assert max(concurrency_samples) == at_once
