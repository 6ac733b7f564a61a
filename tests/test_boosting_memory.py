"""Tests that concurrent gradient boosting fits share a memory budget for cached rows."""

import time

import pytest

from furrow.models.boosting import BoostedTrees
from furrow.operators.parallelism import run_concurrently, n_cores
from tests.test_tree_models import make_partitioned_fold


@pytest.mark.parametrize("room, at_once", [(1, 1), (300_000, 2)])
def test_memory_budget_limits_concurrent_boosting_fits(
    spark, monkeypatch, room, at_once
):
    active_fits, concurrency_samples = [], []

    def fake_fit(estimator, df):
        active_fits.append(estimator)
        concurrency_samples.append(len(active_fits))
        time.sleep(0.5)
        active_fits.remove(estimator)
        return estimator.getMaxDepth()

    monkeypatch.setattr("furrow.models.boosting.GBTRegressor.fit", fake_fit)
    monkeypatch.setattr(
        "furrow.models.forest.CACHED_BYTES_PER_CORE", room / n_cores(spark)
    )
    fold = make_partitioned_fold(spark, 1)
    depths = [2, 3, 4, 5]
    models = run_concurrently(
        spark, lambda depth: BoostedTrees().fit(fold, {"max_depth": depth}), depths
    )
    assert list(models) == depths
    assert max(concurrency_samples) == at_once
