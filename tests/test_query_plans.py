"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from furrow.plans import (
    features,
    forecast_errors,
    geography,
    observations,
    profiling,
    search_reports,
    training_set,
    weather,
)

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame that a job checkpoints."""
    captured_plans = []
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        captured_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    return captured_plans


@pytest.mark.parametrize(
    "job",
    [
        features.season_features_monthly,
        geography.stations_in_counties,
        profiling.box_statistics,
        search_reports.trial_objective,
    ],
)
def test_job_avoids_forbidden_operators_and_unpartitioned_windows(
    spark, tiny, plans, job
):
    plans.append(get_physical_plan(job(spark, tiny)))
    for plan in plans:
        assert not [node for node in FORBIDDEN_OPERATORS if node in plan]
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        )


def test_feed_is_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, tiny
):
    _, before_shuffle = get_physical_plan(
        weather.weekly_station_statistics(spark, tiny)
    ).split("Exchange")
    assert "partial_avg" in before_shuffle
    assert len(re.findall(r"RLIKE\(obs_day", before_shuffle)) == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny):
    plan = get_physical_plan(observations.station_season_coverage(spark, tiny))
    assert "ReadSchema: struct<station:string,obs_day:string>" in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(obs_day,1951/", plan)


def test_training_set_scans_panel_once(spark, tiny, plans):
    plans.append(get_physical_plan(training_set.materialize_split_rows(spark, tiny)))
    assert "".join(plans).count("FileScan") == 1


def test_worst_forecasts_applies_window_group_limit_before_shuffle(spark, tiny):
    plan = get_physical_plan(forecast_errors.worst_forecasts(spark, tiny))
    assert re.search(
        r"Exchange hashpartitioning\(experiment.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_archive_features_do_not_shuffle_weekly_aggregates(spark, tiny, plans):
    features.season_features_from_archive(spark, tiny)
    [season_plan] = [plan for plan in plans if "collect_list(element" in plan]
    after_last_shuffle = season_plan.split("Exchange")[0]
    assert "partial_avg" in after_last_shuffle
