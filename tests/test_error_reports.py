"""Tests for forecast error and hyperparameter search reports against hand-computed values."""

from datetime import datetime
from math import inf, nan, sqrt

import pytest

from furrow.plans import forecast_errors, search_reports
from tests.support import (
    assert_rows,
    create_data_dir,
    collect_sorted_rows,
    input_table_from_tuples,
)


@pytest.fixture(scope="module")
def logged(tmp_path_factory):
    """Create a data directory with logged forecasts and actual yields.

    Ash yields are 100 (revised), 110 and 120. Elm yields are 200 (tied on publication
    time) and 200. No yields are published for 2023.
    """
    initial_ts = datetime(2023, 1, 1)
    revised_ts = datetime(2024, 1, 1)
    yield_rows = [
        (2020, 1, 90.0, initial_ts),
        (2020, 1, 100.0, revised_ts),
        (2021, 1, 110.0, initial_ts),
    ]
    yield_rows += [
        (2021, 1, nan, revised_ts),
        (2022, 1, 120.0, initial_ts),
        (2022, None, 999.0, initial_ts),
    ]
    yield_rows += [
        (2021, 3, 150.0, initial_ts),
        (2021, 3, 200.0, initial_ts),
        (2022, 3, 200.0, initial_ts),
    ]
    forecast_rows = [
        (0, 19001, 2020, "train", 99.0),
        (0, 19001, 2021, "test", 106.0),
        (0, 19001, 2021, "test", 106.0),
        (0, 19001, 2022, "test", 122.0),
        (0, 19003, 2021, "test", 204.0),
        (0, 19003, 2022, "test", nan),
        (0, 19003, 2023, "test", 180.0),
        (1, 19001, 2020, "train", None),
        (1, 19001, 2021, "test", 112.0 + 1e-10),
        (1, 19003, 2021, "test", 198.0),
    ]
    return create_data_dir(
        tmp_path_factory.mktemp("logged"),
        county_codes=input_table_from_tuples(
            "county_codes",
            "fips statefp countyfp countyname",
            [
                (19001, 19, 1, "Ash County"),
                (19003, 19, 3, "Elm County"),
                (20001, 20, 1, "Far"),
            ],
        ),
        crop_yields=input_table_from_tuples(
            "crop_yields",
            "crop_year county_ansi yield_value published_at",
            yield_rows,
            state_ansi=19,
        ),
        forecast_log=input_table_from_tuples(
            "forecast_log", "experiment fips crop_year data_split y_pred", forecast_rows
        ),
    )


def test_prediction_residuals(spark, logged):
    assert_rows(
        forecast_errors.prediction_residuals(spark, logged),
        (0, 19001, 2020, "train", 100, 99, 1),
        (0, 19001, 2021, "test", 110, 106, 4),
        (0, 19001, 2022, "test", 120, 122, -2),
        (0, 19003, 2021, "test", 200, 204, -4),
        (1, 19001, 2021, "test", 110, 112, -2),
        (1, 19003, 2021, "test", 200, 198, 2),
    )


def test_prediction_density_last_bin_includes_upper_bound(spark, logged):
    assert_rows(
        forecast_errors.prediction_density(spark, logged),
        (0, 2020, 100, 99, 1),
        (0, 2021, 110, 99, 1),
        (0, 2021, 190, 193.5, 1),
        (0, 2022, 120, 120, 1),
        (1, 2021, 110, 109.5, 1),
        (1, 2021, 190, 193.5, 1),
    )


def test_train_test_mse(spark, logged):
    actual_df = forecast_errors.train_test_mse(spark, logged)
    assert_rows(actual_df, (0, "test", 3, 12), (0, "train", 1, 1), (1, "test", 2, 4))


def test_mse_by_year(spark, logged):
    actual_df = forecast_errors.mse_by_year(spark, logged)
    assert_rows(actual_df, (0, 2021, 2, 16), (0, 2022, 1, 4), (1, 2021, 2, 4))


def test_mse_by_county_breaks_near_ties_by_fips(spark, logged):
    assert_rows(
        forecast_errors.mse_by_county(spark, logged),
        (0, 19001, "Ash", 2, 10, 1),
        (0, 19003, "Elm", 1, 16, 2),
        (1, 19001, "Ash", 1, 4, 1),
        (1, 19003, "Elm", 1, 4, 2),
    )


def test_worst_forecasts_are_sorted_and_ties_respect_limit(spark, logged):
    worst_df = forecast_errors.worst_forecasts(spark, logged, n_worst=1)
    assert_rows(
        worst_df,
        (0, 1, 19001, "Ash", 2021, 110, 106, 4),
        (1, 1, 19001, "Ash", 2021, 110, 112, -2),
    )
    assert [
        row[:5] for row in forecast_errors.worst_forecasts(spark, logged).collect()
    ] == [
        (0, 1, 19001, "Ash", 2021),
        (0, 2, 19003, "Elm", 2021),
        (0, 3, 19001, "Ash", 2022),
        (1, 1, 19001, "Ash", 2021),
        (1, 2, 19003, "Elm", 2021),
    ]


def test_residual_spread_requires_two_years(spark, logged):
    assert_rows(
        forecast_errors.residual_spread_by_county(spark, logged).filter(
            "experiment = 0"
        ),
        (0, 19001, 2, 1, sqrt(18), 1 - sqrt(18), 1 + sqrt(18)),
        (0, 19003, 1, -4, None, None, None),
    )


def test_residual_matrix_uses_per_experiment_years_and_fills_gaps_with_null(
    spark, logged, out
):
    assert_rows(
        forecast_errors.residual_matrix(spark, logged, out),
        (0, 19001, 2021, 4),
        (0, 19001, 2022, -2),
        (0, 19003, 2021, -4),
        (0, 19003, 2022, None),
        (1, 19001, 2021, -2),
        (1, 19003, 2021, 2),
    )
    wide_df = spark.read.parquet(f"{out}/residual_matrix").filter("experiment = 0")
    assert collect_sorted_rows(wide_df, "fips", "2021", "2022") == [
        (19001, 4, -2),
        (19003, -4, None),
    ]


def test_logged_ensemble_error_counts_only_rows_shared_by_experiments(spark, logged):
    assert_rows(
        forecast_errors.logged_ensemble_error(spark, logged), ("test", 2, 2, 1, 10)
    )


@pytest.fixture(scope="module")
def searched(tmp_path_factory):
    """Write fold scores for two grid searches and a Bayesian search, duplicating every row."""
    candidates = [
        (0, 0, "grid", '{"depth": 1, "bias": true}', [1, 1, 1, 1]),
        (0, 1, "grid", '{"depth": 2, "bias": true}', [10, 10, 10, 10, 10 + 2e-9]),
        (0, 2, "grid", '{"depth": 2.0, "bias": false}', [8, 9, 10, 11, 12]),
        (0, 3, "grid", '{"depth": 3, "bias": false}', [20, 20, 20, 20, 20, 0]),
        (1, 0, "grid", "{}", [5, nan, 5, 5, 5]),
        (2, 0, "bayesian", "{}", [1, 1, 1, 1, inf]),
        (2, 1, "bayesian", "{}", [4, 5, 6, 7, 78]),
        (2, 2, "bayesian", "{}", [1, 9, 10, 10, 10]),
        (2, 3, "bayesian", "{}", [3, 3, 3, 3, 3]),
    ]
    score_rows = [
        (*fields, fold, -float(e))
        for *fields, errors in candidates
        for fold, e in enumerate(errors)
    ]
    columns = "experiment candidate cv_method params fold test_score"
    fold_scores = input_table_from_tuples(
        "fold_scores", columns, score_rows * 2, algo="forest"
    )
    return create_data_dir(tmp_path_factory.mktemp("searched"), fold_scores=fold_scores)


def test_best_candidate_picks_first_in_near_tie_and_skips_incomplete(spark, searched):
    assert_rows(
        search_reports.best_candidate(spark, searched),
        (0, "forest", 4, 3, 1, '{"depth": 2, "bias": true}', 10),
        (1, "forest", 1, 0, None, None, None),
    )


def test_trial_objective_is_min_of_mean_and_median(spark, searched):
    assert_rows(
        search_reports.trial_objective(spark, searched),
        (2, 0, None, None, None, None),
        (2, 1, 20, 6, 6, 6),
        (2, 2, 8, 10, 8, 6),
        (2, 3, 3, 3, 3, 3),
    )


def test_pending_search_fits(spark, searched):
    assert_rows(
        search_reports.pending_search_fits(spark, searched),
        (0, 0, 4, "forest", '{"depth": 1, "bias": true}', "absent"),
        (1, 0, 1, "forest", "{}", "failed"),
        (2, 0, 4, "forest", "{}", "failed"),
    )


def test_search_parameter_scores_parses_values_as_numbers(spark, searched):
    assert_rows(
        search_reports.search_parameter_scores(spark, searched),
        (0, "bias", 0, 2, 15, 10),
        (0, "bias", 1, 1, 10, 10),
        (0, "depth", 2, 2, 10, 10),
        (0, "depth", 3, 1, 20, 20),
    )
