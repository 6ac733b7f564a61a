"""Queries on the hyperparameter search log, which has one row per experiment, candidate and fold.

Scores are negated mean squared errors, so higher is better. A candidate is complete when every
fold has a finite test score: means are never computed by skipping failed or absent folds.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from furrow.functions.numbers import finite_or_null
from furrow.functions.sql import array, total
from furrow.operators.joins import join_lookup
from furrow.operators.ordered import with_descending_rank, with_running
from furrow.settings import N_FOLDS
from furrow.sources.scratch import materialize

# Mean scores within this tolerance are treated as tied.
SCORE_TOLERANCE = 1e-9

_METRICS = ("test_score", "train_score", "fit_time", "score_time")


def aggregate_by_candidate(fits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Aggregate the log to one row per candidate, deduplicating repeated fits.

    Each metric becomes an array indexed by fold, with a ``mean_`` and a population ``std_`` that
    are null unless every fold has a value. ``logged`` flags the folds present in the log.
    """
    folds = range(n_folds)
    fold_exprs, mean_exprs, std_exprs = [], [], []
    for metric in _METRICS:
        values = array(f"max(IF(fold = {i}, {metric}, NULL))" for i in folds)
        metric_sum = total([f"{metric}[{i}]" for i in folds])
        sum_of_squares = total(
            [f"pow({metric}[{i}] - mean_{metric}, 2)" for i in folds]
        )
        fold_exprs.append(expr(f"{values} AS {metric}"))
        mean_exprs.append(f"{metric_sum} / {n_folds} AS mean_{metric}")
        std_exprs.append(f"sqrt({sum_of_squares} / {n_folds}) AS std_{metric}")
    logged_flags = array((f"any(fold = {i})" for i in folds), "BOOLEAN")
    return (
        fits.withColumns({metric: finite_or_null(metric) for metric in _METRICS})
        .groupBy("experiment", "candidate", "algo", "cv_method", "params")
        .agg(*fold_exprs, expr(f"{logged_flags} AS logged"))
        .selectExpr("*", *mean_exprs)
        .selectExpr("*", *std_exprs)
    )


def summarize_cv_results(fits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return each candidate's fold scores, means, standard deviations and rank in its search."""
    cv_results = _aggregate_started_candidates(fits, n_folds).selectExpr(
        "experiment",
        "candidate",
        "params",
        *(f"{m}[{i}] AS split{i}_{m}" for m in _METRICS[:2] for i in range(n_folds)),
        *(f"{statistic}_{m}" for m in _METRICS for statistic in ("mean", "std")),
    )
    return with_descending_rank(
        cv_results,
        ["experiment"],
        "candidate",
        "mean_test_score",
        "rank_test_score",
        SCORE_TOLERANCE,
    )


def select_best_candidates(fits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Select each experiment's best complete candidate, or nulls. The lowest ID breaks ties."""
    candidates = materialize(
        _aggregate_started_candidates(fits, n_folds).selectExpr(
            "experiment", "algo", "candidate", "params", "-mean_test_score AS cv_mse"
        )
    )
    min_mse_df = candidates.groupBy("experiment").agg(expr("min(cv_mse) AS least_mse"))
    is_best = f"cv_mse - least_mse <= {SCORE_TOLERANCE}"
    return (
        join_lookup(candidates, min_mse_df, ["experiment"])
        .groupBy("experiment", "algo")
        .agg(
            expr("count(*) AS n_candidates"),
            expr("count(cv_mse) AS n_complete"),
            expr(
                f"min(IF({is_best}, struct(candidate, params, cv_mse), NULL)) AS winner"
            ),
        )
        .select("experiment", "algo", "n_candidates", "n_complete", "winner.*")
    )


def compute_trial_progress(fits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute each trial's objective (lesser of mean and median fold MSE) and its running min."""
    low, high = (
        f"sort_array(test_score)[{i}]" for i in ((n_folds - 1) // 2, n_folds // 2)
    )
    trials = _aggregate_started_candidates(fits, n_folds).selectExpr(
        "experiment",
        "candidate",
        "-mean_test_score AS mean_mse",
        f"IF(mean_test_score IS NULL, NULL, -({low} + {high}) / 2) AS median_mse",
    )
    trials = trials.withColumn("objective", least("mean_mse", "median_mse"))
    return with_running(
        trials, ["experiment"], ["candidate"], "best_so_far", "objective", "min"
    )


def find_pending_fits(fits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Find logged candidates' folds with no finite test score, marked ``failed`` or ``absent``."""
    return (
        aggregate_by_candidate(fits, n_folds)
        .selectExpr("*", "posexplode(test_score) AS (fold, score)")
        .filter("score IS NULL")
        .withColumn("reason", expr("IF(logged[fold], 'failed', 'absent')"))
        .select("experiment", "candidate", "fold", "algo", "params", "reason")
    )


def summarize_errors_by_param(fits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Compute mean and minimum MSE of complete candidates per experiment and parameter value."""
    numeric_value = (
        "CASE value WHEN 'true' THEN 1D WHEN 'false' THEN 0D ELSE double(value) END"
    )
    return (
        aggregate_by_candidate(fits, n_folds)
        .filter("mean_test_score IS NOT NULL")
        .selectExpr(
            "*",
            "explode(from_json(params, 'MAP<STRING, STRING>')) AS (param_name, value)",
        )
        .groupBy("experiment", "param_name", expr(f"{numeric_value} AS param_value"))
        .agg(
            expr("count(*) AS n_candidates"),
            expr("avg(-mean_test_score) AS mean_mse"),
            expr("min(-mean_test_score) AS best_mse"),
        )
    )


def _aggregate_started_candidates(fits: DataFrame, n_folds: int) -> DataFrame:
    return aggregate_by_candidate(
        fits.filter(f"fold BETWEEN 0 AND {n_folds - 1}"), n_folds
    )
