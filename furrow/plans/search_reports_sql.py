"""DuckDB SQL equivalents of the hyperparameter search reports."""

_METRICS = ("test_score", "train_score", "fit_time", "score_time")

_FOLD_COLUMNS = ", ".join(
    f"max({metric}) FILTER (fold = {fold} AND isfinite({metric})) AS split{fold}_{metric}"
    for metric in _METRICS[:2]
    for fold in range(5)
)

_SUMMARY_COLUMNS = ", ".join(
    f"""CASE WHEN count(*) FILTER (isfinite({metric})) = 5
             THEN {aggregate}({metric}) FILTER (isfinite({metric})) END AS {prefix}_{metric}"""
    for metric in _METRICS
    for prefix, aggregate in (("mean", "avg"), ("std", "stddev_pop"))
)

_CANDIDATES = f"""
SELECT experiment, candidate, params, {_FOLD_COLUMNS}, {_SUMMARY_COLUMNS}, algo, cv_method,
       median(test_score) AS median_test_score
FROM (SELECT DISTINCT * FROM fold_scores WHERE fold BETWEEN 0 AND 4)
GROUP BY experiment, candidate, params, algo, cv_method"""

CV_RESULTS_SUMMARY = f"""
WITH candidates AS ({_CANDIDATES})
SELECT * EXCLUDE (algo, cv_method, median_test_score),
       CASE WHEN mean_test_score IS NOT NULL THEN 1 + (
           SELECT count(*)::INT FROM candidates rival
           WHERE rival.experiment = own.experiment
             AND rival.mean_test_score - own.mean_test_score > 1e-9) END AS rank_test_score
FROM candidates own"""

BEST_CANDIDATE = f"""
WITH candidates AS (SELECT * FROM ({_CANDIDATES}) WHERE cv_method = 'grid'),
contenders AS (
    SELECT * FROM candidates
    QUALIFY max(mean_test_score) OVER (PARTITION BY experiment) - mean_test_score <= 1e-9
), winners AS (
    SELECT experiment, candidate, params, -mean_test_score AS cv_mse FROM contenders
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY candidate) = 1
)
SELECT * FROM (
    SELECT experiment, algo, count(*) AS n_candidates, count(mean_test_score) AS n_complete
    FROM candidates GROUP BY ALL
) LEFT JOIN winners USING (experiment)"""

TRIAL_OBJECTIVE = f"""
SELECT *, min(objective) OVER (PARTITION BY experiment ORDER BY candidate) AS best_so_far
FROM (SELECT experiment, candidate, -mean_test_score AS mean_mse,
             CASE WHEN mean_mse IS NOT NULL THEN -median_test_score END AS median_mse,
             least(mean_mse, median_mse) AS objective
      FROM ({_CANDIDATES}) WHERE cv_method = 'bayesian')"""

PENDING_SEARCH_FITS = """
SELECT experiment, candidate, fold, needed.algo, needed.params,
       IF(count(cv_method) = 0, 'absent', 'failed') AS reason
FROM (SELECT *, unnest(range(5))::INT AS fold
      FROM (SELECT DISTINCT experiment, candidate, algo, params FROM fold_scores)) needed
LEFT JOIN fold_scores USING (experiment, candidate, fold)
GROUP BY experiment, candidate, fold, needed.algo, needed.params
HAVING count(*) FILTER (isfinite(test_score)) = 0"""

SEARCH_PARAMETER_SCORES = f"""
WITH settings AS (
    SELECT experiment, -mean_test_score AS mse,
           unnest(map_entries(params::JSON::MAP(VARCHAR, DOUBLE))) AS setting
    FROM ({_CANDIDATES}) WHERE mean_test_score IS NOT NULL
)
SELECT experiment, setting.key AS param_name, setting.value AS param_value,
       count(*) AS n_candidates, avg(mse) AS mean_mse, min(mse) AS best_mse
FROM settings GROUP BY ALL"""
