"""DuckDB SQL equivalents of the error reports on logged forecasts."""

from furrow.plans.yields_sql import YIELD_SURVEY_UPSERT

PREDICTION_RESIDUALS = f"""
SELECT experiment, fips, crop_year, data_split, yield_value AS y_true, y_pred,
       yield_value - y_pred AS residual
FROM (SELECT DISTINCT * FROM forecast_log WHERE isfinite(y_pred))
JOIN ({YIELD_SURVEY_UPSERT}) USING (fips, crop_year)"""

_BIN_LOWER_EDGE = """min({0}) OVER () + least(floor(10 * ({0} - min({0}) OVER ())
    / (max({0}) OVER () - min({0}) OVER ())), 9) * (max({0}) OVER () - min({0}) OVER ()) / 10"""

PREDICTION_DENSITY = f"""
SELECT *, count(*) AS n
FROM (SELECT experiment, crop_year, {_BIN_LOWER_EDGE.format("y_true")} AS y_true_low,
             {_BIN_LOWER_EDGE.format("y_pred")} AS y_pred_low
      FROM ({PREDICTION_RESIDUALS})) GROUP BY ALL"""

_TEST_RESIDUALS = f"SELECT * FROM ({PREDICTION_RESIDUALS}) WHERE data_split = 'test'"

_ERROR_AGGREGATES = "count(*) AS n, avg(residual * residual) AS mse"

TRAIN_TEST_MSE = f"""
SELECT experiment, data_split, {_ERROR_AGGREGATES} FROM ({PREDICTION_RESIDUALS}) GROUP BY ALL"""

MSE_BY_YEAR = f"SELECT experiment, crop_year, {_ERROR_AGGREGATES} FROM ({_TEST_RESIDUALS}) GROUP BY ALL"

MSE_BY_COUNTY = f"""
SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY round(mse, 8), fips) AS place
FROM (SELECT experiment, fips, replace(countyname, ' County', '') AS county, {_ERROR_AGGREGATES}
      FROM ({_TEST_RESIDUALS}) JOIN county_codes USING (fips) GROUP BY ALL)"""

RESIDUAL_SPREAD_BY_COUNTY = f"""
SELECT experiment, fips, count(*) AS n,
       IF(abs(avg(residual)) <= 1e-9, 0, avg(residual)) AS mean_residual,
       IF(stddev_samp(residual) <= 1e-9, 0, stddev_samp(residual)) AS std_residual,
       mean_residual - std_residual AS band_low, mean_residual + std_residual AS band_high
FROM ({_TEST_RESIDUALS}) GROUP BY experiment, fips"""

RESIDUAL_MATRIX = f"""
WITH tested AS ({_TEST_RESIDUALS})
SELECT experiment, fips, crop_year, residual
FROM (SELECT DISTINCT experiment, fips FROM tested)
JOIN (SELECT DISTINCT experiment, crop_year FROM tested) USING (experiment)
LEFT JOIN tested USING (experiment, fips, crop_year)"""

LOGGED_ENSEMBLE_ERROR = f"""
SELECT data_split, n_members, count(*) AS n, avg(vote * vote) AS ensemble_mse,
       avg(squares) AS member_mse
FROM (SELECT fips, crop_year, data_split, count(*) AS n_members, avg(residual) AS vote,
             avg(residual * residual) AS squares
      FROM ({PREDICTION_RESIDUALS}) GROUP BY ALL)
WHERE n_members = (SELECT count(DISTINCT experiment) FROM forecast_log)
GROUP BY data_split, n_members"""

WORST_FORECASTS = f"""
SELECT experiment,
       row_number() OVER (PARTITION BY experiment
                          ORDER BY abs(residual) DESC, fips, crop_year)::INT AS place,
       fips, replace(countyname, ' County', '') AS county, crop_year, y_true, y_pred, residual
FROM ({_TEST_RESIDUALS}) JOIN county_codes USING (fips) QUALIFY place <= 5"""
