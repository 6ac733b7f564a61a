"""DuckDB reference SQL for the final output of the forecast monitoring stream."""

from furrow.plans.forecast_errors_sql import PREDICTION_RESIDUALS

STREAM_FORECAST_ERROR = f"""
SELECT experiment, crop_year, count(*) AS n_forecasts, count(residual) AS n_scored,
       avg(residual * residual) AS mse, avg(residual) AS mean_residual
FROM (SELECT DISTINCT * FROM forecast_log)
LEFT JOIN ({PREDICTION_RESIDUALS}) USING (experiment, fips, crop_year)
GROUP BY experiment, crop_year"""
