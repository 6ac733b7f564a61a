"""DuckDB SQL equivalents of the yield jobs."""

from furrow.plans.training_set_sql import PREPARE_TRAINING_SET, TRAINING_ROWS

YIELD_SURVEY_UPSERT = """
SELECT fips, crop_year, yield_value, published_at
FROM crop_yields JOIN county_codes ON state_ansi = statefp AND county_ansi = countyfp
WHERE isfinite(yield_value)
QUALIFY row_number() OVER (
    PARTITION BY fips, crop_year ORDER BY published_at DESC, yield_value DESC) = 1"""

MEAN_YIELD_BY_YEAR = f"""
SELECT crop_year, count(*) AS n_counties, avg(yield_value) AS mean_yield
FROM ({TRAINING_ROWS}) GROUP BY crop_year"""

MEAN_YIELD_BY_COUNTY = f"""
SELECT county, count(*) AS n_years, min(crop_year) AS first_year, max(crop_year) AS last_year,
       last_year - first_year + 1 AS span_years, avg(yield_value) AS mean_yield
FROM ({TRAINING_ROWS}) GROUP BY county"""

COUNTY_YIELD_TREND = f"""
SELECT county, count(*) AS n_years,
       CASE WHEN n_years > 1 THEN regr_slope(yield_value, crop_year) END AS yearly_gain,
       CASE WHEN min(yield_value) < max(yield_value) THEN pow(corr(yield_value, crop_year), 2)
       END AS r_squared
FROM ({TRAINING_ROWS}) GROUP BY county"""

ATTACH_COUNTY_MEAN = f"""
SELECT county, crop_year, yield_value, avg(yield_value) OVER (PARTITION BY county) AS avg_yield
FROM ({PREPARE_TRAINING_SET})"""

YIELD_MAP_EXPORT = f"""
SELECT county, crop_year, replace(lower(county), '''', '') AS name_key, yield_value, fips_int,
       coalesce(len(flatten(flatten(shape))), 0)::INT AS n_vertices
FROM ({PREPARE_TRAINING_SET})
LEFT JOIN county_shapes
  ON replace(lower(county), '''', '') = replace(lower(countyname), '''', '')"""

AVERAGE_YIELD_MAP = f"""
SELECT county, fips_int, count(*) AS n_years, avg(yield_value) AS avg_yield, map_year,
       max(yield_value) FILTER (crop_year = map_year) AS year_yield
FROM (SELECT *, max(crop_year) OVER () AS map_year FROM ({YIELD_MAP_EXPORT}))
GROUP BY county, fips_int, map_year"""
