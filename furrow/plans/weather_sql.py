"""DuckDB SQL equivalents of the weather jobs that compute exact statistics."""

from itertools import combinations

from furrow.plans.geography_sql import STATIONS_IN_COUNTIES
from furrow.plans.observations_sql import MEASURE_COLUMNS_SQL, SEASON_FEED, TYPED_FEED
from furrow.settings import MEASURES

_UNPIVOT_MEASURES = (
    f"unnest({list(MEASURES)}) AS measure, unnest([{MEASURE_COLUMNS_SQL}]) AS reading"
)

SEASON_READINGS = f"""
SELECT station, crop_year, month_label, iso_week, received_at, {_UNPIVOT_MEASURES}
FROM ({SEASON_FEED})"""

_STATISTICS = """count(reading) AS n, avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
                 min(reading) AS min_value, max(reading) AS max_value"""

WEEKLY_STATION_STATISTICS = f"""
SELECT station, crop_year, iso_week, measure, {_STATISTICS} FROM ({SEASON_READINGS}) GROUP BY ALL"""

COUNTY_WEATHER_BY_BOUNDARY = f"""
SELECT fips_int, crop_year, month_label, measure,
       count(DISTINCT station) FILTER (reading IS NOT NULL) AS n_stations, {_STATISTICS}
FROM ({SEASON_READINGS}) JOIN ({STATIONS_IN_COUNTIES}) ON station = stid
WHERE fips_int IS NOT NULL GROUP BY ALL"""

INCREMENTAL_SEASON_REFRESH = f"""
SELECT station, crop_year, month_label, measure, {_STATISTICS},
       CASE WHEN min(received_at) >= TIMESTAMP '2024-07-01' THEN 'inserted'
            WHEN max(received_at) < TIMESTAMP '2024-07-01' THEN 'unchanged'
            ELSE 'updated' END AS refresh_state
FROM ({SEASON_READINGS}) GROUP BY station, crop_year, month_label, measure"""

DESCRIBE_OBSERVATIONS = f"""
SELECT measure, count(*) - count(reading) AS n_missing, count(reading) AS n,
       avg(reading) AS mean_value, stddev_samp(reading) AS std_value, min(reading) AS min_value,
       quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS q2,
       quantile_cont(reading, 0.75) AS q3, max(reading) AS max_value
FROM (SELECT {_UNPIVOT_MEASURES} FROM ({TYPED_FEED})) GROUP BY measure"""

OBSERVATION_CORRELATION = f"WITH feed AS ({TYPED_FEED})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b})
           END AS correlation
    FROM feed WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted(MEASURES), 2)
)
