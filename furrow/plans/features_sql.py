"""DuckDB SQL equivalents of the season feature jobs."""

from furrow.plans.observations_sql import OBSERVATION_ARCHIVE_UPSERT
from furrow.plans.stations_sql import SELECT_STATIONS
from furrow.plans.weather_sql import SEASON_READINGS
from furrow.plans.yields_sql import YIELD_SURVEY_UPSERT
from furrow.settings import MEASURES

_ARCHIVED_READINGS = f"""
SELECT station, (year(obs_date) + (month(obs_date) = 12)::INT)::INT AS crop_year,
       week(obs_date) AS iso_week, unnest({list(MEASURES)}) AS measure,
       unnest([{", ".join(MEASURES)}]) AS reading
FROM ({OBSERVATION_ARCHIVE_UPSERT})
WHERE obs_date BETWEEN '1951-01-01' AND '2024-07-31' AND month(obs_date) NOT IN (9, 10, 11)"""


def _build_completeness_ctes(
    period_column: str, readings_sql: str = SEASON_READINGS, **extra_statistics: str
) -> str:
    statistics = {
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
        **extra_statistics,
    }
    return f"""
    WITH chosen AS ({SELECT_STATIONS}),
    rolled AS (
        SELECT station, crop_year, {period_column} AS part, measure,
               [{", ".join(f"{function}(reading)" for function in statistics.values())}] AS figures
        FROM ({readings_sql}) WHERE station IN (SELECT stid FROM chosen) GROUP BY ALL
    ), features AS (
        SELECT station, crop_year, unnest(figures) AS feature_value,
               concat_ws('_', measure, unnest({list(statistics)}), part) AS feature
        FROM rolled
    ), census AS (
        SELECT feature, (SELECT count(DISTINCT (station, crop_year)) FROM rolled) AS n_seasons,
               count(feature_value) AS n_present
        FROM features GROUP BY feature
    )"""


_COUNTY_FEATURES = f"""
SELECT fips, county, crop_year, lat, lon, elev, yield_value, feature, feature_value
FROM features JOIN chosen ON station = stid JOIN ({YIELD_SURVEY_UPSERT}) USING (fips, crop_year)
WHERE feature IN (SELECT feature FROM census WHERE n_present = n_seasons)"""

SEASON_FEATURES_WEEKLY = _build_completeness_ctes("iso_week") + _COUNTY_FEATURES

SEASON_FEATURES_MONTHLY = _build_completeness_ctes("month_label") + _COUNTY_FEATURES

SEASON_FEATURES_FROM_ARCHIVE = (
    _build_completeness_ctes("iso_week", _ARCHIVED_READINGS, sum="sum")
    + _COUNTY_FEATURES
)

FEATURE_COMPLETENESS = f"""{_build_completeness_ctes("iso_week")}
SELECT feature, n_seasons, n_seasons - n_present AS n_lacking, n_present = n_seasons AS survives
FROM census"""

WEEKLY_FEATURE_YIELD_CORRELATION = f"""
SELECT feature, count(*) AS n,
       CASE WHEN max(feature_value) - min(feature_value) >= 1e-9
             AND max(yield_value) - min(yield_value) >= 1e-9
            THEN corr(feature_value, yield_value) END AS correlation
FROM ({SEASON_FEATURES_WEEKLY}) GROUP BY feature"""
