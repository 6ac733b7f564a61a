"""DuckDB reference SQL for the final output of the observation streams."""

from furrow.plans.observations_sql import SEASON_FEED, TYPED_FEED
from furrow.plans.stations_sql import SELECT_STATIONS
from furrow.settings import MEASURES

STREAM_OBSERVATION_INGEST = f"""
SELECT DISTINCT * FROM ({TYPED_FEED}) WHERE station IS NOT NULL AND obs_date IS NOT NULL"""

_STATISTICS = ", ".join(
    f"avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_std, min({m}) AS {m}_min, max({m}) AS {m}_max"
    for m in MEASURES
)

STREAM_WEEKLY_STATISTICS = f"""
SELECT station, crop_year, iso_week, count(*) AS n_rows, {_STATISTICS}
FROM ({SEASON_FEED}) GROUP BY ALL"""

STREAM_COUNTY_WEATHER = f"""
SELECT fips, crop_year, count(*) AS n_rows, max(obs_date) AS last_day, avg(gdd_50_86) AS gdd_mean,
       avg(precip) AS precip_mean, max(high) AS high_max, min(low) AS low_min
FROM ({SEASON_FEED}) JOIN ({SELECT_STATIONS}) ON station = stid GROUP BY ALL"""
