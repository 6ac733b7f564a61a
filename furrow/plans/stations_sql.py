"""DuckDB SQL equivalents of the station jobs."""

from furrow.plans.geography_sql import (
    COUNTY_CENTROIDS,
    GEOCODED_NAMES,
    IS_ACTIVE,
    DISTANCE_MILES,
    STATIONS_IN_COUNTIES,
)
from furrow.plans.observations_sql import MEASURE_COLUMNS_SQL, TYPED_FEED

LOCATE_STATIONS = f"""
SELECT fips, countyfp, replace(countyname, ' County', '') AS county,
       stid, lat, lon, elev, begints, endts
FROM county_codes
LEFT JOIN (SELECT * FROM stations JOIN ({GEOCODED_NAMES}) USING (stid))
  ON geocoded_name = replace(countyname, ' County', '')"""

LOCATE_STATIONS_BY_BOUNDARY = f"""
SELECT fips, countyfp, replace(county_codes.countyname, ' County', '') AS county,
       stid, lat, lon, elev, begints, endts
FROM county_codes
LEFT JOIN (SELECT * FROM stations JOIN ({STATIONS_IN_COUNTIES}) USING (stid)) ON fips = fips_int"""

SELECT_STATIONS_OWN = f"""
SELECT fips, county, stid, lat, lon, elev, stid = min(stid) OVER (PARTITION BY fips) AS chosen
FROM ({LOCATE_STATIONS}) WHERE {IS_ACTIVE}"""

SELECT_STATIONS = f"""
WITH s AS ({SELECT_STATIONS_OWN}),
c AS (
    SELECT fips, replace(county_codes.countyname, ' County', '') AS county, lat, lon
    FROM county_codes JOIN ({COUNTY_CENTROIDS}) ON fips = fips_int
    WHERE lat IS NOT NULL AND fips NOT IN (SELECT fips FROM s)
)
SELECT fips, county, stid, lat, lon, elev, false AS borrowed, NULL::DOUBLE AS distance_miles
FROM s WHERE chosen
UNION ALL
SELECT c.fips, c.county, stid, s.lat, s.lon, elev, true, {DISTANCE_MILES} AS miles
FROM c JOIN s ON isfinite(s.lat) AND isfinite(s.lon)
QUALIFY row_number() OVER (PARTITION BY c.fips ORDER BY miles, stid) = 1"""

COUNTY_STATION_COVERAGE = f"""
SELECT fips, county, count(stid) AS n_stations, count(*) FILTER ({IS_ACTIVE}) AS n_active,
       n_active = 0 AS uncovered
FROM ({LOCATE_STATIONS}) GROUP BY fips, county"""

BUILD_STATION_DATASET = f"""
SELECT fips, county, station, obs_date, {MEASURE_COLUMNS_SQL}, lat, lon, elev
FROM ({SELECT_STATIONS}) JOIN ({TYPED_FEED}) ON station = stid
WHERE obs_date BETWEEN DATE '1951-01-01' AND DATE '2024-08-05'"""
