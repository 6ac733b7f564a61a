"""Brute-force DuckDB SQL equivalents of the spatial jobs."""

# Whether a station was active throughout the study period.
IS_ACTIVE = """coalesce(begints <= TIMESTAMP '1951-01-01'
                        AND (endts IS NULL OR endts >= TIMESTAMP '2024-08-05'), false)"""

# Great-circle distance between rows of the tables aliased as c and s.
DISTANCE_MILES = """2 * 3958.761458 * asin(sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2)
    + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2)))"""

GEOCODED_NAMES = """
SELECT stid,
       CASE WHEN json_type(whole, '$.address') = 'OBJECT'
            THEN trim(replace(coalesce(whole ->> '$.address.county', ''), ' County', ''), ' ')
       END AS geocoded_name
FROM (SELECT stid, CASE WHEN json_valid(reply) THEN reply END AS whole FROM geocode_replies
      QUALIFY row_number() OVER (PARTITION BY stid ORDER BY fetched_at DESC) = 1)"""

_VERTICES = """
WITH polygons AS (
    SELECT fips_int, generate_subscripts(shape, 1) - 1 AS polygon_no, unnest(shape) AS rings
    FROM county_shapes
), rings AS (
    SELECT fips_int, polygon_no, generate_subscripts(rings, 1) - 1 AS ring_no, unnest(rings) AS ring
    FROM polygons
)
SELECT fips_int, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
       (generate_subscripts(ring, 1) - 1)::INT AS vertex_no, unnest(ring) AS v
FROM rings"""

EXPORT_BOUNDARIES = f"""
SELECT fips_int, countyname, coalesce(len(any_value(shape)), 0)::INT AS n_polygons,
       (count(*) FILTER (ring_no > 0 AND vertex_no = 0))::INT AS n_holes,
       count(vertex_no)::INT AS n_vertices,
       min(v.x) AS min_x, min(v.y) AS min_y, max(v.x) AS max_x, max(v.y) AS max_y
FROM county_shapes LEFT JOIN ({_VERTICES}) USING (fips_int)
GROUP BY fips_int, countyname"""

REPROJECT_BOUNDARIES = f"""
SELECT fips_int, polygon_no, ring_no, vertex_no,
       degrees(v.x / 6378137) AS lon, degrees(atan(sinh(v.y / 6378137))) AS lat
FROM ({_VERTICES})"""

_EDGES = f"""
SELECT fips_int, polygon_no, ring_no, lon AS x1, lat AS y1,
       lead(lon) OVER ring AS x2, lead(lat) OVER ring AS y2,
       first(lon) OVER ring AS x0, first(lat) OVER ring AS y0
FROM ({REPROJECT_BOUNDARIES})
WINDOW ring AS (PARTITION BY fips_int, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL"""

COUNTY_CENTROIDS = f"""
WITH rings AS (
    SELECT fips_int, IF(ring_no = 0, 1, -1) * abs(sum(w)) AS area,
           x0 + sum((x1 + x2 - 2 * x0) * w) / (3 * sum(w)) AS x,
           y0 + sum((y1 + y2 - 2 * y0) * w) / (3 * sum(w)) AS y
    FROM (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS w FROM ({_EDGES}))
    GROUP BY fips_int, polygon_no, ring_no, x0, y0 HAVING abs(sum(w)) > 1e-15
), centres AS (
    SELECT fips_int, sum(area * x) / sum(area) AS lon, sum(area * y) / sum(area) AS lat
    FROM rings GROUP BY fips_int HAVING sum(area) > 1e-15
)
SELECT fips_int, fips_int % 1000 AS countyfp, countyname, lon, lat
FROM county_shapes LEFT JOIN centres USING (fips_int)"""

STATIONS_IN_COUNTIES = f"""
WITH inside AS (
    SELECT stid, fips_int, polygon_no, ring_no
    FROM stations JOIN ({_EDGES}) ON lat >= least(y1, y2) AND lat < greatest(y1, y2)
    WHERE isfinite(lon) AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)
    GROUP BY ALL HAVING count(*) % 2 = 1
), owners AS (
    SELECT stid, min(fips_int) AS fips_int
    FROM (SELECT stid, fips_int, polygon_no FROM inside GROUP BY ALL HAVING max(ring_no) = 0)
    GROUP BY stid
)
SELECT stid, fips_int, countyname
FROM stations LEFT JOIN owners USING (stid) LEFT JOIN county_shapes USING (fips_int)"""

GEOCODER_BOUNDARY_CHECK = f"""
SELECT stid, geocoded_name, fips_int, countyname AS boundary_name,
       CASE WHEN coalesce(geocoded_name, '') = '' OR coalesce(countyname, '') = '' THEN 'unknown'
            WHEN replace(lower(geocoded_name), '''', '') = replace(lower(countyname), '''', '')
            THEN 'agree' ELSE 'differ' END AS verdict
FROM ({STATIONS_IN_COUNTIES}) LEFT JOIN ({GEOCODED_NAMES}) USING (stid)"""

NEAREST_STATION_PER_COUNTY = f"""
SELECT fips_int, stid, {DISTANCE_MILES} AS distance_miles
FROM ({COUNTY_CENTROIDS}) c
LEFT JOIN stations s ON isfinite(s.lat) AND isfinite(s.lon) AND {IS_ACTIVE}
WHERE c.lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips_int ORDER BY distance_miles, stid) = 1"""

NEAREST_STATION_BY_SEASON = f"""
WITH years AS (SELECT DISTINCT crop_year FROM crop_yields),
c AS (SELECT * FROM ({COUNTY_CENTROIDS}), years WHERE lat IS NOT NULL),
s AS (
    SELECT * FROM stations JOIN years
      ON begints <= make_date(crop_year - 1, 12, 1)
     AND (endts IS NULL OR endts >= make_date(crop_year, 8, 31))
    WHERE isfinite(lat) AND isfinite(lon)
)
SELECT fips_int, crop_year, stid, {DISTANCE_MILES} AS distance_miles
FROM c LEFT JOIN s USING (crop_year)
QUALIFY row_number() OVER (PARTITION BY fips_int, crop_year ORDER BY distance_miles, stid) = 1"""
