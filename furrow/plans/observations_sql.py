"""DuckDB SQL equivalents of the daily observation ingestion jobs."""

from furrow.plans.geography_sql import IS_ACTIVE
from furrow.settings import MEASURES

MEASURE_COLUMNS_SQL = ", ".join(MEASURES)

_PARSE_DATE = """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
                AND NOT starts_with({0}, '0000') THEN try_strptime({0}, '%Y/%m/%d')::DATE END"""
_PARSE_DECIMAL = """CASE WHEN regexp_full_match(trim({0}, ' '), '-?[0-9]+([.][0-9]+)?')
                   THEN try_cast({0} AS DOUBLE) END"""

TYPED_FEED = f"""
SELECT station, {_PARSE_DATE.format("obs_day")} AS obs_date,
       {", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in MEASURES[:4])},
       {", ".join(f"{_PARSE_DECIMAL.format(m)} AS {m}" for m in MEASURES[4:])},
       received_at
FROM daily_obs"""

SEASON_FEED = f"""
SELECT *, (year(obs_date) + (month(obs_date) = 12)::INT)::INT AS crop_year,
       IF(month(obs_date) = 12, '12_prev', month(obs_date)::VARCHAR) AS month_label,
       week(obs_date)::INT AS iso_week, day(obs_date)::INT AS day_of_month
FROM ({TYPED_FEED})
WHERE station IS NOT NULL AND obs_date BETWEEN DATE '1951-01-01' AND DATE '2024-07-31'
  AND month(obs_date) NOT BETWEEN 9 AND 11"""

_FILES = rf"""
SELECT download_id, fetched_at, string_split_regex(file_text, '\r?\n') AS lines,
       string_split(lines[5], ',') AS header,
       CASE WHEN coalesce(file_text, '') = '' THEN 'empty'
            WHEN list_sort(header) = {sorted(["station", "day", *MEASURES])} THEN 'ok'
            ELSE 'bad_header' END AS file_status
FROM obs_downloads"""

_FIELD = "fields[list_position(header, '{}')]"

_LINES = f"""
SELECT download_id, fetched_at, line_no::INT AS line_no, len(fields) = 9 AS whole,
       {_FIELD.format("station")} AS station, {_PARSE_DATE.format(_FIELD.format("day"))} AS obs_date,
       {", ".join(f"{_PARSE_DECIMAL.format(_FIELD.format(m))} AS {m}" for m in MEASURES)},
       whole AND station != '' AND obs_date IS NOT NULL AS good
FROM (SELECT *, string_split(line, ',') AS fields
      FROM (SELECT download_id, fetched_at, header, unnest(lines) AS line,
                   generate_subscripts(lines, 1) AS line_no
            FROM ({_FILES}) WHERE file_status = 'ok')
      WHERE line_no > 5 AND line != '')"""

READ_OBSERVATION_DOWNLOADS = f"""
SELECT download_id, line_no, station, obs_date, {MEASURE_COLUMNS_SQL} FROM ({_LINES}) WHERE good"""

AUDIT_OBSERVATION_DOWNLOADS = f"""
SELECT download_id, file_status, count(*) FILTER (good) AS good_lines,
       count(*) FILTER (NOT whole) AS wrong_width, count(*) FILTER (whole AND NOT good) AS bad_key,
       min(obs_date) FILTER (good) AS first_day, max(obs_date) FILTER (good) AS last_day
FROM ({_FILES}) LEFT JOIN ({_LINES}) USING (download_id)
GROUP BY download_id, file_status"""

OBSERVATION_ARCHIVE_UPSERT = f"""
SELECT * FROM (
    SELECT station, obs_date, {MEASURE_COLUMNS_SQL}, 'feed' AS origin, received_at AS as_of
    FROM ({TYPED_FEED}) WHERE station IS NOT NULL AND obs_date IS NOT NULL
    UNION ALL
    SELECT station, obs_date, {MEASURE_COLUMNS_SQL}, 'download', fetched_at FROM ({_LINES}) WHERE good)
QUALIFY row_number() OVER (
    PARTITION BY station, obs_date
    ORDER BY as_of DESC, origin, {", ".join(f"{m} DESC NULLS LAST" for m in MEASURES)}) = 1"""

OBSERVATION_EXTRACT = f"""
SELECT station, obs_date, {MEASURE_COLUMNS_SQL} FROM ({TYPED_FEED})
WHERE obs_date BETWEEN DATE '1951-01-01' AND DATE '2024-08-05'
  AND station IN (SELECT stid FROM stations WHERE {IS_ACTIVE})"""

CLEAN_OBSERVATIONS = f"""
SELECT station, obs_date, crop_year, month_label, iso_week, day_of_month, {MEASURE_COLUMNS_SQL}
FROM ({SEASON_FEED})"""

OBSERVATION_QUALITY_REPORT = f"""
SELECT station, count(stid) > 0 AS known, count(*) AS n_rows,
       count(*) - count(obs_date) AS bad_day_rows, count(DISTINCT obs_date) AS n_days,
       count(obs_date) - count(DISTINCT obs_date) AS surplus_rows,
       count(*) FILTER ({" + ".join(MEASURES)} IS NULL) AS incomplete_rows,
       max(received_at::DATE - obs_date)::INT AS max_delay_days
FROM ({TYPED_FEED}) LEFT JOIN stations ON station = stid
GROUP BY station"""

STATION_SEASON_COVERAGE = f"""
WITH days AS (
    SELECT *, make_date(crop_year - 1, 11, 30) AS eve, make_date(crop_year, 8, 31) AS last_day,
           lag(obs_date) OVER (PARTITION BY station, crop_year ORDER BY obs_date) AS previous
    FROM (SELECT DISTINCT station, crop_year, obs_date FROM ({SEASON_FEED}))
)
SELECT station, crop_year, (last_day - eve)::INT AS days_expected, count(*)::INT AS days_reported,
       greatest(max(obs_date - coalesce(previous, eve) - 1), last_day - max(obs_date))::INT
           AS longest_gap
FROM days GROUP BY station, crop_year, eve, last_day"""
