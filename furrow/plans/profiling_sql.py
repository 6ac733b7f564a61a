"""DuckDB SQL equivalents of the profiling jobs."""

from furrow.plans.training_set_sql import PREPARED_CELLS

_TRAINING_CELLS = f"SELECT * FROM ({PREPARED_CELLS}) WHERE data_split = 'train'"

_QUARTILES = """quantile_cont(cell, 0.25) AS q1, quantile_cont(cell, 0.5) AS q2,
                quantile_cont(cell, 0.75) AS q3"""

_BINNING_CTES = f"""
WITH cells AS ({_TRAINING_CELLS}),
ranges AS (
    SELECT column_name, min(cell) - IF(min(cell) = max(cell), 0.5, 0) AS lo,
           max(cell) + IF(min(cell) = max(cell), 0.5, 0) AS hi
    FROM cells GROUP BY column_name
), binned AS (
    SELECT cells.*, least(floor((10 * (cell - lo)) / (hi - lo)), 9)::INT AS bin_no
    FROM cells JOIN ranges USING (column_name)
)"""

PANEL_CSV_PROFILE = """
WITH fields AS (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM season_panel)
    ON COLUMNS(*) INTO NAME column_name VALUE field
), written AS (
    SELECT column_name, ordinal,
           IF(column_type = 'DOUBLE' AND field IN ('nan', '-nan', 'inf', '-inf'), '', field) AS text
    FROM fields JOIN (SELECT *, (row_number() OVER () - 1)::INT AS ordinal
                      FROM (DESCRIBE season_panel)) USING (column_name)
)
SELECT column_name, ordinal,
       IF(bool_and(text = '' OR try_cast(text AS DOUBLE) IS NOT NULL), 'numeric', 'categorical')
           AS kind,
       count(*) AS n_rows, count(*) FILTER (text != '') AS n_filled, n_filled = n_rows AS complete
FROM written GROUP BY column_name, ordinal"""

PROFILE_TRAINING_SET = f"""
SELECT column_name, count(*) AS n, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
       min(cell) AS min_value, {_QUARTILES}, max(cell) AS max_value,
       CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0
            ELSE round(avg(pow(gap, 3)) / pow(avg(gap * gap), 1.5) * sqrt(n * (n - 1)) / (n - 2), 2)
       END AS skew
FROM (SELECT *, cell - avg(cell) OVER (PARTITION BY column_name) AS gap FROM ({_TRAINING_CELLS}))
GROUP BY column_name"""

BOX_STATISTICS = f"""
WITH cells AS ({_TRAINING_CELLS}),
judged AS (
    SELECT *, cell BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS fenced
    FROM cells JOIN (SELECT column_name, {_QUARTILES} FROM cells GROUP BY ALL) USING (column_name)
)
SELECT column_name, q1, q2, q3, min(cell) FILTER (fenced) AS whisker_low,
       max(cell) FILTER (fenced) AS whisker_high, count(*) FILTER (NOT fenced) AS n_outliers
FROM judged GROUP BY ALL"""

COLUMN_HISTOGRAM = f"""{_BINNING_CTES}
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high, count(cell) AS n
FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (column_name, bin_no) GROUP BY column_name, bin_no, lo, hi"""

PAIRWISE_DENSITY = f"""{_BINNING_CTES}
SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin_no AS bin_a, b.bin_no AS bin_b,
       count(*) AS n
FROM binned a JOIN binned b USING (county, crop_year)
WHERE a.column_name < b.column_name GROUP BY ALL"""

FEATURE_TARGET_PROFILE = f"""{_BINNING_CTES}
SELECT column_name, bin_no, count(*) AS n, avg(label) AS mean_yield, min(label) AS min_yield,
       max(label) AS max_yield
FROM binned WHERE column_name != 'yield_value' GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH cells AS ({_TRAINING_CELLS})
SELECT a.column_name AS column_a, b.column_name AS column_b,
       CASE WHEN min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell)
            THEN corr(a.cell, b.cell) END AS correlation
FROM cells a JOIN cells b USING (county, crop_year) GROUP BY a.column_name, b.column_name"""
