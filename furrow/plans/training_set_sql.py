"""DuckDB SQL equivalents of the training set, fold assignment and feature encoding jobs."""

PREPARE_TRAINING_SET = """
WITH lagged AS (
    SELECT *, lag(yield_value) OVER (PARTITION BY county ORDER BY crop_year) AS lag_value
    FROM season_panel
), complete AS (SELECT * FROM lagged WHERE isfinite(COLUMNS(* EXCLUDE (county, crop_year))))
SELECT *, IF(crop_year > max(crop_year) OVER () - 5, 'test', 'train') AS data_split
FROM complete"""

TRAINING_ROWS = f"""
SELECT * EXCLUDE (data_split) FROM ({PREPARE_TRAINING_SET}) WHERE data_split = 'train'"""

# Unpivot to long format: one row per prepared row and numeric column.
PREPARED_CELLS = f"""
SELECT county, row_year AS crop_year, data_split, label, column_name, cell
FROM (UNPIVOT (SELECT * REPLACE (crop_year::DOUBLE AS crop_year), crop_year AS row_year,
                      yield_value AS label
               FROM ({PREPARE_TRAINING_SET}))
      ON COLUMNS(* EXCLUDE (county, row_year, data_split, label))
      INTO NAME column_name VALUE cell)"""

TRAIN_VAL_TEST_SPLIT = """
SELECT county, crop_year,
       CASE WHEN crop_year > max(crop_year) OVER () - 5 THEN 'test'
            WHEN crop_year > max(crop_year) OVER () - 10 THEN 'validation'
            ELSE 'train' END AS data_split
FROM season_panel"""

EXPANDING_ROW_FOLDS = f"""
WITH numbered AS (
    SELECT county, crop_year, row_number() OVER (ORDER BY crop_year, county) - 1 AS row_index,
           count(*) OVER () AS n, count(*) OVER () // 6 AS run
    FROM ({TRAINING_ROWS})
)
SELECT fold::INT AS fold, county, crop_year, row_index,
       IF(row_index < n - (5 - fold) * run, 'train', 'validation') AS fold_role
FROM numbered JOIN range(5) folds(fold) ON row_index < n - (4 - fold) * run"""

EXPANDING_YEAR_FOLDS = f"""
WITH ranked AS (
    SELECT county, crop_year, dense_rank() OVER (ORDER BY crop_year) - 1 AS year_index,
           count(DISTINCT crop_year) OVER () // 6 AS opening
    FROM ({TRAINING_ROWS})
)
SELECT fold::INT AS fold, county, crop_year,
       IF(year_index < opening + fold, 'train', 'validation') AS fold_role
FROM ranked JOIN range(5) folds(fold) ON year_index <= opening + fold"""

ENCODE_FEATURES = f"""
WITH cells AS ({PREPARED_CELLS}),
levels AS (
    SELECT county, row_number() OVER (ORDER BY county) - 1 AS slot
    FROM (SELECT DISTINCT county FROM cells WHERE data_split = 'train')
), places AS (
    SELECT column_name, (SELECT count(*) FROM levels) + row_number() OVER () - 1 AS slot
    FROM (DESCRIBE SELECT * EXCLUDE (county, yield_value), 0.0 AS lag_value FROM season_panel)
), scales AS (
    SELECT column_name, avg(cell) AS centre, IF(min(cell) = max(cell), 1, stddev_pop(cell)) AS scale
    FROM cells WHERE data_split = 'train' GROUP BY column_name
)
SELECT county, crop_year, data_split, 'std__' || column_name AS feature, slot::INT AS slot,
       (cell - centre) / scale AS feature_value
FROM cells JOIN places USING (column_name) JOIN scales USING (column_name)
UNION ALL
SELECT county, crop_year, data_split, 'onehot__county_' || county, slot::INT, 1::DOUBLE
FROM cells JOIN levels USING (county) WHERE column_name = 'yield_value'"""
