"""Schema definitions for the input tables."""

SHAPE = "ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"

SCHEMAS = {
    "daily_obs": """
        station STRING, obs_day STRING, gdd_50_86 DOUBLE, high DOUBLE, low DOUBLE, precip DOUBLE,
        era5land_srad STRING, era5land_soilt4_avg STRING, era5land_soilm4_avg STRING,
        received_at TIMESTAMP_NTZ""",
    "obs_downloads": """
        download_id BIGINT, file_name STRING, fetched_at TIMESTAMP_NTZ, file_text STRING""",
    "stations": """
        stid STRING, station_name STRING, lat DOUBLE, lon DOUBLE, elev DOUBLE,
        begints TIMESTAMP_NTZ, endts TIMESTAMP_NTZ""",
    "geocode_replies": "stid STRING, fetched_at TIMESTAMP_NTZ, reply STRING",
    "county_codes": """
        fips BIGINT, statefp BIGINT, countyfp BIGINT, state_name STRING, countyname STRING""",
    "county_shapes": f"fips_int BIGINT, countyname STRING, shape {SHAPE}",
    "crop_yields": """
        crop_year INT, state_ansi BIGINT, county_ansi BIGINT, county_name STRING,
        yield_value DOUBLE, published_at TIMESTAMP_NTZ""",
    "forecast_log": """
        experiment BIGINT, fips BIGINT, crop_year INT, data_split STRING, y_pred DOUBLE""",
    "fold_scores": """
        experiment BIGINT, candidate BIGINT, fold INT, algo STRING, cv_method STRING,
        params STRING, fit_time DOUBLE, score_time DOUBLE, train_score DOUBLE,
        test_score DOUBLE""",
}

# Required columns of the county-year panel, which may also have any number of numeric features.
PANEL_COLUMNS = ("county", "crop_year", "yield_value")
