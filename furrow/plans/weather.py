"""Weekly, monthly, county-level and overall statistics for daily weather observations."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from furrow.operators.correlation import correlate_pairwise
from furrow.operators.distributions import QUARTILES, describe
from furrow.operators.observations import season_reports, with_date, with_readings
from furrow.operators.rollups import (
    unpivot_measures,
    build_rollup_merge,
    aggregate_observations,
)
from furrow.plans.geography import stations_in_counties
from furrow.settings import MEASURES, SETTLED_PERIOD, DateRange
from furrow.sources.outputs import Outputs
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import (
    find_new_files,
    read_files,
    read_table,
    create_small_dataframe,
    list_table_files,
)

__all__ = [
    "weekly_station_statistics",
    "county_weather_by_boundary",
    "incremental_season_refresh",
    "describe_observations",
    "observation_correlation",
    "approx_observation_quartiles",
    "approx_reporting_stations",
]

STATION_WEEK = ("station", "crop_year", "iso_week")
STATION_MONTH = ("station", "crop_year", "month_label")

# The monthly table is backfilled with observations received before this cutoff.
BACKFILL_UNTIL = datetime(2024, 7, 1)

# A KLL sketch of this size estimates quartiles with a rank error of about 0.02%.
QUARTILE_SKETCH_SIZE = 16384

# Distinct counts are exact up to 2 ** 14 values, with a relative error of about 0.8% above that.
SKETCH_BITS = 14


def weekly_station_statistics(
    spark: SparkSession, data_dir: str, period: DateRange = SETTLED_PERIOD
) -> DataFrame:
    """Compute each measure's mean, standard deviation, min and max per station and season week."""
    observations = season_reports(read_table(spark, data_dir, "daily_obs"), period)
    return unpivot_measures(
        aggregate_observations(observations, STATION_WEEK), STATION_WEEK
    )


def county_weather_by_boundary(
    spark: SparkSession, data_dir: str, period: DateRange = SETTLED_PERIOD
) -> DataFrame:
    """Compute each county's monthly statistics from all the stations inside its polygon.

    Observations are pre-aggregated, so the join sees at most nine rows per station and season.
    """
    observations = season_reports(read_table(spark, data_dir, "daily_obs"), period)
    station_counties = stations_in_counties(spark, data_dir).selectExpr(
        "stid AS station", "fips_int"
    )
    rollups = aggregate_observations(observations, STATION_MONTH).join(
        station_counties.dropna(), "station"
    )
    keys = ["fips_int", "crop_year", "month_label"]
    station_counts = [f"count_if({m}_n > 0) AS {m}_n_stations" for m in MEASURES]
    return unpivot_measures(
        build_rollup_merge(keys, *station_counts)(rollups), keys, ["n_stations", "n"]
    )


def incremental_season_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_until: datetime = BACKFILL_UNTIL,
) -> DataFrame:
    """Incrementally refresh monthly station statistics from newly arrived files.

    The first run backfills ``monthly_statistics`` with observations received before
    ``backfill_until``. Processed files are recorded in the same commit as their rows, so each
    observation is counted exactly once, even if its file arrives late. ``refresh_state`` shows
    whether the latest refresh inserted each month, updated it or left it unchanged.
    """
    path = Outputs(spark, out_dir, data_dir).path("monthly_statistics")
    table = StoredTable(spark, path, "crop_year")
    source_files = list_table_files(spark, data_dir, "daily_obs")
    read_obs = partial(read_files, spark, data_dir, "daily_obs")
    if not table.exists:
        backfill = read_obs(source_files).filter(
            f"received_at < TIMESTAMP_NTZ '{backfill_until}'"
        )
        _upsert_monthly_rollups(
            table,
            backfill,
            {"load": 0, "files": source_files, "until": str(backfill_until)},
        )

    position = table.position
    if (new_files := find_new_files(source_files, position["files"])) or position[
        "load"
    ] == 0:
        new_obs = read_obs(new_files)
        if position["load"] == 0:
            after_cutoff = read_obs(position["files"]).filter(
                f"received_at >= TIMESTAMP_NTZ '{position['until']}'"
            )
            new_obs = new_obs.unionByName(after_cutoff)
        _upsert_monthly_rollups(
            table,
            new_obs,
            {"load": position["load"] + 1, "files": position["files"] | source_files},
        )

    latest_load = table.position["load"]
    state_expr = f"""CASE WHEN last_load < {latest_load} THEN 'unchanged'
                     WHEN first_load < {latest_load} THEN 'updated'
                     ELSE 'inserted' END AS refresh_state"""
    monthly_stats = unpivot_measures(table.read(), [*STATION_MONTH, state_expr])
    return monthly_stats.selectExpr("* EXCEPT (refresh_state)", "refresh_state")


def _upsert_monthly_rollups(
    table: StoredTable, raw_obs: DataFrame, position: dict
) -> None:
    load_columns = dict.fromkeys(["first_load", "last_load"], lit(position["load"]))
    merge = build_rollup_merge(
        STATION_MONTH, "min(first_load) AS first_load", "max(last_load) AS last_load"
    )
    table.upsert(
        aggregate_observations(season_reports(raw_obs), STATION_MONTH).withColumns(
            load_columns
        ),
        merge,
        position,
    )


def describe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measure over the whole archive, with exact quartiles."""
    summary = describe(
        with_readings(read_table(spark, data_dir, "daily_obs")), MEASURES
    )
    summary = summary.withColumnRenamed("column_name", "measure").drop("skew")
    measures = create_small_dataframe(
        spark, [(measure,) for measure in MEASURES], "measure STRING"
    )
    return measures.join(summary, "measure", "left").fillna(0, ["n_missing", "n"])


def observation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the measures over the whole archive using pairwise-complete observations."""
    readings = with_readings(read_table(spark, data_dir, "daily_obs"))
    return correlate_pairwise(readings, MEASURES).withColumnsRenamed(
        {"column_a": "measure_a", "column_b": "measure_b"}
    )


def approx_observation_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles by calendar month in a single pass using KLL sketches."""
    readings = with_readings(with_date(read_table(spark, data_dir, "daily_obs")))
    summaries_sql = ", ".join(
        f"""struct('{m}' AS measure, count({m}) AS n, min({m}) AS min_value, max({m}) AS max_value,
                   kll_sketch_agg_double({m}, {QUARTILE_SKETCH_SIZE}) AS sketch)"""
        for m in MEASURES
    )
    return (
        readings.filter("obs_date IS NOT NULL")
        .groupBy(expr("month(obs_date) AS month_number"))
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("month_number", "inline(summaries)")
        .filter("n > 0")
        .selectExpr(
            "measure",
            "month_number",
            "n",
            "min_value",
            *(
                f"kll_sketch_get_quantile_double(sketch, {p}D) AS {q}"
                for q, p in QUARTILES.items()
            ),
            "max_value",
        )
    )


def approx_reporting_stations(
    spark: SparkSession, data_dir: str, period: DateRange = SETTLED_PERIOD
) -> DataFrame:
    """Estimate distinct stations and station-days per season as a cheap measure of coverage.

    A theta sketch retains the smallest hashes it has seen, so the estimate is unaffected by
    duplicates or row order.
    """

    def approx_distinct_sql(columns: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({columns}), {SKETCH_BITS}))"

    return (
        season_reports(read_table(spark, data_dir, "daily_obs"), period)
        .groupBy("crop_year")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"{approx_distinct_sql('station')} AS n_stations"),
            expr(f"{approx_distinct_sql('station, obs_date')} AS n_station_days"),
        )
    )
