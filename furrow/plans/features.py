"""Stage two: build the county-year feature table from daily weather and the yield survey."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from furrow.functions.numbers import pearson
from furrow.operators.joins import join_lookup
from furrow.operators.season_features import (
    FeatureCompleteness,
    FeatureTable,
    validate_feature_options,
    build_county_features,
    build_station_seasons,
    compute_feature_completeness,
)
from furrow.plans.observations import observation_archive_upsert
from furrow.plans.stations import build_station_dataset, chosen_stations
from furrow.plans.yields import load_latest_yields, yield_survey_upsert
from furrow.settings import MEASURES, SETTLED_PERIOD, STATISTICS, DateRange
from furrow.sources.outputs import Outputs
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_table, create_small_dataframe

__all__ = [
    "season_features_weekly",
    "season_features_monthly",
    "season_features_from_archive",
    "build_season_panel",
    "feature_completeness",
    "weekly_feature_yield_correlation",
]

# A feature with a smaller range than this is constant up to rounding error.
LEAST_RANGE = 1e-9


def build_features(
    spark: SparkSession,
    data_dir: str,
    chosen: DataFrame,
    level: str = "week",
    statistics: Sequence[str] = STATISTICS,
    period: DateRange = SETTLED_PERIOD,
) -> tuple[FeatureTable, FeatureCompleteness]:
    """Return features for the ``chosen`` counties and the completeness stats used to select them."""
    raw = read_table(spark, data_dir, "daily_obs")
    seasons = build_station_seasons(raw, chosen, level, statistics, period)
    completeness = compute_feature_completeness(seasons)
    return (
        build_county_features(
            seasons, completeness, chosen, load_latest_yields(spark, data_dir)
        ),
        completeness,
    )


def season_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "month",
    statistics: Sequence[str] = STATISTICS,
    period: DateRange = SETTLED_PERIOD,
) -> DataFrame:
    """Aggregate each county's growing-season weather by ``week`` or ``month`` and join the yields.

    A feature is kept only if every station has it in every season, so restricting ``period`` to
    complete seasons can retain more features. Writes the wide table ``season_features_<level>``,
    reports counts of counties, features and non-numeric readings, and returns the long format.
    """
    chosen = chosen_stations(spark, data_dir)
    table, completeness = build_features(
        spark, data_dir, chosen, level, statistics, period
    )
    outputs = Outputs(spark, out_dir, data_dir)
    outputs.table(f"season_features_{level}", table.wide())
    outputs.report(
        f"season_features_{level}",
        counties=table.rows.select("fips").distinct().count(),
        features=len(table.slots),
        readings_not_numbers=completeness.missing_readings,
    )
    return table.long()


def season_features_weekly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statistics: Sequence[str] = STATISTICS,
    period: DateRange = SETTLED_PERIOD,
) -> DataFrame:
    """Build weekly season features with the yield label from raw weather, stations and yields."""
    return season_features(spark, data_dir, out_dir, "week", statistics, period)


def season_features_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statistics: Sequence[str] = STATISTICS,
    period: DateRange = SETTLED_PERIOD,
) -> DataFrame:
    """Build monthly season features with the yield label from raw weather, stations and yields."""
    return season_features(spark, data_dir, out_dir, "month", statistics, period)


def season_features_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "week",
    statistics: Sequence[str] = ("sum", *STATISTICS),
    period: DateRange = SETTLED_PERIOD,
    daily_table: str = "observation_archive",
) -> DataFrame:
    """Build season features from the stored, corrected reports and yields in ``out_dir``.

    ``daily_table`` is ``observation_archive`` or ``station_dataset``. It and ``current_yields`` are
    created first if missing. Each station-day is counted once, so duplicates do not inflate sums.
    Statistics can be sum, mean, std, min, max, count or a custom aggregate such as
    ``frosts=count_if({} < 32)``. Writes the wide table ``archive_features_<level>`` and returns the
    long format.
    """
    validate_feature_options(level, statistics)
    outputs = Outputs(spark, out_dir, data_dir)
    daily_obs = _read_daily_observations(outputs, daily_table)
    survey = StoredTable(spark, outputs.path("current_yields"))
    yields = (
        survey.read()
        if survey.exists
        else yield_survey_upsert(spark, data_dir, outputs.root)
    )

    chosen = chosen_stations(spark, data_dir)
    seasons = build_station_seasons(
        daily_obs, chosen, level, statistics, period, one_per_day=True
    )
    table = build_county_features(
        seasons, compute_feature_completeness(seasons), chosen, yields
    )
    outputs.table(f"archive_features_{level}", table.wide())
    return table.long()


def _read_daily_observations(outputs: Outputs, table_name: str) -> DataFrame:
    """Read stored, typed reports as one row per station-day, building the table if needed."""
    job_args = outputs.spark, outputs.data_dir, outputs.root
    if table_name == "observation_archive":
        archive = StoredTable(outputs.spark, outputs.path(table_name))
        is_complete = "obs_downloads" in (archive.position or {})
        return archive.read() if is_complete else observation_archive_upsert(*job_args)
    if table_name != "station_dataset":
        raise ValueError(
            f"Choose observation_archive or station_dataset, not {table_name!r}"
        )
    if not outputs.has(f"{table_name}/_SUCCESS"):
        build_station_dataset(*job_args)
    # This table repeats a station-day for each county served and has no timestamps to order by,
    # so deduplicate with the tie-breaker the archive uses for equal timestamps.
    grouped = outputs.spark.read.parquet(outputs.path(table_name)).groupBy(
        "station", "obs_date"
    )
    return grouped.agg(F.max(struct(*MEASURES)).alias("top")).select(
        "station", "obs_date", "top.*"
    )


def build_season_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "week",
    statistics: Sequence[str] = STATISTICS,
    period: DateRange = SETTLED_PERIOD,
) -> DataFrame:
    """Build the county-year panel used by the profiling, tuning and backtest jobs.

    Writes ``season_panel.parquet``, so ``out_dir`` can serve as those jobs' ``data_dir``. The panel
    identifies counties by name only, so duplicate names are suffixed with the FIPS code.
    """
    chosen = chosen_stations(spark, data_dir)
    table, _ = build_features(spark, data_dir, chosen, level, statistics, period)
    name_counts = chosen.groupBy("county").agg(expr("count(*) AS namesakes"))
    rows = join_lookup(table.rows, name_counts, ["county"]).selectExpr(
        "IF(namesakes > 1, concat(county, ' ', string(fips)), county) AS county",
        "* EXCEPT (county, fips, namesakes)",
    )
    panel = replace(table, rows=rows).wide()
    return Outputs(spark, out_dir, data_dir).table("season_panel.parquet", panel)


def feature_completeness(
    spark: SparkSession,
    data_dir: str,
    level: str = "week",
    period: DateRange = SETTLED_PERIOD,
) -> DataFrame:
    """Report whether each feature is complete and how many station-seasons are missing it."""
    raw = read_table(spark, data_dir, "daily_obs")
    chosen = chosen_stations(spark, data_dir)
    completeness = compute_feature_completeness(
        build_station_seasons(raw, chosen, level, STATISTICS, period)
    )
    return create_small_dataframe(
        spark,
        [
            (f.name, completeness.n_seasons, f.n_lacking, f.n_lacking == 0)
            for f in completeness.features
        ],
        "feature STRING, n_seasons BIGINT, n_lacking BIGINT, survives BOOLEAN",
    )


def weekly_feature_yield_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between each weekly feature and yield."""
    table, _ = build_features(spark, data_dir, chosen_stations(spark, data_dir))
    correlation = pearson("feature_value", "yield_value", LEAST_RANGE).alias(
        "correlation"
    )
    return table.long().groupBy("feature").agg(expr("count(*) AS n"), correlation)
