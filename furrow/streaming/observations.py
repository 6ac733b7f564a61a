"""Streaming jobs over the live feed of daily reports.

Without a watermark, Spark's state store would have to keep a second copy of each result forever.
These jobs use the output table as their state instead: each micro-batch is aggregated independently
and written as a delta, so the cost depends on the batch size rather than the table size.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators.joins import join_lookup
from furrow.operators.observations import (
    REPORT_COLUMNS,
    invalid_reports,
    season_reports,
    valid_reports,
)
from furrow.operators.rollups import build_rollup_merge, aggregate_observations
from furrow.operators.yields import YIELD_KEY
from furrow.plans.stations import chosen_stations
from furrow.plans.weather import STATION_WEEK
from furrow.settings import MEASURES
from furrow.sources.outputs import Outputs
from furrow.sources.stored_table import StoredTable
from furrow.streaming.feed import (
    FILES_PER_BATCH,
    run_available_now,
    make_idempotent_batch_handler,
    read_feed,
)

__all__ = [
    "stream_observation_ingest",
    "stream_weekly_statistics",
    "stream_county_weather",
]

_SEASON_MEASURES = ("gdd_50_86", "precip", "high", "low")


def stream_observation_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the feed into the typed table ``report_archive``, deduplicating resent reports.

    Invalid rows go to ``report_quarantine`` with a reason. Duplicates have the same ``received_at``,
    so each batch is compared only with existing rows in its ``received_at`` range, regardless of
    how old its observation dates are.
    """
    outputs = Outputs(spark, out_dir, data_dir)
    archive = StoredTable(spark, outputs.path("report_archive"), "year(received_at)")
    quarantine = StoredTable(spark, outputs.path("report_quarantine"))

    def write_valid(batch_df: DataFrame, batch_id: int) -> None:
        reports_df = valid_reports(batch_df).select(*REPORT_COLUMNS, "received_at")
        archive.append_distinct(reports_df, "received_at", batch_id)

    def write_invalid(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(invalid_reports(batch_df), batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        make_idempotent_batch_handler(quarantine, write_invalid)(batch_df, batch_id)
        make_idempotent_batch_handler(archive, write_valid)(batch_df, batch_id)

    stream_df = read_feed(spark, data_dir, "daily_obs", files_per_batch)
    run_available_now(
        stream_df.writeStream.foreachBatch(write_batch),
        outputs.path("checkpoints/report_archive"),
    )
    return archive.read()


def stream_weekly_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each station's ``weekly_statistics``, including late-arriving reports."""
    outputs = Outputs(spark, out_dir, data_dir)
    table = StoredTable(spark, outputs.path("weekly_statistics"), "crop_year")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = aggregate_observations(season_reports(batch_df), STATION_WEEK)
        table.upsert(weekly_df, build_rollup_merge(STATION_WEEK), batch_id)

    stream_df = read_feed(spark, data_dir, "daily_obs", files_per_batch)
    writer = stream_df.writeStream.foreachBatch(
        make_idempotent_batch_handler(table, upsert_batch)
    )
    run_available_now(writer, outputs.path("checkpoints/weekly_statistics"))
    return table.read().drop(*(f"{measure}_n" for measure in MEASURES))


def stream_county_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain season-to-date weather in ``county_seasons`` from each county's selected station.

    The first run persists the station mapping, so a restart cannot mix data from two stations.
    """
    outputs = Outputs(spark, out_dir, data_dir)
    county_stations_df = outputs.table_stage(
        "county_stations",
        lambda: chosen_stations(spark, data_dir).selectExpr("stid AS station", "fips"),
    )
    table = StoredTable(spark, outputs.path("county_seasons"), "crop_year")
    merge_spec = build_rollup_merge(
        YIELD_KEY, "max(last_day) AS last_day", measures=_SEASON_MEASURES
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_day = "max(obs_date) AS last_day"
        reports_df = season_reports(batch_df)
        seasons_df = aggregate_observations(
            reports_df, ["station", "crop_year"], last_day, measures=_SEASON_MEASURES
        )
        county_seasons_df = join_lookup(
            seasons_df, county_stations_df, ["station"]
        ).drop("station")
        table.upsert(county_seasons_df, merge_spec, batch_id)

    stream_df = read_feed(spark, data_dir, "daily_obs", files_per_batch)
    writer = stream_df.writeStream.foreachBatch(
        make_idempotent_batch_handler(table, upsert_batch)
    )
    run_available_now(writer, outputs.path("checkpoints/county_seasons"))
    return table.read().selectExpr(
        *YIELD_KEY,
        "n_rows",
        "last_day",
        "gdd_50_86_mean AS gdd_mean",
        "precip_mean",
        "high_max",
        "low_min",
    )
