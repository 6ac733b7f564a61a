"""Ingestion jobs that parse, clean, validate, archive and extract daily reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import downloads, observations
from furrow.operators.joins import join_lookup
from furrow.operators.observations import LATEST_REPORT_MERGE, REPORT_COLUMNS
from furrow.operators.stations import is_active
from furrow.settings import MEASURES, SETTLED_PERIOD, STUDY_PERIOD, DateRange
from furrow.sources.outputs import Outputs
from furrow.sources.stored_table import StoredTable
from furrow.sources.tables import read_files, read_table, list_table_files

__all__ = [
    "read_observation_downloads",
    "audit_observation_downloads",
    "observation_archive_upsert",
    "observation_extract",
    "clean_observations",
    "observation_quality_report",
    "station_season_coverage",
]


def read_observation_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse downloaded files, given as a table or as a folder, into typed daily reports.

    Writes valid lines to ``downloaded_reports``, and invalid files and lines to
    ``download_quarantine`` with the rejection reason.
    """
    lines = downloads.parse_lines(read_table(spark, data_dir, "obs_downloads"))
    outputs = Outputs(spark, out_dir, data_dir)
    outputs.table("download_quarantine", downloads.get_rejected_records(lines))
    return outputs.table(
        "downloaded_reports", downloads.good_lines(lines).drop("fetched_at")
    )


def audit_observation_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every downloaded file, so that failed or corrupt downloads can be retried."""
    return downloads.audit_files(
        downloads.parse_lines(read_table(spark, data_dir, "obs_downloads"))
    )


def observation_archive_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed and then the downloads, keeping the latest report per station-day.

    Updates ``observation_archive`` incrementally, reading only files added or changed since the
    last run. The merge is idempotent, so an interrupted run can be completed by rerunning it.
    """
    path = Outputs(spark, out_dir, data_dir).path("observation_archive")
    archive = StoredTable(spark, path, "year(obs_date)")

    def parse_valid_lines(downloads_df: DataFrame) -> DataFrame:
        return downloads.good_lines(downloads.parse_lines(downloads_df))

    for source, parse, origin, timestamp_column in (
        ("daily_obs", observations.valid_reports, "feed", "received_at"),
        ("obs_downloads", parse_valid_lines, "download", "fetched_at"),
    ):
        checkpoint, files = archive.position or {}, list_table_files(
            spark, data_dir, source
        )
        changed_files = [
            name
            for name in files
            if checkpoint.get(source, {}).get(name) != files[name]
        ]
        if changed_files or source not in checkpoint:
            reports = parse(
                read_files(spark, data_dir, source, changed_files)
            ).selectExpr(
                *REPORT_COLUMNS, f"'{origin}' AS origin", f"{timestamp_column} AS as_of"
            )
            # Cluster adjacent days in one file, so partial aggregation reduces the shuffle size.
            cluster_by = ["station", "month(obs_date)"]
            archive.merge_in(
                reports, LATEST_REPORT_MERGE, checkpoint | {source: files}, cluster_by
            )
    return archive.read()


def observation_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stations: Sequence[str] | DataFrame | None = None,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Extract the seven measures for the given stations and date range, and write them as CSV.

    ``stations`` is a list of IDs or a DataFrame with a ``stid`` column. It defaults to all stations
    active throughout ``period``. Writes ``observation_extract``.
    """
    raw = read_table(spark, data_dir, "daily_obs")
    if stations is None:
        stations = read_table(spark, data_dir, "stations").filter(is_active(period))
    if isinstance(stations, DataFrame):
        filtered = join_lookup(
            raw, stations.selectExpr("stid AS station"), ["station"], "left_semi"
        )
    else:
        filtered = raw.filter(raw.station.isin(list(stations)))
    extract = observations.valid_reports(filtered, period).select(*REPORT_COLUMNS)
    Outputs(spark, out_dir, data_dir).csv("observation_extract", extract)
    return extract


def clean_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: DateRange = SETTLED_PERIOD,
) -> DataFrame:
    """Cast the raw reports, filter them to ``period`` and add the season calendar columns.

    The default period excludes days whose data is still provisional. Writes ``clean_observations``,
    and sends rows without a station or a valid date to ``observation_quarantine``. Reports the
    number of non-numeric readings per measure in the cleaned rows.
    """
    raw = read_table(spark, data_dir, "daily_obs")
    outputs = Outputs(spark, out_dir, data_dir)
    outputs.table("observation_quarantine", observations.invalid_reports(raw))
    reports = observations.season_reports(raw, period).select(
        "station",
        "obs_date",
        "crop_year",
        "month_label",
        "iso_week",
        "day_of_month",
        *MEASURES,
    )
    clean_df = outputs.table("clean_observations", reports)
    null_counts = clean_df.selectExpr(
        *(f"count_if({m} IS NULL) AS {m}" for m in MEASURES)
    ).first()
    outputs.report("cleaning", readings_not_numbers=null_counts.asDict())
    return clean_df


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's feed for unknown IDs, invalid or duplicate dates, gaps and late data."""
    return observations.feed_quality(
        read_table(spark, data_dir, "daily_obs"),
        read_table(spark, data_dir, "stations"),
    )


def station_season_coverage(
    spark: SparkSession, data_dir: str, period: DateRange = SETTLED_PERIOD
) -> DataFrame:
    """Find partial seasons and outages that would cause features to be dropped as incomplete."""
    reports = observations.season_reports(
        read_table(spark, data_dir, "daily_obs"), period
    )
    return observations.season_coverage(reports)
