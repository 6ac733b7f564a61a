"""Stage one: assign stations to counties and build the county-level daily weather dataset."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct

from furrow.operators.joins import fits_broadcast, join_lookup
from furrow.operators.observations import REPORT_COLUMNS, valid_reports
from furrow.operators.stations import Placement
from furrow.settings import STUDY_PERIOD, DateRange
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import materialize
from furrow.sources.tables import has_table, read_table

__all__ = [
    "locate_stations",
    "locate_stations_by_boundary",
    "select_stations",
    "select_stations_own",
    "county_station_coverage",
    "build_station_dataset",
]

log = logging.getLogger(__name__)


def assign_station_counties(
    spark: SparkSession, data_dir: str, by_boundary: bool = False
) -> Placement:
    """Assign stations to counties using geocoder responses.

    Uses county boundaries instead if ``by_boundary`` is set or ``geocode_replies`` is missing.
    """
    stations, codes = (
        read_table(spark, data_dir, name) for name in ("stations", "county_codes")
    )
    if not by_boundary and has_table(spark, data_dir, "geocode_replies"):
        return Placement.by_name(
            stations, read_table(spark, data_dir, "geocode_replies"), codes
        )
    log.info("Placing the stations of %s by the boundary layer", data_dir)
    return Placement.by_boundary(
        stations, read_table(spark, data_dir, "county_shapes"), codes
    )


def chosen_stations(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = STUDY_PERIOD,
    mode: str = "Nearest",
) -> DataFrame:
    """Select the stations for each county and materialize the result for downstream jobs."""
    shapes = read_table(spark, data_dir, "county_shapes") if mode == "Nearest" else None
    return materialize(
        assign_station_counties(spark, data_dir).choose(period, mode, shapes)
    )


def locate_stations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign stations to counties using geocoder responses, retaining counties with no station.

    Writes ``located_stations`` as CSV.
    """
    located_df = assign_station_counties(spark, data_dir).located()
    Outputs(spark, out_dir, data_dir).csv("located_stations", located_df)
    return located_df


def locate_stations_by_boundary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign stations to counties using the boundary layer, for networks that are not geocoded.

    Writes and returns the same table as ``locate_stations``.
    """
    located_df = assign_station_counties(spark, data_dir, by_boundary=True).located()
    Outputs(spark, out_dir, data_dir).csv("located_stations", located_df)
    return located_df


def select_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: DateRange = STUDY_PERIOD,
    mode: str = "Nearest",
) -> DataFrame:
    """Select a station per county that was active throughout the period, for a continuous series.

    For counties without one, ``Nearest`` falls back to the closest active station, while ``Ignore``
    and ``All`` drop the county. ``All`` also keeps every active station in the remaining counties.
    Writes ``chosen_stations`` as CSV and reports the number of counties covered.
    """
    selected_df = chosen_stations(spark, data_dir, period, mode)
    outputs = Outputs(spark, out_dir, data_dir)
    outputs.csv("chosen_stations", selected_df)
    outputs.report(
        "station_choice", counties_served=selected_df.select("fips").distinct().count()
    )
    return selected_df


def select_stations_own(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """List the active stations within each county and flag the selected one as ``chosen``."""
    return assign_station_counties(spark, data_dir).own_active(period)


def county_station_coverage(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Count stations per county and flag counties with no active station."""
    counts = assign_station_counties(spark, data_dir).coverage(period)
    return counts.selectExpr(
        "fips", "county", "n_stations", "n_active", "n_active = 0 AS uncovered"
    )


def build_station_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
    mode: str = "Nearest",
) -> DataFrame:
    """Build each county's daily weather series from its selected station.

    Writes the ``station_dataset`` table. The job is idempotent: it uses no state from earlier runs,
    so rerunning after an interruption produces the same table.
    """
    period = DateRange(start, end)
    stations = chosen_stations(spark, data_dir, period, mode).withColumnRenamed(
        "stid", "station"
    )
    raw_df = read_table(spark, data_dir, "daily_obs")
    if fits_broadcast(stations):
        raw_df = raw_df.join(
            broadcast(stations.select("station")), "station", "left_semi"
        )
    # Whole-stage codegen would defer parsing until after the join, repeating it for each county.
    # The inline generator evaluates its whole input first, so each observation is parsed once.
    valid_df = valid_reports(raw_df, period).select(
        inline(array(struct(*REPORT_COLUMNS)))
    )
    dataset = join_lookup(valid_df, stations, ["station"]).select(
        "fips", "county", *REPORT_COLUMNS, "lat", "lon", "elev"
    )
    return Outputs(spark, out_dir, data_dir).table("station_dataset", dataset)
