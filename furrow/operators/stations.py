"""Mapping weather stations to counties and selecting a representative station for each county."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct

from furrow.functions.names import parse_geocoded_county, strip_county_suffix
from furrow.operators.boundaries import centroids, find_enclosing_counties
from furrow.operators.joins import join_lookup
from furrow.operators.nearest import find_nearest_site
from furrow.settings import DateRange
from furrow.sources.scratch import materialize

# How to handle counties with no active station: "Nearest" falls back to the nearest one, "Ignore"
# drops them, and "All" drops them while keeping every active station in the other counties.
GAP_MODES = ("Nearest", "Ignore", "All")

SITE_COLUMNS = ("stid", "lat", "lon", "elev")

_STATION_COLUMNS = (*SITE_COLUMNS, "begints", "endts")


def is_in_service(start_date: Column, end_date: Column) -> Column:
    """Check whether a station was in service from 00:00 on the start date to 00:00 on the end."""
    opened = col("begints") <= start_date.cast("timestamp_ntz")
    still_open = isnull("endts") | (col("endts") >= end_date.cast("timestamp_ntz"))
    return opened & still_open


def is_active(period: DateRange) -> Column:
    """Check whether a station was active for the whole period. Can be null if ``begints`` is."""
    return is_in_service(lit(str(period.start)), lit(str(period.end)))


def normalize_county_names(codes: DataFrame) -> DataFrame:
    """Return the official county list with the suffix stripped from each ``county`` name."""
    return codes.select(
        "fips", "countyfp", strip_county_suffix("countyname").alias("county")
    )


def extract_geocoded_names(responses: DataFrame) -> DataFrame:
    """Extract ``geocoded_name`` from each station's latest response. Earlier ones may be wrong."""
    names = responses.select(
        "stid", "fetched_at", parse_geocoded_county("reply").alias("name")
    )
    return names.groupBy("stid").agg(expr("max_by(name, fetched_at) AS geocoded_name"))


@dataclass(frozen=True)
class Placement:
    """A mapping of stations to the official county list, using ``key`` as the join key.

    The geocoder returns only a county name, which can make the join many-to-many. Stations are
    therefore aggregated by key first, unless the output needs every station-county pair.
    """

    stations: DataFrame
    counties: DataFrame
    key: str

    @classmethod
    def by_name(
        cls, stations: DataFrame, responses: DataFrame, codes: DataFrame
    ) -> "Placement":
        """Map each station to all counties that match its geocoded county name."""
        names = extract_geocoded_names(responses).withColumnRenamed(
            "geocoded_name", "county"
        )
        matched_stations = stations.select(*_STATION_COLUMNS).join(names, "stid")
        return cls(matched_stations, normalize_county_names(codes), "county")

    @classmethod
    def by_boundary(
        cls, stations: DataFrame, shapes: DataFrame, codes: DataFrame
    ) -> "Placement":
        """Map each station to the county whose boundary contains it."""
        station_fips = find_enclosing_counties(stations, shapes).selectExpr(
            "stid", "fips_int AS fips"
        )
        matched_stations = stations.select(*_STATION_COLUMNS).join(station_fips, "stid")
        return cls(matched_stations, normalize_county_names(codes), "fips")

    def located(self) -> DataFrame:
        """Return one row per county-station pair, with nulls for counties that have no station."""
        stations = materialize(self._listed(self.stations))
        unmatched_df = self._join(
            self.counties, stations.select(self.key).distinct(), "left_anti"
        )
        result_df = self._join(stations, self.counties).unionByName(
            unmatched_df, allowMissingColumns=True
        )
        return result_df.select(*self.counties.columns, *_STATION_COLUMNS)

    def coverage(self, period: DateRange) -> DataFrame:
        """Count total (``n_stations``) and active (``n_active``) stations per county."""
        counts = [
            count("*").alias("n_stations"),
            count_if(is_active(period)).alias("n_active"),
        ]
        county_counts = self._per_county(self._listed(self.stations), counts)
        return county_counts.fillna(0, ["n_stations", "n_active"])

    def own_active(self, period: DateRange) -> DataFrame:
        """Return the active stations in each county, flagging the lowest ID as ``chosen``."""
        active_df = self._active(period)
        min_ids = active_df.groupBy(self.key).agg(expr("min(stid) AS first_stid"))
        return self._join(self._join(active_df, min_ids), self.counties).selectExpr(
            "fips", "county", *SITE_COLUMNS, "stid = first_stid AS chosen"
        )

    def choose(
        self, period: DateRange, mode: str, shapes: DataFrame | None
    ) -> DataFrame:
        """Select the stations that represent each county for the period; see ``GAP_MODES``.

        A fallback (``borrowed``) station is the active one nearest to the county's centroid. It
        keeps its own coordinates and may be assigned to any number of counties.
        """
        if mode not in GAP_MODES:
            raise ValueError(
                f"Unknown gap mode {mode!r}; choose one of {', '.join(GAP_MODES)}"
            )
        local_exprs = ["false AS borrowed", "double(NULL) AS distance_miles"]
        if mode == "All":
            return self.own_active(period).selectExpr("* EXCEPT (chosen)", *local_exprs)

        active_df = self._active(period)
        county_sites = self._per_county(
            active_df, [F.min(struct(*SITE_COLUMNS)).alias("site")]
        )
        local_df = county_sites.filter("site IS NOT NULL").selectExpr(
            "fips", "county", "site.*", *local_exprs
        )
        if mode == "Ignore":
            return local_df

        centroids_df = centroids(shapes.selectExpr("fips_int AS fips", "shape"))
        unmatched_df = (
            county_sites.filter("site IS NULL")
            .select("fips", "county")
            .join(centroids_df, "fips")
        )
        fallback_df = find_nearest_site(
            unmatched_df, active_df.select(*SITE_COLUMNS), "stid"
        )
        return local_df.unionByName(
            fallback_df.selectExpr(
                "fips", "county", "site.*", "true AS borrowed", "distance_miles"
            )
        )

    def _active(self, period: DateRange) -> DataFrame:
        """Materialize the active stations that match the county list, one row per station."""
        active_df = self.stations.filter(is_active(period)).select(
            self.key, *SITE_COLUMNS
        )
        return materialize(self._listed(active_df))

    def _listed(self, stations: DataFrame) -> DataFrame:
        return self._join(stations, self.counties, "left_semi")

    def _per_county(
        self, stations: DataFrame, agg_exprs: Sequence[Column]
    ) -> DataFrame:
        return self._join(
            self.counties, stations.groupBy(self.key).agg(*agg_exprs), "left"
        )

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on ``key`` to a lookup table with at most one row per listed county."""
        return join_lookup(df, lookup_df, [self.key], how, at_most=self._n_counties)

    @cached_property
    def _n_counties(self) -> int:
        return self.counties.count()
