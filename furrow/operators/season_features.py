"""Growing-season features: each is a statistic of one measure over a week or month of a season."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from furrow.functions.sql import array, text, string_array_sql
from furrow.operators.joins import fits_broadcast, join_lookup
from furrow.operators.observations import season_reports
from furrow.operators.parallelism import repartition_for_compute
from furrow.settings import MEASURES, SETTLED_PERIOD, STATISTICS, DateRange
from furrow.sources.scratch import materialize

# The calendar column to group by at each aggregation level.
LEVEL_COLUMNS = {"week": "iso_week", "month": "month_label"}

# SQL templates for the built-in statistics, where {} is a placeholder for the measure.
AGGREGATES = {
    "sum": "sum({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    "max": "max({})",
    "count": "count({})",
}

COUNTY_YEAR_COLUMNS = (
    "fips",
    "county",
    "crop_year",
    "lat",
    "lon",
    "elev",
    "yield_value",
)


@dataclass(frozen=True)
class StationSeasons:
    """Materialized aggregates with one row per station (``stid``) and crop year.

    The ``periods`` array has a struct for each week or month with a report, sorted by ``label``.
    Each holds the aggregates named in ``series`` (``figures``) and the null count per measure
    (``missing``). A season has at most 53 structs, regardless of the number of reports.
    """

    rows: DataFrame
    series: list[str]


@dataclass(frozen=True)
class SeasonFeature:
    """A feature and the number of station-seasons in which it is missing."""

    series: str
    period: str
    n_lacking: int

    @property
    def name(self) -> str:
        return f"{self.series}_{self.period}"


@dataclass(frozen=True)
class FeatureCompleteness:
    """Feature availability across station-seasons, with missing reading counts per measure."""

    n_seasons: int
    features: list[SeasonFeature]
    missing_readings: dict[str, int]

    @property
    def complete(self) -> list[SeasonFeature]:
        """Features present in every station-season. Only these are kept, as models reject nulls."""
        return [feature for feature in self.features if feature.n_lacking == 0]


@dataclass(frozen=True)
class FeatureTable:
    """County-year features packed into one array, as hundreds of columns slow query planning.

    ``rows`` is stored or materialized. ``slots`` maps each feature to its index in ``figures``.
    """

    rows: DataFrame
    slots: dict[str, int]

    @classmethod
    def from_wide(cls, wide_df: DataFrame) -> "FeatureTable":
        """Build a feature table from wide format. This is the inverse of :meth:`wide`."""
        feature_cols = [
            column for column in wide_df.columns if column not in COUNTY_YEAR_COLUMNS
        ]
        packed_df = wide_df.selectExpr(
            *COUNTY_YEAR_COLUMNS, f"{array(feature_cols)} AS figures"
        )
        return cls(packed_df, {name: slot for slot, name in enumerate(feature_cols)})

    def wide(self) -> DataFrame:
        """Return wide format: one row per county and year, with a column per feature."""
        columns = [
            f"get(figures, {slot}) AS {name}" for name, slot in self.slots.items()
        ]
        return self.rows.selectExpr("* EXCEPT (figures)", *columns)

    def long(self) -> DataFrame:
        """Return long format: one row per county, year and ``feature``."""
        names = {slot: text(name) for name, slot in self.slots.items()}
        ordered_names = [
            names.get(slot, "NULL") for slot in range(max(names, default=0) + 1)
        ]
        return (
            self.rows.selectExpr("*", "posexplode(figures) AS (slot, feature_value)")
            .withColumn("feature", expr(f"get({array(ordered_names, 'STRING')}, slot)"))
            .filter("feature IS NOT NULL")
            .select(*COUNTY_YEAR_COLUMNS, "feature", "feature_value")
        )


def validate_feature_options(
    level: str, statistics: Sequence[str] = STATISTICS
) -> None:
    """Raise ``ValueError`` for an unsupported aggregation level or statistic."""
    if level not in LEVEL_COLUMNS:
        raise ValueError(
            f"Unknown level {level!r}; choose one of {', '.join(LEVEL_COLUMNS)}"
        )
    resolve_aggregates(statistics)


def resolve_aggregates(statistics: Sequence[str]) -> dict[str, str]:
    """The SQL of statistics that are named, or defined as in ``frosts=count_if({} < 32)``."""
    templates = {}
    for statistic in statistics or [""]:
        name, _, sql = statistic.partition("=")
        templates[name] = sql or AGGREGATES.get(name, "")
        if "{}" not in templates[name] or not (name.isascii() and name.isidentifier()):
            raise ValueError(
                f"Choose statistics among {', '.join(AGGREGATES)}, or define them as name=SQL with"
                f" {{}} for the measure, not {statistic!r}"
            )
    return templates


def build_station_seasons(
    raw: DataFrame,
    selected_stations: DataFrame,
    level: str,
    statistics: Sequence[str] = STATISTICS,
    period: DateRange = SETTLED_PERIOD,
    one_per_day: bool = False,
) -> StationSeasons:
    """Aggregate the selected stations' reports by week or month into one row per station-season.

    Reports may be raw or typed. Counties are joined later, so a shared station is aggregated only
    once. Set ``one_per_day`` if reports are unique by station and date. They are then smaller than
    their weekly aggregates, so the reports are shuffled instead, once, by station and crop year.
    """
    validate_feature_options(level, statistics)
    series = {
        f"{measure}_{name}": sql.replace("{}", measure)
        for measure, (name, sql) in product(
            MEASURES, resolve_aggregates(statistics).items()
        )
    }
    agg_exprs = [expr(f"double({sql}) AS {name}") for name, sql in series.items()]
    null_counts = expr(array((f"count(*) - count({m})" for m in MEASURES), "BIGINT"))

    station_ids = selected_stations.selectExpr("stid AS station")
    season_keys = ["station", "crop_year"]
    n_stations = station_ids.count()

    def aggregate_reports(df: DataFrame) -> DataFrame:
        reports = season_reports(df, period)
        if one_per_day:
            n_years = period.end.year - period.start.year + 1
            reports = repartition_for_compute(
                reports, season_keys, expected_rows=n_stations * n_years
            )
        return reports.groupBy(*season_keys, LEVEL_COLUMNS[level]).agg(
            *agg_exprs, null_counts.alias("missing")
        )

    if can_broadcast := fits_broadcast(station_ids, at_most=n_stations):
        rollup = aggregate_reports(
            raw.join(broadcast(station_ids), "station", "left_semi")
        )
    else:
        # Pre-aggregating all stations is cheaper than shuffling reports and reduces hot-key skew.
        rollup = aggregate_reports(raw).join(
            station_ids.distinct(), "station", "left_semi"
        )
    if not (one_per_day and can_broadcast):
        # Repartition first: a map-side collect_list would not reduce the shuffle size.
        rollup = rollup.repartition(*season_keys)

    period_struct = f"struct(string({LEVEL_COLUMNS[level]}) AS label, {array(series)} AS figures, missing)"
    seasons = (
        rollup.selectExpr("station AS stid", "crop_year", f"{period_struct} AS element")
        .groupBy("stid", "crop_year")
        .agg(expr("sort_array(collect_list(element)) AS periods"))
    )
    return StationSeasons(materialize(seasons), list(series))


def compute_feature_completeness(seasons: StationSeasons) -> FeatureCompleteness:
    """Count the station-seasons in which each feature is missing."""
    present_counts = array(
        (f"count(p.figures[{i}])" for i in range(len(seasons.series))), "BIGINT"
    )
    missing_counts = array(
        (f"sum(p.missing[{i}])" for i in range(len(MEASURES))), "BIGINT"
    )
    # Collects only one row per week or month. Each season is counted once, at its first period.
    period_stats = (
        seasons.rows.selectExpr("posexplode(periods) AS (position, p)")
        .groupBy("p.label")
        .agg(
            expr("count_if(position = 0) AS seasons"),
            expr(f"{present_counts} AS present"),
            expr(f"{missing_counts} AS missing"),
        )
        .collect()
    )
    period_stats.sort(key=lambda row: (len(row.label), row.label))
    n_seasons = sum(row.seasons for row in period_stats)
    return FeatureCompleteness(
        n_seasons,
        features=[
            SeasonFeature(name, row.label, n_seasons - row.present[i])
            for (i, name), row in product(enumerate(seasons.series), period_stats)
        ],
        missing_readings={
            m: sum(row.missing[i] for row in period_stats)
            for i, m in enumerate(MEASURES)
        },
    )


def build_county_features(
    seasons: StationSeasons,
    completeness: FeatureCompleteness,
    selected_stations: DataFrame,
    yields: DataFrame,
) -> FeatureTable:
    """Join each county-year that has a yield to the complete features of its station-season."""
    # These periods occur in every season, so each feature has a fixed index in the flattened array.
    labels = sorted({feature.period for feature in completeness.complete})
    n_series = len(seasons.series)
    slots = {
        feature.name: labels.index(feature.period) * n_series
        + seasons.series.index(feature.series)
        for feature in completeness.complete
    }
    shared_periods = (
        f"filter(periods, p -> array_contains({string_array_sql(labels)}, p.label))"
    )
    station_features = seasons.rows.selectExpr(
        "stid", "crop_year", f"flatten({shared_periods}.figures) AS figures"
    )

    county_yields = selected_stations.join(yields, "fips").select(
        "stid", *COUNTY_YEAR_COLUMNS
    )
    joined_df = join_lookup(
        repartition_for_compute(
            county_yields, ["fips"], expected_rows=completeness.n_seasons
        ),
        station_features,
        ["stid", "crop_year"],
        at_most=completeness.n_seasons,
        extra_bytes=8 * n_series * len(labels),
    )
    return FeatureTable(
        materialize(joined_df.select(*COUNTY_YEAR_COLUMNS, "figures")), slots
    )
