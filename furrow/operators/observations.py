"""Parsing, validation, season calendar columns and quality metrics for raw daily reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    datediff,
    dayofmonth,
    explode,
    expr,
    isnotnull,
    isnull,
    weekofyear,
)

from furrow.functions import calendar
from furrow.functions.numbers import finite_or_null, parse_decimal
from furrow.settings import MEASURES, SETTLED_PERIOD, DateRange
from furrow.sources.stored_table import MergeSpec

REPORT_COLUMNS = ("station", "obs_date", *MEASURES)

# Deduplicate by station and date, keeping the whole report with the latest ``as_of``. Ties prefer
# downloads over the feed, then the greatest readings, so the merge is order-independent.
LATEST_REPORT_MERGE = MergeSpec(
    ["station", "obs_date"],
    [
        f"max(struct(as_of, origin = 'download', {', '.join(MEASURES)}, origin)) AS report"
    ],
    [
        "station",
        "obs_date",
        *(f"report.{name}" for name in (*MEASURES, "origin", "as_of")),
    ],
)

# Five 64-bit words provide one bit for each of a season's 275 days.
_SEASON_MASK_WORDS = 5


def with_date(raw: DataFrame) -> DataFrame:
    """Parse ``obs_day`` into a new ``obs_date`` column, which is null for invalid dates."""
    # Catalyst would inline the parse into every downstream date filter. These predicates cannot be
    # pushed below a generator, so the explode ensures the string is parsed only once.
    return raw.withColumn("obs_date", explode(array(calendar.parse_day("obs_day"))))


def with_readings(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Convert each measure to a double, with null for missing readings."""
    dtypes = dict(raw.dtypes)
    return raw.withColumns(
        {
            m: parse_decimal(m) if dtypes[m] == "string" else finite_or_null(m)
            for m in measures
        }
    )


def valid_reports(raw: DataFrame, period: DateRange | None = None) -> DataFrame:
    """Return typed reports with a station and a valid date, optionally filtered to ``period``."""
    if period:
        raw = raw.filter(calendar.may_be_in_period("obs_day", period))
    dated_df = with_date(raw.filter("station IS NOT NULL")).drop("obs_day")
    date_filter = (
        calendar.in_period("obs_date", period) if period else isnotnull("obs_date")
    )
    return with_readings(dated_df.filter(date_filter))


def invalid_reports(raw: DataFrame) -> DataFrame:
    """Return raw reports that lack a station or a valid date, with a rejection ``reason``."""
    invalid_df = raw.filter(isnull("station") | isnull(calendar.parse_day("obs_day")))
    return invalid_df.selectExpr(
        "*", "IF(station IS NULL, 'no_station', 'invalid_day') AS reason"
    )


def season_reports(raw: DataFrame, period: DateRange = SETTLED_PERIOD) -> DataFrame:
    """Return valid growing-season reports with season calendar columns added.

    The ISO week is paired with the crop year, so a week spanning New Year is not split. Input
    that already has ``obs_date``, such as stored reports, is assumed to be typed and valid.
    """
    if "obs_date" in raw.columns:
        reports = raw.filter(calendar.in_period("obs_date", period))
    else:
        reports = valid_reports(raw, period)
    return reports.filter(calendar.in_season("obs_date")).withColumns(
        {
            "crop_year": calendar.crop_year("obs_date"),
            "month_label": calendar.month_label("obs_date"),
            "iso_week": weekofyear("obs_date"),
            "day_of_month": dayofmonth("obs_date"),
        }
    )


def feed_quality(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute data quality metrics per raw ``station`` value and flag the known stations."""
    is_incomplete = " OR ".join(f"{measure} IS NULL" for measure in MEASURES)
    # Count distinct dates with 64-day bitmaps, to shuffle one row per bitmap instead of per date.
    bucket_stats = (
        with_readings(with_date(raw))
        .groupBy("station", expr("shiftright(unix_date(obs_date), 6)"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(obs_date IS NULL) AS bad_day_rows"),
            expr(
                "bit_count(bit_or(shiftleft(1L, unix_date(obs_date) & 63))) AS n_days"
            ),
            expr(f"count_if({is_incomplete}) AS incomplete_rows"),
            expr("max(datediff(date(received_at), obs_date)) AS delay"),
        )
    )
    totals = bucket_stats.groupBy("station").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(bad_day_rows) AS bad_day_rows"),
        expr("coalesce(sum(n_days), 0) AS n_days"),
        expr("sum(incomplete_rows) AS incomplete_rows"),
        expr("max(delay) AS max_delay_days"),
    )
    return totals.join(
        stations.select("stid"), expr("station = stid"), "left"
    ).selectExpr(
        "station",
        "stid IS NOT NULL AS known",
        "n_rows",
        "bad_day_rows",
        "n_days",
        "n_rows - bad_day_rows - n_days AS surplus_rows",
        "incomplete_rows",
        "max_delay_days",
    )


def season_coverage(reports: DataFrame) -> DataFrame:
    """Compute the expected days, reported days and longest gap per station and season.

    Reported days are aggregated into a bitmask, whose size is unaffected by duplicate reports.
    The longest gap is the longest run of zeros in the mask's binary string.
    """
    first_day = calendar.season_start("crop_year")
    word_exprs = [
        f"reverse(lpad(bin(bit_or(IF(day_no DIV 64 = {word}, shiftleft(1L, day_no % 64), 0))),"
        " 64, '0'))"
        for word in range(_SEASON_MASK_WORDS)
    ]
    return (
        reports.withColumn("day_no", datediff("obs_date", first_day))
        .groupBy("station", "crop_year")
        .agg(expr(f"concat({', '.join(word_exprs)}) AS days"))
        .withColumn(
            "days_expected", datediff(calendar.season_end("crop_year"), first_day) + 1
        )
        .selectExpr(
            "station",
            "crop_year",
            "days_expected",
            "length(replace(days, '0')) AS days_reported",
            """array_max(transform(split(left(days, days_expected), '1+'), gap -> length(gap)))
               AS longest_gap""",
        )
    )
