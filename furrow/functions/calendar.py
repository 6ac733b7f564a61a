"""Growing-season date helpers. A crop year runs from 1 December of the prior year to 31 August."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from furrow.functions.sql import quote_identifier
from furrow.settings import DateRange

# September to November, when the crop is harvested and weather no longer affects yield.
HARVEST_MONTHS = (9, 10, 11)

# Year/month/day, with optional zero padding for the month and day.
DAY_PATTERN = r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def parse_day(column: str) -> Column:
    """Parse a year/month/day string, returning null for malformed input or invalid dates."""
    quoted = quote_identifier(column)
    return expr(
        f"IF({quoted} RLIKE r'{DAY_PATTERN}', try_cast(replace({quoted}, '/', '-') AS DATE), NULL)"
    )


def may_be_in_period(column: str, period: DateRange) -> Column:
    """Check whether a date string starts with a year in the period. Supports predicate pushdown."""
    lower = f"{period.start.year:04d}/"
    upper = f"{period.end.year:04d}/~"
    return expr(
        f"{quote_identifier(column)} >= '{lower}' AND {quote_identifier(column)} <= '{upper}'"
    )


def in_period(date_col: str, period: DateRange) -> Column:
    """Check whether the date falls within the period, inclusive."""
    return expr(
        f"{quote_identifier(date_col)} BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
    )


def in_season(date_col: str) -> Column:
    """Check whether the date falls within a growing season."""
    return expr(f"month({quote_identifier(date_col)}) NOT IN {HARVEST_MONTHS}")


def crop_year(date_col: str) -> Column:
    """Return the date's harvest year. December counts toward the following year."""
    return expr(
        f"year({quote_identifier(date_col)}) + IF(month({quote_identifier(date_col)}) = 12, 1, 0)"
    )


def month_label(date_col: str) -> Column:
    """Return the month number as a string, or ``12_prev`` for December, which starts a season."""
    return expr(
        f"IF(month({quote_identifier(date_col)}) = 12, '12_prev', string(month({quote_identifier(date_col)})))"
    )


def season_start(year_col: str) -> Column:
    """Return the first day of a crop year's growing season."""
    return expr(f"make_date({quote_identifier(year_col)} - 1, 12, 1)")


def season_end(year_col: str) -> Column:
    """Return the last day of a crop year's growing season."""
    return expr(f"make_date({quote_identifier(year_col)}, 8, 31)")
