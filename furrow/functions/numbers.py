"""Missing-value helpers. Null, NaN and infinity all map to null, which Spark aggregates ignore."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from furrow.functions.sql import quote_identifier, total

# Digits with an optional minus sign, fraction and surrounding spaces. The integer part is capped
# at 308 digits to fit in a double.
PLAIN_DECIMAL = r"^ *-?0*[0-9]{1,308}(?:\.[0-9]+)? *\z"

# Spark sorts NaN above infinity, so this one comparison rules out both.
_IS_FINITE = "abs({}) < double('infinity')"


def is_finite(column: str) -> Column:
    """Check whether a value is non-null and finite. Never returns null."""
    return expr(f"({_IS_FINITE.format(quote_identifier(column))}) IS TRUE")


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all columns are finite. The expression tree stays shallow for wide inputs."""
    # x * 0 equals 0 only for finite x. Unlike an array search, this allocates no objects.
    zero_terms = [f"double({quote_identifier(column)}) * 0D" for column in columns]
    return expr(f"({total(['0D', *zero_terms])} = 0D) IS TRUE")


def finite_or_null(column: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return expr(
        f"IF({_IS_FINITE.format(quote_identifier(column))}, {quote_identifier(column)}, NULL)"
    )


def parse_decimal(column: str) -> Column:
    """Parse a plain decimal string as a double. Other input (``M``, ``12,5``) returns null."""
    quoted = quote_identifier(column)
    return expr(
        f"IF({quoted} RLIKE r'{PLAIN_DECIMAL}', try_cast({quoted} AS DOUBLE), NULL)"
    )


def pearson(x: str, y: str, min_range: float = 0.0) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns.

    The result is null if either column is constant or its range is below ``min_range``. In those
    cases the built-in ``corr`` fails in ANSI mode or returns floating-point noise.
    """
    x, y = quote_identifier(x), quote_identifier(y)
    smaller_range = f"least(max({x}) - min({x}), max({y}) - min({y}))"
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return expr(
        f"""IF({smaller_range} > 0 AND {smaller_range} >= {min_range} AND {stddev_product} > 0,
               greatest(-1D, least(1D, try_divide(covar_pop({x}, {y}), {stddev_product}))), NULL)"""
    )
