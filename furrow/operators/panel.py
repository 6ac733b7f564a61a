"""Training preparation for the county-year panel: lagged yields and time-based splits.

Each county has one row per year, so a per-county window is bounded by the number of years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when
from pyspark.sql.types import NumericType

from furrow.functions.numbers import all_finite, finite_or_null
from furrow.settings import TEST_YEARS
from furrow.sources.scratch import materialize

PANEL_KEY = ("county", "crop_year")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def with_lagged_yield(panel: DataFrame) -> DataFrame:
    """Add ``lag_value``: the yield in the county's previous row, even across a gap in years."""
    window = Window.partitionBy("county").orderBy("crop_year")
    return panel.withColumn(
        "lag_value", lag(finite_or_null("yield_value")).over(window)
    )


def prepare_panel(panel: DataFrame) -> DataFrame:
    """Add the lagged yield, then drop rows with any missing numeric value.

    A dropped row still supplies the next row's lag. Held-out rows use the actual previous yield,
    because models are evaluated one season ahead.
    """
    # Flag rows before the window, so a query needing few columns shuffles only those and the flag.
    flagged_df = panel.withColumn("_complete", all_finite(numeric_columns(panel)))
    return (
        with_lagged_yield(flagged_df)
        .filter("_complete AND lag_value IS NOT NULL")
        .drop("_complete")
    )


def with_split(
    df: DataFrame, test_years: int = TEST_YEARS, validation_years: int = 0
) -> DataFrame:
    """Add ``data_split``: test for the latest years, validation for those before, else train."""
    return _assign_splits(df, last_year(df), test_years, validation_years)


def materialized_split(df: DataFrame, test_years: int = TEST_YEARS) -> DataFrame:
    """Like :func:`with_split`, but materialize the input to avoid recomputing it on each read."""
    df = materialize(df)
    return _assign_splits(
        df, lit(df.select(F.max("crop_year")).first()[0]), test_years, 0
    )


def _assign_splits(
    df: DataFrame, max_year: Column, test_years: int, validation_years: int
) -> DataFrame:
    if not all(
        isinstance(years, int) and years >= 0
        for years in (test_years, validation_years)
    ):
        raise ValueError(
            "The numbers of test and validation years must be whole and not negative"
        )
    years_back = max_year - col("crop_year")
    split = when(years_back < test_years, "test")
    if validation_years:
        split = split.when(years_back < test_years + validation_years, "validation")
    return df.withColumn("data_split", split.otherwise("train"))


def last_year(df: DataFrame) -> Column:
    """Return the maximum crop year as a scalar subquery."""
    return df.select(F.max("crop_year")).scalar()


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the ``data_split`` column."""
    return df.filter(col("data_split") == split).drop("data_split")
