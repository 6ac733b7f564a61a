"""Deduplication and validation of the yield survey, where later records supersede earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from furrow.functions.numbers import is_finite
from furrow.operators.joins import join_lookup
from furrow.sources.stored_table import MergeSpec

YIELD_KEY = ("fips", "crop_year")

_SURVEY_CODES = ["state_ansi", "county_ansi"]


def build_latest_yield_merge(keys: Sequence[str] = YIELD_KEY) -> MergeSpec:
    """Build an order-independent merge keeping each key's latest yield, or the highest on ties."""
    columns = [*keys, "figure.yield_value", "figure.published_at"]
    return MergeSpec(
        keys, ["max(struct(published_at, yield_value)) AS figure"], columns
    )


def current_yields(survey: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the latest finite yield per ``fips`` and crop year, ignoring later missing values."""
    latest_df = build_latest_yield_merge([*_SURVEY_CODES, "crop_year"])(
        survey.filter(is_finite("yield_value"))
    )
    return latest_df.join(_build_fips_lookup(codes), _SURVEY_CODES).select(
        *YIELD_KEY, "yield_value", "published_at"
    )


def find_invalid_yields(survey: DataFrame, codes: DataFrame) -> DataFrame:
    """Return survey records lacking a known county or finite yield, with a rejection ``reason``."""
    reason = (
        when(isnull("county_ansi"), "no_county_code")
        .when(isnull("fips"), "unknown_county")
        .when(~is_finite("yield_value"), "missing_value")
    )
    joined_df = join_lookup(survey, _build_fips_lookup(codes), _SURVEY_CODES, "left")
    return joined_df.select(*survey.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def _build_fips_lookup(codes: DataFrame) -> DataFrame:
    return codes.selectExpr("statefp AS state_ansi", "countyfp AS county_ansi", "fips")
