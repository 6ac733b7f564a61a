"""County name normalization across the official list, the geocoder and the boundary layer."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, lower, replace

from furrow.functions.sql import quote_identifier

COUNTY_SUFFIX = " County"


def strip_county_suffix(name: Column | str) -> Column:
    """Remove every occurrence of ``" County"`` from the name."""
    return replace(name, lit(COUNTY_SUFFIX))


def name_key(name: Column | str) -> Column:
    """Build a join key that ignores case and apostrophes, which vary between sources."""
    return replace(lower(name), lit("'"))


def parse_geocoded_county(response_col: str) -> Column:
    """Extract the county from a reverse geocoder's JSON response, trimmed and without its suffix.

    Return null if the JSON is malformed or has no address, and an empty string if the address has
    no county.
    """
    # from_json tolerates truncated input and trailing content. Append a sentinel field that is
    # only parsed if the response is a single complete JSON value.
    parsed_sql = f"""from_json(
        concat('{{"reply":', {quote_identifier(response_col)}, ',"whole":true}}'),
        'reply STRUCT<address: STRUCT<county: STRING>>, whole BOOLEAN',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    county_sql = (
        f"trim(replace(coalesce(json.reply.address.county, ''), '{COUNTY_SUFFIX}'))"
    )
    # Bind the parsed response to a lambda variable to avoid reparsing it for each field.
    return expr(
        f"""transform(array({parsed_sql}), json ->
                IF(json.whole AND json.reply.address IS NOT NULL, {county_sql}, NULL))[0]"""
    )
