"""Single-pass Pearson correlations between DataFrame columns.

The correlation is null if either column is constant.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.functions.sql import array, quote_identifier, string_array_sql
from furrow.operators.moments import compute_moments_by
from furrow.sources.tables import create_small_dataframe


def correlate_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full correlation matrix of non-null columns, with one row per matrix entry."""
    moments = compute_moments_by(
        df, [quote_identifier(column) for column in columns]
    ).get(0)
    correlations = [
        (a, b, moments.correlation(i, j) if moments else None)
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    schema = "column_a STRING, column_b STRING, correlation DOUBLE"
    return create_small_dataframe(df.sparkSession, correlations, schema)


def correlate_pairwise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair over the ``n`` rows where both are non-null.

    Supports any number of columns. Pairs are aggregated map-side as they are generated, so only
    partial aggregates are shuffled.
    """
    names = sorted(columns)
    values_df = df.selectExpr(f"{array(map(quote_identifier, names))} AS values")
    # An all-null row ensures every pair appears in the output without affecting the aggregates.
    null_row_df = df.sparkSession.sql(
        f"SELECT array_repeat(double(NULL), {len(names)}) AS values"
    )
    denominator_sql = "sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))"
    correlation_sql = f"IF({denominator_sql} > 0, greatest(-1D, least(1D, regr_sxy(y, x) / ({denominator_sql}))), NULL)"
    return (
        values_df.unionByName(null_row_df)
        .selectExpr("values", f"explode(sequence(0, {len(names) - 1})) AS a")
        .filter(f"a < {len(names) - 1}")
        .selectExpr("*", f"explode(sequence(a + 1, {len(names) - 1})) AS b")
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .groupBy("a", "b")
        .agg(expr("regr_count(y, x) AS n"), expr(f"{correlation_sql} AS correlation"))
        .selectExpr(
            *(f"{string_array_sql(names)}[{i}] AS column_{i}" for i in "ab"),
            "n",
            "correlation",
        )
    )
