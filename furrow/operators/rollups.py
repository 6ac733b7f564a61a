"""Rollups of daily readings that can be merged without rescanning the source data.

A rollup has one row per key with ``n_rows`` and, for each measure, the columns
``<measure>_n``, ``_mean``, ``_std`` (sample standard deviation), ``_min`` and ``_max``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.settings import MEASURES, STATISTICS
from furrow.sources.stored_table import MergeSpec

_READING_AGGREGATES = (
    "count({m}) AS {m}_n",
    "avg({m}) AS {m}_mean",
    "stddev_samp({m}) AS {m}_std",
    "min({m}) AS {m}_min",
    "max({m}) AS {m}_max",
)

_POOLED_MEAN = "try_divide(sum({m}_n * {m}_mean), sum({m}_n))"

# The total sum of squares is the within-group term plus the between-group term. The latter, the
# sum of n * (mean - pooled mean) ** 2, is expressed with covariances to avoid the catastrophic
# cancellation caused by subtracting raw squares.
_WITHIN_SUM_OF_SQUARES = "coalesce(sum(({m}_n - 1) * {m}_std * {m}_std), 0D)"
_BETWEEN_SUM_OF_SQUARES = (
    "count({m}_mean) * (covar_pop({m}_n * {m}_mean, {m}_mean) - covar_pop({m}_n, {m}_mean) * "
    f"{_POOLED_MEAN})"
)

_ROLLUP_AGGREGATES = (
    "sum({m}_n) AS {m}_n",
    _POOLED_MEAN + " AS {m}_mean",
    "CASE WHEN sum({m}_n) < 2 THEN NULL WHEN min({m}_min) = max({m}_max) THEN 0D ELSE "
    f"sqrt(greatest({_WITHIN_SUM_OF_SQUARES} + {_BETWEEN_SUM_OF_SQUARES}, 0D)"
    " / (sum({m}_n) - 1)) END AS {m}_std",
    "min({m}_min) AS {m}_min",
    "max({m}_max) AS {m}_max",
)


def aggregate_observations(
    reports: DataFrame,
    keys: Sequence[str],
    *extra_aggs: str,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate typed reports by key, ignoring null readings and appending any ``extra_aggs``."""
    aggs = [template.format(m=m) for m in measures for template in _READING_AGGREGATES]
    return reports.groupBy(*keys).agg(
        *map(expr, ["count(*) AS n_rows", *aggs, *extra_aggs])
    )


def build_rollup_merge(
    keys: Sequence[str], *extra_aggs: str, measures: Sequence[str] = MEASURES
) -> MergeSpec:
    """Build a spec that merges rollups by key, as if their readings were aggregated together."""
    aggs = [template.format(m=m) for m in measures for template in _ROLLUP_AGGREGATES]
    return MergeSpec(keys, ["sum(n_rows) AS n_rows", *aggs, *extra_aggs])


def unpivot_measures(
    rollup: DataFrame,
    id_cols: Sequence[str],
    count_cols: Sequence[str] = ("n",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Unpivot each rollup row into one row per ``measure``, with its counts and statistics."""
    aliases = {col: col for col in count_cols} | {s: f"{s}_value" for s in STATISTICS}
    structs = []
    for measure in measures:
        fields = ", ".join(
            f"{measure}_{suffix} AS {alias}" for suffix, alias in aliases.items()
        )
        structs.append(f"struct('{measure}' AS measure, {fields})")
    return rollup.selectExpr(*id_cols, f"inline(array({', '.join(structs)}))")
