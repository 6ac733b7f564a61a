"""Expanding-window folds for time series cross-validation.

Every strategy splits the rows into consecutive segments. Fold ``i`` trains on segments 0 to ``i``
and validates on segment ``i + 1``, which prevents leakage from future data. Each row is stored
once, regardless of how many folds use it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from furrow.functions.sql import total
from furrow.operators.ordered import number_rows
from furrow.settings import N_FOLDS

_TIME_ORDER = ("crop_year", "county")


@dataclass(frozen=True)
class Segments:
    """Materialized rows with a ``segment`` column.

    For year-based folds, ``years`` lists the validation year of each fold.
    """

    rows: DataFrame
    n_folds: int
    years: Sequence[int] = ()

    def memberships(self) -> DataFrame:
        """Explode each row into one row per ``fold`` it belongs to, with its ``fold_role``."""
        fold_sql = (
            f"explode(sequence(greatest(segment - 1, 0), {self.n_folds - 1})) AS fold"
        )
        role_sql = "IF(segment > fold, 'validation', 'train') AS fold_role"
        return self.rows.selectExpr("*", fold_sql).selectExpr(
            "* EXCEPT (segment)", role_sql
        )


def numbered_row_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> Segments:
    """Build folds with equal-sized validation sets, ordered by year and county.

    Only those two input columns are sorted and kept; ``row_index`` gives the sort position.
    """
    _check_fold_count(n_folds)
    indexed_df, n_rows = number_rows(
        rows.select(*_TIME_ORDER), _TIME_ORDER, "row_index"
    )
    if n_rows <= n_folds:
        raise ValueError(
            f"{n_folds} folds need more than {n_folds} rows, but there are {n_rows}"
        )
    validation_size = n_rows // (n_folds + 1)
    segment_sql = f"int(greatest({n_folds} - ({n_rows - 1} - row_index) DIV {validation_size}, 0))"
    return Segments(indexed_df.withColumn("segment", expr(segment_sql)), n_folds)


def row_folds(
    rows: DataFrame, n_folds: int = N_FOLDS, with_holdout: bool = False
) -> Segments:
    """Segment the training rows of a materialized split table as in :func:`numbered_row_folds`.

    Rows are compared with each segment's start key, which avoids sorting the full-width rows.
    ``with_holdout`` adds a final fold that trains on all training rows and validates on the rest.
    """
    train_df = rows.filter("data_split = 'train'")
    start_keys = (
        numbered_row_folds(train_df, n_folds)
        .rows.filter("segment > 0")
        .groupBy("segment")
        .agg(F.min(struct(*_TIME_ORDER)))
        .collect()
    )
    year, county = map(col, _TIME_ORDER)
    segment = sum(
        when(year == start_key.crop_year, county >= start_key.county)
        .otherwise(year > start_key.crop_year)
        .cast("int")
        for _, start_key in start_keys
    )
    if not with_holdout:
        return Segments(train_df.withColumn("segment", segment), n_folds)
    segment = when(col("data_split") == "train", segment).otherwise(n_folds + 1)
    return Segments(rows.withColumn("segment", segment), n_folds + 1)


def year_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> Segments:
    """Build folds from materialized rows, expanding the initial training window a year per fold."""
    _check_fold_count(n_folds)
    years = get_distinct_years(rows)
    if len(years) <= n_folds:
        raise ValueError(
            f"{n_folds} folds need more than {n_folds} distinct years, but there are {len(years)}"
        )
    n_initial_years = len(years) // (n_folds + 1)
    return _folds_for_years(rows, years[n_initial_years : n_initial_years + n_folds])


def backtest_folds(rows: DataFrame) -> Segments:
    """Build one fold per test year of a materialized split table, training on all prior years."""
    return _folds_for_years(
        rows, get_distinct_years(rows.filter("data_split = 'test'"))
    )


def holdout_fold(rows: DataFrame) -> Segments:
    """Build one fold from a stored or materialized split table, validating on the holdout set."""
    return Segments(
        rows.withColumn("segment", expr("IF(data_split = 'train', 0, 1)")), 1
    )


def get_distinct_years(rows: DataFrame) -> list[int]:
    """Return the sorted distinct crop years. Their low cardinality makes them safe to collect."""
    return sorted(
        row.crop_year for row in rows.select("crop_year").distinct().collect()
    )


def _folds_for_years(rows: DataFrame, years: Sequence[int]) -> Segments:
    segment_sql = total(["0", *(f"int(crop_year >= {year})" for year in years)])
    if years:
        rows = rows.filter(f"crop_year <= {years[-1]}")
    return Segments(rows.withColumn("segment", expr(segment_sql)), len(years), years)


def _check_fold_count(n_folds: int) -> None:
    if n_folds < 1:
        raise ValueError(f"At least one fold is needed, not {n_folds}")
