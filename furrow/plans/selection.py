"""Feature selection by lasso (L1-regularised) regression of yield on the training split."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from furrow.functions.sql import quote_identifier
from furrow.models.selection import Fold, select_by_fold, select_on_training
from furrow.operators.folds import row_folds
from furrow.operators.panel import PANEL_KEY
from furrow.plans.training_set import materialize_split_rows
from furrow.settings import N_FOLDS
from furrow.sources.outputs import Outputs
from furrow.sources.tables import create_small_dataframe

__all__ = ["lasso_select_features", "select_source_columns", "selection_by_fold"]


def fit_panel_selection(spark: SparkSession, data_dir: str) -> Fold:
    """Fit the encoding and feature selection on the panel's training split."""
    return select_on_training(materialize_split_rows(spark, data_dir))


def build_coefficient_table(spark: SparkSession, fold: Fold) -> DataFrame:
    """Return a fold's selected features and their lasso coefficients."""
    return create_small_dataframe(
        spark, fold.coefficients(), "feature STRING, coefficient DOUBLE"
    )


def lasso_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso-selected features and their coefficients. Fails if none are selected."""
    return build_coefficient_table(spark, fit_panel_selection(spark, data_dir))


def select_source_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    method: str = "lasso",
) -> DataFrame:
    """Map the selected features to their source columns and prune both splits to those columns.

    County and crop year are always retained. Writes ``selected_features`` partitioned by split.
    """
    if method != "lasso":
        raise ValueError(
            f"Unknown selection method {method!r}; only 'lasso' is supported"
        )
    fold = fit_panel_selection(spark, data_dir)
    selected_columns = {feature.column for feature in fold.features}
    input_columns = [fold.design.category, *fold.design.numeric]
    output_columns = [
        col for col in input_columns if col in selected_columns or col in PANEL_KEY
    ]
    pruned_df = fold.rows.selectExpr(
        *map(quote_identifier, output_columns), "data_split"
    )
    Outputs(spark, out_dir, data_dir).table(
        "selected_features", pruned_df, ["data_split"]
    )
    return create_small_dataframe(
        spark,
        [
            (col, col in selected_columns, col in output_columns)
            for col in input_columns
        ],
        "column_name STRING, selected BOOLEAN, kept BOOLEAN",
    )


def selection_by_fold(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run feature selection on each expanding-window fold to measure its stability over time."""
    folds = select_by_fold(row_folds(materialize_split_rows(spark, data_dir), n_folds))
    coefficients = [
        (fold.number, *entry) for fold in folds for entry in fold.coefficients()
    ]
    selection_counts = Counter(name for _, name, _ in coefficients)
    return create_small_dataframe(
        spark,
        [
            (fold_id, name, coef, selection_counts[name])
            for fold_id, name, coef in coefficients
        ],
        "fold INT, feature STRING, coefficient DOUBLE, n_folds INT",
    )
