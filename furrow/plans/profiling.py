"""Panel profiling: summary statistics and data for distribution plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.numbers import finite_or_null
from furrow.functions.sql import array, quote_identifier, string_array_sql
from furrow.operators import binning, distributions
from furrow.operators.correlation import correlate_complete
from furrow.operators.panel import numeric_columns, filter_split
from furrow.plans.training_set import materialize_split_rows, load_training_rows
from furrow.sources.delimited import read_csv
from furrow.sources.outputs import Outputs
from furrow.sources.tables import read_panel

__all__ = [
    "panel_csv_profile",
    "profile_training_set",
    "box_statistics",
    "column_histogram",
    "pairwise_density",
    "feature_target_profile",
    "correlation_matrix",
]


def panel_csv_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Export the panel to CSV, read it back and profile each column's type and completeness.

    Writes ``season_panel_csv``, with null and non-finite numbers as empty fields. Types are
    inferred on read unless a ``schema`` is given.
    """
    panel = read_panel(spark, data_dir)
    outputs = Outputs(spark, out_dir, data_dir)
    export_df = panel.withColumns(
        {column: finite_or_null(column) for column in numeric_columns(panel)}
    )
    outputs.csv("season_panel_csv", export_df)

    # CSV files are splittable across tasks unless a field contains a line break.
    strings_sql = array(
        (quote_identifier(name) for name, dtype in panel.dtypes if dtype == "string"),
        "STRING",
    )
    multiline = not panel.filter(
        rf"array_join({strings_sql}, '') RLIKE r'[\r\n]'"
    ).isEmpty()
    csv_df = read_csv(
        spark, outputs.path("season_panel_csv"), schema, multiline=multiline
    )
    numeric_names = set(numeric_columns(csv_df))
    is_numeric_sql = array(
        (str(column in numeric_names) for column in csv_df.columns), "BOOLEAN"
    )
    counts_sql = array(
        (f"count({quote_identifier(column)})" for column in csv_df.columns), "BIGINT"
    )
    return (
        csv_df.selectExpr("count(*) AS n_rows", f"{counts_sql} AS filled")
        .selectExpr("n_rows", "posexplode(filled) AS (ordinal, n_filled)")
        .selectExpr(
            f"{string_array_sql(csv_df.columns)}[ordinal] AS column_name",
            "ordinal",
            f"IF({is_numeric_sql}[ordinal] OR n_filled = 0, 'numeric', 'categorical') AS kind",
            "n_rows",
            "n_filled",
            "n_filled = n_rows AS complete",
        )
    )


def profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric training column, including exact quartiles and skewness."""
    train_df = load_training_rows(spark, data_dir)
    summary = distributions.describe(train_df, numeric_columns(train_df))
    return summary.drop("n_missing").withColumn("skew", F.round("skew", 2))


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each numeric training column."""
    train_df = load_training_rows(spark, data_dir)
    return distributions.box_plots(train_df, numeric_columns(train_df))


def column_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = binning.N_BINS
) -> DataFrame:
    """Compute an equal-width histogram for each numeric training column."""
    train_df = _load_numeric_training_rows(spark, data_dir)
    return binning.histograms(train_df, train_df.columns, n_bins)


def pairwise_density(
    spark: SparkSession,
    data_dir: str,
    n_bins: int = binning.N_BINS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric training columns, as in a pair plot.

    Pass ``columns`` to profile only a subset.
    """
    train_df = _load_numeric_training_rows(spark, data_dir)
    return binning.joint_counts(train_df, columns or train_df.columns, n_bins)


def feature_target_profile(
    spark: SparkSession, data_dir: str, n_bins: int = binning.N_BINS
) -> DataFrame:
    """Bin each feature and compute the row count and the mean, min and max yield per bin."""
    train_df = _load_numeric_training_rows(spark, data_dir)
    features = [column for column in train_df.columns if column != "yield_value"]
    return binning.target_by_bin(
        train_df, features, "yield_value", n_bins
    ).withColumnsRenamed(
        {
            f"{statistic}_target": f"{statistic}_yield"
            for statistic in ("mean", "min", "max")
        }
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric training columns, including the label."""
    train_df = _load_numeric_training_rows(spark, data_dir)
    return correlate_complete(train_df, train_df.columns)


def _load_numeric_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = filter_split(materialize_split_rows(spark, data_dir), "train")
    return train_df.selectExpr(*map(quote_identifier, numeric_columns(train_df)))
