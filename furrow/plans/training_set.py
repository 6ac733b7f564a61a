"""Stage three: training set preparation, splits, cross-validation folds and feature encoding."""

from pyspark.sql import DataFrame, SparkSession

from furrow.models.encoding import Design, Encoding
from furrow.operators.folds import numbered_row_folds, year_folds
from furrow.operators.panel import (
    PANEL_KEY,
    materialized_split,
    filter_split,
    prepare_panel,
    with_split,
)
from furrow.settings import N_FOLDS, TEST_YEARS, VALIDATION_YEARS
from furrow.sources import files
from furrow.sources.outputs import Outputs
from furrow.sources.tables import read_panel

__all__ = [
    "prepare_training_set",
    "train_val_test_split",
    "expanding_row_folds",
    "expanding_year_folds",
    "encode_features",
]

_TRAINING_SET = "training_set"


def load_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel, add the lagged yield and drop incomplete rows."""
    return prepare_panel(read_panel(spark, data_dir))


def load_split_rows(
    spark: SparkSession, data_dir: str, test_years: int = TEST_YEARS
) -> DataFrame:
    """Load the prepared rows and add the ``data_split`` column."""
    return with_split(load_prepared_rows(spark, data_dir), test_years)


def materialize_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the same rows as :func:`load_split_rows` for jobs that scan them repeatedly."""
    return materialized_split(load_prepared_rows(spark, data_dir))


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training split: the prepared rows before the test years."""
    return filter_split(load_split_rows(spark, data_dir), "train")


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_years: int = TEST_YEARS,
) -> DataFrame:
    """Add the lagged yield, drop incomplete rows and hold out the most recent years for testing.

    Writes ``training_set`` as Parquet partitioned by split, so :func:`read_features` and
    :func:`read_labels` scan only the partition and columns they need.
    """
    df = load_split_rows(spark, data_dir, test_years)
    return Outputs(spark, out_dir, data_dir).table(_TRAINING_SET, df, ["data_split"])


def read_features(spark: SparkSession, out_dir: str, split: str) -> DataFrame:
    """Read the saved features for one split, keyed by county and crop year."""
    return _read_split(spark, out_dir, split).drop("yield_value")


def read_labels(spark: SparkSession, out_dir: str, split: str) -> DataFrame:
    """Read the saved yield labels for one split, keyed by county and crop year."""
    return _read_split(spark, out_dir, split).select(*PANEL_KEY, "yield_value")


def _read_split(spark: SparkSession, out_dir: str, split: str) -> DataFrame:
    return filter_split(spark.read.parquet(files.join(out_dir, _TRAINING_SET)), split)


def train_val_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validation_years: int = VALIDATION_YEARS,
    test_years: int = TEST_YEARS,
) -> DataFrame:
    """Split the raw panel by year into training, validation and test sets.

    Writes ``panel_splits`` with all columns, partitioned by split, and returns each row's split.
    """
    df = with_split(read_panel(spark, data_dir), test_years, validation_years)
    saved_df = Outputs(spark, out_dir, data_dir).table(
        "panel_splits", df, ["data_split"]
    )
    return saved_df.select(*PANEL_KEY, "data_split")


def expanding_row_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return the expanding-window fold assignments used by all searches, indexed in time order."""
    folds = numbered_row_folds(load_training_rows(spark, data_dir), n_folds)
    return folds.memberships().select("fold", *PANEL_KEY, "row_index", "fold_role")


def expanding_year_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return assignments for expanding-window folds that each validate on the next full year."""
    keys_df = materialized_split(load_prepared_rows(spark, data_dir).select(*PANEL_KEY))
    folds = year_folds(filter_split(keys_df, "train"), n_folds)
    return folds.memberships().select("fold", *PANEL_KEY, "fold_role")


def encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit county one-hot encoding and standard scaling on the training split, then encode all rows.

    Saves ``encoding``, which can be loaded with ``Encoding.load`` to transform new data.
    """
    df = materialize_split_rows(spark, data_dir)
    encoding = Encoding.fit(filter_split(df, "train"), Design.of(df))
    encoding.save(spark, Outputs(spark, out_dir, data_dir).path("encoding"))
    return encoding.transform(df, [*PANEL_KEY, "data_split"])
