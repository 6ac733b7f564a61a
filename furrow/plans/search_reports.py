"""Reports on hyperparameter search logs. An experiment directory can be used as ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import search_log
from furrow.settings import N_FOLDS
from furrow.sources import files
from furrow.sources.outputs import Outputs
from furrow.sources.tables import read_table

__all__ = [
    "cv_results_summary",
    "best_candidate",
    "trial_objective",
    "pending_search_fits",
    "search_parameter_scores",
]

# Experiments per output partition. One partition per experiment would create many small files.
EXPERIMENTS_PER_FOLDER = 1000

_RESULTS = "search_results"


def cv_results_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Summarise logged fits per candidate: fold scores, mean, standard deviation, timings and rank.

    Writes ``search_results``; use :func:`read_results` to read a single experiment.
    """
    results = search_log.summarize_cv_results(
        read_table(spark, data_dir, "fold_scores"), n_folds
    )
    output_df = results.selectExpr(
        "*", f"experiment DIV {EXPERIMENTS_PER_FOLDER} AS shelf"
    )
    output_df = output_df.sortWithinPartitions("shelf", "experiment", "candidate")
    return (
        Outputs(spark, out_dir, data_dir)
        .table(_RESULTS, output_df, ["shelf"])
        .drop("shelf")
    )


def read_results(spark: SparkSession, out_dir: str, experiment: int) -> DataFrame:
    """Read one experiment's saved results, using partition and row-group pruning."""
    partition_sql = f"{int(experiment)}L DIV {EXPERIMENTS_PER_FOLDER}"
    df = spark.read.parquet(files.join(out_dir, _RESULTS))
    return df.filter(
        f"shelf = {partition_sql} AND experiment = {int(experiment)}"
    ).drop("shelf")


def best_candidate(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Select the best candidate of each logged grid search, retaining searches that have none."""
    fold_scores = read_table(spark, data_dir, "fold_scores").filter(
        "cv_method = 'grid'"
    )
    return search_log.select_best_candidates(fold_scores, n_folds)


def trial_objective(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute each trial's objective and the running best for each logged Bayesian search."""
    fold_scores = read_table(spark, data_dir, "fold_scores").filter(
        "cv_method = 'bayesian'"
    )
    return search_log.compute_trial_progress(fold_scores, n_folds)


def pending_search_fits(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """List the fits that interrupted or failed searches must run on restart."""
    return search_log.find_pending_fits(
        read_table(spark, data_dir, "fold_scores"), n_folds
    )


def search_parameter_scores(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute the mean and best validation error for each hyperparameter value."""
    return search_log.summarize_errors_by_param(
        read_table(spark, data_dir, "fold_scores"), n_folds
    )
