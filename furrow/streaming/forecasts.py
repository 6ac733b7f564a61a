"""Streaming jobs that generate and monitor forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from furrow.functions.numbers import all_finite
from furrow.models.encoding import Design
from furrow.models.experiments import Experiment
from furrow.operators.panel import PANEL_KEY, with_lagged_yield
from furrow.operators.residuals import with_residual
from furrow.plans.prediction import load_or_fit_model
from furrow.plans.yields import load_latest_yields
from furrow.settings import EXPERIMENT_NUMBERS
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import materialize
from furrow.sources.stored_table import StoredTable, build_overwrite_merge
from furrow.sources.tables import (
    find_new_files,
    read_files,
    read_panel,
    list_table_files,
)
from furrow.streaming.feed import (
    FILES_PER_BATCH,
    run_available_now,
    make_idempotent_batch_handler,
    read_feed,
)

__all__ = ["stream_score_panel", "stream_forecast_error"]

COUNTY_BUCKETS = 32


def stream_score_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    experiment: int = EXPERIMENT_NUMBERS["linear"],
) -> DataFrame:
    """Score incoming panel rows with an experiment's saved model and append to ``scored_panel``.

    If the experiment has no model yet, a least squares model is fitted and saved first; the stream
    never refits it. Lagged yields come from ``yield_history``, a narrow projection of all landed
    panel files, so arrival order does not matter. Each batch reads only its counties' buckets.
    Rows that training would have dropped for a missing feature or lag get a null forecast.
    """
    outputs = Outputs(spark, out_dir, data_dir)
    model = load_or_fit_model(Experiment(outputs, experiment), data_dir)
    table = StoredTable(spark, outputs.path("scored_panel"))
    bucket_expr = f"pmod(xxhash64(county), {COUNTY_BUCKETS})"
    history = StoredTable(spark, outputs.path("yield_history"), bucket_expr)

    def update_history() -> None:
        loaded = history.position or {}
        current = list_table_files(spark, data_dir, "season_panel")
        if new_files := find_new_files(current, loaded):
            new_df = read_files(spark, data_dir, "season_panel", new_files)
            history.append(new_df.select(*PANEL_KEY, "yield_value"), loaded | current)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_history()
        history_df = history.read(beside=batch_df).join(
            batch_df.select("county"), "county", "left_semi"
        )
        lags_df = with_lagged_yield(history_df).select(*PANEL_KEY, "lag_value")
        scored_df = model.transform(batch_df.join(lags_df, list(PANEL_KEY), "left"))
        has_all_features = all_finite(Design.of(batch_df).numeric) & isnotnull(
            "lag_value"
        )
        forecast = when(has_all_features, col("y_pred")).alias("y_pred")
        table.append(scored_df.select(*PANEL_KEY, "lag_value", forecast), batch_id)

    schema = read_panel(spark, data_dir).schema
    stream_df = read_feed(spark, data_dir, "season_panel", files_per_batch, schema)
    writer = stream_df.writeStream.foreachBatch(
        make_idempotent_batch_handler(table, score_batch)
    )
    run_available_now(writer, outputs.path("checkpoints/scored_panel"))
    return table.read()


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track error and bias per experiment and year in ``forecast_errors`` as forecasts arrive.

    The state store retains every forecast key, so duplicates are dropped however late they arrive.
    Forecasts with no predicted value or no surveyed yield are counted but not scored.
    """
    outputs = Outputs(spark, out_dir, data_dir)
    table = StoredTable(spark, outputs.path("forecast_errors"))
    keys = ["experiment", "crop_year"]
    stream_df = read_feed(spark, data_dir, "forecast_log", files_per_batch)
    yields_df = materialize(load_latest_yields(spark, data_dir))
    metrics_df = (
        with_residual(stream_df.dropDuplicates([*keys, "fips"]), yields_df)
        .groupBy(keys)
        .agg(
            expr("count(*) AS n_forecasts"),
            expr("count(residual) AS n_scored"),
            expr("avg(residual * residual) AS mse"),
            expr("avg(residual) AS mean_residual"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, build_overwrite_merge(keys, batch_df.columns), batch_id)

    writer = metrics_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_batch_handler(table, upsert_batch)
    )
    run_available_now(writer, outputs.path("checkpoints/forecast_errors"))
    return table.read()
