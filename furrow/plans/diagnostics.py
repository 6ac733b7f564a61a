"""Residual diagnostics for a saved experiment, used as input to its error charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.functions.sql import array, number
from furrow.operators.panel import PANEL_KEY, filter_split
from furrow.operators.residuals import mse_by, residual_band_by
from furrow.plans.training_set import materialize_split_rows
from furrow.plans.tuning import finished_experiment, train_linear_grid
from furrow.settings import EXPERIMENT_NUMBERS
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import materialize
from furrow.sources.stored_table import StoredTable

__all__ = ["experiment_diagnostics"]


def experiment_diagnostics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: int = EXPERIMENT_NUMBERS["linear"],
) -> DataFrame:
    """Return a saved model's test forecasts and errors on a full county-by-year grid.

    Runs the hyperparameter search first unless it has completed for this panel. Overwrites the
    experiment's train and test forecasts in ``logged_forecasts``. Writes two tables alongside the
    model: ``residual_grid`` (one column per year) and ``county_residuals`` (residual mean and
    standard deviation per county). County-years without a test row have null ``y_true``,
    ``y_pred`` and ``residual``.
    """
    outputs = Outputs(spark, out_dir, data_dir)
    store = finished_experiment(outputs, experiment, train_linear_grid)
    scored = store.load_model().transform(materialize_split_rows(spark, data_dir))
    forecasts = materialize(
        scored.selectExpr(
            f"{experiment}L AS experiment",
            *PANEL_KEY,
            "data_split",
            "yield_value AS y_true",
            "y_pred",
        )
    )
    StoredTable(spark, outputs.path("logged_forecasts"), "experiment").replace(
        forecasts
    )

    test_df = filter_split(forecasts, "test").withColumn(
        "residual", expr("y_true - y_pred")
    )
    store.folder.table("county_residuals", residual_band_by(test_df, ["county"]))
    # The number of years bounds both this collect and each county's map.
    yearly_mse = sorted(
        mse_by(test_df, ["crop_year"]).select("crop_year", "mse").collect()
    )
    map_entry = "struct(crop_year, struct(y_true, y_pred, residual))"
    counties = test_df.groupBy("county").agg(
        expr(f"map_from_entries(collect_list({map_entry})) AS cells"),
        expr("avg(residual * residual) AS county_mse"),
    )
    year_columns = [f"cells[{year}].residual AS `{year}`" for year, _ in yearly_mse]
    store.folder.table("residual_grid", counties.selectExpr("county", *year_columns))

    yearly_mse_array = array(
        (f"struct({year}, {number(mse)})" for year, mse in yearly_mse),
        "STRUCT<crop_year: INT, year_mse: DOUBLE>",
    )
    return (
        counties.selectExpr("*", f"inline({yearly_mse_array})")
        .withColumn("cell", expr("cells[crop_year]"))
        .select(*PANEL_KEY, "cell.*", "county_mse", "year_mse")
    )
