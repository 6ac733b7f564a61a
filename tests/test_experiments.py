"""Tests for jobs that look up a tuned model by experiment number."""

import numpy as np
import pyarrow as pa
import pytest
from furrow.plans.diagnostics import experiment_diagnostics
from furrow.sources.stored_table import StoredTable
from tests import by_hand
from tests.support import collect_sorted_rows, stop


def ridge(x, y, alpha):
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y) + alpha * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, centred.T @ y / len(y))
    return y.mean() - x.mean(axis=0) @ weights, weights


def linear_importance(model, pdf):
    x = model.x(pdf)
    return dict(
        zip(model.features, np.abs(model.weights * (x - x.mean(axis=0))).mean(axis=0))
    )


def read_experiment_output(spark, out_dir, experiment, name):
    return spark.read.parquet(f"{out_dir}/experiment_{experiment}/{name}")


def test_diagnostics_fill_residual_grid_and_overwrite_log_per_experiment(
    spark, planted, out
):
    experiment_diagnostics(spark, planted, out)
    experiment_diagnostics(spark, planted, out, experiment=3)
    grid_pdf = experiment_diagnostics(spark, planted, out).toPandas()

    panel_pdf = by_hand.load_prepared_rows(planted)
    train_pdf, test_pdf = by_hand.split_train_test(panel_pdf)
    test_pdf = test_pdf.assign(
        residual=test_pdf.yield_value
        - by_hand.ReferenceModel(train_pdf).predict(test_pdf)
    )
    assert len(grid_pdf) == 7 * 5 and set(
        grid_pdf.county[grid_pdf.residual.isna()]
    ) == {"New"}
    np.testing.assert_allclose(
        by_hand.sort_by_time(grid_pdf.dropna()).residual, test_pdf.residual
    )
    for key, column in (("county", "county_mse"), ("crop_year", "year_mse")):
        expected = (test_pdf.residual**2).groupby(test_pdf[key]).mean()
        np.testing.assert_allclose(grid_pdf[column], expected[grid_pdf[key]])

    log_df = StoredTable(spark, f"{out}/logged_forecasts").read()
    assert collect_sorted_rows(log_df.groupBy("experiment").count()) == [
        (0, len(panel_pdf)),
        (3, len(panel_pdf)),
    ]
    years = map(str, range(2006, 2011))
    assert read_experiment_output(spark, out, 0, "residual_grid").columns == [
        "county",
        *years,
    ]
    std_by_county = dict(
        collect_sorted_rows(
            read_experiment_output(spark, out, 0, "county_residuals"),
            "county",
            "std_residual",
        )
    )
    assert std_by_county == pytest.approx(
        test_pdf.groupby("county").residual.std().to_dict()
    )
