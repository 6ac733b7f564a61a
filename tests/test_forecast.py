"""End-to-end tests for the pipeline from raw tables to predictions."""

from datetime import date

import numpy as np
import pyarrow.compute as pc
import pytest

from furrow.plans import features, forecast, prediction
from furrow.plans.features_sql import SEASON_FEATURES_MONTHLY, SEASON_FEATURES_WEEKLY
from tests import by_hand
from tests.support import (
    SimulatedCrash,
    append_part_file,
    assert_tables_equal,
    create_data_dir,
    run_duckdb_query,
    report,
    stop,
    read_input_table,
)


@pytest.fixture(scope="module")
def weekly_rows(small):
    long_pdf = run_duckdb_query(small, SEASON_FEATURES_WEEKLY).to_pandas()
    long_pdf["county"] = long_pdf.fips.astype(str)
    index_cols = [*by_hand.SORT_KEY, "lat", "lon", "elev", "yield_value"]
    panel_pdf = long_pdf.pivot(
        index=index_cols, columns="feature", values="feature_value"
    ).reset_index()
    panel_pdf = by_hand.sort_by_time(panel_pdf)
    panel_pdf = panel_pdf.assign(
        lag_value=panel_pdf.groupby("county").yield_value.shift()
    ).dropna()
    is_test = panel_pdf.crop_year > panel_pdf.crop_year.max() - 5
    return panel_pdf.assign(data_split=np.where(is_test, "test", "train"))


def test_interrupted_forecast_resumes_at_next_stage(
    spark, small, out, weekly_rows, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(forecast, "select_on_training", stop)
        forecast.raw_to_forecast(spark, small, out)
    for completed_stage in ("chosen_stations", "build_features"):
        monkeypatch.setattr(forecast, completed_stage, stop)
    actual_pdf = forecast.raw_to_forecast(spark, small, out).toPandas()

    actual_pdf = by_hand.sort_by_time(
        actual_pdf.assign(county=actual_pdf.fips.astype(str))
    )
    columns = [*by_hand.SORT_KEY, "lag_value", "data_split"]
    assert (
        actual_pdf[columns].to_numpy().tolist()
        == weekly_rows[columns].to_numpy().tolist()
    )
    train_pdf, _ = by_hand.split_train_test(actual_pdf)
    assert np.isfinite(actual_pdf.y_pred).all()
    assert train_pdf.y_pred.mean() == pytest.approx(train_pdf.y_true.mean())
    assert report(out, "forecast")["train_mse"] < train_pdf.y_true.var() * 2 / 3
    with pytest.raises(ValueError, match="belongs to a run"):
        forecast.raw_to_forecast(spark, small, out, level="month")


def test_forecast_resume_rejects_changed_input(spark, tiny, tmp_path, out, monkeypatch):
    data_dir = create_data_dir(tmp_path / "data", tiny)
    monkeypatch.setattr(forecast, "chosen_stations", stop)
    with pytest.raises(SimulatedCrash):
        forecast.raw_to_forecast(spark, data_dir, out)
    append_part_file(data_dir, "crop_yields", read_input_table(tiny, "crop_yields")[:1])
    with pytest.raises(ValueError, match="belongs to a run"):
        forecast.raw_to_forecast(spark, data_dir, out)


def test_open_season_forecast_has_no_target_leakage(spark, small, tmp_path, out):
    historical_input = read_input_table(small, "crop_yields").filter(
        pc.field("crop_year") < 2022
    )
    historical_input = create_data_dir(
        tmp_path / "data", small, crop_yields=historical_input
    )
    actual, expected = (
        forecast.forecast_open_season(spark, data_dir, out, date(2022, 7, 31)).toArrow()
        for data_dir in (small, historical_input)
    )
    assert_tables_equal(actual, expected, tolerance=1e-6)

    history_sql = f"""SELECT fips, arg_max(yield_value, crop_year) FILTER (crop_year < 2022) AS last,
                         max(yield_value) FILTER (crop_year = 2022) AS harvest
                  FROM ({SEASON_FEATURES_WEEKLY}) GROUP BY fips"""
    actual = actual.to_pandas().merge(
        run_duckdb_query(small, history_sql).to_pandas(), how="left"
    )
    assert set(actual.crop_year) == {2022} and actual.fips.is_unique
    np.testing.assert_array_equal(actual.lag_value, actual["last"])
    assert actual.y_pred[actual.lag_value.isna()].isna().all()
    complete_pdf = actual.dropna()
    assert len(complete_pdf) > 20 and complete_pdf.y_pred.nunique() > 1
    assert complete_pdf.y_pred.mean() == pytest.approx(
        complete_pdf.harvest.mean(), rel=0.25
    )
    assert report(out, "open_season")["train_mse"] > 0


def test_weekly_feature_selection_satisfies_lasso_optimality(spark, small, weekly_rows):
    selected_pdf = (
        forecast.select_weekly_features(spark, small).toPandas().set_index("feature")
    )
    train_pdf, _ = by_hand.split_train_test(weekly_rows)
    x = by_hand.encode(train_pdf, train_pdf)
    residuals = train_pdf.yield_value - x[selected_pdf.index] @ selected_pdf.coefficient
    neg_gradient = x.T @ (residuals - residuals.mean()) / len(x)
    assert neg_gradient.abs().max() < 1.001
    np.testing.assert_allclose(
        neg_gradient[selected_pdf.index], np.sign(selected_pdf.coefficient), atol=1e-3
    )


def test_season_panel_disambiguates_county_names_and_supports_training(spark, odd, out):
    panel_df = features.build_season_panel(spark, odd, out, level="month")
    expected_sql = f"""SELECT crop_year, yield_value, feature_value AS high_max_7
                   FROM ({SEASON_FEATURES_MONTHLY}) WHERE feature = 'high_max_7'"""
    actual = panel_df.select(
        "county", "crop_year", "yield_value", "high_max_7"
    ).toArrow()
    assert_tables_equal(
        actual.drop_columns("county"), run_duckdb_query(odd, expected_sql)
    )
    keys_pdf = actual.select(by_hand.SORT_KEY).to_pandas()
    assert (
        keys_pdf.county.str.endswith(" 99001").any() and not keys_pdf.duplicated().any()
    )
    assert prediction.lasso_regression(spark, out).count() == len(
        by_hand.load_prepared_rows(out)
    )
