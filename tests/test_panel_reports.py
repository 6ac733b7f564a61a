"""Test profiling reports on a ten-row panel against hand-computed values.

Each county's first row has no lagged yield, Ash has no valid rain value in 2002, and 2010 is held
out. That leaves four training rows, whose (rain, yield) are (0, 10), (4, 30), (6, 20) and (10, 60).
"""

from math import inf, sqrt

import pyarrow as pa
import pytest

from furrow.plans import profiling, yields
from tests.support import assert_rows, create_data_dir, collect_sorted_rows

SPECIAL_CHARS_COUNTY = 'Élm, "upper"\nvalley'


@pytest.fixture(scope="module")
def panel(tmp_path_factory):
    rows = [("Ash", 2000, 1.0, 5.0), ("Ash", 2001, 0.0, 10.0), ("Ash", 2002, inf, 99.0)]
    rows += [
        ("Ash", 2003, 4.0, 30.0),
        ("Ash", 2005, 6.0, 20.0),
        ("Ash", 2010, 2.0, 40.0),
    ]
    rows += [
        (SPECIAL_CHARS_COUNTY, 2000, 1.0, 5.0),
        (SPECIAL_CHARS_COUNTY, 2001, 10.0, 60.0),
        (SPECIAL_CHARS_COUNTY, 2002, 1.0, None),
    ]
    rows += [("ash", 2001, 1.0, 7.0)]
    table = pa.table(
        list(zip(*rows)), names=["county", "crop_year", "rain", "yield_value"]
    )
    table = table.append_column("elev", pa.array([300.0] * len(rows)))
    return create_data_dir(tmp_path_factory.mktemp("panel"), season_panel=table)


def test_mean_yield_by_county_includes_missing_years_in_span(spark, panel):
    result_df = yields.mean_yield_by_county(spark, panel)
    assert_rows(
        result_df,
        ("Ash", 3, 2001, 2005, 5, 20),
        (SPECIAL_CHARS_COUNTY, 1, 2001, 2001, 1, 60),
    )


def test_county_yield_trend_requires_two_years(spark, panel):
    result_df = yields.county_yield_trend(spark, panel)
    assert_rows(result_df, ("Ash", 3, 2.5, 0.25), (SPECIAL_CHARS_COUNTY, 1, None, None))


def test_attach_county_mean_includes_test_years(spark, panel):
    assert_rows(
        yields.attach_county_mean(spark, panel),
        ("Ash", 2001, 10, 25),
        ("Ash", 2003, 30, 25),
        ("Ash", 2005, 20, 25),
        ("Ash", 2010, 40, 25),
        (SPECIAL_CHARS_COUNTY, 2001, 60, 60),
    )


def test_pairwise_density_omits_empty_cells(spark, panel):
    cells = collect_sorted_rows(profiling.pairwise_density(spark, panel, n_bins=2))
    assert [cell[2:] for cell in cells if cell[:2] == ("rain", "yield_value")] == [
        (0, 0, 2),
        (1, 0, 1),
        (1, 1, 1),
    ]
    assert [cell[2:] for cell in cells if cell[:2] == ("elev", "rain")] == [
        (1, 0, 2),
        (1, 1, 2),
    ]
    assert sum(cell[4] for cell in cells) == 4 * 10


def test_feature_target_profile_puts_constant_column_in_middle_bin(spark, panel):
    assert_rows(
        profiling.feature_target_profile(spark, panel).filter(
            "column_name IN ('elev', 'rain')"
        ),
        ("elev", 5, 4, 30, 10, 60),
        ("rain", 0, 1, 10, 10, 10),
        ("rain", 4, 1, 30, 30, 30),
        ("rain", 6, 1, 20, 20, 20),
        ("rain", 9, 1, 60, 60, 60),
    )


def test_correlation_matrix_is_null_for_constant_column(spark, panel):
    actual = {
        (a, b): r for a, b, r in profiling.correlation_matrix(spark, panel).collect()
    }
    assert len(actual) == 25 and actual["rain", "rain"] == 1
    assert actual["rain", "yield_value"] == pytest.approx(240 / sqrt(52 * 1400))
    assert actual["yield_value", "rain"] == actual["rain", "yield_value"]
    assert actual["elev", "elev"] is None and actual["elev", "rain"] is None


def test_panel_csv_profile_counts_missing_numeric_values_as_empty(spark, panel):
    assert collect_sorted_rows(profiling.panel_csv_profile(spark, panel)) == [
        ("county", 0, "categorical", 10, 10, True),
        ("crop_year", 1, "numeric", 10, 10, True),
        ("elev", 4, "numeric", 10, 10, True),
        ("rain", 2, "numeric", 10, 9, False),
        ("yield_value", 3, "numeric", 10, 9, False),
    ]
