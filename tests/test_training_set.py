from math import nan

import pytest

from furrow.models.encoding import Design, Encoding
from furrow.operators.folds import numbered_row_folds, row_folds, year_folds
from furrow.operators.panel import PANEL_KEY, prepare_panel, with_split
from furrow.plans import training_set
from furrow.sources.tables import create_small_dataframe
from tests.support import collect_sorted_rows


def panel(spark, rows):
    return create_small_dataframe(
        spark, rows, "county STRING, crop_year INT, yield_value DOUBLE"
    )


def make_panel_for_years(spark, crop_years, counties="a"):
    return panel(
        spark, [(county, year, 1.0) for year in crop_years for county in counties]
    )


def test_lag_spans_year_gaps_and_missing_yield_drops_two_rows(spark):
    history = [
        (2000, 10.0),
        (2001, 20.0),
        (2003, 30.0),
        (2004, nan),
        (2005, 50.0),
        (2006, 60.0),
    ]
    panel_df = prepare_panel(
        panel(spark, [("a", *row) for row in history] + [("A", 2002, 99.0)])
    )
    assert collect_sorted_rows(panel_df, "crop_year", "lag_value") == [
        (2001, 10),
        (2003, 20),
        (2006, 50),
    ]


def test_splits_span_calendar_years(spark):
    split_df = with_split(
        make_panel_for_years(spark, [2000, 2002, 2003, 2004, 2005, 2009]), 5, 2
    )
    splits = [
        split for _, split in collect_sorted_rows(split_df, "crop_year", "data_split")
    ]
    assert splits == ["train", "train", "validation", "validation", "test", "test"]
    with pytest.raises(ValueError, match="whole"):
        with_split(split_df, 2.5)


def test_row_folds_split_within_years_and_end_at_last_row(spark):
    split_df = with_split(
        make_panel_for_years(spark, range(2000, 2008), ["O'b", "a"]), test_years=1
    )
    segments = collect_sorted_rows(
        row_folds(split_df, 3, with_holdout=True).rows, "crop_year", "county", "segment"
    )
    assert [segment for *_, segment in segments] == [0] * 5 + [1] * 3 + [2] * 3 + [
        3
    ] * 3 + [4] * 2


def test_year_folds_advance_one_year_per_fold(spark):
    memberships_df = year_folds(
        make_panel_for_years(spark, range(2000, 2012)), 3
    ).memberships()
    validation_df = memberships_df.filter("fold_role = 'validation'")
    assert collect_sorted_rows(validation_df, "fold", "crop_year") == [
        (0, 2003),
        (1, 2004),
        (2, 2005),
    ]


@pytest.mark.parametrize("folds", [numbered_row_folds, year_folds])
@pytest.mark.parametrize("n_folds", [0, 3])
def test_folds_reject_zero_folds_or_insufficient_data(spark, folds, n_folds):
    with pytest.raises(ValueError, match="need"):
        folds(make_panel_for_years(spark, range(3)), n_folds)


def test_saved_features_and_labels_join_on_panel_key(spark, tiny, out):
    panel_df = training_set.prepare_training_set(spark, tiny, out, test_years=2)
    assert (
        panel_df.filter("data_split = 'test'").select("crop_year").distinct().count()
        == 2
    )
    for split in ("train", "test"):
        features_df = training_set.read_features(spark, out, split)
        joined_df = features_df.join(
            training_set.read_labels(spark, out, split), list(PANEL_KEY)
        )
        assert "yield_value" not in features_df.columns
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            panel_df.filter(panel_df.data_split == split), *joined_df.columns
        )


def test_saved_encoding_handles_unseen_counties(spark, out):
    train_df = panel(spark, [("b", 1, 0.0), ("a", 2, 0.0), ("b", 3, 0.0)])
    Encoding.fit(train_df, Design.of(train_df)).save(spark, out)
    test_df = panel(spark, [("b", 3, 0.0), ("new", 2, 0.0)])
    assert collect_sorted_rows(
        Encoding.load(spark, out).transform(test_df, ["county"])
    ) == [
        ("b", "onehot__county_b", 1, 1),
        ("b", "std__crop_year", 2, pytest.approx(1.224745)),
        ("new", "std__crop_year", 2, 0),
    ]


def test_encoding_fits_without_county_and_only_centres_constant_column(spark):
    train_df = make_panel_for_years(spark, [7, 7]).drop("county")
    encoding = Encoding.fit(train_df, Design.of(train_df))
    assert collect_sorted_rows(
        encoding.transform(make_panel_for_years(spark, [9]), [])
    ) == [("std__crop_year", 0, 2)]
