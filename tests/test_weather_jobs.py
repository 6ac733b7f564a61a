"""Test pipeline stages one and two on a synthetic district small enough to verify by hand."""

import json
from datetime import date, datetime

import pytest

from furrow.plans import features, observations, stations
from furrow.settings import MEASURES, DateRange
from furrow.sources.delimited import read_csv
from tests.support import (
    create_data_dir,
    input_table_from_dicts,
    report,
    collect_sorted_rows,
    read_input_table,
)

PAST_TIMESTAMP = datetime(1900, 1, 1)


@pytest.fixture(scope="module")
def district(tmp_path_factory):
    """Create input tables for four counties with different station coverage.

    Ash has two stations starting in 1900 and Elm has one starting in 2000.
    Fir and Oak have no stations, and Oak also has no boundary geometry.
    """
    counties = dict(enumerate(["Ash", "Elm", "Fir", "Oak"], start=1))
    station_rows = [
        ("A1", "Ash", 1.1, PAST_TIMESTAMP),
        ("A2", "Ash", 1.5, PAST_TIMESTAMP),
    ]
    station_rows += [("E1", "Elm", 2.2, datetime(2000, 1, 1))]

    def make_square_boundary(code):
        corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
        return [[[{"x": 1e5 * (code + x), "y": 1e5 * y} for x, y in corners]]]

    def make_observation(station, day, high):
        return {
            "station": station,
            "obs_day": day,
            "high": float(high),
            "era5land_srad": "M",
        }

    # 6 to 12 July 2020 is ISO week 28. Week 29 has one day of data, and only A1 has data in week 1.
    daily_obs = [
        make_observation(s, f"2020/7/{5 + n}", n)
        for s in ("A1", "A2")
        for n in range(1, 9)
    ]
    daily_obs += [
        make_observation("A1", "2019/12/30", 30),
        make_observation("A1", "2024/08/02", 0),
    ]
    daily_obs += [
        make_observation("A1", "someday", 0),
        make_observation(None, "2020/7/6", 0),
    ]
    tables = {
        "county_codes": [
            {
                "fips": 1000 + c,
                "statefp": 1,
                "countyfp": c,
                "countyname": f"{name} County",
            }
            for c, name in counties.items()
        ],
        "county_shapes": [
            {"fips_int": 1000 + code, "shape": make_square_boundary(code)}
            for code in (1, 2, 3)
        ],
        "stations": [
            {"stid": s, "lat": 0.5, "lon": lon, "begints": t}
            for s, _, lon, t in station_rows
        ],
        "geocode_replies": [
            {
                "stid": s,
                "fetched_at": PAST_TIMESTAMP,
                "reply": json.dumps({"address": {"county": name}}),
            }
            for s, name, _, _ in station_rows
        ],
        "daily_obs": daily_obs,
        "crop_yields": [
            {
                "crop_year": 2020,
                "state_ansi": 1,
                "county_ansi": code,
                "yield_value": 100.0 + code,
            }
            for code in counties
        ],
    }
    data_dir = tmp_path_factory.mktemp("district")
    return create_data_dir(
        data_dir,
        **{name: input_table_from_dicts(name, rows) for name, rows in tables.items()},
    )


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("Nearest", [("Ash", "A1"), ("Elm", "A2"), ("Fir", "A2")]),
        ("Ignore", [("Ash", "A1")]),
        ("All", [("Ash", "A1"), ("Ash", "A2")]),
    ],
)
def test_selects_stations_by_gap_mode(spark, district, out, mode, expected):
    stations.select_stations(spark, district, out, mode=mode)
    assert (
        collect_sorted_rows(read_csv(spark, f"{out}/chosen_stations"), "county", "stid")
        == expected
    )
    assert report(out, "station_choice") == {"counties_served": len(dict(expected))}


def test_locates_stations_by_boundary_when_geocode_responses_are_missing(
    spark, district, tmp_path
):
    tables = {
        t: read_input_table(district, t)
        for t in ("stations", "county_codes", "county_shapes")
    }
    located_df = stations.locate_stations(
        spark, create_data_dir(tmp_path, **tables)
    ).dropna(subset="stid")
    assert collect_sorted_rows(located_df, "stid", "county") == [
        ("A1", "Ash"),
        ("A2", "Ash"),
        ("E1", "Elm"),
    ]


def test_rejects_invalid_arguments(spark, district):
    with pytest.raises(ValueError, match="gap mode"):
        stations.select_stations(spark, district, mode="nearest")
    with pytest.raises(ValueError, match="after its end"):
        DateRange(date(2020, 1, 2), date(2020, 1, 1))
    with pytest.raises(ValueError, match="level"):
        features.build_features(spark, district, None, level="day")
    with pytest.raises(ValueError, match="statistics"):
        features.build_features(spark, district, None, statistics=["median"])


def test_rerun_with_shorter_date_range_filters_and_overwrites_dataset(
    spark, district, out
):
    stations.build_station_dataset(spark, district, out, mode="All")
    start, end = date(2020, 7, 7), date(2020, 7, 8)
    stations.build_station_dataset(spark, district, out, start, end, mode="Ignore")
    output_df = spark.read.parquet(f"{out}/station_dataset")
    assert collect_sorted_rows(output_df, "county", "station", "high") == [
        ("Ash", "A1", 2),
        ("Ash", "A1", 3),
    ]


def test_counts_shared_station_once_and_drops_features_with_missing_values(
    spark, district, out
):
    features.season_features_weekly(spark, district, out, statistics=["mean", "std"])
    wide_df = spark.read.parquet(f"{out}/season_features_week").drop(
        "fips", "lat", "lon", "elev"
    )
    assert wide_df.columns[3:] == ["high_mean_28", "high_mean_29", "high_std_28"]
    assert collect_sorted_rows(wide_df) == [
        (county, 2020, value, 4, 8, pytest.approx(2.160247))
        for county, value in [("Ash", 101), ("Elm", 102), ("Fir", 103)]
    ]
    metrics = report(out, "season_features_week")
    assert metrics["counties"] == 3
    assert metrics["readings_not_numbers"] == {**dict.fromkeys(MEASURES, 17), "high": 0}


def test_date_range_without_observations_returns_no_features(spark, district):
    date_range = DateRange(date(1990, 1, 1), date(1990, 8, 1))
    assert features.season_features_monthly(
        spark, district, period=date_range
    ).isEmpty()


def test_cleaning_assigns_december_to_next_crop_year_and_quarantines_invalid_rows(
    spark, district, out
):
    clean_df = observations.clean_observations(spark, district, out)
    december_df = clean_df.filter("high = 30").select(
        "crop_year", "month_label", "iso_week"
    )
    assert collect_sorted_rows(december_df) == [(2020, "12_prev", 1)]
    quarantine_df = spark.read.parquet(f"{out}/observation_quarantine")
    assert collect_sorted_rows(quarantine_df, "station", "reason") == [
        (None, "no_station"),
        ("A1", "invalid_day"),
    ]
    assert report(out, "cleaning")["readings_not_numbers"]["era5land_srad"] == 17


def test_extract_filters_by_stations_and_date_range(spark, district, out):
    date_range = DateRange(date(2020, 7, 12), date(2020, 7, 31))
    observations.observation_extract(
        spark, district, out, ["A2", "A2", "none"], date_range
    )
    extract_df = read_csv(spark, f"{out}/observation_extract")
    assert collect_sorted_rows(extract_df, "station", "obs_date") == [
        ("A2", date(2020, 7, d)) for d in (12, 13)
    ]


def test_observations_are_parsed_before_county_join(spark, tiny, out, written_plans):
    stations.build_station_dataset(spark, tiny, out)
    [plan] = written_plans.values()
    after_join, before_join = plan.split("BroadcastHashJoin", 1)
    assert "RLIKE" not in after_join and "RLIKE" in before_join
