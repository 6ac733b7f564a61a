"""Test reports on a synthetic three-county station network against hand-computed values.

The counties are squares on the equator, centred at 0, 2 and 4 degrees east. Station A in Ash is the
only station active for the whole study period, so it is assigned to all three counties.
"""

import json
from datetime import date, datetime
from math import radians, sqrt

import pytest

from furrow.plans import features, geography, observations, stations, weather
from furrow.settings import MEASURES
from tests.support import (
    append_part_file,
    assert_rows,
    create_data_dir,
    collect_sorted_rows,
    input_table_from_tuples,
)

METRES_PER_DEGREE = radians(6378137)
MILES_PER_DEGREE = radians(3958.761458)
HEADER = "a\nb\nc\nd\n" + ",".join(["day", "station", *MEASURES])


def make_square(lon):
    corners = [(-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5), (-0.5, -0.5)]
    ring = [
        {"x": (lon + x) * METRES_PER_DEGREE, "y": y * METRES_PER_DEGREE}
        for x, y in corners
    ]
    return [[ring]]


def reply(county):
    return json.dumps({"address": {"county": county}})


def downloads(*file_texts, first_id=1):
    rows = list(enumerate(file_texts, first_id))
    fetched_at = datetime(2024, 1, first_id)
    constant_cols = {"fetched_at": fetched_at, "file_name": "reports.csv"}
    return input_table_from_tuples(
        "obs_downloads", "download_id file_text", rows, **constant_cols
    )


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    old_ts = datetime(1900, 1, 1)
    new_ts = datetime(2023, 1, 1)
    station_rows = [
        ("A", 0.0, 0.25, datetime(1951, 1, 1), datetime(2024, 8, 5)),
        ("B", 0.0, -0.125, datetime(2020, 12, 1), None),
        ("C", 0.0, 2.0, old_ts, datetime(2020, 8, 31)),
        ("D", 0.0, 9.0, None, None),
    ]
    responses = [
        ("A", old_ts, reply("Elm County")),
        ("A", new_ts, reply(" Ash County")),
    ]
    responses += [
        ("B", new_ts, reply("Ash")),
        ("C", new_ts, reply("Oak County")),
        ("D", new_ts, reply(None)),
    ]
    # 6 and 7 January fall in week 2 of 2020, and 11 and 12 January in week 2 of 2021.
    observation_rows = [
        ("A", "2019/12/01", 20.0, None),
        ("A", "2020/1/6", 30.0, 1.0),
        ("A", "2020/01/06", 30.0, 1.0),
        ("A", "2020/01/07", 36.0, 0.5),
        ("A", "2020/10/01", 70.0, 0.0),
        ("A", "2021/01/11", 40.0, 2.0),
        ("A", "2021/01/12", 44.0, None),
        ("A", "2021/02/30", 50.0, 9.0),
        ("B", "2021/01/20", 48.0, None),
        ("B", "2021/08/31", 80.0, None),
        ("a", "2021/01/11", 1.0, 1.0),
        (None, "soon", 1.0, 1.0),
    ]
    constant_measures = {
        "gdd_50_86": 1.0,
        "low": 1.0,
        **dict.fromkeys(MEASURES[4:], " 1.5"),
    }
    counties = [
        (19001, 1, "Ash County"),
        (19003, 3, "Elm County"),
        (19005, 5, "Oak County"),
    ]
    return create_data_dir(
        tmp_path_factory.mktemp("network"),
        stations=input_table_from_tuples(
            "stations", "stid lat lon begints endts", station_rows, elev=300.0
        ),
        geocode_replies=input_table_from_tuples(
            "geocode_replies", "stid fetched_at reply", responses * 2
        ),
        county_codes=input_table_from_tuples(
            "county_codes", "fips countyfp countyname", counties, statefp=19
        ),
        county_shapes=input_table_from_tuples(
            "county_shapes",
            "fips_int countyname shape",
            [
                (19001, "A'SH", make_square(0)),
                (19003, "Elm", make_square(2)),
                (19005, "Oak", make_square(4)),
            ],
        ),
        crop_yields=input_table_from_tuples(
            "crop_yields",
            "crop_year county_ansi yield_value",
            [(2020, 1, 100.0), (2021, 1, 130.0), (2021, 3, 160.0), (1800, None, 1.0)],
            state_ansi=19,
            published_at=new_ts,
        ),
        daily_obs=input_table_from_tuples(
            "daily_obs",
            "station obs_day high precip",
            observation_rows,
            received_at=datetime(2021, 1, 1),
            **constant_measures,
        ),
        obs_downloads=downloads(
            f"{HEADER}\r\n2020/3/2,Z,1,2,3,4,5,6,M\r\n\r\n2020/03/01,Z,,,,,,,\n"
            f"2020/02/30,Z,1,2,3,4,5,6,7\n2020/03/03,,1,2,3,4,5,6,7\n2020/03/04,Z,1,2",
            "<html>Service unavailable</html>",
            "",
            None,
            HEADER,
        ),
    )


def test_audit_observation_downloads(spark, network):
    assert collect_sorted_rows(
        observations.audit_observation_downloads(spark, network)
    ) == [
        (1, "ok", 2, 1, 2, date(2020, 3, 1), date(2020, 3, 2)),
        (2, "bad_header", 0, 0, 0, None, None),
        (3, "empty", 0, 0, 0, None, None),
        (4, "empty", 0, 0, 0, None, None),
        (5, "ok", 0, 0, 0, None, None),
    ]


def test_observation_quality_report(spark, network):
    assert collect_sorted_rows(
        observations.observation_quality_report(spark, network)
    ) == [
        (None, False, 1, 1, 0, 0, 0, None),
        ("A", True, 8, 1, 6, 1, 2, 397),
        ("B", True, 2, 0, 2, 0, 2, -19),
        ("a", False, 1, 0, 1, 0, 0, -10),
    ]


def test_station_season_coverage_counts_leading_and_trailing_gaps(spark, network):
    assert collect_sorted_rows(
        observations.station_season_coverage(spark, network)
    ) == [
        ("A", 2020, 275, 3, 237),
        ("A", 2021, 274, 2, 231),
        ("B", 2021, 274, 2, 222),
        ("a", 2021, 274, 1, 232),
    ]


def test_county_station_coverage(spark, network):
    assert collect_sorted_rows(stations.county_station_coverage(spark, network)) == [
        (19001, "Ash", 2, 1, False),
        (19003, "Elm", 0, 0, True),
        (19005, "Oak", 1, 0, True),
    ]


def test_geocoder_boundary_check(spark, network):
    assert collect_sorted_rows(geography.geocoder_boundary_check(spark, network)) == [
        ("A", "Ash", 19001, "A'SH", "agree"),
        ("B", "Ash", 19001, "A'SH", "agree"),
        ("C", "Oak", 19003, "Elm", "differ"),
        ("D", "", None, None, "unknown"),
    ]


def test_nearest_station_by_season_uses_inclusive_date_bounds(spark, network):
    assert_rows(
        geography.nearest_station_by_season(spark, network).filter("fips_int < 19005"),
        (19001, 1800, None, None),
        (19001, 2020, "A", 0.25 * MILES_PER_DEGREE),
        (19001, 2021, "B", 0.125 * MILES_PER_DEGREE),
        (19003, 1800, None, None),
        (19003, 2020, "C", 0),
        (19003, 2021, "A", 1.75 * MILES_PER_DEGREE),
    )


def test_county_weather_by_boundary_aggregates_across_stations(spark, network):
    result_df = weather.county_weather_by_boundary(spark, network)
    assert_rows(
        result_df.filter("crop_year = 2021 AND measure IN ('high', 'precip')"),
        (19001, 2021, "1", "high", 2, 3, 44, 4, 40, 48),
        (19001, 2021, "1", "precip", 1, 1, 2, None, 2, 2),
        (19001, 2021, "8", "high", 1, 1, 80, None, 80, 80),
        (19001, 2021, "8", "precip", 0, 0, None, None, None, None),
    )


def test_feature_completeness_counts_shared_station_once(spark, network):
    actual = {
        row[0]: row[1:]
        for row in features.feature_completeness(spark, network).collect()
    }
    assert len(actual) == 7 * 4 * 2
    assert actual["high_std_2"] == actual["precip_mean_2"] == (2, 0, True)
    assert actual["precip_std_2"] == actual["high_mean_48"] == (2, 1, False)
    assert actual["precip_mean_48"] == (2, 2, False)


def test_weekly_feature_yield_correlation(spark, network):
    result_df = features.weekly_feature_yield_correlation(spark, network)
    assert_rows(
        result_df.filter("feature IN ('high_mean_2', 'low_mean_2', 'precip_std_2')"),
        ("high_mean_2", 3, sqrt(3) / 2),
        ("low_mean_2", 3, None),
    )


def test_upserted_correction_updates_archive_features(spark, network, tmp_path, out):
    def compute_ash_precip():
        result_df = features.season_features_from_archive(spark, data_dir, out)
        return collect_sorted_rows(
            result_df.filter("fips = 19001 AND feature = 'precip_sum_2'"),
            "feature_value",
        )

    data_dir = create_data_dir(tmp_path / "data", network)
    assert compute_ash_precip() == [(1.5,), (2.0,)]
    correction = downloads(f"{HEADER}\n2021/1/12,A,1,44,1,3,1,1,1", first_id=9)
    append_part_file(data_dir, "obs_downloads", correction)
    observations.observation_archive_upsert(spark, data_dir, out)
    assert compute_ash_precip() == [(1.5,), (5.0,)]
    wide_df = spark.read.parquet(f"{out}/archive_features_week")
    assert collect_sorted_rows(wide_df, "fips", "precip_sum_2") == [
        (19001, 1.5),
        (19001, 5),
        (19003, 5),
    ]


def test_custom_statistics_on_station_dataset(spark, network):
    statistics = ["sum", "frosts=count_if({} < 32)"]
    result_df = features.season_features_from_archive(
        spark,
        network,
        level="month",
        statistics=statistics,
        daily_table="station_dataset",
    )
    result_df = result_df.filter("fips = 19001 AND feature LIKE 'high%'")
    assert collect_sorted_rows(result_df, "crop_year", "feature", "feature_value") == [
        (2020, "high_frosts_1", 1),
        (2020, "high_sum_1", 66),
        (2021, "high_frosts_1", 0),
        (2021, "high_sum_1", 84),
    ]
    with pytest.raises(ValueError, match="Choose statistics"):
        features.season_features_from_archive(spark, network, statistics=["mode"])
