import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from furrow.operators import binning
from furrow.operators.correlation import correlate_pairwise
from furrow.operators.moments import compute_moments_by
from furrow.operators.rollups import build_rollup_merge, aggregate_observations
from furrow.plans import weather
from furrow.plans.observations_sql import SEASON_FEED
from furrow.sources.tables import create_small_dataframe
from tests.support import assert_tables_equal, run_duckdb_query, collect_sorted_rows


@pytest.fixture
def sample(spark):
    rows = [(v, 0.1, 3.0 if v == 1 else None, None) for v in (1.0, 2.0, 4.0, 8.0, 30.0)]
    return create_small_dataframe(
        spark, rows, "spread DOUBLE, flat DOUBLE, single DOUBLE, empty DOUBLE"
    )


def test_histograms_keep_empty_bins_and_expand_constant_column_range(sample):
    actual = collect_sorted_rows(binning.histograms(sample, ["spread", "flat"], 2))
    assert actual == [
        ("flat", 0, -0.4, pytest.approx(0.1), 0),
        ("flat", 1, pytest.approx(0.1), 0.6, 5),
        ("spread", 0, 1, 15.5, 4),
        ("spread", 1, 15.5, 30, 1),
    ]


def test_moments_are_numerically_stable_with_large_offset_and_many_merges(
    spark, as_if_large
):
    df = spark.range(0, 900, 1, 7).selectExpr(
        "1e9 + sin(id) AS a", "cos(id) AS b", "0.1D AS c"
    )
    values = df.toPandas().to_numpy()
    moments = compute_moments_by(df, df.columns)[0]
    assert (moments.n, moments.mean[2], moments.deviation[2]) == (900, 0.1, 0)
    assert moments.covariance == pytest.approx(np.cov(values.T, ddof=0), abs=1e-7)


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 1.0, 5.0, None), (4.0, 9.0, None, None)]
    rows += [(None, 3.0, 6.0, None)]
    df = create_small_dataframe(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    actual = {a + b: (n, r) for a, b, n, r in correlate_pairwise(df, "abcd").collect()}
    expected = df.toPandas().corr()
    assert actual["ab"] == (3, pytest.approx(expected.a.b))
    assert actual["bc"] == (3, pytest.approx(expected.b.c))
    assert (actual["ac"], actual["ad"]) == ((2, None), (0, None))


def test_correlation_handles_many_columns_with_nulls(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(60, 70))).add_prefix("c")
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    actual = correlate_pairwise(
        spark.createDataFrame(pa.table(pdf)), pdf.columns
    ).collect()
    expected = pdf.corr()
    assert len(actual) == 70 * 69 // 2
    assert [r for *_, r in actual] == pytest.approx(
        [expected[a][b] for a, b, *_ in actual]
    )


def test_joint_counts_handles_hundreds_of_columns(spark):
    values = np.random.default_rng(0).integers(10, size=(6, 310)).astype(float)
    values[0], values[1] = 0, 10
    columns = [f"{i:03d}" for i in range(310)]
    df = spark.createDataFrame(pa.table(list(values.T), names=columns)).coalesce(1)
    actual = binning.joint_counts(df, columns).toArrow().to_pandas().astype(int)
    counts, expected = np.zeros((2, 310, 310, 10, 10), np.int8)
    np.add.at(counts, tuple(actual.to_numpy().T[:4]), actual.n)
    a, b = np.triu_indices(310, 1)
    for bins in np.minimum(values, 9).astype(int):
        expected[a, b, bins[a], bins[b]] += 1
    assert np.array_equal(counts, expected)


def test_merged_rollups_match_direct_aggregation(spark):
    observations_df = spark.range(400).selectExpr(
        "id % 4 AS key",
        "int(sqrt(id)) AS part",
        """CASE id % 4 WHEN 0 THEN 1e6 + sin(id) WHEN 1 THEN 0.1D
                       WHEN 2 THEN IF(id = 2, 5D, NULL) END AS x""",
    )
    partials_df = aggregate_observations(
        observations_df, ["key", "part"], measures=["x"]
    )
    merged_df = build_rollup_merge(["key"], measures=["x"])(partials_df)
    raw_df = observations_df.drop("part")
    assert_tables_equal(
        merged_df.toArrow(),
        aggregate_observations(raw_df, ["key"], measures=["x"]).toArrow(),
    )


def test_approx_station_counts_are_within_tolerance(spark, odd):
    exact_sql = f"""SELECT crop_year, count(*) AS n_rows, count(DISTINCT station) AS n_stations,
                       count(DISTINCT (station, obs_date)) AS n_station_days
                FROM ({SEASON_FEED}) GROUP BY ALL ORDER BY ALL"""
    expected = run_duckdb_query(odd, exact_sql).to_pandas()
    actual = (
        weather.approx_reporting_stations(spark, odd).orderBy("crop_year").toPandas()
    )
    assert list(actual.n_rows) == list(expected.n_rows)
    pd.testing.assert_frame_equal(
        actual.astype(float), expected.astype(float), rtol=0.03
    )
