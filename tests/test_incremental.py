"""Tests for incremental loads: batch boundaries, replays and crashes must not affect results."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from furrow.plans import observations, weather, yields
from furrow.plans.observations_sql import OBSERVATION_ARCHIVE_UPSERT
from furrow.plans.weather_sql import INCREMENTAL_SEASON_REFRESH
from furrow.plans.yields_sql import YIELD_SURVEY_UPSERT
from furrow.sources import files
from furrow.sources.stored_table import MergeSpec, StoredTable, build_overwrite_merge
from furrow.sources.tables import create_small_dataframe
from tests.support import (
    SimulatedCrash,
    append_part_file,
    assert_tables_equal,
    create_data_dir,
    run_duckdb_query,
    collect_sorted_rows,
    stop,
    crash_at_commit,
    read_input_table,
)

SUM_MERGE = MergeSpec(["key"], ["sum(n) AS n"])
OVERWRITE_MERGE = build_overwrite_merge(["key"], ["key", "n"])


def make_batch(spark, *rows):
    return create_small_dataframe(spark, rows, "key INT, n BIGINT")


def count_rows_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    "merge, first_two",
    [(SUM_MERGE, [(1, 8), (2, 6)]), (OVERWRITE_MERGE, [(1, 7), (2, 5)])],
)
def test_upsert_inserts_and_updates_are_visible_to_new_readers(
    spark, out, merge, first_two
):
    table = StoredTable(spark, out, "key DIV 10")
    table.upsert(make_batch(spark, (1, 1), (2, 1), (15, 1)), merge)
    initial_files = table.read().inputFiles()
    table.upsert(make_batch(spark, (2, 5), (3, 5), (25, 5)), merge)
    table.upsert(make_batch(spark, (1, 7), (4, 7)), merge, position="third")

    reopened = StoredTable(spark, out)
    assert collect_sorted_rows(reopened.read()) == [
        *first_two,
        (3, 5),
        (4, 7),
        (15, 1),
        (25, 5),
    ]
    assert reopened.position == "third"
    assert set(initial_files) <= set(reopened.read().inputFiles())


@pytest.mark.parametrize("merge, merged", [(SUM_MERGE, 15), (OVERWRITE_MERGE, 5)])
def test_compaction_limits_deltas_without_rewriting_base(
    spark, out, monkeypatch, merge, merged
):
    monkeypatch.setattr("furrow.sources.stored_table.FOLDERS_PER_PARTITION", 3)
    table = StoredTable(spark, out, "int(key < 0)")
    table.upsert(spark.range(-1, 50_000).selectExpr("int(id) AS key", "0L AS n"), merge)
    [base_file] = [path for path in table.read().inputFiles() if "part=0" in path]
    for n in range(1, 6):
        table.upsert(make_batch(spark, (-1, n), (7, n)), merge)
    df = table.read()
    assert base_file in df.inputFiles() and len(df.inputFiles()) <= 2 * 3
    assert df.count() == 50_001 and collect_sorted_rows(df.filter("n > 0")) == [
        (-1, merged),
        (7, merged),
    ]


def test_lookup_reads_only_matching_partitions(spark, out):
    table = StoredTable(spark, out, "key DIV 10")
    table.append(make_batch(spark, (1, 1), (15, 1), (16, 1), (25, 1)))
    assert collect_sorted_rows(
        table.read(beside=make_batch(spark, (12, 0), (99, 0)))
    ) == [(15, 1), (16, 1)]


def test_crash_preserves_previous_version_and_orphan_files_are_removable(
    spark, out, monkeypatch
):
    StoredTable(spark, out).append(make_batch(spark, (1, 1)))
    monkeypatch.setattr(files, "publish_version", stop)
    with pytest.raises(SimulatedCrash):
        StoredTable(spark, out).upsert(make_batch(spark, (1, 2)), OVERWRITE_MERGE)
    table = StoredTable(spark, out)
    assert table.superseded_folders()
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_append_distinct_is_null_safe_and_accepts_empty_batches(spark, out):
    table = StoredTable(spark, out, "key")
    for rows in ([], [(1, None), (1, None), (2, 3)], [], [(1, None), (2, 4)]):
        table.append_distinct(make_batch(spark, *rows), "key")
    assert collect_sorted_rows(table.read()) == [(1, None), (2, 3), (2, 4)]


def test_yield_upsert_is_order_independent_and_idempotent(spark, odd, tmp_path, out):
    crop_yields = read_input_table(odd, "crop_yields").sort_by(
        [("published_at", "descending")]
    )
    county_codes = read_input_table(odd, "county_codes")
    newer_dir = create_data_dir(
        tmp_path / "newer", crop_yields=crop_yields[:300], county_codes=county_codes
    )
    older_dir = create_data_dir(
        tmp_path / "older", crop_yields=crop_yields[300:], county_codes=county_codes
    )
    for release_dir in (newer_dir, older_dir, newer_dir):
        current_df = yields.yield_survey_upsert(spark, release_dir, out)
    assert_tables_equal(
        current_df.toArrow(), run_duckdb_query(odd, YIELD_SURVEY_UPSERT)
    )

    quarantine_df = StoredTable(spark, f"{out}/yield_quarantine").read()
    assert quarantine_df.count() == quarantine_df.distinct().count()
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"no_county_code", "unknown_county", "missing_value"}


def test_interrupted_archive_upsert_is_readable_and_completes_on_rerun(
    spark, tiny, out
):
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        observations.observation_archive_upsert(spark, tiny, out)
    partial_df = StoredTable(spark, f"{out}/observation_archive").read()
    assert collect_sorted_rows(partial_df.select("origin").distinct()) == [("feed",)]
    for _ in range(2):
        archive_df = observations.observation_archive_upsert(spark, tiny, out)
        assert_tables_equal(
            archive_df.toArrow(), run_duckdb_query(tiny, OBSERVATION_ARCHIVE_UPSERT)
        )


def test_incremental_refresh_matches_full_rebuild_without_double_counting(
    spark, tiny, tmp_path, out
):
    feed = read_input_table(tiny, "daily_obs")
    before_cutoff = pc.field("received_at") < datetime(2021, 3, 15)
    data_dir = create_data_dir(tmp_path / "data", daily_obs=feed.filter(before_cutoff))
    weather.incremental_season_refresh(spark, data_dir, out, datetime(2018, 2, 10))
    append_part_file(data_dir, "daily_obs", feed.filter(~before_cutoff))
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        weather.incremental_season_refresh(spark, data_dir, out)

    expected = run_duckdb_query(tiny, INCREMENTAL_SEASON_REFRESH).drop_columns(
        "refresh_state"
    )
    for _ in range(2):
        monthly_df = weather.incremental_season_refresh(spark, data_dir, out)
        assert_tables_equal(monthly_df.drop("refresh_state").toArrow(), expected)
    march_df = monthly_df.filter("crop_year = 2021 AND month_label = '3'")
    assert ("updated",) in collect_sorted_rows(march_df, "refresh_state")


def test_late_arriving_file_is_merged_without_rewriting_year_partition(
    spark, tiny, tmp_path, out
):
    feed = read_input_table(tiny, "daily_obs").sort_by("received_at")
    late_record = feed.filter(pc.field("obs_day") > "2015/06/").slice(0, 1)
    data_dir = create_data_dir(tmp_path / "data", daily_obs=feed[500:])
    weather.incremental_season_refresh(spark, data_dir, out)
    append_part_file(data_dir, "daily_obs", feed[:500])
    weather.incremental_season_refresh(spark, data_dir, out)

    counts_before = count_rows_by_file(out)
    append_part_file(
        data_dir, "daily_obs", late_record.set_column(1, "obs_day", [["2015/06/15"]])
    )
    monthly_df = weather.incremental_season_refresh(spark, data_dir, out)
    assert [
        n for path, n in count_rows_by_file(out).items() if path not in counts_before
    ] == [1]
    assert monthly_df.filter("refresh_state != 'unchanged'").count() == 7
    expected = run_duckdb_query(data_dir, INCREMENTAL_SEASON_REFRESH).drop_columns(
        "refresh_state"
    )
    assert_tables_equal(monthly_df.drop("refresh_state").toArrow(), expected)

    pq.write_table(late_record, Path(data_dir, "daily_obs.parquet", "part-000.parquet"))
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        weather.incremental_season_refresh(spark, data_dir, out)


def test_archive_upsert_shuffles_feed_once(spark, tiny, out, written_plans):
    observations.observation_archive_upsert(spark, tiny, out)
    feed_plan, _ = written_plans.values()
    assert feed_plan.count("Exchange") == 1


def test_batch_with_duplicate_keys_is_merged_across_tasks(spark, out, monkeypatch):
    monkeypatch.setattr("furrow.sources.stored_table.ROWS_PER_WRITER", 50)
    table = StoredTable(spark, out, "key DIV 100")
    table.merge_in(make_batch(spark), SUM_MERGE)
    table.merge_in(
        spark.range(900).selectExpr("int(id % 300 - 120) AS key", "1L AS n"), SUM_MERGE
    )
    assert collect_sorted_rows(table.read()) == [(key, 3) for key in range(-120, 180)]


@pytest.mark.parametrize("key_blocks", [1, 2**18])
def test_base_rows_are_read_without_shuffle(
    spark, out, as_if_large, monkeypatch, key_blocks
):
    monkeypatch.setattr("furrow.sources.stored_table.KEY_BLOCKS", key_blocks)
    table = StoredTable(spark, out)
    for step in (1, 3):
        table.upsert(
            spark.range(0, 3000, step).selectExpr("int(id) AS key", "1L AS n"),
            SUM_MERGE,
        )
    df = table.read()
    assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(df) == [
        (key, 1 if key % 3 else 2) for key in range(3000)
    ]


def test_merge_applies_only_to_keys_in_multiple_batches(spark, out):
    table = StoredTable(spark, out)
    count_merge = MergeSpec(["key"], ["count(*) AS n"])
    for keys in ([1, 2], [2, 3, 4], [4, 5]):
        table.upsert(make_batch(spark, *((key, 0) for key in keys)), count_merge)
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 2), (3, 0), (4, 2), (5, 0)]
