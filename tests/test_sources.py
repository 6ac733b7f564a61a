"""Test file formats, output directories and scratch space. All file contents are synthetic."""

import gzip
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from furrow.plans import observations, yields
from furrow.sources import files
from furrow.sources.delimited import read_csv, read_csv_after_preamble, write_csv
from furrow.sources.geojson import read_features
from furrow.sources.outputs import Outputs
from furrow.sources.scratch import (
    materialize,
    temporary_scratch_dir,
    get_checkpoint_dir,
)
from furrow.sources.tables import (
    validate_table_schemas,
    read_panel,
    read_table,
    create_small_dataframe,
)
from tests.support import (
    SimulatedCrash,
    create_data_dir,
    report,
    collect_sorted_rows,
    stop,
    read_input_table,
)


def test_csv_preserves_special_characters_and_overwrites_output(spark, out):
    names = ['a, "b"', " padded ", "Ÿpres\\", "two\nlines", "#hash", None]
    df = create_small_dataframe(spark, list(enumerate(names)), "id INT, name STRING")
    write_csv(spark.range(5), out)
    write_csv(df, out)
    assert collect_sorted_rows(
        read_csv(spark, out, multiline=True)
    ) == collect_sorted_rows(df)
    typed_df = read_csv(spark, out, "name STRING, id DOUBLE", multiline=True)
    assert typed_df.dtypes == [("name", "string"), ("id", "double")]
    with pytest.raises(ValueError, match="lacks the columns size"):
        read_csv(spark, out, "id INT, size INT")


def test_skips_preamble_when_station_files_span_multiple_partitions(spark, tmp_path):
    stations_dir = tmp_path / "stations.csv"
    stations_dir.mkdir()
    header_lines = ["a note, with commas", "", "#"] * 3 + [
        "elev,stid,station_name,lat,lon,begints,endts,x"
    ]
    for name in "ab":
        lines = [
            f'{i},{name}{i},"Elm, ""Old""",42.5,-93,1950-01-02 03:04,,'
            for i in range(300)
        ]
        (stations_dir / name).write_text("\n".join(header_lines + lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        actual = collect_sorted_rows(read_table(spark, str(tmp_path), "stations"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(actual) == 600
    assert actual[0] == (
        "a0",
        'Elm, "Old"',
        42.5,
        -93,
        0,
        datetime(1950, 1, 2, 3, 4),
        None,
    )


def test_source_headers_are_mapped_to_schema_columns(spark, tmp_path):
    file_contents = {
        "county_codes.txt": "STATE|STATEFP|COUNTYFP|COUNTYNAME\nXY|19|007|O'Elm County\n",
        "crop_yields.csv": "Year,State ANSI,County,County ANSI,Value\n2020,19,O ELM,007,181.5\n"
        "2021,19,O ELM,007,(D)\n2020,19,OTHER COUNTIES,,150\n",
        "season_panel.csv": "year,precip_max_7,county,Value\n2020,1.5,Elm,181.5\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    latest_df = yields.load_latest_yields(spark, str(tmp_path)).dropna()
    assert collect_sorted_rows(latest_df, "fips", "crop_year", "yield_value") == [
        (19007, 2020, 181.5)
    ]
    panel_df = read_panel(spark, str(tmp_path))
    assert panel_df.columns == ["crop_year", "precip_max_7", "county", "yield_value"]


def test_downloads_directory_matches_downloads_table(spark, tiny, tmp_path, out):
    (tmp_path / "obs_downloads").mkdir()
    for row in read_input_table(tiny, "obs_downloads").to_pylist():
        path = tmp_path / "obs_downloads" / f"{row['download_id']}.csv"
        path.write_bytes((row["file_text"] or "").encode())
    (tmp_path / "obs_downloads" / "page.csv").write_text("<html>Try again later</html>")
    from_dir_df = observations.read_observation_downloads(spark, str(tmp_path), out)
    from_table_df = observations.read_observation_downloads(spark, tiny)
    assert collect_sorted_rows(from_dir_df.drop("download_id")) == collect_sorted_rows(
        from_table_df.drop("download_id")
    )
    quarantine_df = spark.read.parquet(f"{out}/download_quarantine")
    assert ("page.csv", "bad_header") in collect_sorted_rows(
        quarantine_df, "file_name", "reason"
    )


def test_geojson_reader_parses_polygons_and_rejects_malformed_records(spark, tmp_path):
    rings = [[[0, 0], [1.5, 0], [0, 1], [0, 0]]]
    geometries = [{"coordinates": rings, "type": "Polygon"}, None]
    lines = [
        json.dumps({"properties": {"id": i}, "geometry": g})
        for i, g in enumerate(geometries)
    ]
    (tmp_path / "whole").write_text("\n".join(lines))
    (tmp_path / "cut").write_text(lines[0][:-9])
    actual = collect_sorted_rows(
        read_features(spark, str(tmp_path / "whole"), "id INT")
    )
    assert actual == [(0, [[[(0, 0), (1.5, 0), (0, 1), (0, 0)]]]), (1, None)]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_features(spark, str(tmp_path / "cut"), "id INT").collect()


def test_map_layers_preserve_geometries_and_unmatched_rows(spark, odd, out):
    shapes = dict(
        read_table(spark, odd, "county_shapes").select("fips_int", "shape").collect()
    )
    n_rows = yields.yield_map_export(spark, odd, out).count()
    assert (
        spark.read.text(f"{out}/yield_map").count()
        == report(out, "yield_map")["n"]
        == n_rows
    )

    averages_df = yields.average_yield_map(spark, odd, out, map_year=1990)
    properties_schema = "fips_int LONG, map_year INT"
    layer = read_features(
        spark, f"{out}/average_yield_map", properties_schema
    ).collect()
    assert len(layer) == averages_df.count()
    assert all(
        row.shape == shapes.get(row.fips_int) and row.map_year == 1990 for row in layer
    )
    assert any(row.fips_int is None for row in layer)


def test_schema_validation_reports_all_mismatched_columns(spark, tiny, tmp_path):
    stations = read_input_table(tiny, "stations").drop_columns(["elev", "lat"])
    stations = stations.append_column("lat", pa.array(["north"] * len(stations)))
    with pytest.raises(
        ValueError, match="lat should be double but is string.*elev .* absent"
    ):
        validate_table_schemas(
            spark, create_data_dir(tmp_path, stations=stations), ["stations"]
        )


def test_output_path_cannot_overlap_input(spark, tmp_path):
    data_dir = str(tmp_path / "features")
    with pytest.raises(ValueError, match="overlaps"):
        Outputs(spark, str(tmp_path), data_dir).path("features")
    with pytest.raises(ValueError, match="overlaps"):
        Outputs(spark, f"{data_dir}/daily_obs.parquet", data_dir).path("anything")
    assert (
        Outputs(spark, data_dir, data_dir)
        .path("stations")
        .endswith("features/stations")
    )


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "stations").mkdir()
    for name in ("stations/notes.txt", "features"):
        (tmp_path / name).write_text("keep")
        with pytest.raises(FileExistsError, match="not a job's output"):
            Outputs(spark, str(tmp_path)).table(name.partition("/")[0], spark.range(1))
        assert (tmp_path / name).read_text() == "keep"


def test_stage_output_is_reused_only_after_success(spark, out):
    outputs = Outputs(spark, out)
    with pytest.raises(SimulatedCrash):
        outputs.stage("numbers", lambda path: stop(spark.range(1).write.parquet(path)))
    assert outputs.table_stage("numbers", lambda: spark.range(3)).count() == 3
    assert outputs.table_stage("numbers", stop).count() == 3


def test_publish_version_rejects_duplicate_version(spark, out):
    files.publish_version(spark, out, 1, "first")
    with pytest.raises(FileExistsError):
        files.publish_version(spark, out, 1, "second")
    assert files.read_latest_version(spark, out) == (1, "first")


def test_materialize_checkpoints_to_shared_dir_and_truncates_lineage(spark, out):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    spark.range(3).write.parquet(out)
    df = materialize(spark.read.parquet(out))
    spark.range(9).write.parquet(out, mode="overwrite")
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_skips_preambles_across_batches_without_shuffle(spark, tmp_path, as_if_large):
    for file_index in range(20):
        numbers = [str(100 * file_index + line) for line in range(7 * file_index % 90)]
        (tmp_path / f"{file_index}.csv").write_text("\n".join(["1", "", "n", *numbers]))
    df = read_csv_after_preamble(spark, str(tmp_path), "n INT", preamble_lines=2)
    assert collect_sorted_rows(df) == [
        (100 * f + line,) for f in range(20) for line in range(7 * f % 90)
    ]
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_temporary_scratch_dir_is_deleted_on_exit(spark):
    with temporary_scratch_dir(spark) as path:
        spark.range(2).write.parquet(path)
        assert files.exists(spark, path)
    assert not files.exists(spark, path) and files.exists(
        spark, get_checkpoint_dir(spark)
    )


def test_skips_preambles_of_compressed_and_uncompressed_files_in_one_scan(
    spark, tmp_path, as_if_large
):
    text = "\n".join(["a note", "n", *map(str, range(120))])
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = read_csv_after_preamble(spark, str(tmp_path), "n INT", preamble_lines=1)
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(row.n for row in df.collect()) == sorted(2 * list(range(120)))
