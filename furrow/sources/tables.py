"""Readers for the input tables in a data directory.

A table is stored as ``<name>.parquet``, either a single file or a directory of part files. If that
is missing, the publisher's raw format is read instead; see ``TEXT_SOURCES``.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.sources import files
from furrow.sources.delimited import read_csv, read_csv_after_preamble
from furrow.sources.geojson import read_features
from furrow.sources.schemas import PANEL_COLUMNS, SCHEMAS

# Number of free-text lines before the header in station metadata and daily report files.
STATION_PREAMBLE_LINES = 9
OBSERVATION_PREAMBLE_LINES = 4


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read station metadata from CSV files with a nine-line preamble."""
    return read_csv_after_preamble(
        spark, path, SCHEMAS["stations"], STATION_PREAMBLE_LINES
    )


def read_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read daily reports from bulk CSVs of any size. ``received_at`` defaults to the file's mtime."""
    fallbacks = {"obs_day": "day", "received_at": "_metadata.file_modification_time"}
    schema = SCHEMAS["daily_obs"]
    return read_csv_after_preamble(
        spark, path, schema, OBSERVATION_PREAMBLE_LINES, fallbacks
    )


def read_county_list(spark: SparkSession, path: str) -> DataFrame:
    """Read pipe-delimited county codes, deriving ``fips`` from the state and county parts if needed."""
    fallbacks = {
        "fips": "try_cast(statefp AS BIGINT) * 1000 + try_cast(countyfp AS BIGINT)",
        "state_name": "state",
    }
    return read_csv(spark, path, SCHEMAS["county_codes"], "|", fallbacks=fallbacks)


def read_yield_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read crop yields from CSV. ``published_at`` defaults to the file's mtime."""
    fallbacks = {
        "crop_year": "year",
        "county_name": "county",
        "yield_value": "value",
        "published_at": "_metadata.file_modification_time",
    }
    return read_csv(spark, path, SCHEMAS["crop_yields"], fallbacks=fallbacks)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a county-year panel from CSV, accepting ``year`` and ``value`` for the year and label."""
    return read_csv(spark, path).withColumnsRenamed(
        {"year": "crop_year", "value": "yield_value"}
    )


def read_boundary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read county boundaries from line-delimited GeoJSON."""
    return read_features(spark, path, "fips_int BIGINT, countyname STRING")


def read_download_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of downloads as one row per file, keyed by a hash of the file path."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS download_id",
        "_metadata.file_name",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS fetched_at",
        "value AS file_text",
    )


# Maps each table that has a text source to its file or directory name and its reader.
TEXT_SOURCES = {
    "stations": ("stations.csv", read_station_csv),
    "daily_obs": ("daily_obs.csv", read_observation_csv),
    "county_codes": ("county_codes.txt", read_county_list),
    "county_shapes": ("county_shapes.geojsonl", read_boundary_files),
    "crop_yields": ("crop_yields.csv", read_yield_csv),
    "obs_downloads": ("obs_downloads", read_download_folder),
    "season_panel": ("season_panel.csv", read_panel_csv),
}

# All file and directory names recognized as inputs in a data directory.
INPUT_NAMES = frozenset(
    [f"{name}.parquet" for name in (*SCHEMAS, *TEXT_SOURCES)]
    + [file_name for file_name, _ in TEXT_SOURCES.values()]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read(spark, data_dir, name, SCHEMAS[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory in any supported format."""
    candidates = [f"{name}.parquet", *TEXT_SOURCES.get(name, ())[:1]]
    return any(
        files.exists(spark, files.join(data_dir, candidate)) for candidate in candidates
    )


def list_table_files(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, list[int]]:
    """Return the size and mtime of each file in a table, keyed by path relative to ``data_dir``."""
    return files.list_files(
        spark, files.join(data_dir, _resolve_table_source(spark, data_dir, name))
    )


def find_new_files(
    current: dict[str, list[int]], loaded: dict[str, list[int]]
) -> list[str]:
    """Return the files added between two :func:`list_table_files` results. Raise if any was modified."""
    if modified := [
        name for name in current if loaded.get(name, current[name]) != current[name]
    ]:
        raise ValueError(
            f"{modified[0]} has changed since it was loaded; rebuild in a new folder"
        )
    return sorted(set(current) - set(loaded))


def read_files(
    spark: SparkSession, data_dir: str, name: str, chosen: Iterable[str]
) -> DataFrame:
    """Read a subset of the files returned by :func:`list_table_files`."""
    paths = [files.join(data_dir, file_name) for file_name in chosen]
    if not paths:
        return _read(spark, data_dir, name, SCHEMAS.get(name)).limit(0)
    return _read(spark, data_dir, name, SCHEMAS.get(name), paths)


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> str:
    """Return a digest that changes whenever a file in these tables is added, removed or modified."""
    existing_tables = [name for name in names if has_table(spark, data_dir, name)]
    listing = [list_table_files(spark, data_dir, name) for name in existing_tables]
    return hashlib.sha256(json.dumps(listing, sort_keys=True).encode()).hexdigest()


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the county-year panel with all of its stored feature columns."""
    panel_df = _read(spark, data_dir, "season_panel")
    missing_columns = [
        column for column in PANEL_COLUMNS if column not in panel_df.columns
    ]
    if missing_columns:
        raise ValueError(f"season_panel lacks the columns {', '.join(missing_columns)}")
    return panel_df


def validate_table_schemas(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    optional: Iterable[str] = (),
) -> None:
    """Raise a single error listing every declared column that is missing or has the wrong type."""
    errors = []
    for name in [
        *names,
        *(name for name in optional if has_table(spark, data_dir, name)),
    ]:
        actual_types = dict(_read(spark, data_dir, name).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "absent")
            # The session config determines whether timestamps are read with or without a time zone.
            if actual not in (expected, expected.removesuffix("_ntz")):
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise ValueError("Unexpected input: " + "; ".join(errors))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, fully overwriting any existing one."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(
        files.validate_overwrite_path(df.sparkSession, path),
        partitionBy=list(partition_by),
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data, such as scores. Arrow avoids using a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _resolve_table_source(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the name of a table's file or directory, preferring Parquet."""
    candidates = [f"{name}.parquet", *TEXT_SOURCES.get(name, ())[:1]]
    return next(
        (f for f in candidates if files.exists(spark, files.join(data_dir, f))),
        candidates[0],
    )


def _read(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    paths: list[str] | None = None,
) -> DataFrame:
    source = files.join(data_dir, _resolve_table_source(spark, data_dir, name))
    if not source.endswith(".parquet"):
        return TEXT_SOURCES[name][1](spark, paths or source)
    # Set basePath to keep the partition columns when reading individual files.
    options = {"basePath": source} if paths and paths != [source] else {}
    return spark.read.load(paths or source, format="parquet", schema=schema, **options)
