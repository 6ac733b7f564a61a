"""Helpers for building test inputs and comparing tables."""

import itertools
import json
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.sources import files
from furrow.sources.schemas import SCHEMAS

TABLES = (*SCHEMAS, "season_panel")


def run_duckdb_query(data_dir, sql, tables=TABLES) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that schemas match and rows are equal within ``tolerance``, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _in_order(actual), _in_order(expected), rtol=tolerance, atol=tolerance
    )


def _in_order(table: pa.Table) -> pd.DataFrame:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    pdf = table.to_pandas()
    sorted_index = (
        pdf.round(dict.fromkeys(float_cols, 6))
        .sort_values(exact_cols + float_cols)
        .index
    )
    return pdf.loc[sorted_index].reset_index(drop=True)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_rows(df, *expected: tuple):
    """Assert that a DataFrame's sorted rows approximately equal the expected rows."""
    assert collect_sorted_rows(df) == [pytest.approx(row, abs=1e-6) for row in expected]


def read_input_table(data_dir, name) -> pa.Table:
    """Read the named table from a data directory."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def input_table_from_dicts(name, rows) -> pa.Table:
    """Build an input table from dicts; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def input_table_from_tuples(name, columns: str, rows, **shared_values) -> pa.Table:
    """Build an input table from tuples of the named columns, plus values shared by all rows."""
    return input_table_from_dicts(
        name,
        [shared_values | dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def append_part_file(data_dir, name, table: pa.Table) -> None:
    """Append a Parquet part file to a table in a data directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def create_data_dir(data_dir, base_dir=None, **tables) -> str:
    """Create a data directory with the given tables, copying the rest from ``base_dir``."""
    for name in TABLES:
        if name in tables or (base_dir and Path(base_dir, f"{name}.parquet").exists()):
            append_part_file(
                data_dir,
                name,
                tables[name] if name in tables else read_input_table(base_dir, name),
            )
    return str(data_dir)


def report(out_dir, name) -> dict:
    """Load the metrics from a job's JSON report."""
    return json.loads((Path(out_dir) / f"{name}.json").read_text())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    """Raise ``SimulatedCrash``. Patch this over a function to fail the job at that call."""
    raise SimulatedCrash


def crash_at_commit(commit_number, after=False):
    """Return a context manager that crashes a job just before or after its n-th commit."""
    original_publish = files.publish_version
    commit_counter = itertools.count(1)

    def publish_or_crash(*args):
        if next(commit_counter) != commit_number:
            return original_publish(*args)
        if after:
            original_publish(*args)
        raise SimulatedCrash

    return mock.patch.object(files, "publish_version", publish_or_crash)
