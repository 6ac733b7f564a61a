"""Read and write CSV and other delimited text files with a header row."""

import csv
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv, inline, struct
from pyspark.sql.types import StructType

from furrow.functions.sql import quote_identifier
from furrow.sources import files

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS, header=True)
    writer.csv(files.validate_overwrite_path(df.sparkSession, path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    separator: str = ",",
    multiline: bool = False,
    fallbacks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read delimited files with the given schema, or infer one if it is omitted.

    All files must have the same header. Columns are matched by name, ignoring order and case and
    treating spaces as underscores. ``fallbacks`` provides SQL expressions for missing columns.
    ``multiline`` allows line breaks in quoted fields but limits parallelism to one task per file.
    """
    df = spark.read.options(**CSV_OPTIONS, header=True, enforceSchema=False).csv(
        path, sep=separator, multiLine=multiline, inferSchema=schema is None
    )
    return (
        df if schema is None else _conform_to_schema(df, schema, path, fallbacks or {})
    )


def read_csv_after_preamble(
    spark: SparkSession,
    path: str,
    schema: str,
    preamble_lines: int,
    fallbacks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files like :func:`read_csv`, skipping a free-text preamble before the header.

    Spark's CSV reader cannot skip lines, so lines in each file's first block are numbered within
    the scan task. This needs no shuffle, and large uncompressed files still split across tasks.
    The only ``_metadata`` field available to ``fallbacks`` is ``file_modification_time``.
    """
    lines = spark.read.text(path).selectExpr(
        "value",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "_metadata.file_block_start = 0 AS opens_file",
        "_metadata.file_modification_time",
    )
    header_line_no = preamble_lines + 1
    output_schema = lines.drop("block", "opens_file").schema

    def extract_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, line_no in _number_lines(batches):
            yield batch.select(["value"]).filter(line_no == header_line_no)

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, line_no in _number_lines(batches):
            skip_mask = batch["opens_file"].to_numpy(zero_copy_only=False) & (
                line_no <= header_line_no
            )
            yield batch.select(output_schema.names).filter(~skip_mask)

    headers = (
        lines.filter("opens_file")
        .mapInArrow(extract_headers, "value STRING")
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"The files in {path} must share one header on line {header_line_no}"
        )
    csv_schema = ", ".join(
        f"{quote_identifier(name)} STRING"
        for name in next(csv.reader([headers[0].value]))
    )

    records = (
        lines.mapInArrow(extract_records, output_schema)
        .filter("value != ''")
        .select(
            inline(array(from_csv("value", csv_schema, CSV_OPTIONS))),
            struct("file_modification_time").alias("_metadata"),
        )
    )
    return _conform_to_schema(records, schema, path, fallbacks or {})


def _number_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Number the lines in each file block from 1. Relies on tasks scanning blocks sequentially."""
    last_block, last_line_no = None, 0
    for batch in filter(len, batches):
        block_ids = batch["block"].to_numpy()
        row_index = np.arange(len(batch))
        is_block_start = np.append(
            block_ids[0] != last_block, block_ids[1:] != block_ids[:-1]
        )
        line_no = (
            row_index
            + 1
            - np.maximum.accumulate(np.where(is_block_start, row_index, -last_line_no))
        )
        last_block = block_ids[-1]
        last_line_no = line_no[-1]
        yield batch, line_no


def _conform_to_schema(
    df: DataFrame, schema: str, path: str, fallbacks: Mapping[str, str]
) -> DataFrame:
    """Select and cast the columns in ``schema``. Values that cannot be cast become null."""
    fields = StructType.fromDDL(schema).fields
    header_columns = {
        re.sub(r"\W+", "_", name.strip().lower()): quote_identifier(name)
        for name in df.columns
    }
    source_exprs = {**fallbacks, **header_columns}
    if missing_columns := [
        field.name for field in fields if field.name not in source_exprs
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    columns = [
        expr(source_exprs[f.name]).try_cast(f.dataType).alias(f.name) for f in fields
    ]
    try:
        return df.select(columns)
    except AnalysisException as error:
        fallback_columns = [
            field.name for field in fields if field.name not in header_columns
        ]
        raise ValueError(
            f"{path} lacks the columns {', '.join(fallback_columns)}"
        ) from error
