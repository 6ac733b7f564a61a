"""Parse weather service downloads: four preamble lines, a header, then unquoted CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.functions.sql import string_array_sql
from furrow.operators.observations import REPORT_COLUMNS, with_date, with_readings
from furrow.settings import MEASURES
from furrow.sources.tables import OBSERVATION_PREAMBLE_LINES

# Required header fields, which may appear in any order.
HEADER_FIELDS = ("station", "day", *MEASURES)

# Files are parsed in chunks of this many lines to avoid skew from large bulk downloads.
LINES_PER_PIECE = 5000

_FILE_COLUMNS = ("download_id", "file_name", "fetched_at", "file_status")


def parse_lines(downloads: DataFrame) -> DataFrame:
    """Parse files into one typed row per line, each with a ``line_status``.

    The status is ``good``, ``wrong_width`` or ``bad_key``, or null for an empty line. A file with
    no data lines produces one row with a null ``line`` to preserve its ``file_status``:
    ``ok``, ``empty`` or ``bad_header``.
    """
    lines = (
        _split_files(downloads)
        .repartition("download_id", "first_line")
        .selectExpr("*", "posexplode_outer(piece) AS (position, line)")
        .selectExpr("*", "split(line, ',') AS fields")
        .selectExpr(
            *_FILE_COLUMNS,
            "first_line + position AS line_no",
            "line",
            "size(fields) AS width",
            *(f"get(fields, at_{field}) AS {field}" for field in HEADER_FIELDS),
        )
        .withColumnRenamed("day", "obs_day")
    )
    return with_readings(with_date(lines)).selectExpr(
        "* EXCEPT (width, obs_day)",
        f"""CASE WHEN coalesce(line, '') = '' THEN NULL
                 WHEN width != {len(HEADER_FIELDS)} THEN 'wrong_width'
                 WHEN station = '' OR obs_date IS NULL THEN 'bad_key'
                 ELSE 'good' END AS line_status""",
    )


def good_lines(lines: DataFrame) -> DataFrame:
    """Return valid reports with their download ID, line number and fetch timestamp."""
    return lines.filter("line_status = 'good'").select(
        "download_id", "line_no", *REPORT_COLUMNS, "fetched_at"
    )


def get_rejected_records(lines: DataFrame) -> DataFrame:
    """Return invalid files and invalid non-empty lines with their source and a ``reason``."""
    return lines.filter("file_status != 'ok' OR line_status != 'good'").selectExpr(
        "download_id",
        "file_name",
        "line_no",
        "line",
        "coalesce(line_status, file_status) AS reason",
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's status, line counts by status and date range of valid lines."""
    return lines.groupBy("download_id", "file_status").agg(
        expr("count_if(line_status = 'good') AS good_lines"),
        expr("count_if(line_status = 'wrong_width') AS wrong_width"),
        expr("count_if(line_status = 'bad_key') AS bad_key"),
        expr("min(IF(line_status = 'good', obs_date, NULL)) AS first_day"),
        expr("max(IF(line_status = 'good', obs_date, NULL)) AS last_day"),
    )


def _split_files(downloads: DataFrame) -> DataFrame:
    """Split each file's data lines into one or more chunks, adding each field's header index."""
    first_data_line = OBSERVATION_PREAMBLE_LINES + 2
    status_sql = f"""CASE WHEN coalesce(file_text, '') = '' THEN 'empty'
                      WHEN sort_array(header) = {string_array_sql(sorted(HEADER_FIELDS))} THEN 'ok'
                      ELSE 'bad_header' END"""
    last_line_sql = f"IF(file_status = 'ok', greatest(size(lines), {first_data_line}), {first_data_line})"
    return (
        downloads.selectExpr(
            "*", r"split(replace(file_text, '\r\n', '\n'), '\n') AS lines"
        )
        .selectExpr(
            "*", f"split(get(lines, {OBSERVATION_PREAMBLE_LINES}), ',') AS header"
        )
        .selectExpr("*", f"{status_sql} AS file_status")
        .withColumn(
            "starts",
            expr(f"sequence({first_data_line}, {last_line_sql}, {LINES_PER_PIECE})"),
        )
        .selectExpr("*", "explode_outer(starts) AS first_line")
        .selectExpr(
            *_FILE_COLUMNS,
            "first_line",
            f"IF(file_status = 'ok', slice(lines, first_line, {LINES_PER_PIECE}), NULL) AS piece",
            *(
                f"int(array_position(header, '{field}')) - 1 AS at_{field}"
                for field in HEADER_FIELDS
            ),
        )
    )
