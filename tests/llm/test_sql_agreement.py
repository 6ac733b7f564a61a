"""Compare reports with their brute-force SQL on the sample corpus plus edge-case rows."""

import zlib

import pyarrow as pa
import pytest

from furrow.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import (
    append_part_file,
    assert_tables_equal,
    run_duckdb_query,
    read_input_table,
)

# All credentials, addresses and numbers are synthetic.
EXTRA_ROWS = {
    "documents": [
        *EDGE_CASE_ROWS,
        (9010, "é Api_Key = 'abcdef' token:short AKIA" + "A1" * 8 + " " + "0f" * 12),
        (9011, "😀 a@b.example@c.example 10.0.0.256 192.0.2.1.5 4111-1111-1111-1111"),
        (9012, "+1 (555) 010-0199. +12 34"),
        (9013, "a line\n \n" * 60),
        *[(None, generate_prose("copy", 60))] * 2,
    ],
    "benchmark": [
        (9001, None),
        (9002, "?"),
        (9003, "The same ROW"),
        (None, "another second text"),
    ],
    "pages": [
        (9001, None),
        (9002, ""),
        (None, "é"),
        (9003, "é"),
        (9003, "é"),
        (None, "alone"),
    ],
    "labels": [(9013, None), (None, 1)],
}
COLUMNS = {
    "documents": ["doc_id", "text"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "html"],
    "labels": ["doc_id", "quality"],
}
TABLES = (*EXTRA_ROWS, "held_out_ids")


@pytest.fixture(scope="module")
def corpus(small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EXTRA_ROWS.items():
        table = read_input_table(small, name)
        extra_records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
        append_part_file(data_dir, name, table)
        append_part_file(
            data_dir, name, pa.Table.from_pylist(extra_records, table.schema)
        )
    doc_ids = read_input_table(data_dir, "documents")["doc_id"].drop_null().to_pylist()
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 10 == 0
    ]
    append_part_file(data_dir, "held_out_ids", pa.table({"doc_id": held_out_ids}))
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["suffix_array_dedup", "benchmark_contamination", "warc_round_trip"]
)
def test_report_matches_reference_sql(spark, corpus, name):
    expected = run_duckdb_query(corpus, getattr(queries_sql, name.upper()), TABLES)
    assert_tables_equal(getattr(queries, name)(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("hidden_markov_scores", "UNIGRAM_SCORES"),
        ("secret_spans", "PLAIN_SECRETS"),
        ("quality_verdicts", "RULE_STATISTICS"),
        ("personal_data_spans", "CERTAIN_PERSONAL_DATA"),
    ],
)
def test_sql_expressible_columns_match_reference_sql(spark, corpus, name, sql):
    expected = run_duckdb_query(corpus, getattr(queries_sql, sql), TABLES)
    report_df = getattr(queries, name)(spark, corpus)
    assert_tables_equal(report_df.select(expected.column_names).toArrow(), expected)
