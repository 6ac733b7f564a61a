"""Report and pipeline tests on a small dataset. The credential and email address are synthetic."""

import base64
import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from furrow.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_labeled_corpus,
    sort_rows,
    generate_prose,
)
from tests.support import append_part_file

PASSAGE = "x" + generate_prose("passage", 80) + "x"
ITEM = generate_prose("item", 20)
HEX = "0123456789abcdef" * 2

CONTAMINATED_DOCS = {
    1000: generate_prose(1, 81),
    1001: f"<{PASSAGE}>",
    1002: f"{generate_prose(1002, 200)}[{PASSAGE}]",
    1003: f"{generate_prose(1003, 100)} {ITEM}",
    1004: f"é token = '{HEX}' for a@example.org. {generate_prose(1004, 100)}",
    1005: generate_prose(1005, 20_000),
    1006: generate_prose(1005, 20_000) + " Kalo.",
}


def write_data_dir(data_dir, rows, labels):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    doc_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    zeros = pa.array([0] * len(rows), pa.int64())
    extra_columns = dict.fromkeys(["n_chars", "score", "row", "length"], zeros)
    append_part_file(data_dir, "documents", pa.table(doc_columns | extra_columns))
    label_columns = np.array(labels, np.int64).reshape(-1, 2).T
    append_part_file(
        data_dir, "labels", pa.table(list(label_columns), names=["doc_id", "quality"])
    )
    append_part_file(
        data_dir, "benchmark", pa.table({"item_id": [2, 10], "text": [ITEM, ITEM]})
    )
    append_part_file(
        data_dir,
        "pages",
        pa.table({"page_id": [1, 2], "url": ["a:b"] * 2, "html": ["é"] * 2}),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows, labels = generate_labeled_corpus(300)
    rows += [*CONTAMINATED_DOCS.items(), *EDGE_CASE_ROWS]
    return write_data_dir(tmp_path_factory.mktemp("corpus"), rows, labels)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_id(report_df, expected_schema):
    assert ", ".join(" ".join(column) for column in report_df.dtypes[1:]).startswith(
        expected_schema
    )
    return {row[0]: row[1:] for row in report_df.collect()}


def test_suffix_array_dedup(spark, folder):
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    actual = collect_by_id(queries.suffix_array_dedup(spark, folder), schema)
    passage_bytes = len(PASSAGE.encode())
    assert actual[1001] == (passage_bytes + 2, passage_bytes, 1, sha256("<>"))
    assert actual[9001] == (0, 0, 0, sha256(""))


def test_simhash_near_dedup(spark, folder):
    schema = "fingerprint string, component_id bigint"
    actual = collect_by_id(queries.simhash_near_dedup(spark, folder), schema)
    assert (actual[1000][1], actual[1006][1], actual[9003]) == (
        1,
        1005,
        ("0" * 16, 9001),
    )


def test_hidden_markov_scores(spark, folder):
    schema = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    schema += ", base_score double, score double"
    actual = collect_by_id(queries.hidden_markov_scores(spark, folder), schema)
    assert all(actual[i][0] == (zlib.crc32(b"%d" % i) % 10 == 0) for i in range(300))


def test_benchmark_contamination(spark, folder):
    schema = "n_words bigint, n_hit bigint, n_items bigint, items_sha256 string"
    schema += ", contaminated boolean"
    actual = collect_by_id(queries.benchmark_contamination(spark, folder), schema)
    assert actual[1003] == (120, 20, 2, sha256("10,2"), True)
    assert actual[9001] == (0, 0, 0, sha256(""), False)


def test_warc_round_trip(spark, folder):
    schema = "payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    actual = collect_by_id(queries.warc_round_trip(spark, folder), schema)
    assert actual == {1: (2, digest, "revisit", 2), 2: (2, digest, "response", None)}


def test_quality_scores_ignore_held_out_labels(spark, folder, tmp_path):
    rows, labels = generate_labeled_corpus(300)
    flipped_labels = [
        (i, label ^ (zlib.crc32(b"%d" % i) % 5 == 0)) for i, label in labels
    ]
    schema = "held_out boolean, score double, predicted int"
    baseline = collect_by_id(queries.quality_scores(spark, folder), schema)
    actual = collect_by_id(
        queries.quality_scores(spark, write_data_dir(tmp_path, rows, flipped_labels)),
        schema,
    )
    assert actual == {i: baseline[i] for i in range(300)}


def test_secret_spans(spark, folder):
    schema = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    actual = collect_by_id(queries.secret_spans(spark, folder), schema)
    spans = "assign:2:43,hex:11:43"
    assert actual[1004] == (1, 0, 1, sha256(spans), spans)
    assert actual[9001] == (0, 0, 0, sha256(""), "")


def test_quality_verdicts(spark, folder):
    schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint"
    actual = collect_by_id(queries.quality_verdicts(spark, folder), schema)
    assert actual[9004][:7] == (1, 3, 0, 0, 0, True, False)


def test_personal_data_spans(spark, folder):
    schema = (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string"
    )
    actual = collect_by_id(queries.personal_data_spans(spark, folder), schema)
    assert actual[1004] == (1, 0, 0, 0, sha256("email:49:62"), "email:49:62")
    assert actual[9001] == (0, 0, 0, 0, sha256(""), "")


def test_pipeline_applies_every_stage(spark, folder, out):
    pieces = corpus_pipeline.run(spark, folder, out).collect()
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == queries.read(spark, folder, "documents").schema for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, redacted = (
        {r.doc_id: r for r in df.collect()} for df in stage_dfs
    )

    high_quality_ids = {i for i in range(300) if i % 7} | set(CONTAMINATED_DOCS)
    edge_case_ids = {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    assert set(filtered) - edge_case_ids == high_quality_ids
    assert set(filtered) - set(deduplicated) - edge_case_ids == {1000, 1006}
    assert set(deduplicated) - set(decontaminated) == {1003}
    assert [
        i for i in decontaminated if redacted[i].text != decontaminated[i].text
    ] == [1004]
    assert redacted[1004].text.startswith("é [REDACTED]' for")
    assert redacted[1004].n_chars == len(redacted[1004].text)

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    assert {piece.doc_id for piece in pieces} == set(redacted)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    for doc_id in (1004, 1005):
        doc_pieces = sort_rows(
            (piece.start, piece.ids) for piece in pieces if piece.doc_id == doc_id
        )
        *ids, eos_id = np.frombuffer(
            b"".join(ids for _, ids in doc_pieces), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (redacted[doc_id].text, 0)


def test_resumed_pipeline_skips_completed_stages(spark, tmp_path, out, monkeypatch):
    input_dir = write_data_dir(tmp_path / "data", [(1, "a"), (2, "b"), (3, "c")], [])
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 3" if len(calls) > 2 else "isnull(raise_error('stopped'))"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, out)
    # Simulate a corrupt part file left behind by a killed writer.
    Path(out, "second").mkdir(exist_ok=True)
    (corrupt_file := Path(out, "second", "part-0.parquet")).write_text("cut off")

    for _ in range(2):
        assert [
            row.doc_id for row in corpus_pipeline.run(spark, input_dir, out).collect()
        ] == [2]
    assert calls == ["first", "second", "second"]
    assert corrupt_file.exists()

    write_data_dir(tmp_path / "data", [(4, "d")], [])
    with pytest.raises(ValueError, match="belongs to a run with"):
        corpus_pipeline.run(spark, input_dir, out)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [], [])).collect() == []
