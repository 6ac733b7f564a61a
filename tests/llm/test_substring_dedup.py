import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from furrow.llm import substring_dedup
from furrow.llm.arrays import flatten_bytes
from furrow.llm.substring_dedup import remove_duplicate_substrings
from furrow.llm.suffix_array import build_lcp_array, build_suffix_array
from furrow.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_prose


def brute_force_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + width] for t in texts for i in range(len(t) - width + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append((doc_id, len(text), spans, kept_bytes))
    return sort_rows(expected)


def removed(spark, rows, width, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows, **options), width
    ).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], r.kept)
        for r in result_rows
    )


@settings(deadline=None)
@given(st.binary() | st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [text[i:] for i in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


def test_anchor_runs_are_independent_of_other_texts_in_batch(monkeypatch):
    def get_last_text_runs(*texts):
        batches = substring_dedup._iter_anchor_runs(*flatten_bytes(pa.array(texts)), 40)
        anchors, text_indices, starts, counts = np.hstack(list(batches))
        return np.array([anchors, starts, counts])[
            :, text_indices == len(texts) - 1
        ].tolist()

    unbatched_runs = get_last_text_runs(generate_prose(1, 300))
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 70)
    assert (
        get_last_text_runs(generate_prose(2, 33), "", generate_prose(1, 300))
        == unbatched_runs
    )


def test_removes_duplicates_at_minimum_width_but_not_below(spark):
    rows = [(1, "<abcdefgh>"), (2, "[abcdefgh]"), (3, "(1234567)"), (4, "{1234567}")]
    assert removed(spark, rows, 8) == [
        (1, 10, [(1, 9)], b"<>"),
        (2, 10, [(1, 9)], b"[]"),
        (3, 9, [], b"(1234567)"),
        (4, 9, [], b"{1234567}"),
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_prose("passage", 70)
    long_text = generate_prose("long", 60_000)
    rows = [
        (
            i,
            f"{generate_prose(i, 50)} {passage[: 150 + 20 * i]} {generate_prose(-i, 40)}",
        )
        for i in range(12)
    ]
    rows += [
        (20, long_text),
        (21, long_text[5000:5400]),
        (22, "ab" * 400),
        (23, "z" * 200),
        (24, "y" * 201),
    ]
    rows += [
        (25, passage[:150]),
        (26, passage[150:300]),
        (27, generate_prose(27, 90)),
        (27, generate_prose(27, 90)),
    ]
    rows += [
        (None, generate_prose(28, 80)),
        (None, generate_prose(29, 80) + passage),
        (20, generate_prose(30, 99)),
        *EDGE_CASE_ROWS,
    ]
    conflicting_columns = ["anchor", "run", "kept", "row_id"]
    assert removed(spark, rows, 200, clashing=conflicting_columns) == brute_force_dedup(
        rows, 200
    )


@pytest.mark.parametrize(
    "per_anchor", [10**6, 5], ids=["merged shards", "crowded anchors"]
)
def test_anchors_spanning_multiple_shards(spark, as_if_large, monkeypatch, per_anchor):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 150)
    monkeypatch.setattr(substring_dedup, "FRAGMENTS_PER_ANCHOR", per_anchor)
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("a\0", k=rng.randint(0, 120)))) for i in range(80)]
    expected = brute_force_dedup(rows, 16)
    assert any(spans and kept_bytes for _, _, spans, kept_bytes in expected)
    assert removed(spark, rows, 16) == expected


def test_duplicates_with_null_ids_do_not_skew_partitions(spark, as_if_large):
    rows = [(None, generate_prose("copy", 60))] * 400 + [
        (i, generate_prose(i, 60)) for i in range(5)
    ]
    assert removed(spark, rows, 200, partitions=8) == brute_force_dedup(rows, 200)
    duplicates_df = spark.range(0, 400, 1, 16).select(
        lit(None).cast("long"), lit(rows[0][1])
    )
    result = remove_duplicate_substrings(
        materialize(duplicates_df.toDF("doc_id", "text"))
    )
    assert (
        result.select(spark_partition_id())
        .toPandas()
        .value_counts(normalize=True)
        .max()
        < 0.5
    )


def test_empty_input(spark):
    assert removed(spark, [], 200) == []


def test_texts_and_fragments_are_shuffled_only_once(
    spark, as_if_large, monkeypatch, out
):
    monkeypatch.setattr(substring_dedup, "FRAGMENTS_PER_ANCHOR", 3)
    monkeypatch.setattr("furrow.operators.joins.BROADCAST_BYTES", 2**20)
    rows = [(i, generate_prose(i, 60) + generate_prose(i < 2, 60)) for i in range(7)]
    documents(spark, rows).write.parquet(out)
    result = remove_duplicate_substrings(spark.read.parquet(out))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall(r"- Exchange hashpartitioning\(anchor#\w+, bytes", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text", plan)) == 1
