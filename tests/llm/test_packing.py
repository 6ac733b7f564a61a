import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm import packing, tokenization
from furrow.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from furrow.llm.tokenization import CachedTokenizer, check_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_prose

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "a",
    "é",
]
EDGE_CASE_FRAGMENTS += ["7", ".", "漢", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_tokenizer_matches_reference_tokenizer(
    tokenizer_file, encode, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 2000)
    cached_tokenizer = CachedTokenizer(json.loads(tokenizer_file.read_text()))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = cached_tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(encode, texts))

    assert_token_ids_match()


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        check_tokenizer(
            json.loads(tokenizer_file.with_name("word_bpe_49k.json").read_text())
        )


def test_each_bin_assignment_minimises_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 21, 400)
    gaps = []

    def compute_cost(bin_index, length):
        gap_counts = Counter(
            gap - length * (i == bin_index) for i, gap in enumerate(gaps)
        )
        return sum(n * n for gap, n in gap_counts.items() if gap), gaps[bin_index]

    for length, bin_index, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        if candidate_bins := [i for i, gap in enumerate(gaps) if gap >= length]:
            assert compute_cost(bin_index, length) == min(
                compute_cost(i, length) for i in candidate_bins
            )
        else:
            assert bin_index == len(gaps)
            gaps.append(20)
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= length


def test_descending_lengths_pack_near_optimally():
    lengths = -np.sort(
        -(np.random.default_rng(0).lognormal(6.5, 1, 5000).astype(int) % 2048 + 1)
    )
    assert (
        pack_sum_of_squares(lengths, 2048)[0].max() + 1 <= 1.003 * lengths.sum() / 2048
    )
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_sum_of_squares(np.array([11]), 10)


def test_packed_sequences_round_trip_every_document(
    spark, tokenizer_file, encode, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 400)
    rows = [
        (i, generate_prose(i, random.Random(i).randint(1, 60))) for i in range(100)
    ] + EDGE_CASE_ROWS
    rows += [
        (200, generate_prose(200, 20_000)),
        (201, " a" * 63),
        (202, " a" * 64),
        (203, " a" * 127),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]

    pieces = tokenize_into_pieces(
        documents(spark, rows, ["length", "ids"]), str(tokenizer_file), 64, 0
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'kept' AS row", "'replaced' AS offset"), 64
    )
    sequences = {
        r.sequence_id: np.frombuffer(r.ids, "<u4")
        for r in assemble_sequences(packed).collect()
    }
    assert sort_rows(expected) == sort_rows(
        (
            r.doc_id,
            r.piece,
            r.start,
            sequences[r.sequence_id][r.offset :][: r.length].tolist(),
        )
        for r in packed.filter("row = 'kept'").collect()
    )
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) == sum(len(row[3]) for row in expected)
    assert len(lengths) <= 1.02 * sum(lengths) / 64


def test_empty_input(spark, tokenizer_file):
    pieces = tokenize_into_pieces(documents(spark, []), str(tokenizer_file), 64, 0)
    assert pack_pieces(pieces, 64).collect() == []
