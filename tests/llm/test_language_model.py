import math
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from furrow.llm import hmm, language_model
from furrow.llm.hmm import HiddenMarkovModel
from furrow.llm.language_model import score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    generate_prose,
)


def make_random_hmm(n_states, n_symbols):
    rng = np.random.default_rng(0)
    state_probs = rng.dirichlet(np.ones(n_states), 1 + n_states)
    return HiddenMarkovModel(
        state_probs[0], state_probs[1:], rng.dirichlet(np.ones(n_symbols), n_states).T
    )


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), ""]


@pytest.mark.parametrize("segment", [1, 3, 100])
def test_forward_backward_matches_path_enumeration(monkeypatch, segment):
    monkeypatch.setattr(hmm, "SEGMENT_SYMBOLS", segment)
    model = make_random_hmm(3, 4)
    sequences = [[2], [0, 1, 3, 3, 2, 0, 1], [1, 1, 0], [3, 2, 1, 0]]
    likelihoods = []
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        counts = np.zeros_like(expected)
        for path in product(range(3), repeat=len(symbols)):
            path_prob = model.start[path[0]] * model.emission[symbols, path].prod()
            path_prob *= math.prod(
                model.transition[state_pair] for state_pair in pairwise(path)
            )
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, path + path), path_prob)
        likelihoods.append(counts[0].sum())
        expected += counts / likelihoods[-1]
    batch = np.concatenate(sequences), np.array([len(symbols) for symbols in sequences])
    np.testing.assert_allclose(model.log10_likelihoods(*batch), np.log10(likelihoods))
    np.testing.assert_allclose(model.expected_counts(*batch), expected)


def test_long_sequence_does_not_underflow():
    model = make_random_hmm(4, 1000)
    model.emission[:] = 0.001
    [score] = model.log10_likelihoods(np.arange(50_000) % 1000, np.array([50_000]))
    assert score == pytest.approx(-150_000)


def test_counts_match_brute_force_when_vocabulary_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(language_model, "OWN_SYMBOLS", 5)
    monkeypatch.setattr(language_model, "HEAD_TOKENS", 20)
    rows = [(i, generate_prose(i, 30 * i)) for i in range(20)] + EDGE_CASE_ROWS
    rows += [(31, generate_prose(31, 20_000)), (32, "x" * 500), (33, "x" * 500)]
    # A token that is too long for the broadcast vocabulary but frequent enough to be salted.
    rows += [(i, "y" * 65) for i in range(100, 190)]
    held_out_ids = {
        doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 3 == 0
    }
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected = sort_rows(
        (
            doc_id,
            doc_id in held_out_ids,
            len(doc_tokens),
            sum(token in train_counts for token in doc_tokens),
            train_counts.total(),
        )
        + (
            sum(
                math.log10((train_counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in rows)
    )
    docs = documents(spark, rows, ["held_out", "score", "row"])
    actual = sort_rows(
        score_texts(docs, expr("doc_id % 3 = 0"), iterations=1).collect()
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_hmm_learns_languages_and_beats_unigram_baseline_on_held_out_texts(spark):
    rng = np.random.default_rng(1)
    texts = rng.integers(40, size=(300, 300))
    rows = [
        (i, " ".join(f"{'abc'[i % 3]}{w}" for w in text))
        for i, text in enumerate(texts)
    ]
    mixed_language_row = (1000, " ".join(f"{'abc'[i % 3]}{i % 40}" for i in range(300)))
    docs = documents(spark, [*rows, mixed_language_row])
    scores = score_texts(docs, expr("doc_id >= 270")).filter("held_out")
    gains = {
        row.doc_id: (row.score - row.base_score) / row.n_tokens
        for row in scores.collect()
    }
    assert gains.pop(1000) < 0
    assert min(gains.values()) > 0.7 * math.log10(3)


def test_empty_training_set(spark):
    assert score_texts(documents(spark, []), iterations=1).collect() == []
    [row] = score_texts(
        documents(spark, [(1, "a b")]), lit(True), iterations=1
    ).collect()
    assert row[:5] == (1, True, 3, 0, 0) and row.base_score == pytest.approx(0)
    assert math.isfinite(row.score)
