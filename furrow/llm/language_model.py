"""Text scoring with a hidden Markov language model trained by Baum-Welch.

The hidden states emit *symbols*. Each frequent token has its own symbol. Other tokens are hashed
into spelling classes, within which their probability is proportional to their smoothed count. This
bounds the model size, while the counts cover the full vocabulary and stay in a distributed table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from furrow.llm import arrays, frames, words
from furrow.llm.frames import Columns
from furrow.llm.hmm import HiddenMarkovModel
from furrow.operators.joins import salted_join
from furrow.operators.partials import aggregate_batches

PSEUDOCOUNT = 0.1
OWN_SYMBOLS = 16_384
SPELLING_CLASSES = 2039

# Limits on the number and byte length of frequent tokens whose counts are broadcast. Broadcasting
# keeps most token occurrences out of the salted join that looks up the remaining counts.
HEAD_TOKENS = 500_000
HEAD_TOKEN_BYTES = 64

_BLOCK_BYTES = 8 * 2**20
_ENCODED = """doc_id BIGINT, held_out BOOLEAN, symbols BINARY, n_tokens BIGINT, n_known BIGINT,
    log_counts DOUBLE, tail ARRAY<STRUCT<token: BINARY, times: INT>>"""


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    n_states: int = 8,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Texts are split on ASCII whitespace, A to Z are lowercased and an end token is appended, so a
    null or empty text has one token. Returns one row per input row with ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10 probabilities:
    ``base_score`` from smoothed unigram frequencies, and ``score`` from the HMM.

    Duplicate rows count separately, ids may be null, and other columns are ignored. Rows with a
    null ``held_out`` are used for training. Without training rows, all tokens are equally unknown.
    """
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = frames.select_texts(docs, is_held_out.alias("held_out"))
    vocabulary = frames.write_and_reload(count_tokens(texts.filter("NOT held_out")))
    head = _Head.of(vocabulary)
    # The token-to-symbol mapping depends only on the first OWN_SYMBOLS tokens of the head.
    symbol_head = _Head(
        pa.concat_arrays([head.tokens[:OWN_SYMBOLS]]), head.counts[:OWN_SYMBOLS]
    )

    totals = aggregate_batches(
        vocabulary, lambda batch: [(0, symbol_head.totals(batch))]
    )
    token_counts, distinct_counts = totals.get(
        0, np.zeros((2, head.n_symbols), np.int64)
    )
    mass = token_counts + PSEUDOCOUNT * np.where(head.is_class, distinct_counts + 1, 1)
    n_tokens = int(token_counts.sum())
    n_distinct = int(distinct_counts.sum())

    broadcast_head = frames.broadcast(docs.sparkSession, head)
    encoded = frames.map_blocks(
        texts,
        lambda block: broadcast_head.value.encode(block),
        _ENCODED,
        max_bytes=_BLOCK_BYTES,
    )
    encoded = frames.write_and_reload(
        encoded.withColumn("row", monotonically_increasing_id())
    )
    train_df = encoded.filter("NOT held_out").select("symbols")
    model = baum_welch(train_df, mass / mass.sum(), n_states, iterations, seed)

    sequences = encoded.drop("tail")
    scored = frames.map_blocks(
        sequences,
        partial(_with_sequence_score, model=model, log_mass=np.log10(mass)),
        sequences.drop("symbols").withColumn("sequence_score", lit(0.0)).schema,
        "symbols",
    )
    log_counts = expr("log_counts + coalesce(tail_gain, 0)")
    log_total = float(np.log10(n_tokens + PSEUDOCOUNT * (n_distinct + 1)))
    return scored.join(
        _sum_rare_token_counts(encoded, vocabulary), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        expr("n_known + coalesce(tail_known, 0)").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("sequence_score")).alias("score"),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each ``token`` as UTF-8 bytes with its ``count``. The end token is empty."""

    def count_block(block: pa.RecordBatch) -> Columns:
        codes, tokens = words.dictionary_encode_with_ends(
            words.split_words(block["text"])
        )
        return [tokens, np.bincount(codes)]

    schema = "token BINARY, count BIGINT"
    counts = frames.map_blocks(
        docs.select("text"), count_block, schema, max_bytes=_BLOCK_BYTES
    )
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def baum_welch(
    sequences: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Fit an HMM to ``symbols`` (packed uint16). Each iteration is one pass over all rows."""

    def run_e_step(
        model: HiddenMarkovModel, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        for block in frames.split_batches([batch], "symbols"):
            symbols, offsets = arrays.flatten_bytes(block["symbols"], "<u2")
            yield 0, model.expected_counts(symbols, np.diff(offsets))

    model = HiddenMarkovModel.initial(frequencies, n_states, seed)
    zero_counts = np.zeros((1 + n_states + len(frequencies), n_states))
    for _ in range(iterations):
        counts = aggregate_batches(sequences, partial(run_e_step, model))
        model = HiddenMarkovModel.from_counts(counts.get(0, zero_counts), frequencies)
    return model


@dataclass(frozen=True)
class _Head:
    """The vocabulary head: the end token, then the most frequent tokens by descending count."""

    tokens: pa.BinaryArray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "_Head":
        short_tokens = vocabulary.filter(length("token") <= HEAD_TOKEN_BYTES)
        # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
        histogram = short_tokens.groupBy("count").agg(F.count("*").alias("n")).toArrow()
        histogram = histogram.sort_by([("count", "descending")])
        tail_counts = histogram["count"].to_numpy()[
            np.cumsum(histogram["n"]) > HEAD_TOKENS
        ]
        top_tokens = short_tokens.withColumn("is_word", length("token") > 0)
        top_tokens = top_tokens.filter(
            f"count > {tail_counts.max(initial=0)} OR NOT is_word"
        ).toArrow()
        sort_keys = {
            "is_word": "ascending",
            "count": "descending",
            "token": "ascending",
        }
        table = top_tokens.sort_by(list(sort_keys.items()))
        if not len(table):
            return cls(pa.array([words.END]), np.zeros(1, np.int64))
        return cls(table["token"].combine_chunks(), table["count"].to_numpy())

    @property
    def n_symbols(self) -> int:
        return SPELLING_CLASSES + min(OWN_SYMBOLS, len(self.tokens))

    @property
    def is_class(self) -> np.ndarray:
        return np.arange(self.n_symbols) < SPELLING_CLASSES

    def look_up(self, tokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in the head (-1 if absent) and its symbol."""
        head_index = words.lookup_indices(tokens, self.tokens)
        data, offsets = arrays.flatten_bytes(tokens)
        data = np.append(data, 0)
        first = offsets[:-1]
        last = offsets[1:] - 1
        spelling_key = (
            data[first] << 16 | data[np.minimum(first + 1, last)] << 8 | data[last]
        )
        has_own_symbol = (head_index >= 0) & (head_index < OWN_SYMBOLS)
        return head_index, np.where(
            has_own_symbol,
            SPELLING_CLASSES + head_index,
            spelling_key % SPELLING_CLASSES,
        )

    def totals(self, vocabulary: pa.RecordBatch) -> np.ndarray:
        """Return the total and distinct token counts for each symbol."""
        _, symbol = self.look_up(vocabulary["token"])
        token_counts = np.bincount(
            symbol, vocabulary["count"].to_numpy(), self.n_symbols
        )
        return np.array(
            [token_counts, np.bincount(symbol, minlength=self.n_symbols)], np.int64
        )

    def encode(self, block: pa.RecordBatch) -> Columns:
        """Encode texts as symbols.

        Tokens outside the head are listed in ``tail`` and treated as unseen in the per-text sums.
        """
        tokenized = words.split_words(block["text"])
        codes, tokens = words.dictionary_encode_with_ends(tokenized)
        head_index, symbol = self.look_up(tokens)
        count = np.where(head_index >= 0, self.counts[head_index], 0)
        offsets = arrays.lengths_to_offsets(tokenized.counts + 1)

        tail_positions = np.flatnonzero((head_index < 0)[codes])
        text_index = np.searchsorted(offsets, tail_positions, "right") - 1
        pairs, pair_counts = np.unique(
            text_index << 32 | codes[tail_positions], return_counts=True
        )
        tail_tokens = tokens.take(pairs & 0xFFFFFFFF)
        tail = pa.StructArray.from_arrays(
            [tail_tokens, pair_counts], ["token", "times"]
        )
        return [
            block["doc_id"],
            block["held_out"],
            arrays.to_binary_array(symbol.astype("<u2")[codes], offsets),
            tokenized.counts + 1,
            np.add.reduceat((count > 0)[codes], offsets[:-1], dtype=np.int64),
            np.add.reduceat(np.log10(count + PSEUDOCOUNT)[codes], offsets[:-1]),
            arrays.to_list_array(tail, np.bincount(pairs >> 32, minlength=len(block))),
        ]


def _with_sequence_score(
    block: pa.RecordBatch, model: HiddenMarkovModel, log_mass: np.ndarray
) -> Columns:
    """Replace ``symbols`` with each text's score, excluding the sum of its tokens' log counts."""
    symbols, offsets = arrays.flatten_bytes(block["symbols"], "<u2")
    score = model.log10_likelihoods(symbols, np.diff(offsets))
    score -= np.add.reduceat(log_mass[symbols], offsets[:-1])
    return [*block.drop_columns("symbols").columns, score]


def _sum_rare_token_counts(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the tail tokens' contribution to each row's ``n_known`` and ``log_counts``."""
    known_tokens = salted_join(
        encoded.select("row", inline("tail")), vocabulary, ["token"], "inner"
    )
    gain = col("times") * log10(col("count") / PSEUDOCOUNT + 1)
    return known_tokens.groupBy("row").agg(
        F.sum("times").alias("tail_known"), F.sum(gain).alias("tail_gain")
    )
