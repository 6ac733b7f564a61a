"""Vectorized text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm import arrays, words

REPEAT_WINDOW = 8

# Maps each character statistic to its byte class. Characters are counted by their leading byte.
_CHARACTER_COUNTS = {
    "word_chars": words.byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": words.byte_class(rb"[#*$%&|<>]"),
    "n_capitals": words.byte_class(rb"[A-Z]"),
    "n_punctuation": words.byte_class(rb"[!-/:-@\[-`{-~]"),
}
_NOT_LINE_FEED = words.byte_class(rb"[^\n]")

STATISTICS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)


def compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute ``STATISTICS`` for each text. Words are case-sensitive and split on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. ``n_top_word``
    is the count of the most frequent word. ``n_repeat_words`` counts the words covered by any
    8-gram that repeats within the text, including its first occurrence.
    """
    data, offsets = arrays.flatten_bytes(texts)
    char_counts = [
        np.diff(
            np.searchsorted(np.flatnonzero(words.in_byte_class(data, table)), offsets)
        )
        for table in _CHARACTER_COUNTS.values()
    ]

    lines = words.split_words(texts, _NOT_LINE_FEED, lower=False)
    has_word = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    line_keys = _word_keys(lines)[has_word.to_numpy(zero_copy_only=False)]
    n_lines = np.bincount(line_keys >> 32, minlength=len(texts))
    n_distinct_lines, _ = _distinct_and_top_counts(line_keys, len(texts))

    tokens = words.split_words(texts, lower=False)
    keys = _word_keys(tokens)
    n_repeat_words = np.bincount(
        keys[_repeated_window_positions(keys)] >> 32, minlength=len(texts)
    )
    word_stats = _distinct_and_top_counts(keys, len(texts))
    return [
        tokens.counts,
        *char_counts,
        n_lines,
        n_lines - n_distinct_lines,
        *word_stats,
        n_repeat_words,
    ]


def _word_keys(tokens: words.Words) -> np.ndarray:
    """Return a key per word: text index in the high 32 bits, dictionary index in the low."""
    return (
        arrays.parent_indices(tokens.counts) << 32
        | words.dictionary_encode(tokens.values)[0]
    )


def _distinct_and_top_counts(
    keys: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct key count and the highest key frequency for each text."""
    distinct, counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, distinct >> 32, counts)
    return np.bincount(distinct >> 32, minlength=n_texts), max_counts


def _repeated_window_positions(keys: np.ndarray) -> np.ndarray:
    """Return the positions of words covered by a repeated n-gram of ``REPEAT_WINDOW`` words.

    An n-gram can repeat only if both halves do, so each round prunes the candidates and doubles the
    length. Keys differ between texts, so an n-gram that crosses a text boundary never repeats.
    """
    positions = np.arange(len(keys))
    ngram_ids = keys
    length = 1
    while True:
        _, ngram_ids, counts = np.unique(
            ngram_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        positions = positions[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length == REPEAT_WINDOW:
            _, starts, ends = arrays.merge_intervals(
                np.zeros_like(positions), positions, positions + length
            )
            return arrays.concat_ranges(starts, ends - starts)
        id_by_pos = np.full(len(keys) + length, -1)
        id_by_pos[positions] = ngram_ids
        positions = positions[id_by_pos[positions + length] >= 0]
        ngram_ids = id_by_pos[positions] << 32 | id_by_pos[positions + length]
        length = 2 * length
