"""Hashed binary n-gram features over words and word shapes."""

from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm import arrays, words

FEATURE_BITS = 22

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_shape(value: int) -> int:
    byte = bytes([value])
    return ord("A" if byte.isupper() else "0" if byte.isdigit() else "a")


_BYTE_SHAPES = np.array(
    [b if chr(b) in punctuation else _byte_shape(b) for b in range(256)], np.uint8
)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices, concatenated, and the count per text.

    Features are the 1- and 2-grams of words, lowercased and stripped of outer punctuation, and the
    1- to 3-grams of word shapes. A shape encodes case and punctuation (``Aa,`` for ``Well,``) and
    whether the word repeats the previous one, so it generalizes to out-of-vocabulary words.
    """
    tokenized = words.split_words(texts, lower=False)
    codes, vocabulary = words.dictionary_encode(tokenized.values)
    text_index = arrays.parent_indices(tokenized.counts)
    normalized = pc.ascii_trim(
        pc.ascii_lower(vocabulary.cast(pa.string())), punctuation
    )
    is_repeat = ~(arrays.is_run_start(codes) | arrays.is_run_start(text_index))
    streams = [
        (words.xxh64(normalized.cast(pa.binary()))[codes], 2),
        (_shape_hashes(vocabulary)[codes] + is_repeat, 3),
    ]

    keys = []
    for hashes, max_n in streams:
        ngram_hashes = hashes * _HASH_MULTIPLIER
        for n in range(1, max_n + 1):
            start_text = text_index[: len(ngram_hashes)]
            end_text = text_index[n - 1 :]
            features = (ngram_hashes >> (64 - FEATURE_BITS)).view(np.int64)
            keys.append((start_text << FEATURE_BITS | features)[start_text == end_text])
            ngram_hashes = (
                (ngram_hashes ^ ngram_hashes >> 31)[:-1] + hashes[n:]
            ) * _HASH_MULTIPLIER
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.is_run_start(keys)]
    counts = np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    return (keys & (2**FEATURE_BITS - 1)).astype(np.int32), counts


def _shape_hashes(vocabulary: pa.BinaryArray) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(vocabulary)
    shape_bytes = _BYTE_SHAPES[data]
    keep_mask = arrays.is_run_start(shape_bytes)
    keep_mask[offsets[:-1]] = True
    codes, shapes = words.dictionary_encode(
        arrays.to_binary_array(
            shape_bytes[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]
        )
    )
    return words.xxh64(shapes, seed=1)[codes]
