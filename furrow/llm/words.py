"""Vectorized word splitting that avoids creating a Python object per word."""

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from furrow.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches a character class and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# Lowercase ASCII letters, digits and all non-ASCII bytes.
ALPHANUMERIC = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# End-of-text sentinel. Words are never empty, so it cannot collide with one.
END = b""


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """Flattened UTF-8 words of a batch of texts, in order, with the word count per text."""

    values: pa.BinaryArray
    counts: np.ndarray


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> Words:
    """Split each text into maximal runs of ``word_bytes``, optionally lowercasing ASCII first."""
    texts = pc.ascii_lower(texts) if lower else texts
    # Append a newline to each text to separate its last word from the next text.
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    is_word_byte = in_byte_class(data, word_bytes)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    values = to_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts))
    return Words(values, np.diff(np.searchsorted(starts, offsets)))


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lookup_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in ``dictionary``, or -1 if it is missing."""
    return pc.index_in(values, dictionary).fill_null(-1).to_numpy()


def xxh64(values: pa.BinaryArray, seed: int = 42) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    hashes = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def dictionary_encode_with_ends(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Like :func:`dictionary_encode`, with ``END`` (the last dictionary entry) after each text."""
    indices, dictionary = dictionary_encode(words.values)
    indices = np.insert(indices, np.cumsum(words.counts), len(dictionary))
    return indices, pa.concat_arrays([dictionary, pa.array([END])])
