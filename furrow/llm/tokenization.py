"""Byte-level BPE tokenization with a per-task cache to avoid re-encoding repeated words.

Byte-level BPE never merges a non-whitespace character with the whitespace after it. Texts can
therefore be split at those boundaries, and each segment's token IDs looked up in a cache.
"""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from furrow.llm import arrays, words

# The cache is cleared once its segments exceed this many bytes.
CACHE_BYTES = 16 * 2**20

_PARTS_PER_CALL = 256
_GAP = words.byte_class(rb"[ \n]")
_VISIBLE_ASCII = words.byte_class(rb"[!-~]")
# Leading bytes of the two- and three-byte UTF-8 ranges that contain no whitespace characters.
_VISIBLE_PAIR = words.byte_class(rb"[\xC3-\xDF]")
_VISIBLE_TRIPLE = words.byte_class(rb"[\xE0\xE4-\xEF]")


def check_tokenizer(definition: dict) -> None:
    """Raise ``ValueError`` if splitting text before whitespace could change the token IDs."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in definition.get("added_tokens", []))
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer is supported")


class CachedTokenizer:
    """Caching wrapper around ``tokenizers``. Special token strings are encoded as ordinary text."""

    def __init__(self, definition: dict) -> None:
        self._tokenizer = Tokenizer.from_str(json.dumps(definition))
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = definition["model"]["vocab"]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._parts = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Null text is treated as empty."""
        data, offsets = arrays.flatten_bytes(texts)
        split_points = _find_split_points(data, offsets)
        indices, segments = words.dictionary_encode(
            arrays.to_binary_array(data, split_points)
        )
        ids, segment_offsets = arrays.flatten_bytes(
            self._look_up(segments).take(indices), "<u4"
        )
        return ids, segment_offsets[np.searchsorted(split_points, offsets)]

    def _look_up(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        if self._parts.nbytes > CACHE_BYTES:
            self._parts = self._ids = pa.array([], pa.binary())
        cache_idx = words.lookup_indices(segments, self._parts).copy()
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._parts) + np.arange(len(misses))
        self._parts = pa.concat_arrays([self._parts, segments.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(segments.take(misses))])
        return self._ids.take(cache_idx)

    def _tokenize(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        strings = segments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_list = []
        for start in range(0, len(strings), _PARTS_PER_CALL):
            [encoding] = self._tokenizer.encode_batch_fast(
                [strings[start : start + _PARTS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_list += encoding.ids
        # Tokens cover every byte exactly once, so their lengths give the segment boundaries.
        ids = np.array(id_list, "<u4")
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_array(
            ids, np.searchsorted(token_offsets, arrays.flatten_bytes(segments)[1])
        )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after a visible character."""
    is_split = np.zeros(len(data) + 1, bool)
    for char_size, leading_bytes in enumerate(
        [_VISIBLE_ASCII, _VISIBLE_PAIR, _VISIBLE_TRIPLE], 1
    ):
        is_split[char_size:-1] |= words.in_byte_class(data[:-char_size], leading_bytes)
    is_split[:-1] &= words.in_byte_class(data, _GAP)
    is_split[offsets] = True
    return np.flatnonzero(is_split)
