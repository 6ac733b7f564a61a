"""Suffix array and longest common prefix (LCP) array construction for a shard of text."""

import math

import numpy as np

from furrow.llm.arrays import is_run_start

# Two ranks and a position are packed into one 63-bit sort key.
POSITION_BITS = 21


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order (Larsson-Sadakane prefix doubling).

    Suffixes are first grouped by a few leading bytes. Each round then sorts the groups that still
    have ties by the rank of the suffix ``depth`` positions ahead, which doubles the depth. Fully
    sorted groups are skipped in later rounds.
    """
    n = len(data)
    if n >= 2**POSITION_BITS:
        raise ValueError(f"A shard must be shorter than {2**POSITION_BITS} bytes")
    keys, depth = _pack_prefix_keys(data)
    suffix_array = np.empty(n, np.int32)
    suffix_ranks = np.zeros(n + 1, np.int32)
    slots = suffixes = np.arange(n)
    while len(slots):
        packed = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = packed & (2**POSITION_BITS - 1)
        is_group_start = is_run_start(packed >> POSITION_BITS)
        ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffix_array[slots], suffix_ranks[suffixes] = suffixes, ranks

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << POSITION_BITS | suffix_ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array.astype(np.int64)


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array`` (Kasai's algorithm).

    In text order, a match is the previous match minus its first byte if their predecessors are also
    adjacent in the text. Only the remaining suffixes need a byte comparison; a running maximum
    propagates their match ends to the right.
    """
    n = len(data)
    predecessor = np.full(n, n)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    positions = np.arange(n)
    needs_compare = is_run_start(predecessor - positions)
    needs_compare[1:] |= data[:-1] != data.take(predecessor[:-1], mode="clip")
    compare_idx = np.flatnonzero(needs_compare)
    match_end = np.zeros(n, np.int64)
    match_end[compare_idx] = compare_idx + _match_lengths(
        data, compare_idx, predecessor[compare_idx]
    )
    return (np.maximum.accumulate(match_end) - positions)[suffix_array]


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the fixed-width value starting at byte ``i``."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=(1,)
    )


def _pack_prefix_keys(data: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit into a sort key.

    Bytes are encoded as digits over the observed alphabet. Returns the keys and the prefix length.
    """
    byte_to_digit = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = max(2, int(byte_to_digit[-1]) + 1)
    depth = int(2 * POSITION_BITS / math.log2(base))
    digits = np.append(byte_to_digit[data], np.zeros(depth, np.int64))
    keys = np.zeros(len(data), np.int64)
    for shift in range(depth):
        keys *= base
        keys += digits[shift : shift + len(data)]
    return keys, depth


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    chunks = sliding_byte_view(np.append(data, np.zeros(8, np.uint8)), "<u8").copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    offset = 0
    while len(pending):
        difference = chunks[left[pending] + offset] ^ chunks[right[pending] + offset]
        lengths[pending] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        pending = pending[difference == 0]
        pending = pending[max_lengths[pending] > offset]
    return np.minimum(lengths, max_lengths)
