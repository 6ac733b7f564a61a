"""Batch phrase matching against the postings of one index segment."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from furrow.llm import arrays, words

CANDIDATES_PER_STEP = 500_000

_NOWHERE = 2**31


@dataclass(frozen=True)
class Phrases:
    """Sliding word windows. Each row of ``slots`` holds one window's indices into ``terms``."""

    terms: pa.BinaryArray
    slots: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "Phrases":
        """Extract the distinct word windows of each text.

        A text shorter than ``window`` yields a single window if it has at least one word.
        """
        tokenized = words.split_words(texts, words.ALPHANUMERIC)
        codes, terms = words.dictionary_encode(tokenized.values)
        n_windows = np.maximum(tokenized.counts - window + 1, tokenized.counts > 0)
        text_index = arrays.parent_indices(n_windows)
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(tokenized.counts)[:-1], n_windows
        )
        slots = codes.take(starts[:, None] + np.arange(window), mode="clip")
        slots[np.arange(window) >= tokenized.counts[text_index, None]] = -1
        distinct = np.unique(
            np.column_stack([text_index.astype(np.int32), slots]), axis=0
        )
        return cls(
            terms, distinct[:, 1:], (distinct[:, 1:] >= 0).sum(axis=1), distinct[:, 0]
        )


class Postings:
    """Posting lists holding the sorted positions of each term in a segment."""

    def __init__(self, terms: pa.BinaryArray, positions: pa.ListArray) -> None:
        self.terms = terms
        self.positions, counts = arrays.flatten_lists(positions)
        # Terms missing from the segment map to an extra, empty posting list.
        self.counts = np.append(counts, 0)
        self.firsts = arrays.lengths_to_offsets(counts)
        self.keys = np.append(
            arrays.parent_indices(counts) << 32 | self.positions, 2**62
        )

    def matches(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as arrays of phrase index, start and end.

        A match contains the phrase's words in order, with at most ``slop`` intervening words in
        total. Only the shortest match from each start position is returned.
        """
        indices = words.lookup_indices(phrases.terms, self.terms).astype(np.int64)
        term_ids = np.where(indices < 0, len(self.terms), indices)[phrases.slots]
        frequency = np.where(phrases.slots < 0, _NOWHERE, self.counts[term_ids])
        by_rarity = np.argsort(frequency, axis=1)
        n_candidates = frequency.min(axis=1)
        posting_offsets = self.firsts[
            term_ids[np.arange(len(term_ids)), by_rarity[:, 0]]
        ]

        for chunk in arrays.chunk_slices(
            n_candidates * (slop + 1), CANDIDATES_PER_STEP
        ):
            # Generate candidate starts from the rarest term, then prune with each next rarest term.
            phrase = chunk.start + arrays.parent_indices(n_candidates[chunk])
            start = self.positions[
                arrays.concat_ranges(posting_offsets[chunk], n_candidates[chunk])
            ]
            start = start - by_rarity[phrase, 0]
            for rank in range(1, term_ids.shape[1]):
                offset = by_rarity[phrase, rank]
                next_position = self._next(
                    term_ids[phrase, offset], start + offset - slop
                )
                keep_mask = (next_position <= start + offset + slop) | (
                    rank >= phrases.lengths[phrase]
                )
                phrase = phrase[keep_mask]
                start = start[keep_mask]
            if slop:
                yield self._in_order(term_ids, phrases.lengths, phrase, start, slop)
            else:
                yield phrase, start, start + phrases.lengths[phrase]

    def _next(self, term_ids: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or ``_NOWHERE``."""
        base = term_ids << 32
        next_key = self.keys[
            np.searchsorted(self.keys, base + np.maximum(min_position, 0))
        ]
        return np.minimum(next_key - base, _NOWHERE)

    def _in_order(
        self, term_ids, lengths, phrase, latest_start, slop
    ) -> tuple[np.ndarray, ...]:
        """Filter proximity candidates to matches whose terms occur in order within ``slop``."""
        starts = np.maximum(latest_start[:, None] - np.arange(slop + 1), 0)
        starts = self._next(term_ids[phrase, :1], starts)
        pairs = np.unique(phrase[:, None] << 32 | starts)
        phrase, start = pairs >> 32, pairs & 0xFFFFFFFF
        end = start + 1
        for offset in range(1, term_ids.shape[1]):
            next_position = self._next(term_ids[phrase, offset], end)
            end = np.where(offset < lengths[phrase], next_position + 1, end)
        is_match = (end - start <= lengths[phrase] + slop) & (end <= _NOWHERE)
        return phrase[is_match], start[is_match], end[is_match]
