"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``width`` bytes in a document. The job finds the unique windows. Each
has a single location, so no step has to enumerate the occurrences of a frequent passage.

1. Every window has an *anchor* (a minimizer): its substring with the smallest hash. Equal windows
   have equal anchors, so a window whose anchor occurs once in the corpus is unique and need not be
   indexed.
2. The remaining text is split into *fragments*, runs of windows that share an anchor. Fragments are
   deduplicated, counted and partitioned by anchor.
3. Each task splits its fragments into shards, builds a suffix array per shard and groups equal
   windows by longest common prefix. Shards that share an anchor are merged by binary search; no
   other pair of shards can share a window.

Hashes are only used to route the text. Window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, octet_length

from furrow.llm import arrays, frames
from furrow.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, Batches, Columns
from furrow.llm.suffix_array import (
    build_lcp_array,
    sliding_byte_view,
    build_suffix_array,
)
from furrow.operators.joins import Salting, join_lookup

SHARD_BYTES = 2**18

# Maximum number of fragments a task processes for one anchor. Fragments of skewed anchors above
# this limit are exploded into windows and counted with a distributed aggregation.
FRAGMENTS_PER_ANCHOR = 8192

_MIXER = np.uint64(0x9E3779B97F4A7C15)

# A run of windows is packed into one integer: start offset in the high 32 bits, count in the low.
_RUN = f"{ROW_KEY_SCHEMA}, run BIGINT"
# With a nullable anchor, Spark would filter one consumer of the fragments and shuffle them twice.
_FRAGMENT = f"anchor BIGINT NOT NULL, bytes BINARY, {_RUN}"
_RESULT = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"


def remove_duplicate_substrings(docs: DataFrame, width: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``width`` bytes that occurs more than once.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (end
    exclusive) and the ``kept`` bytes, which may begin or end inside a UTF-8 character.

    All occurrences are removed, including the first. Duplicates within a document count, even
    overlapping ones, but substrings never cross document boundaries. Null text is treated as empty,
    and texts shorter than ``width`` are unchanged. Repeated rows count as duplicates of each other.
    IDs may be null, and other columns are ignored.
    """
    if not 8 <= width <= 2**16:
        raise ValueError("width must be between 8 and 65,536 bytes")
    texts = frames.select_texts(docs, *frames.row_key(docs))
    anchors = frames.map_batches(
        texts, partial(_emit_anchors, width=width), f"anchor BIGINT, {_RUN}"
    )
    unique_or_skewed = frames.write_and_reload(
        _count_occurrences(anchors.withColumn("copies", lit(1)), "anchor")
        .filter(f"copies = 1 OR copies > {FRAGMENTS_PER_ANCHOR}")
        .selectExpr(*ROW_KEY, "run", "IF(copies > 1, anchor, NULL) AS anchor")
    )
    # Duplicates with the same ID, or a null ID, share a row key. Both joins salt them identically.
    salting = Salting.of(texts, ROW_KEY, octet_length("text"))
    unique_anchor_runs = _collect_runs_by_row(
        unique_or_skewed.filter("anchor IS NULL"), salting, "lone"
    )
    texts_with_runs = salting.deal(texts).join(unique_anchor_runs, salting.keys, "left")

    fragments = frames.map_batches(
        texts_with_runs, partial(_emit_fragments, width=width), _FRAGMENT
    )
    fragments = _count_occurrences(
        fragments.withColumn("copies", lit(1)), "anchor", "bytes"
    )
    skewed_anchors = unique_or_skewed.filter("anchor IS NOT NULL").selectExpr(
        "anchor", "true AS crowded"
    )
    unique_runs = _collect_runs_by_row(
        _find_unique_windows(fragments, skewed_anchors, width), salting, "single"
    )
    return frames.map_blocks(
        texts_with_runs.join(unique_runs, salting.keys, "left"),
        partial(_remove_duplicate_spans, width=width),
        _RESULT,
    )


class Shard:
    """Index of the distinct windows in a fragment batch, in suffix order, with uniqueness flags."""

    def __init__(self, fragments: pa.RecordBatch, width: int) -> None:
        self.fragments = fragments
        self.anchors = fragments["anchor"].to_numpy()
        data, self.offsets = arrays.flatten_bytes(fragments["bytes"])
        self.windows = sliding_byte_view(data, f"S{width}")

        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(build_lcp_array(data, suffix_array) < width)
        fragment_idx = arrays.parent_indices(np.diff(self.offsets))[suffix_array]
        in_bounds = np.flatnonzero(
            suffix_array + width <= self.offsets[fragment_idx + 1]
        )
        suffix_array = suffix_array[in_bounds]
        fragment_idx = fragment_idx[in_bounds]

        group_starts = np.flatnonzero(arrays.is_run_start(group_ids[in_bounds]))
        self.starts = suffix_array[group_starts]
        self.owner = fragment_idx[group_starts]
        self.single = (
            np.add.reduceat(fragments["copies"].to_numpy()[fragment_idx], group_starts)
            == 1
        )

    def merge(self, other: "Shard", anchor: int) -> None:
        """Look up an anchor's windows in another shard and mark matches as duplicates in both."""
        self_idx, other_idx = (
            np.flatnonzero(s.anchors[s.owner] == anchor) for s in (self, other)
        )
        queries = self.windows[self.starts[self_idx]]
        candidates = other.windows[other.starts[other_idx]]
        positions = np.minimum(
            np.searchsorted(candidates, queries), len(candidates) - 1
        )
        matched = candidates[positions] == queries
        self.single[self_idx[matched]] = other.single[other_idx[positions[matched]]] = (
            False
        )

    def single_runs(self) -> Columns:
        """Return the runs of unique windows, with offsets relative to their documents."""
        starts = self.starts[self.single]
        fragment_idx, starts, ends = arrays.merge_intervals(
            self.owner[self.single], starts, starts + 1
        )
        run_starts = (
            (self.fragments["run"].to_numpy()[fragment_idx] >> 32)
            + starts
            - self.offsets[fragment_idx]
        )
        return _run_columns(self.fragments, fragment_idx, run_starts, ends - starts)


def _count_occurrences(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The location columns are only meaningful when the total is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*ROW_KEY, "run")]
    return rows.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _collect_runs_by_row(
    runs: DataFrame, salting: Salting, output_col: str
) -> DataFrame:
    # A document has fewer runs than bytes, and they are too scattered for map-side aggregation.
    partitioned = salting.repeat(runs.select(*ROW_KEY, "run")).repartition(
        *salting.keys
    )
    return partitioned.groupBy(salting.keys).agg(collect_list("run").alias(output_col))


def _find_unique_windows(
    fragments: DataFrame, skewed_anchors: DataFrame, width: int
) -> DataFrame:
    """Return the runs of windows that occur exactly once across the fragments."""

    def search_with_suffix_arrays(rows: DataFrame) -> DataFrame:
        partitioned = rows.repartition("anchor").sortWithinPartitions("anchor")
        return frames.map_batches(
            partitioned, partial(_search_shards, width=width), _RUN
        )

    if skewed_anchors.isEmpty():
        return search_with_suffix_arrays(fragments)
    flagged = join_lookup(fragments, skewed_anchors, ["anchor"], "left")
    windows = (
        flagged.filter("crowded")
        .withColumn("shift", expr(f"explode(sequence(0L, length(bytes) - {width}))"))
        .withColumn("bytes", expr(f"substring(bytes, shift + 1, {width})"))
        .withColumn("run", expr("shiftleft(shiftright(run, 32) + shift, 32) + 1"))
    )
    unique_windows = (
        _count_occurrences(windows, "bytes")
        .filter("copies = 1")
        .select(*ROW_KEY, "run")
    )
    return search_with_suffix_arrays(flagged.filter("crowded IS NULL")).unionByName(
        unique_windows
    )


def _search_shards(batches: Batches, width: int) -> Iterator[Columns]:
    """Yield runs of unique windows from fragments sorted by anchor.

    Each shard is buffered until all fragments with its last anchor have been processed.
    """
    buffered: list[Shard] = []
    for fragments in frames.split_batches(batches, "bytes", SHARD_BYTES):
        shard = Shard(fragments, width)
        if buffered and buffered[-1].anchors[-1] == shard.anchors[0]:
            for previous in buffered:
                shard.merge(previous, shard.anchors[0])
        if buffered and buffered[-1].anchors[-1] != shard.anchors[-1]:
            yield from (previous.single_runs() for previous in buffered)
            buffered = []
        buffered.append(shard)
    yield from (previous.single_runs() for previous in buffered)


def _compute_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each byte offset and the offset of each window's anchor."""
    # The anchor length is the largest power of two within a third of the window (at least 8):
    # long enough to rarely match by chance, short enough to be shared by many windows.
    hashes = sliding_byte_view(data, "<u8") * _MIXER
    length = 8
    while 2 * length <= width // 3:
        hashes = ((hashes ^ hashes >> 29)[:-length] * _MIXER + hashes[length:]) * _MIXER
        length *= 2

    # Sliding minimum by doubling. The position in the low bits breaks ties toward the leftmost.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = length
    while span < width:
        step = min(span - length + 1, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return hashes.view(np.int64), minima & 0xFFFFFFFF


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[Columns]:
    """Yield (anchor hash, text index, start, count) columns for runs of windows sharing an anchor.

    Runs are emitted in chunks, so memory use is independent of text length. Chunks never split a
    run, so a retried task produces the same runs regardless of input row order.
    """
    start, n_windows = 0, len(data) - width + 1
    while start < n_windows:
        hashes, anchor_pos = _compute_anchors(
            data[start : start + SHARD_BYTES + 2 * width], width
        )
        is_start = arrays.is_run_start(anchor_pos)
        end = start + len(anchor_pos)
        is_start[offsets[(offsets >= start) & (offsets < end)] - start] = True
        run_starts = start + np.flatnonzero(is_start)
        if end < n_windows:
            run_starts, end = run_starts[:-1], run_starts[-1]
        text_idx = np.searchsorted(offsets, run_starts, "right") - 1
        counts = np.minimum(
            np.diff(run_starts, append=end),
            offsets[text_idx + 1] - width + 1 - run_starts,
        )
        run_starts, text_idx, counts = (
            column[counts > 0] for column in (run_starts, text_idx, counts)
        )
        yield hashes[anchor_pos[run_starts - start]], text_idx, run_starts - offsets[
            text_idx
        ], counts
        start = end


def _run_columns(
    rows: pa.RecordBatch, row: np.ndarray, start: np.ndarray, count: np.ndarray
):
    return [*(rows[name].take(row) for name in ROW_KEY), start << 32 | count]


def _emit_anchors(batches: Batches, width: int) -> Iterator[Columns]:
    for block in frames.split_batches(batches, "text"):
        for anchor, *run in _iter_anchor_runs(
            *arrays.flatten_bytes(block["text"]), width
        ):
            yield [anchor, *_run_columns(block, *run)]


def _complement_spans(sizes: np.ndarray, width: int, *run_lists: pa.ListArray):
    """Return the byte spans (row, start, end) of the runs of windows not in ``run_lists``."""
    # Empty sentinel runs before each row's first window and after its last delimit the gaps.
    all_rows = np.arange(len(sizes))
    empty_runs = np.zeros(len(sizes), np.int64)
    rows = [all_rows, all_rows]
    runs = [empty_runs, np.maximum(sizes - width + 1, 0) << 32]
    for values, lengths in map(arrays.flatten_lists, run_lists):
        rows.append(arrays.parent_indices(lengths))
        runs.append(values)
    row = np.concatenate(rows)
    run = np.concatenate(runs)
    row, starts, ends = arrays.merge_intervals(
        row, run >> 32, (run >> 32) + (run & 0xFFFFFFFF)
    )
    gap_idx = np.flatnonzero(row[1:] == row[:-1])
    return row[gap_idx], ends[gap_idx], starts[gap_idx + 1] + width - 1


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    content = data.tobytes()
    return pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def _emit_fragments(batches: Batches, width: int) -> Iterator[Columns]:
    for block in frames.split_batches(batches, "text"):
        data, offsets = arrays.flatten_bytes(block["text"])
        row, starts, ends = _complement_spans(np.diff(offsets), width, block["lone"])
        data, offsets = arrays.flatten_bytes(
            _slice_bytes(data, offsets[row] + starts, offsets[row] + ends)
        )
        for anchor, span_idx, run_start, count in _iter_anchor_runs(
            data, offsets, width
        ):
            byte_start = offsets[span_idx] + run_start
            content = _slice_bytes(data, byte_start, byte_start + count + width - 1)
            yield [
                anchor,
                content,
                *_run_columns(
                    block, row[span_idx], starts[span_idx] + run_start, count
                ),
            ]


def _remove_duplicate_spans(block: pa.RecordBatch, width: int) -> Columns:
    data, offsets = arrays.flatten_bytes(block["text"])
    sizes = np.diff(offsets)
    duplicate_spans = _complement_spans(sizes, width, block["lone"], block["single"])
    row, starts, ends = arrays.merge_intervals(*duplicate_spans)

    kept_bytes = np.delete(
        data, arrays.concat_ranges(offsets[row] + starts, ends - starts)
    )
    n_removed = np.bincount(row, ends - starts, len(sizes)).astype(np.int64)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return [
        block["doc_id"],
        sizes,
        arrays.to_list_array(spans, np.bincount(row, minlength=len(sizes))),
        arrays.to_binary_array(
            kept_bytes, arrays.lengths_to_offsets(sizes - n_removed)
        ),
    ]
