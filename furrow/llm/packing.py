"""Sum-of-squares bin packing of tokenized documents into training sequences.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the length
distribution of the whole corpus. The packing step itself shuffles only lengths, not token ids.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from furrow.llm import arrays, frames
from furrow.llm.frames import Batches, Columns
from furrow.llm.tokenization import CachedTokenizer, check_tokenizer
from furrow.sources import files

PIECES_PER_SHARD = 32_768

_BLOCK_BYTES = 8 * 2**20
_PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, the ``piece`` index, its ``start`` in the document, its ``length`` and its
    ``ids`` as little-endian uint32 values. Only a document's first piece can be under capacity.
    A null or empty text yields just the end id. Every input row produces its own pieces, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_config = files.read_json(docs.sparkSession, tokenizer_file)
    check_tokenizer(tokenizer_config)
    broadcast_config = frames.broadcast(docs.sparkSession, tokenizer_config)

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        tokenizer = None
        for block in frames.split_batches(batches, "text", _BLOCK_BYTES):
            tokenizer = tokenizer or CachedTokenizer(broadcast_config.value)
            ids, offsets = tokenizer.encode(block["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            row = arrays.parent_indices(n_pieces)
            piece = arrays.concat_ranges(0, n_pieces)
            end = n_tokens[row] - (n_pieces[row] - 1 - piece) * capacity
            length = np.minimum(end, capacity)
            ids = arrays.to_binary_array(
                np.insert(ids, offsets[1:], end_id), arrays.lengths_to_offsets(length)
            )
            yield [block["doc_id"].take(row), piece, end - length, length, ids]

    return frames.map_batches(frames.select_texts(docs), tokenize_partition, _PIECE)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Input columns are preserved, but an existing ``sequence_id`` or
    ``offset`` is replaced. Pieces of equal length are placed in ascending id order.
    """
    nested_df = pieces.drop("sequence_id", "offset").select(struct("*").alias("whole"))
    indexed_df = frames.write_and_reload(
        nested_df.withColumn("row", monotonically_increasing_id())
    )
    n_shards = max(1, math.ceil(indexed_df.count() / PIECES_PER_SHARD))

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by([*sort_keys, ("row", "ascending")])
        bin_index, offset = pack_sum_of_squares(
            shard["length"].fill_null(0).to_numpy(), capacity
        )
        sequence_id = shard["shard"][0].as_py() << 32 | bin_index
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_id, "offset": offset}
        )

    assignments = (
        indexed_df.select("row", "whole.doc_id", "whole.piece", "whole.length")
        .withColumn("shard", pmod(xxhash64("row"), lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "row BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return indexed_df.join(assignments, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the piece ``lengths`` for masking."""
    pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.length AS lengths",
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin index and offset within the bin.

    Let ``N[g]`` be the number of open bins with ``g`` free slots. Each item is placed to minimize
    the sum of squares of ``N``, breaking ties by best fit. This maintains a variety of gap sizes
    for later items to fill exactly. A new bin is opened only if no open bin has room.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every length must be between 1 and {capacity}")
    n_open = np.zeros(capacity, np.int64)
    bins_by_gap = [[] for _ in range(capacity)]
    assignments = np.empty((2, len(lengths)), np.int64)
    n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        residuals = n_open[length:].nonzero()[0]
        if len(residuals):
            # Placing the item decrements N[old gap] and increments N[new gap] unless the bin fills.
            cost_delta = 2 * (n_open[residuals] - n_open[residuals + length]) + (
                residuals > 0
            )
            gap = length + int(residuals[cost_delta.argmin()])
            bin_index = bins_by_gap[gap].pop()
            n_open[gap] -= 1
        else:
            gap = capacity
            bin_index = n_bins
            n_bins = n_bins + 1
        if gap > length:
            n_open[gap - length] += 1
            bins_by_gap[gap - length].append(bin_index)
        assignments[:, item] = bin_index, capacity - gap
    return assignments[0], assignments[1]
