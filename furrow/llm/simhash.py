"""Near-duplicate clustering with SimHash fingerprints and BK-tree search.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` bands, so
each distinct fingerprint is assigned to one bucket per band, and each bucket is indexed by a
BK-tree. An oversized bucket is split into shards of bounded size, whose trees are broadcast to its
other shards. Identical fingerprints are treated as a single node, however many documents share
them, and the joins from components back to documents are salted to handle skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from furrow.llm import arrays, bk_tree, components, frames
from furrow.llm.frames import ROW_KEY, Batches, Columns
from furrow.llm.words import split_words, xxh64
from furrow.operators import joins
from furrow.sources.scratch import materialize

SHARD_FINGERPRINTS = 32_768

_NODE_BYTES = 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a BIGINT ``fingerprint`` column with each text's 64-bit SimHash.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of over half the shingles, including duplicates, so a tie gives 0. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words hash to 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return frames.annotate(docs, compute, "fingerprint BIGINT")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the minimum id in the connected component. Texts without words get no
    special treatment. Rows with null ids still form edges, but ``component_id`` is null only if
    every id in the component is null. Other columns are ignored.
    """
    members = _with_representative(docs, shingle_words, radius)
    return members.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per component of :func:`find_near_duplicates`, with all its columns.

    The row with the minimum id is kept, with nulls ordered last and ties broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _with_representative(docs, shingle_words, radius)
    representatives = members.filter(
        "row_id = leader.row_id AND row_variant = leader.row_variant"
    )
    rows = docs.select(*frames.row_key(docs), struct("*").alias("row")).dropDuplicates(
        ROW_KEY
    )
    return rows.join(representatives.select(ROW_KEY).distinct(), ROW_KEY).select(
        "row.*"
    )


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of pairs within ``radius`` bits.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63 bits")
    entries = fingerprints.select(
        "fingerprint", explode(_band_keys(radius)).alias("bucket")
    )
    n_shards = ceil(count("*") / SHARD_FINGERPRINTS).alias("n_shards")
    skewed_buckets = frames.write_and_reload(
        entries.groupBy("bucket").agg(n_shards).filter("n_shards > 1")
    )
    shards = (
        joins.join_lookup(entries, skewed_buckets, ["bucket"], "left")
        .fillna({"n_shards": 1})
        .withColumn("shard", pmod(xxhash64("fingerprint"), col("n_shards")))
        .repartition("bucket", "shard")
        .groupBy("bucket", "shard", "n_shards")
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .filter("size(nodes) > 1 OR n_shards > 1")
    )
    schema = (
        "bucket LONG, shard LONG, n_shards LONG, nodes ARRAY<LONG>, edges ARRAY<LONG>"
    )
    trees = materialize(frames.map_batches(shards, _build_bk_trees, schema))

    searches = trees.selectExpr("nodes", "edges", "nodes AS probes")
    sharded = trees.filter("n_shards > 1")
    if n_nodes := sharded.agg(F.sum(size("nodes"))).first()[0]:
        build_side = (
            broadcast(sharded)
            if n_nodes * _NODE_BYTES <= joins.BROADCAST_BYTES
            else sharded
        )
        probes = sharded.selectExpr("bucket", "shard AS probe_shard", "nodes AS probes")
        probes = probes.withColumn("shard", expr("explode(sequence(0L, probe_shard))"))
        cross_shard = probes.filter("shard < probe_shard").join(
            build_side, ["bucket", "shard"]
        )
        searches = searches.unionByName(cross_shard.select("nodes", "edges", "probes"))
    edges = frames.map_batches(
        searches, partial(_search_bk_trees, radius=radius), "a LONG, b LONG"
    )
    # A retried task may emit different edges, so materialize to avoid mixing two attempts.
    return materialize(edges)


def _with_representative(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key and fingerprint, with its component's representative as ``leader``."""
    texts = frames.select_texts(docs, *frames.row_key(docs))
    members = materialize(with_fingerprint(texts, shingle_words).drop("text"))
    sort_key = struct(isnull("doc_id").alias("nameless"), *ROW_KEY, "doc_id")
    nodes = materialize(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = components.connected_components(find_near_duplicate_edges(nodes, radius))
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = frames.write_and_reload(
        nodes.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = nodes.groupBy("root").agg(F.min("first").alias("leader"))
    representative_map = joins.salted_join(
        nodes.drop("first"), representatives, ["root"], "inner"
    )
    return joins.salted_join(
        members, representative_map.drop("root"), ["fingerprint"], "inner"
    )


def _band_keys(radius: int) -> Column:
    """Return an array with one bucket key for each band of the fingerprint."""
    bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    values = [
        shiftrightunsigned(shiftleft("fingerprint", start), 64 - (stop - start))
        for start, stop in pairwise(bounds)
    ]
    return array(*(xxhash64(lit(band), value) for band, value in enumerate(values)))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = split_words(texts)
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    text_idx = arrays.parent_indices(n_shingles)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts)[:-1], n_shingles
    )
    shingles = arrays.to_list_array(
        words.values.take(arrays.concat_ranges(starts, lengths[text_idx])),
        lengths[text_idx],
    )
    hashes = xxh64(pc.binary_join(shingles, b" ")).view(np.uint8).reshape(-1, 8)

    # Count set bits from a histogram of byte values, which takes 8 passes instead of 64.
    fingerprints = np.empty((len(texts), 8), np.uint8)
    bin_offsets = text_idx * 256
    for byte_idx in range(8):
        byte_counts = np.bincount(
            bin_offsets + hashes[:, byte_idx], minlength=256 * len(texts)
        )
        bit_counts = byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        fingerprints[:, byte_idx] = np.packbits(2 * bit_counts > n_shingles[:, None])
    return [fingerprints.view(np.int64).ravel()]


def _build_bk_trees(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        nodes, sizes = arrays.flatten_lists(batch["nodes"])
        yield [
            *batch.columns,
            arrays.to_list_array(bk_tree.build_trees(nodes, sizes), sizes),
        ]


def _search_bk_trees(batches: Batches, radius: int) -> Iterator[Columns]:
    """Search the BK-trees and reduce the matching pairs to one edge per fingerprint."""
    for batch in batches:
        nodes, sizes = arrays.flatten_lists(batch["nodes"])
        tree_edges, _ = arrays.flatten_lists(batch["edges"])
        match_edges, n_new_edges = [], 0
        probes = arrays.flatten_lists(batch["probes"])
        for pairs in bk_tree.search(nodes, tree_edges, sizes, *probes, radius):
            match_edges.append(pairs)
            n_new_edges += len(pairs[0])
            if n_new_edges >= components.LINKS_PER_STEP:
                match_edges = [components.to_star_edges(*np.hstack(match_edges))]
                n_new_edges = 0
        yield components.to_star_edges(*np.hstack(match_edges))
