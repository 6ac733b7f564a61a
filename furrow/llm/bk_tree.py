"""Batched construction and search of Burkhard-Keller (BK) trees over 64-bit fingerprints.

A tree is stored as two parallel arrays: the fingerprints (root first) and their incoming edges.
An edge is encoded as the parent index times ``EDGE_SLOTS`` plus the Hamming distance to the parent.
"""

from collections.abc import Iterator

import numpy as np

from furrow.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

EDGE_SLOTS = 65
NO_EDGE = -1

# Maximum number of (probe, node) pairs compared per step.
VISITS_PER_STEP = 200_000


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per contiguous group of distinct fingerprints and return the encoded edges.

    All trees are built level by level. Among fingerprints at the same distance from a parent, the
    first becomes the child for that distance and the rest are inserted into its subtree.
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    edges = np.full(len(nodes), NO_EDGE)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * EDGE_SLOTS + hamming_distance(
            nodes[pending], nodes[parents]
        )
        unique_edges, first_idx, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = unique_edges - roots[children] * EDGE_SLOTS
        still_pending = children[inverse] != pending
        pending = pending[still_pending]
        parents = children[inverse[still_pending]]
    return edges


def search(
    nodes: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    probes_per_tree: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree, yielding batches of (probe, fingerprint) pairs within ``radius``.

    By the triangle inequality, a probe at distance ``d`` from a node only needs to follow edges
    with distances from ``d - radius`` to ``d + radius``.
    """
    roots = lengths_to_offsets(sizes)[:-1]
    edges = np.where(
        edges == NO_EDGE, NO_EDGE, edges + np.repeat(roots, sizes) * EDGE_SLOTS
    )
    children = np.argsort(edges)
    edges = edges[children]

    stack = [(probes, np.repeat(roots, probes_per_tree))]
    while stack:
        probe_batch, node_idx = stack.pop()
        if len(probe_batch) > VISITS_PER_STEP:
            stack.append((probe_batch[VISITS_PER_STEP:], node_idx[VISITS_PER_STEP:]))
            probe_batch = probe_batch[:VISITS_PER_STEP]
            node_idx = node_idx[:VISITS_PER_STEP]
        distance = hamming_distance(probe_batch, nodes[node_idx])
        is_match = distance <= radius
        yield probe_batch[is_match], nodes[node_idx[is_match]]

        min_edge = node_idx * EDGE_SLOTS + np.maximum(distance - radius, 0)
        max_edge = node_idx * EDGE_SLOTS + np.minimum(distance + radius, EDGE_SLOTS - 1)
        first_idx = np.searchsorted(edges, min_edge)
        n_edges = np.searchsorted(edges, max_edge, "right") - first_idx
        if n_edges.any():
            stack.append(
                (
                    probe_batch[parent_indices(n_edges)],
                    children[concat_ranges(first_idx, n_edges)],
                )
            )
