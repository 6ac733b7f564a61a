"""Distributed connected components for graphs too large for a single machine.

Each task contracts its edges into stars rooted at their minimum node. Edges are then repartitioned
by their larger endpoint, which co-locates a node's candidate roots so they can be merged. This
avoids skew, because a hub is the smaller endpoint of its edges. Once every node has one root,
pointer jumping flattens the remaining chains, using salted joins because the root of a large
component is a hot key.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from furrow.llm.arrays import is_run_start
from furrow.llm.frames import Batches, Columns, map_batches
from furrow.operators.joins import salted_join
from furrow.sources.scratch import materialize

LINKS_PER_STEP = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    The input is an edge list with two long columns. Root nodes have no output row of their own.
    """
    stars_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        partitioned_df = (
            stars_df.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars_df = materialize(
            map_batches(
                partitioned_df, _contract_edges, "node LONG, root LONG, moved BOOLEAN"
            )
        )
        if not _any_root_changed(stars_df):
            break
    while True:
        parents_df = stars_df.selectExpr("node AS root", "root AS above")
        stars_df = materialize(
            salted_join(stars_df, parents_df, ["root"], "left").selectExpr(
                "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
            )
        )
        if not _any_root_changed(stars_df):
            return stars_df.drop("moved")


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars, linking each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def _any_root_changed(stars_df: DataFrame) -> bool:
    return stars_df.filter("moved").count() > 0


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    for nodes, roots in _rebatch_by_node(batches):
        had_multiple_roots = (is_run_start(roots) & ~is_run_start(nodes)).any()
        nodes, roots = to_star_edges(nodes, roots)
        yield [nodes, roots, np.full(len(nodes), had_multiple_roots)]


def _rebatch_by_node(batches: Batches) -> Iterator[np.ndarray]:
    """Regroup node-sorted edges into size-bounded batches without splitting any node's edges."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in buffer) >= LINKS_PER_STEP:
            edges = np.hstack(buffer)
            last_node_start = np.searchsorted(edges[0], edges[0, -1])
            yield edges[:, :last_node_start]
            buffer = [edges[:, last_node_start:]]
    if buffer:
        yield np.hstack(buffer)
