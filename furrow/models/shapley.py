"""Exact Shapley values for tree models, using the explained rows as the background dataset.

Pairing every row with every background row would be quadratic. However, a leaf is defined by range
conditions on a few features, so a row can be reduced to the pattern of conditions it satisfies. One
Spark pass counts these patterns over the background, and a second looks up each row's pattern in a
table built from the counts. Both passes are linear in the row count, and neither uses sampling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, compress
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from furrow.models.trees import TreeEnsemble
from furrow.operators.partials import aggregate_batches, as_matrix
from furrow.sources.scratch import materialize

LEAVES_PER_GROUP = 128

# Number of (leaf, row) pairs per chunk when computing patterns, sized to fit in the CPU cache.
PAIRS_PER_STEP = 2**17

# A leaf that tests k features has 2 ** k patterns. Pattern counts are broadcast, so a large model's
# leaves are processed in batches of about this many patterns.
PATTERNS_PER_BATCH = 2**23

# The lookup tables for all leaves are too large to cache, and building them costs as much as looking
# up thousands of rows. Each task buffers this many Arrow batches and builds each table once for them.
BATCHES_PER_TABLE = 16


@dataclass(frozen=True)
class LeafGroup:
    """Leaves with the same number of conditions ("sides"), each a feature and a range (low, high].

    Bounds and feature values are encoded as ranks among the model's thresholds, which usually fit
    in a byte. A pattern is a bitmask over a leaf's conditions.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray

    @property
    def n_sides(self) -> int:
        return self.feature.shape[1]

    @property
    def n_patterns(self) -> int:
        return len(self.value) << self.n_sides

    def patterns(self, ranks: np.ndarray) -> np.ndarray:
        """Return the bitmask of satisfied conditions for each leaf and row."""
        dtype = np.min_scalar_type((1 << self.n_sides) - 1)
        masks = np.zeros((len(self.value), ranks.shape[1]), dtype)
        width = np.maximum(self.high, self.low) - self.low
        chunk_size = max(1, PAIRS_PER_STEP // ranks.shape[1])
        for start in range(0, len(masks), chunk_size):
            chunk = slice(start, start + chunk_size)
            bits = masks[chunk]
            for condition in reversed(range(self.n_sides)):
                # Ranks are unsigned, so values below the range wrap around and fail the width check.
                x = ranks[self.feature[chunk, condition]]
                x -= self.low[chunk, condition, None] + 1
                bits += bits
                bits |= (x < width[chunk, condition, None]).view(np.uint8)
        return masks

    def count_patterns(self, ranks: np.ndarray) -> np.ndarray:
        """Count the rows with each pattern, per leaf."""
        return np.stack(
            [np.bincount(p, None, 1 << self.n_sides) for p in self.patterns(ranks)]
        )

    def tables(self, counts: np.ndarray) -> list[np.ndarray]:
        """Build Shapley value lookup tables, indexed by condition, leaf and pattern.

        For a coalition S, conditions in S are evaluated on the row and the rest on the background.
        If the row satisfies S, the payoff is the leaf value times the fraction of background rows
        that satisfy the rest. A condition's Shapley value is a weighted sum of payoffs over all S.
        """
        k = self.n_sides
        # Reversing indexes the counts by the conditions a background row fails; S must cover those.
        payoff = _sum_subsets(
            counts[:, ::-1] * (self.value / counts[0].sum())[:, None], k
        )
        coalitions = np.arange(1 << k)
        size = np.bitwise_count(coalitions).astype(int)
        weight = np.array(
            [1 / (k * comb(k - 1, n_others)) for n_others in range(k)] + [0.0]
        )

        signed_weights = (
            np.where(coalitions >> i & 1, weight[size - 1], -weight[size])
            for i in range(k)
        )
        return [_sum_subsets(payoff * w, k) for w in signed_weights]

    def contribute(
        self, values: np.ndarray, ranks: np.ndarray, tables: list[np.ndarray]
    ) -> None:
        """Add this group's Shapley contributions in place to ``values``, indexed by feature and row."""
        # Process one leaf at a time so that lookup results stay in the CPU cache until accumulated.
        for leaf, pattern in enumerate(self.patterns(ranks)):
            pattern = pattern.astype(np.intp)
            for feature, table in zip(self.feature[leaf].tolist(), tables):
                values[feature] += table[leaf].take(pattern, mode="wrap")


def with_shapley_values(
    df: DataFrame, trees: TreeEnsemble, n_features: int
) -> DataFrame:
    """Add a ``shapley_values`` array column to a materialized DataFrame with an ``encoded`` array.

    Each row's values sum to its prediction minus the mean prediction over all rows.
    """
    is_split = trees.children[:, 0] != np.arange(len(trees.children))
    thresholds = [
        np.unique(trees.threshold[is_split & (trees.feature == i)])
        for i in range(n_features)
    ]
    groups = _build_leaf_groups(trees, thresholds)
    batch_ids = np.cumsum([group.n_patterns for group in groups]) // PATTERNS_PER_BATCH
    df = df.withColumn("shapley_values", expr(f"array_repeat(0D, {n_features})"))
    for batch_id in np.unique(batch_ids):
        batch_groups = list(compress(groups, batch_ids == batch_id))
        df = materialize(_add_contributions(df, batch_groups, thresholds))
    return df


def _add_contributions(
    df: DataFrame, groups: list[LeafGroup], thresholds: list[np.ndarray]
) -> DataFrame:
    sc = df.sparkSession.sparkContext
    broadcast_groups = sc.broadcast([vars(group) for group in groups])

    def enumerate_groups() -> Iterator[tuple[int, LeafGroup]]:
        return enumerate(LeafGroup(**arrays) for arrays in broadcast_groups.value)

    def count_patterns(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        ranks = _threshold_ranks(as_matrix(batch["encoded"]), thresholds)
        for group_id, group in enumerate_groups():
            yield group_id, group.count_patterns(ranks)

    broadcast_counts = sc.broadcast(
        aggregate_batches(df.select("encoded"), count_patterns)
    )

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in batched(filter(len, batches), BATCHES_PER_TABLE):
            all_ranks = [
                _threshold_ranks(as_matrix(batch["encoded"]), thresholds)
                for batch in buffer
            ]
            all_values = [
                as_matrix(batch["shapley_values"]).T.copy() for batch in buffer
            ]
            for group_id, group in enumerate_groups():
                tables = group.tables(broadcast_counts.value[group_id])
                for values, ranks in zip(all_values, all_ranks):
                    group.contribute(values, ranks, tables)
            for batch, values in zip(buffer, all_values):
                offsets = pa.array(
                    np.arange(len(batch) + 1) * len(thresholds), pa.int32()
                )
                updated_cols = {
                    "shapley_values": pa.ListArray.from_arrays(
                        offsets, values.T.ravel()
                    )
                }
                input_cols = dict(zip(batch.column_names, batch.columns))
                yield pa.record_batch(input_cols | updated_cols, schema=batch.schema)

    return df.mapInArrow(explain_partition, df.schema)


def _threshold_ranks(values: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    """Return ranks by feature and row: 1 plus the number of thresholds below the value."""
    dtype = np.min_scalar_type(1 + max(map(len, thresholds)))
    return np.array(
        [1 + np.searchsorted(*pair) for pair in zip(thresholds, values.T)], dtype
    )


def _build_leaf_groups(
    trees: TreeEnsemble, thresholds: list[np.ndarray]
) -> list[LeafGroup]:
    """Compute leaf bounds by breadth-first traversal, then group the leaves by condition count."""
    nodes, n_features = trees.roots, len(thresholds)
    low, high = (
        np.full((len(nodes), n_features), bound) for bound in (-np.inf, np.inf)
    )
    leaves_by_depth = []
    while len(nodes):
        is_leaf = trees.children[nodes, 0] == nodes
        leaves_by_depth.append(
            (low[is_leaf], high[is_leaf], trees.value[nodes[is_leaf]])
        )
        nodes, low, high = nodes[~is_leaf], low[~is_leaf], high[~is_leaf]
        is_split_feature = np.arange(n_features) == trees.feature[nodes, None]
        threshold = trees.threshold[nodes, None]
        low = np.vstack(
            [low, np.where(is_split_feature, np.maximum(low, threshold), low)]
        )
        high = np.vstack(
            [np.where(is_split_feature, np.minimum(high, threshold), high), high]
        )
        nodes = trees.children[nodes].T.ravel()
    low, high, value = (np.concatenate(parts) for parts in zip(*leaves_by_depth))

    is_bounded = np.isfinite(low) | np.isfinite(high)
    low = _threshold_ranks(low, thresholds).T * np.isfinite(low)
    high = _threshold_ranks(high, thresholds).T
    groups = []
    for n_conditions in range(1, is_bounded.sum(axis=1).max() + 1):
        leaf_indices = np.flatnonzero(is_bounded.sum(axis=1) == n_conditions)
        group_size = min(LEAVES_PER_GROUP, max(1, PATTERNS_PER_BATCH >> n_conditions))
        for start in range(0, len(leaf_indices), group_size):
            chunk = leaf_indices[start : start + group_size]
            feature = np.nonzero(is_bounded[chunk])[1].reshape(len(chunk), n_conditions)
            bound_indices = (chunk[:, None], feature)
            groups.append(
                LeafGroup(
                    feature, low[bound_indices], high[bound_indices], value[chunk]
                )
            )
    return groups


def _sum_subsets(table: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the sum over subsets (zeta transform) of each row, with columns indexed by bitmask."""
    sums = table.T.copy()
    for bit in range(n_bits):
        halves = sums.reshape(-1, 2, (1 << bit) * len(table))
        halves[:, 1] += halves[:, 0]
    return sums.T.copy()
