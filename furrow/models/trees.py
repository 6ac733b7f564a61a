"""Load saved MLlib tree models into arrays for computing Shapley values."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from furrow.sources import files


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as parallel arrays indexed by node. Both children of a leaf point to itself.

    Values are scaled by the tree weight, so a row's prediction is the sum of its leaf values.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray


def read_trees(
    spark: SparkSession, model_paths: list[str], weights: Sequence[float] | None = None
) -> TreeEnsemble:
    """Collect the node tables of saved models into a single ensemble.

    Table size is bounded by the hyperparameters. If ``weights`` is omitted, the trees are averaged.
    """
    table = (
        spark.read.parquet(*(files.join(path, "data") for path in model_paths))
        .selectExpr(
            "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS forest",
            "treeID AS tree",
            "nodeData.id",
            "nodeData.prediction",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "greatest(nodeData.leftChild - nodeData.id, 0) AS to_left",
            "greatest(nodeData.rightChild - nodeData.id, 0) AS to_right",
        )
        .toArrow()
        .sort_by([(key, "ascending") for key in ("forest", "tree", "id")])
        .drop_columns("forest")
    )
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    child_offsets = np.column_stack([nodes["to_left"], nodes["to_right"]])
    roots = np.flatnonzero(nodes["id"] == 0)
    node_weights = (
        np.repeat(weights, np.diff(roots, append=len(table)))
        if weights
        else 1 / len(roots)
    )
    return TreeEnsemble(
        roots=roots,
        feature=nodes["feature"],
        threshold=nodes["threshold"],
        children=np.arange(len(table), dtype=np.int32)[:, None] + child_offsets,
        value=node_weights * nodes["prediction"],
    )
