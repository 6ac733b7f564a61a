"""Per-fold encoding and L1 feature selection, with data scans shared across folds.

The design has one indicator per county, and the number of counties grows with the data. However, an
indicator can have a non-zero weight only if its county's absolute residual sum exceeds the penalty
times the row count, which holds for at most (mean absolute residual / penalty) counties. Selection
therefore uses an active-set method: fit without indicators, use Spark to find the counties that
violate the optimality (KKT) condition, and add only those to the next fit. Once no violations
remain, the result is the exact optimum over all counties.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.sql import array, number, quote_identifier, total
from furrow.models.encoding import (
    Design,
    Feature,
    encoded,
    standard_scores,
    with_feature_vector,
)
from furrow.models.solvers import Line, lasso
from furrow.operators.folds import Segments, holdout_fold
from furrow.operators.moments import Moments, compute_moments_by
from furrow.sources.scratch import materialize

# L1 penalty for feature selection, and the minimum absolute weight of a selected feature.
SELECTION_PENALTY = 1.0
SELECTION_THRESHOLD = 1e-5

# An MLlib task shuffles a histogram for every active tree node, regardless of its row count. Below
# this many rows, the shuffle overhead dominates.
EXAMPLES_PER_TASK = 100_000

# Number of feature space bisections (bits in the sort key) used to cluster similar examples.
HALVINGS = 30


@dataclass(frozen=True)
class Fold:
    """The features selected on a fold's training rows, and the L1 model (``line``) that chose them.

    ``rows`` holds all segments. The moments cover the encoded features and the label.
    """

    number: int
    rows: DataFrame
    design: Design
    features: list[Feature]
    line: Line
    training: Moments
    validation: Moments | None
    _layouts: dict[int, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )
    _dealing: Lock = field(default_factory=Lock, init=False, compare=False)

    def training_rows(self) -> DataFrame:
        return self.rows.filter(f"segment <= {self.number}")

    def validation_rows(self) -> DataFrame:
        return self.rows.filter(f"segment = {self.number + 1}")

    @property
    def examples(self) -> DataFrame:
        """The fold's materialized rows, with ``encoded``, ``label`` and a ``validates`` flag.

        MLlib samples by partition and row position. Both are derived from the row values here, so
        models do not depend on cluster size or input partitioning.
        """
        return self._examples(EXAMPLES_PER_TASK)

    def training_vectors(self, rows_per_task: int = 0) -> DataFrame:
        """Return the training examples in MLlib format, optionally in larger partitions."""
        examples_df = self._examples(max(rows_per_task, EXAMPLES_PER_TASK))
        return with_feature_vector(examples_df.filter("NOT validates")).select(
            "features", "label"
        )

    def coefficients(self) -> list[tuple[str, float]]:
        """Return the name and L1 weight of each selected feature."""
        return [
            (f.name, float(weight))
            for f, weight in zip(self.features, self.line.weights)
        ]

    def _examples(self, rows_per_task: int) -> DataFrame:
        n_partitions = math.ceil(self.training.n / rows_per_task)
        with self._dealing:
            if n_partitions not in self._layouts:
                self._layouts[n_partitions] = self._deal(n_partitions)
            return self._layouts[n_partitions]

    def _deal(self, n_partitions: int) -> DataFrame:
        hash_cols = ", ".join(
            map(quote_identifier, [*self.design.numeric, self.design.label])
        )
        df = self.rows.filter(f"segment <= {self.number + 1}").selectExpr(
            f"xxhash64({hash_cols}) AS draw",
            f"segment > {self.number} AS validates",
            f"double({quote_identifier(self.design.label)}) AS label",
            f"{encoded(self.features)} AS encoded",
        )
        partitioned_df = df.repartition(n_partitions, "draw")
        is_large = self.training.n > EXAMPLES_PER_TASK
        sort_keys = [F.expr(self._cell())] if is_large and self.features else []
        return materialize(
            partitioned_df.sortWithinPartitions(*sort_keys, "draw", "encoded").drop(
                "draw"
            )
        )

    def _cell(self) -> str:
        """Build SQL for a Z-order-style sort key that clusters examples likely to share tree paths.

        In random order, consecutive examples follow different paths and update different node
        histograms, so large tasks are memory-bound. Sorting keeps paths and histograms in the CPU
        cache. Each bit bisects the feature with the largest effect on the L1 model within a cell.
        """
        mean = self.training.mean
        std = self.training.deviation
        importance = np.abs(self.line.weights) * std[:-1]
        split_counts, bits = np.zeros(len(importance)), []
        for bit_pos in reversed(range(HALVINGS)):
            # Round importances and split slightly off the mean to be robust to floating-point error.
            idx = np.argmax(
                np.round(importance / importance.max(), 6) / 2**split_counts
            )
            z_score = f"(encoded[{idx}] - {number(mean[idx])}) / {number(std[idx])}"
            scaled = f"least(greatest({z_score} / 4 + 0.5013D, 0D), 0.9999D)"
            split_counts[idx] += 1
            bits.append(
                f"shiftleft(bigint({scaled} * {number(2 ** split_counts[idx])}) & 1, {bit_pos})"
            )
        return " | ".join(bits)


def select_by_fold(
    segments: Segments, design: Design | None = None, penalty: float = SELECTION_PENALTY
) -> list[Fold]:
    """Encode and select features for each fold, using only that fold's training rows."""
    if penalty <= 0:
        raise ValueError(f"The selection penalty must be positive, not {penalty}")
    df, design = segments.rows, design or Design.of(segments.rows)
    active_levels: set[str] = set()
    while True:
        indicators = [
            Feature(design.category, level) for level in sorted(active_levels)
        ]
        columns = [
            *map(quote_identifier, design.numeric),
            *(f.sql for f in indicators),
            quote_identifier(design.label),
        ]
        segment_moments = compute_moments_by(df, columns, "segment")
        folds = [
            _select_fold_features(
                fold_idx, df, design, indicators, segment_moments, penalty
            )
            for fold_idx in range(segments.n_folds)
        ]
        new_levels = _screen_levels(folds, penalty) - active_levels
        if not new_levels:
            return folds
        active_levels |= new_levels


def select_on_training(df: DataFrame, design: Design | None = None) -> Fold:
    """Encode and select features on the training rows of a stored or materialized split table."""
    (fold,) = select_by_fold(holdout_fold(df), design)
    if not fold.features:
        raise ValueError("No feature was selected: none explains enough of the label")
    return fold


def linear_prediction_sql(model: Line, feature_exprs: Sequence[str]) -> str:
    """Build SQL for a linear model's prediction from its features' SQL expressions."""
    terms = (
        f"{number(w)} * {expr}"
        for w, expr in zip(model.weights, feature_exprs, strict=True)
    )
    return total([number(model.intercept), *terms])


def _select_fold_features(
    fold_idx: int,
    df: DataFrame,
    design: Design,
    indicators: list[Feature],
    segment_moments: dict[int, Moments],
    penalty: float,
) -> Fold:
    partial_moments = [
        segment_moments[i] for i in sorted(segment_moments) if i <= fold_idx
    ]
    if not partial_moments:
        raise ValueError(f"Fold {fold_idx} has no training rows")
    train_moments = reduce(operator.add, partial_moments)
    if not np.isfinite(train_moments.covariance).all():
        raise ValueError(
            f"The training rows of fold {fold_idx} have missing numbers; drop those first"
        )
    features = standard_scores(design.numeric, train_moments) + indicators
    offsets = np.array([*(feature.offset for feature in features), 0.0])
    scales = np.array([*(feature.scale for feature in features), 1.0])

    def rescale(moments: Moments, feature_indices: Sequence[int]) -> Moments:
        column_indices = [*feature_indices, len(features)]
        return moments.rescaled(
            column_indices, offsets[column_indices], scales[column_indices]
        )

    model = lasso(rescale(train_moments, range(len(features))), penalty)
    selected = np.flatnonzero(np.abs(model.weights) >= SELECTION_THRESHOLD)
    return Fold(
        number=fold_idx,
        rows=df,
        design=design,
        features=[features[i] for i in selected],
        line=Line(model.intercept, model.weights[selected]),
        training=rescale(train_moments, selected),
        validation=(
            rescale(segment_moments[fold_idx + 1], selected)
            if fold_idx + 1 in segment_moments
            else None
        ),
    )


def _screen_levels(folds: Sequence[Fold], penalty: float) -> set[str]:
    """Return levels whose absolute training residual sum exceeds ``penalty * n`` in any fold."""
    if not folds or folds[0].design.category is None:
        return set()
    df, design = folds[0].rows, folds[0].design
    gradient_exprs = []
    for fold in folds:
        prediction = linear_prediction_sql(
            fold.line, [feature.sql for feature in fold.features]
        )
        residual = f"{quote_identifier(design.label)} - {prediction}"
        gradient_exprs.append(
            f"abs(sum(IF(segment <= {fold.number}, {residual}, 0D))) / {fold.training.n}"
        )
    by_level = df.groupBy(
        F.expr(f"string({quote_identifier(design.category)}) AS level")
    )
    gradients_df = by_level.agg(F.expr(f"array_max({array(gradient_exprs)}) AS pull"))
    return {
        level
        for level, _ in gradients_df.filter(f"pull > {penalty}").dropna().collect()
    }
