"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratios between the classes, then L2-normalised.
A linear SVM with hinge loss is trained by dual coordinate descent (Hsieh et al., 2008), and Platt
scaling fitted on out-of-fold margins converts its margins to probabilities.

Executors extract training features from a bounded sample and score the corpus without a shuffle.
The model has a fixed size.
"""

from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from furrow.llm import arrays, frames
from furrow.llm.labels import resolve_labels, sample_labelled_rows
from furrow.llm.ngrams import FEATURE_BITS, extract_ngram_features
from furrow.sources.scratch import materialize

# Minimum document frequency: n-grams that occur in fewer training texts get zero weight.
MIN_TEXTS = 5

CALIBRATION_FOLDS = 2

_N_FEATURES = 2**FEATURE_BITS


@dataclass(frozen=True)
class QualityClassifier:
    """NBSVM model with per-feature ``ratios`` and ``weights``, and a Platt slope and intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        cost: float = 0.5,
        max_rows: int = 10_000,
        max_indicators: int = 12_000_000,
    ) -> "QualityClassifier":
        """Train a classifier to predict ``labels.quality`` from text alone.

        Trains on a random sample of at most ``max_rows`` labelled documents, or fewer if their
        untruncated texts exceed ``max_indicators`` features in total. ``cost`` is the hinge loss
        weight (the SVM's C). Duplicate rows count once; see :func:`resolve_labels` for null and
        conflicting labels. With fewer than two classes, every text gets the same score, which is
        0.5 if there are no labels.
        """
        rows, y = _collect_training_rows(docs, labels, max_rows, max_indicators)
        margins = np.zeros(len(rows))
        folds = np.arange(len(rows)) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            fold_model = cls._fit_hinge(
                list(compress(rows, folds != fold)), y[folds != fold], cost
            )
            for i in np.flatnonzero(folds == fold):
                [margins[i]] = fold_model.margins(rows[i], [len(rows[i])])
        return replace(cls._fit_hinge(rows, y, cost), sigmoid=_fit_sigmoid(margins, y))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1.

        Null and empty texts have no features and get the same score. Rows are scored independently,
        so duplicate rows and null ids do not affect the result.
        """
        broadcast_model = frames.broadcast(docs.sparkSession, self)
        return frames.annotate(
            docs, lambda texts: [broadcast_model.value.predict(texts)], "score DOUBLE"
        )

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving the input columns."""
        wrapped = docs.select("text", struct("*").alias("row"))
        return self.score(wrapped).filter(col("score") >= threshold).select("row.*")

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a batch."""
        slope, intercept = self.sigmoid
        return _logistic(
            slope * self.margins(*extract_ngram_features(texts)) + intercept
        )

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute the decision function from flattened features and per-text feature counts."""
        text_idx = arrays.parent_indices(counts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_idx, values * values, len(counts)))
        dot_products = np.bincount(
            text_idx, values * self.weights[features], len(counts)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    @classmethod
    def _fit_hinge(cls, rows: list[np.ndarray], y: np.ndarray, cost: float):
        ratios = log_count_ratios(rows, y)
        rows = [row[ratios[row] != 0] for row in rows]
        values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in rows]
        return cls(ratios, *dual_coordinate_descent(rows, values, y, cost))


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio between the positive and negative classes.

    Smoothing is proportional to class size, so that rare features are not biased towards the
    minority class.
    """
    ratios = np.zeros(_N_FEATURES, np.float32)
    counts = np.zeros((2, _N_FEATURES), np.int32)
    for row, label in zip(rows, y):
        counts[int(label > 0)][row] += 1
    class_sizes = np.array([[np.sum(y < 0)], [np.sum(y > 0)]])
    if class_sizes.all():
        frequent_features = np.flatnonzero(counts[0] + counts[1] >= MIN_TEXTS)
        neg_freq, pos_freq = (
            counts[:, frequent_features] / class_sizes + 2 / class_sizes.min()
        )
        ratios[frequent_features] = np.log(pos_freq / neg_freq)
    return ratios


def dual_coordinate_descent(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    y: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves for one row's dual variable exactly. Stops early when no projected gradient in
    an epoch exceeds ``tolerance``.
    """
    weights = np.zeros(_N_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(row @ row) + 1 for row in values]
    y = y.tolist()
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = y[i] * (float(weights.take(rows[i]) @ values[i]) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                max_gradient = max(max_gradient, abs(gradient))
                step, duals[i] = (dual - duals[i]) * y[i], dual
                weights[rows[i]] += step * values[i]
                bias += step
        if max_gradient <= tolerance:
            break
    return weights, bias


def _collect_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_indicators: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each sampled text's features and label (-1 or 1) to the driver, in random order."""

    def extract_features(texts: pa.Array) -> frames.Columns:
        features, counts = extract_ngram_features(texts)
        return [
            arrays.to_binary_array(features, arrays.lengths_to_offsets(counts)),
            counts,
        ]

    sample = sample_labelled_rows(
        frames.select_texts(docs), resolve_labels(labels), max_rows
    )
    sample = sample.select(xxhash64("draw", "text").alias("draw"), "label", "text")
    sample = materialize(
        frames.annotate(sample, extract_features, "features BINARY, n INT").drop("text")
    )
    sizes = sample.select("draw", "n").orderBy("draw").limit(max_rows).toArrow()
    sample_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["n"].to_numpy()) <= max_indicators
    ]
    if not len(sample_keys):
        return [], np.zeros(0)
    table = sample.filter(col("draw") <= int(sample_keys[-1])).toArrow().sort_by("draw")
    rows = [np.frombuffer(row.as_buffer(), np.int32) for row in table["features"]]
    return rows, 2.0 * table["label"].to_numpy() - 1


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_sigmoid(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets, weakly regularised towards the standard sigmoid."""
    n_pos, n_neg = np.sum(y > 0), np.sum(y < 0)
    targets = np.where(y > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior, reg_param = np.array([1.0, 0.0]), 0.01
    # Using an upper bound on the Hessian ensures that the updates never overshoot.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + reg_param * np.eye(2))
    params = prior
    for _ in range(500):
        errors = _logistic(inputs @ params) - targets
        params = params - inv_hessian @ (
            inputs.T @ errors + reg_param * (params - prior)
        )
    return float(params[0]), float(params[1])
