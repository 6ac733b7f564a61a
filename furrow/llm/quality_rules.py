"""Document quality filtering with two fixed rules and anomaly detection on text statistics.

The statistics are computed in a single pass over the texts. An isolation forest fitted on them
scores every document, and the rejection threshold is tuned on the labelled set without sampling.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, xxhash64

from furrow.llm import frames
from furrow.llm.isolation_forest import IsolationForest
from furrow.llm.labels import resolve_labels
from furrow.llm.text_statistics import STATISTICS, compute_text_statistics
from furrow.operators.joins import salted_join

BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS. If several fit the labels equally well,
# the one closest to the default is chosen.
THRESHOLD_STEPS = 1000
DEFAULT_THRESHOLD = 0.6


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``anomaly`` and ``kept`` for each row.

    A document fails the base rules if it has fewer than 20 words (including null and empty texts),
    or if over 30% of its words are in repeated windows. The remaining documents are kept if their
    anomaly score is below the threshold that minimises their misclassifications against
    ``labels.quality``. Without labels, the threshold is 0.6.

    As in the standard isolation forest, each tree is fitted on ``rows_per_tree`` documents, sampled
    at random from all that pass the base rules. Rows are not deduplicated, ids may be null, and
    other columns are ignored.
    """
    schema = ", ".join(f"{name} BIGINT" for name in STATISTICS)
    stats = frames.annotate(
        frames.select_texts(docs), compute_text_statistics, schema
    ).drop("text")
    stats = frames.write_and_reload(stats.withColumn("base_failed", expr(BASE_RULE)))

    features = _to_ratio_features(
        _draw(stats.filter("NOT base_failed"), n_trees * rows_per_tree, seed)
    )
    forest = IsolationForest.fit(features, n_trees, rows_per_tree, seed)

    score_bin = floor(col("anomaly") * THRESHOLD_STEPS)
    passed = stats.filter("NOT base_failed")
    labelled = _with_anomaly_score(
        salted_join(passed, resolve_labels(labels), ["doc_id"], "inner"), forest
    )
    threshold = find_best_threshold(
        labelled.groupBy(score_bin, "label").count().collect()
    )
    return _with_anomaly_score(stats, forest).withColumn(
        "kept", ~col("base_failed") & (score_bin < threshold)
    )


def find_best_threshold(histogram: list[tuple[int, int, int]]) -> int:
    """Return the lowest score bin to reject, given document counts by score bin and label."""
    counts = np.zeros((2, THRESHOLD_STEPS + 2), np.int64)
    for score_bin, label, count in histogram:
        counts[label, score_bin + 1] = count
    false_positives, true_positives = counts.cumsum(axis=1)
    errors = false_positives - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return int(
        best_bins[np.abs(best_bins - DEFAULT_THRESHOLD * THRESHOLD_STEPS).argmin()]
    )


def _draw(df: DataFrame, n: int, seed: int) -> pa.Table:
    """Sample up to ``n`` random rows, downsampling first to avoid sorting full partitions."""
    row_hash = xxhash64(lit(seed), *df.columns)
    modulus = max(1, df.count() // (2 * n))
    return df.filter(row_hash % modulus == 0).orderBy(row_hash).limit(n).toArrow()


def _to_ratio_features(stats: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the statistics to ratios, so that length alone does not make a document an outlier.

    Repeated windows are handled only by the base rule. Below its limit they are rare but harmless.
    """

    def ratio(numerator: str, denominator: str, scale=np.asarray) -> np.ndarray:
        return scale(stats[numerator].to_numpy()) / scale(
            np.maximum(stats[denominator].to_numpy(), 1)
        )

    return np.column_stack(
        [
            ratio("word_chars", "n_words"),
            ratio("n_symbols", "word_chars"),
            ratio("n_capitals", "word_chars"),
            ratio("n_punctuation", "word_chars"),
            ratio("n_dup_lines", "n_lines"),
            ratio("n_top_word", "n_words"),
            ratio("n_distinct_words", "n_words", np.log1p),
        ]
    )


def _with_anomaly_score(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> frames.Columns:
        return [*batch.columns, forest.anomaly(_to_ratio_features(batch))]

    schema = stats.withColumn("anomaly", lit(0.0)).schema
    return frames.map_batches(stats, partial(map, score_batch), schema)
