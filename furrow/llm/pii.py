"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Candidate generators produce spans that may overlap. Well-formed matches of the strict patterns are
always accepted. Matches of the other patterns are scored by gradient-boosted trees on format and
context features, and accepted at or above a threshold calibrated for each kind.

The trees are trained with MLlib and compiled to a SQL expression, so inference runs row by row in
the JVM, without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from furrow.functions.sql import number, string_array_sql, total
from furrow.llm.pii_candidates import KINDS, candidates_sql, feature_array_sql
from furrow.llm.span_sql import let, replace_spans, with_running_max_end
from furrow.sources.scratch import materialize

# One in this many annotated texts is held out from training to calibrate the thresholds.
CALIBRATION_SHARE = 3

# Thresholds are whole percentages from 50, so spans more likely to be non-PII are always rejected.
_THRESHOLD_PERCENTAGES = range(50, 101)
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """A PII classifier: ``probability`` SQL over a ``features`` array, and per-kind thresholds."""

    probability: str
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        precision: float = 0.97,
        n_trees: int = 8,
        depth: int = 5,
    ) -> "SpanModel":
        """Train on rows of ``text`` and ``spans``, where ``spans`` lists all PII in the text.

        A candidate is positive if it matches a span on kind, start and end. Each threshold is the
        lowest that achieves ``precision`` on held-out texts. A kind that never achieves it, or has
        no examples, is detected only by its strict pattern.
        """
        is_positive = "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
        examples = materialize(
            annotated.selectExpr(
                "text", "spans", f"explode_outer({candidates_sql('text')}) AS c"
            )
            .filter("NOT c.certain")
            .selectExpr(
                "c.kind",
                f"{feature_array_sql()} AS features",
                f"int({is_positive} <=> true) AS label",
                f"pmod(xxhash64(text), {CALIBRATION_SHARE}) = 0 AS aside",
            )
        )
        train_df = examples.filter("NOT aside").withColumn(
            "features", array_to_vector("features")
        )
        if train_df.isEmpty():
            return cls("0D", dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD))
        model = GBTClassifier(
            maxIter=n_trees, maxDepth=depth, stepSize=0.5, seed=0
        ).fit(train_df)
        probability = probability_sql(model)
        return cls(
            probability,
            _calibrate_thresholds(examples.filter("aside"), probability, precision),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``personal`` column with each text's PII spans, sorted by start, kind and end.

        Each span has a ``start`` and exclusive ``end`` in code points, a ``kind``, a ``certain``
        flag and a ``score``. Uncertain spans contained in an earlier span are dropped. A null or
        empty text has no spans. Rows are processed independently, so duplicates and null ids do
        not affect the result.
        """
        return docs.withColumn("personal", expr(self._spans("text")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged into one placeholder. A null text stays null.
        """
        redacted = replace_spans("text", "found", "'[' || upper(span.kind) || ']'")
        return docs.withColumn(
            "text", expr(let("found", self._spans("text"), redacted))
        )

    def _spans(self, text: str) -> str:
        score = let("features", feature_array_sql(), self.probability)
        scored = f"""transform({candidates_sql(text)}, c -> named_struct(
            'start', c.start, 'shortness', -c.end, 'uncertain', NOT c.certain, 'end', c.end,
            'kind', c.kind, 'score', IF(c.certain, double(c.well_formed), {score})))"""
        thresholds_sql = ", ".join(
            f"'{kind}', {number(threshold)}"
            for kind, threshold in self.thresholds.items()
        )
        accepted = f"filter({scored}, s -> s.score >= IF(s.uncertain, map({thresholds_sql})[s.kind], 1))"

        outermost = "filter(taken, (s, i) -> NOT s.uncertain OR s.end > reach[i])"
        outermost = let(
            "taken", f"sort_array({accepted})", with_running_max_end("taken", outermost)
        )
        ranked = f"""transform({outermost}, s -> named_struct(
            'start', s.start, 'rank', array_position({string_array_sql(KINDS)}, s.kind),
            'span', named_struct('start', s.start, 'end', s.end, 'kind', s.kind,
                                 'certain', NOT s.uncertain, 'score', s.score)))"""
        return f"sort_array({ranked}).span"


def probability_sql(model: GBTClassificationModel) -> str:
    """Compile a GBT classifier to SQL for the probability of label 1 given a ``features`` array."""

    def compile_subtree(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return number(line.removeprefix("Predict: "))
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = compile_subtree(lines)
        _ = next(lines)
        right = compile_subtree(lines)
        return f"IF(features[{feature}] <= {number(threshold)}, {left}, {right})"

    weighted_predictions = [
        f"{number(weight)} * {compile_subtree(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    return f"(1 / (1 + exp(-2 * {total(weighted_predictions)})))"


def _calibrate_thresholds(
    examples: DataFrame, probability: str, precision: float
) -> dict[str, float]:
    bins = examples.groupBy(
        "kind", expr(f"floor(100 * {probability})").alias("percent")
    )
    bins = bins.agg(F.sum("label").alias("right"), count("*").alias("taken")).collect()

    def meets_precision(kind: str, percent: int) -> bool:
        accepted_bins = [
            row for row in bins if row.kind == kind and row.percent >= percent
        ]
        return (
            bool(accepted_bins)
            and sum(row.right - precision * row.taken for row in accepted_bins) >= 0
        )

    return {
        kind: next(
            (
                percent / 100
                for percent in _THRESHOLD_PERCENTAGES
                if meets_precision(kind, percent)
            ),
            _UNREACHABLE_THRESHOLD,
        )
        for kind in KINDS
    }
