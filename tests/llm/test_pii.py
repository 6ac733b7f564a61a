"""PII detection and redaction tests. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector

from furrow.llm.pii import SpanModel, probability_sql
from furrow.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.fit(generate_synthetic_examples(spark))


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        12 <= len(weighted_digits) <= 19
        and sum(n // 10 + n % 10 for n in weighted_digits) % 10 == 0
    )


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", passes_luhn),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def find_reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_rule_based_spans_match_brute_force(spark, model):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111 1111",
    ]
    fragments += ["4111111111111111", "+1 (555) 010", "0000", "é😀", "\n", "\x01", "x"]
    rng = random.Random(4)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for i in range(1500)
    ] + EDGE_CASE_ROWS
    actual = model.find(
        documents(spark, rows, ["personal", "c", "parts", "features"])
    ).collect()
    assert sort_rows(
        (row.doc_id, [span[:3] for span in row.personal if span.certain])
        for row in actual
    ) == sort_rows((doc_id, find_reference_spans(text)) for doc_id, text in rows)


def test_model_redacts_obfuscated_pii_and_ignores_hard_negatives(spark, model):
    expected = {
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "or ann at example dot com, please": "or [EMAIL], please",
        "Call (415) 555-0132 after six": "Call [PHONE] after six",
        "reach us on 415-555-0199.": "reach us on [PHONE].",
        "the host 192[.]0[.]2[.]14 and 2001:db8::8a2e:7334": "the host [IP] and [IP]",
        "card 4111 1111 1111 1111 12 29 thanks": "card [CARD] 12 29 thanks",
        "é a@example.org, +44 20 7946 0958 and 192.0.2.1": "é [EMAIL], [PHONE] and [IP]",
        "+4 111 111 111 119 overlaps": "[PHONE] overlaps",
    }
    negatives = [
        "due 2024-03-15 at 10:30:00",
        "order 5550132987 of 1995-2005",
        "pi is 3.1415926535",
    ]
    negatives += ["ISBN 978-3-16-148410-0", "Version 2.0, clause 4111111111111112"]
    negatives += ["with 0445617099674829 in it", generate_prose(1, 300), None, ""]
    expected |= {text: text for text in negatives}
    actual = model.redact(
        documents(spark, list(enumerate(expected)), ["found", "span"])
    ).collect()
    assert [row.text for row in sorted(actual)] == list(expected.values())


def test_held_out_precision_and_recall(spark, model):
    rows = model.find(generate_synthetic_examples(spark, 6000).offset(4000)).collect()
    labeled_spans = {
        (row.text, s.kind, s.start, s.end) for row in rows for s in row.spans
    }
    predicted_spans = {
        (row.text, s.kind, s.start, s.end): s.certain
        for row in rows
        for s in row.personal
    }
    model_spans = {
        span for span, is_rule_based in predicted_spans.items() if not is_rule_based
    }
    assert len(labeled_spans & set(predicted_spans)) >= 0.93 * len(labeled_spans)
    assert len(labeled_spans & model_spans) >= 0.95 * len(model_spans)


def test_handles_long_runs_and_many_matches(spark, model):
    rows = [(1, "1 " * 100_000), (2, "a" * 300_000 + " 1"), (3, "a@b" + ".c" * 100_000)]
    rows += [(4, "at a@b.org, " * 20_000), (5, "+1" * 50_000), (6, "a:" * 20_000)]
    rule_match_count_sql = "size(filter(personal, s -> s.certain))"
    actual = model.find(documents(spark, rows)).selectExpr(
        "doc_id", rule_match_count_sql
    )
    assert sort_rows(actual.collect()) == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 20_000),
        (5, 0),
        (6, 0),
    ]


def test_probability_sql_matches_gbt_probabilities(spark):
    train_df = spark.range(300).selectExpr(
        "array(sin(id), double(id % 5)) AS features",
        "int(sin(id) + id % 5 / 3 > cos(id * id)) AS label",
    )
    train_df = train_df.withColumn("vector", array_to_vector("features"))
    gbt_model = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=3).fit(train_df)
    predictions = (
        gbt_model.transform(train_df)
        .selectExpr("probability", probability_sql(gbt_model))
        .collect()
    )
    assert [row[1] for row in predictions] == pytest.approx(
        [row[0][1] for row in predictions]
    )


def test_plan_has_no_python_udf_or_shuffle(spark, model, out):
    documents(spark, EDGE_CASE_ROWS).write.parquet(out)
    plan = (
        model.find(spark.read.parquet(out))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_empty_input_and_empty_training_set(spark, model):
    assert model.find(documents(spark, [])).collect() == []
    untrained_model = SpanModel.fit(generate_synthetic_examples(spark, 0))
    [row] = untrained_model.redact(
        documents(spark, [(1, "a@example.org or (415) 555-0132")])
    ).collect()
    assert row.text == "[EMAIL] or (415) 555-0132"
