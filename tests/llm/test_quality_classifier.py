import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import quality_classifier
from furrow.llm.labels import resolve_labels
from furrow.llm.ngrams import extract_ngram_features
from furrow.llm.quality_classifier import (
    QualityClassifier,
    dual_coordinate_descent,
    log_count_ratios,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_labeled_corpus,
    sort_rows,
    create_labels_df,
    generate_prose,
)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [generate_prose(1, 30), *(text for _, text in EDGE_CASE_ROWS), "a a", "a"]
    features, counts = extract_ngram_features(pa.array(texts))
    unbatched_features = [
        extract_ngram_features(pa.array([text], pa.string()))[0].tolist()
        for text in texts
    ]
    assert [
        part.tolist() for part in np.split(features, np.cumsum(counts)[:-1])
    ] == unbatched_features
    assert counts[-2:].tolist() == [5, 2]


def test_log_count_ratios_reflect_feature_class_association():
    rows = [np.array([0, 1])] * 20 + [np.array([0, 2])] * 9 + [np.array([0, 2, 3])]
    ratios = log_count_ratios(rows, np.array([1.0] * 20 + [-1.0] * 10))
    assert ratios[:4] == pytest.approx([0, np.log(1.2 / 0.2), np.log(0.2 / 1.2), 0])


def test_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3)).astype(np.float32)
    labels = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    feature_indices = [np.arange(3)] * 60
    weights, bias = dual_coordinate_descent(
        feature_indices, list(features), labels, 0.7, 1e-4, 2000
    )

    def objective(w):
        return (
            w @ w / 2
            + 0.7 * np.maximum(0, 1 - labels * (features @ w[:3] + w[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    perturbed_solutions = solution + rng.normal(scale=0.02, size=(2000, 4))
    assert objective(solution) <= min(map(objective, perturbed_solutions)) + 1e-3


def test_null_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (4, 1),
        (5, 7),
    ]
    assert sort_rows(resolve_labels(create_labels_df(spark, labels)).collect()) == [
        (1, 1),
        (4, 0),
    ]


def test_held_out_accuracy_and_edge_cases(spark):
    rows, labels = generate_labeled_corpus(500)
    rows += [(600, generate_prose(600, 50_000)), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, ["score", "label", "row"])
    model = QualityClassifier.fit(
        docs, create_labels_df(spark, [*labels[:300], (9001, 0), (9006, 1)])
    )
    scored = model.score(docs).select("doc_id", "score").collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    score_by_id = dict(scored)
    assert (
        np.mean([(score_by_id[i] >= 0.3) == label for i, label in labels[300:]]) >= 0.98
    )
    assert (
        score_by_id[600] > 0.5
        and score_by_id[9001] == score_by_id[9002] == score_by_id[9003]
    )

    filtered_df = model.keep(docs, 0.3)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "score").collect()) == sort_rows(
        (row.doc_id, "extra") for row in scored if row.score >= 0.3
    )


def test_training_sample_respects_size_limits(spark):
    rows, labels = generate_labeled_corpus(60)
    input_dfs = documents(spark, rows * 2), create_labels_df(spark, labels)
    assert (
        len(quality_classifier._collect_training_rows(*input_dfs, 25, 10**6)[0]) == 25
    )
    assert (
        2500
        < sum(
            map(
                len, quality_classifier._collect_training_rows(*input_dfs, 100, 3000)[0]
            )
        )
        <= 3000
    )


def test_empty_input_and_single_class_training_set(spark):
    docs = documents(spark, generate_labeled_corpus(20)[0])
    untrained_model = QualityClassifier.fit(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
    assert untrained_model.score(documents(spark, [])).collect() == []
    single_class_model = QualityClassifier.fit(
        docs, create_labels_df(spark, [(i, 1) for i in range(20)])
    )
    [score] = {row.score for row in single_class_model.score(docs).collect()}
    assert score > 0.9
