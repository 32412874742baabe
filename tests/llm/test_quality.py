import math
import re
from collections import Counter

import numpy as np
import pytest

from sshsift.llm.jobs import quality_grades, read_corpus_table
from sshsift.llm.quality import (
    DIMENSIONS,
    SparseRows,
    fit_ordinal,
    grade_documents,
    ordinal_loss,
    text_features,
    train_quality_model,
)
from tests.builders import collect_records, values
from tests.llm.corpus import make_documents_df, make_df, prose


def make_degraded_text(seed: int, grade: int, n_words: int = 80) -> str:
    """Generate synthetic text. Each grade below 3 uppercases and appends "!!" to more words."""
    words = prose(seed, n_words).split()
    return " ".join(
        f"{word.upper()}!!" if n % 3 >= grade else word for n, word in enumerate(words)
    )


def as_sparse(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        len(dense), *np.indices(dense.shape).reshape(2, -1), dense.ravel()
    )


def plain_features(text: str) -> dict[tuple, float]:
    def get_char_shape(character: str) -> str:
        char_classes = (("0", str.isdigit), ("A", str.isupper), ("a", str.isalpha))
        return next(
            (shape for shape, predicate in char_classes if predicate(character)),
            character,
        )

    words = re.findall(r"[^\W_]+", text.lower())
    shapes = "".join(map(get_char_shape, f" {text} "))
    repeat_flags = [
        tuple(n >= lag and word == words[n - lag] for lag in (1, 2, 3))
        for n, word in enumerate(words)
    ]
    feature_groups = words, [shapes[n : n + 3] for n in range(len(text))], repeat_flags
    return {
        (group_index, feature): math.sqrt(count / len(group))
        for group_index, group in enumerate(feature_groups)
        for feature, count in Counter(group).items()
    }


def test_feature_hashing_preserves_inner_products():
    texts = [
        make_degraded_text(1, 1, 20),
        make_degraded_text(1, 3, 20),
        "no no NO, 12 a_b Éa",
        "",
        prose(2, 9, "east"),
    ]
    sparse = text_features(texts)
    dense = np.zeros((len(texts), DIMENSIONS))
    dense[sparse.rows, sparse.features] = sparse.values
    unhashed = list(map(plain_features, texts))
    products = [
        [sum(a[key] * b.get(key, 0) for key in a) for a in unhashed] for b in unhashed
    ]
    assert dense @ dense.T == pytest.approx(np.array(products))


def test_features_of_chunked_text_are_invariant_to_repetition():
    texts = ["Aa bb 12. " * repeats for repeats in (20_000, 90_000)]
    sparse = text_features(texts)
    dense = np.zeros((2, DIMENSIONS))
    dense[sparse.rows, sparse.features] = sparse.values
    assert dense[0] @ dense[1] == pytest.approx(3, abs=1e-3)


def test_loss_and_gradient_match_reference_negative_log_likelihood():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(12, 2))
    grades = np.arange(12) % 4
    sample_weights = rng.random(12)

    def reference_loss(params: np.ndarray) -> float:
        thresholds = [
            params[2],
            params[2] + math.exp(params[3]),
            params[2] + np.exp(params[3:]).sum(),
        ]
        total = 0.0
        for row, grade, weight in zip(inputs, grades, sample_weights):
            tail_probs = [
                1,
                *(
                    1 / (1 + math.exp(threshold - row @ params[:2]))
                    for threshold in thresholds
                ),
                0,
            ]
            total -= weight * math.log(tail_probs[grade] - tail_probs[grade + 1])
        return total

    params = rng.normal(size=5)
    loss, gradient = ordinal_loss(
        as_sparse(inputs), grades, sample_weights, dimensions=2
    )(params)
    assert loss == pytest.approx(reference_loss(params))
    finite_diffs = [
        (reference_loss(params + 1e-7 * step) - reference_loss(params)) / 1e-7
        for step in np.eye(5)
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


def test_distributed_training_matches_local_training(spark):
    docs = make_documents_df(spark, (make_degraded_text(n, n % 3) for n in range(30)))
    kwargs = {
        "ratings": docs.selectExpr("doc_id", "doc_id % 3 AS grade"),
        "top_grade": 2,
    }
    local = train_quality_model(docs, **kwargs, iterations=3)
    distributed = train_quality_model(docs, **kwargs, iterations=3, local_bytes=0)
    assert local.weights.any()
    np.testing.assert_allclose(distributed.weights, local.weights, atol=1e-9)


def test_fit_recovers_true_weights_and_thresholds():
    rng, count = np.random.default_rng(0), 20_000
    inputs = rng.normal(size=(count, 2))
    weights = [1.5, -0.5]
    thresholds = [-1.0, 0.3, 2.0]
    grades = np.searchsorted(thresholds, inputs @ weights + rng.logistic(size=count))
    loss_fn = ordinal_loss(as_sparse(inputs), grades, np.ones(count), dimensions=2)
    model = fit_ordinal(loss_fn, 3, dimensions=2, l2=0.01, iterations=100)
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_learns_four_grades_from_capped_sample_with_dirty_ratings(spark):
    docs = make_documents_df(
        spark, [*(make_degraded_text(n, n % 4) for n in range(400)), None]
    )
    edge_cases = [(0, 0), (1, None), (2, 7), (None, 1), (400, 0), (999, 3)]
    ratings = make_df(
        spark,
        "doc_id long, grade int",
        [*((n, n % 4) for n in range(400)), *edge_cases],
    )
    model = train_quality_model(docs, ratings, top_grade=3, documents_per_grade=60)
    assert (np.diff(model.thresholds) > 0).all()

    texts = [
        *(make_degraded_text(1000 + grade, grade) for grade in range(4)),
        None,
        "",
        make_degraded_text(7, 0, 90_000),
    ]
    graded = collect_records(
        grade_documents(make_documents_df(spark, texts), model, min_grade=2), "doc_id"
    )
    assert [round(row["expected_grade"]) for row in graded] == [0, 1, 2, 3, 0, 0, 0]
    assert [row["keep"] for row in graded] == [
        False,
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="min_grade"):
        grade_documents(docs, model, min_grade=4)


def test_model_trained_without_ratings_scores_all_texts_equally(spark):
    docs = make_documents_df(
        spark, [make_degraded_text(1, 0), make_degraded_text(2, 3)]
    )
    model = train_quality_model(
        docs, make_df(spark, "doc_id long, grade int", []), top_grade=1
    )
    assert values(grade_documents(docs, model), "tail_probability") == [(0.5,), (0.5,)]


def test_keep_flag_agrees_with_quality_labels_on_held_out_sample(spark, sample):
    labelled_df = quality_grades(spark, sample).join(
        read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    held_out = collect_records(labelled_df.filter("held_out"))
    assert np.mean([row["keep"] for row in held_out if row["quality"] == 1]) > 0.97
    assert np.mean([row["keep"] for row in held_out if row["quality"] == 0]) < 0.15
