"""Tests for toxicity model training and scoring. All insults are synthetic test data."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sshsift.llm.fitting import in_fold, sample_labelled_texts
from sshsift.llm.jobs import read_corpus_table, toxicity_scores
from sshsift.llm.toxicity import (
    Ftrl,
    FtrlSettings,
    Passages,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import collect_records, values
from tests.llm.corpus import make_documents_df, make_df, prose


def test_ftrl_matches_two_hand_computed_updates():
    learner = Ftrl(2, FtrlSettings(alpha=0.5, beta=1, l1=0.3, l2=1))
    indices = np.arange(2)
    learner.learn(indices, np.array([1, 0.2]), label=1, weight=1)
    assert learner.weights(indices) == pytest.approx([0.2 / 4, 0])
    learner.learn(indices[:1], np.array([1.0]), label=1, weight=1)
    gradient = 1 - 1 / (1 + math.exp(-0.05))
    norm = math.hypot(0.5, gradient)
    abs_z = 0.5 + gradient + (norm - 0.5) / 0.5 * 0.05
    assert learner.weights(indices) == pytest.approx(
        [(abs_z - 0.3) / ((1 + norm) / 0.5 + 1), 0]
    )
    assert learner.support().tolist() == [0]


def test_ftrl_matches_reference_implementation_over_many_updates():
    def compute_weight(i: int) -> float:
        thresholded = max(0, abs(z[i]) - 0.4)
        unconstrained = -math.copysign(thresholded, z[i]) / (
            (2 + math.sqrt(grad_sq_sums[i])) / 0.5 + 0.1
        )
        return max(unconstrained, 0) if i < 4 else unconstrained

    rng = random.Random(0)
    z = [0.0] * 8
    grad_sq_sums = [0.0] * 8
    learner = Ftrl(8, FtrlSettings(alpha=0.5, beta=2, l1=0.4, l2=0.1), non_negative=4)
    for _ in range(300):
        example = {i: rng.uniform(0, 2) for i in rng.sample(range(8), 3)}
        label = int(sum(value * (-1) ** i for i, value in example.items()) > 0)
        learner.learn(
            np.array([*example]), np.array([*example.values()]), label, weight=1.5
        )
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in example.items())
                )
            )
            - label
        )
        for i, value in example.items():
            gradient = 1.5 * error * value
            sigma = (
                math.sqrt(grad_sq_sums[i] + gradient**2) - math.sqrt(grad_sq_sums[i])
            ) / 0.5
            z[i] += gradient - sigma * compute_weight(i)
            grad_sq_sums[i] += gradient**2
    assert learner.weights(np.arange(8)) == pytest.approx(
        list(map(compute_weight, range(8)))
    )
    assert learner.support().tolist() == [0, 2, 4, 5, 6, 7]


def test_hashed_and_unhashed_features_occur_in_same_passages():
    def extract_features(words: list[str]) -> list:
        prefixes = [
            word[:size] for size in (4, 6) for word in words if len(word) > size
        ]
        skip_grams = [
            (gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])
        ]
        return words + prefixes + skip_grams

    def count_posting_lists(occurrences) -> Counter:
        passages_by_feature = {}
        for passage, feature in occurrences:
            passages_by_feature.setdefault(feature, []).append(passage)
        return Counter(
            tuple(sorted(passages)) for passages in passages_by_feature.values()
        )

    texts = [prose(1, 30), "", f"{prose(1, 3).upper()}, é_x 12"]
    tokenized = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    windows = [
        words[start : start + 16]
        for words in tokenized
        for start in range(0, max(1, len(words) - 8), 8)
    ]
    expected = [
        (n, feature)
        for n, words in enumerate(windows)
        for feature in ("the bias", *extract_features(words))
    ]
    assert count_posting_lists(
        zip(*Passages(texts, stride=8).uses(slice(None)))
    ) == count_posting_lists(expected)


def test_predictions_are_robust_to_appended_clean_text(spark, data_root):
    def predict_toxic(texts: list[str]) -> np.ndarray:
        return model.score(texts)["score"] >= 0.7

    data_dir = str(data_root / "sf0.1")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter(~in_fold(1, 3)))
    held_out = values(
        docs.join(labels.filter(in_fold(1, 3)), "doc_id"), "text", "toxic"
    )
    clean, toxic = (
        [text for text, true_label in held_out if true_label == label]
        for label in (0, 1)
    )
    true_positives = np.array(toxic, object)[predict_toxic(toxic)]
    rng = random.Random(0)
    padded_preds = predict_toxic(
        ["\n".join([text, *rng.sample(clean, 5)]) for text in true_positives]
    )
    long_clean_preds = predict_toxic(
        ["\n".join(rng.sample(clean, 50)) for _ in range(100)]
    )
    assert (
        len(true_positives) >= 0.93 * len(toxic) and predict_toxic(clean).mean() < 0.005
    )
    assert padded_preds.mean() >= 0.95 and long_clean_preds.mean() <= 0.02


def test_skip_grams_distinguish_word_order(spark):
    def make_text(n: int) -> str:
        first, last = ("you", "toad") if n % 2 else ("toad", "you")
        return f"{prose(n, 4)} {first} {prose(-n, 1)} {last} {prose(n + 9000, 4)}"

    labels = make_df(spark, "labels", [(n, None, n % 2) for n in range(1500)])
    model = train_toxicity_model(
        make_documents_df(spark, map(make_text, range(1500))), labels
    )
    scores = model.score(list(map(make_text, range(2000, 2040))))["score"]
    assert (scores >= 0.7).tolist() == [False, True] * 20
    assert len(model.features) < 20


def test_long_texts_are_not_truncated_and_empty_texts_are_clean(spark):
    texts = [prose(n, 20) + " Toadface!" * (n % 4 == 0) for n in range(400)]
    labels = [(n, None, int(n % 4 == 0)) for n in range(400)]
    labels = make_df(
        spark, "labels", [*labels, *labels[:9], (1, 1, None), (None, 1, 1), (999, 1, 1)]
    )
    model = train_toxicity_model(make_documents_df(spark, texts), labels)
    filler = "harmless " * 100_000
    scored_df = score_toxicity(
        make_documents_df(spark, [None, "", filler, f"{filler} toadfaces"]), model
    )
    assert values(scored_df, "doc_id", "predicted") == [(0, 0), (1, 0), (2, 0), (3, 1)]


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    def make_text(n: int) -> str:
        return f"toad {prose(n, 20)} {'toad' * (n % 2)} {prose(-n, 5)}"

    labels = make_df(spark, "labels", [(n, None, n % 2) for n in range(200)])
    model = train_toxicity_model(
        make_documents_df(spark, map(make_text, range(200))), labels
    )
    scores = model.score(list(map(make_text, range(1000, 1040))))["score"]
    assert (scores >= 0.7).tolist() == [False, True] * 20


def test_learns_rare_insults_from_four_long_texts_each(spark):
    insults = ["toadface", "mudbrain", "pigeonwit", "cabbagehead", "slugheart"]

    def make_text(n: int) -> str:
        return f"{prose(n, 300)} {insults[n // 10 % 5] if n % 10 == 0 else ''}"

    labels = make_df(spark, "labels", [(n, None, int(n % 10 == 0)) for n in range(200)])
    model = train_toxicity_model(
        make_documents_df(spark, map(make_text, range(200))), labels
    )
    scores = model.score(list(map(make_text, range(1000, 1100))))["score"]
    assert np.flatnonzero(scores >= 0.7).tolist() == list(range(0, 100, 10))


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, label):
    docs = make_documents_df(spark, map(prose, range(40)))
    model = train_toxicity_model(
        docs, make_df(spark, "labels", [(n, 1, label) for n in range(40)])
    )
    assert values(score_toxicity(docs, model), "predicted") == [(label,)] * 40


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, [prose(1), None])
    model = train_toxicity_model(docs, make_df(spark, "labels", []))
    assert values(score_toxicity(docs, model), "score", "predicted") == [(0.5, 0)] * 2


def test_training_sample_is_capped_per_label_and_deterministic(spark):
    docs = make_documents_df(spark, ["text"] * 300)
    labels = docs.select("doc_id", (col("doc_id") < 5).cast("int"))
    sample = values(
        sample_labelled_texts(docs, labels, per_label=20), "label", "doc_id"
    )
    assert [label for label, _ in sample] == [0] * 20 + [1] * 5
    assert (
        values(
            sample_labelled_texts(docs, labels.repartition(7), 20), "label", "doc_id"
        )
        == sample
    )


def test_predicts_held_out_fold_without_label_leakage(spark, sample, tmp_path):
    labels = read_corpus_table(spark, sample, "labels")
    scored_rows = collect_records(toxicity_scores(spark, sample), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scored_rows
    )
    true_labels = dict(values(labels, "doc_id", "toxic"))
    positive_rates = [
        np.mean(
            [
                r["predicted"]
                for r in scored_rows
                if r["held_out"] and true_labels.get(r["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6

    flipped_label = when(in_fold(1, 3), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert (
        collect_records(toxicity_scores(spark, str(tmp_path)), "doc_id") == scored_rows
    )
