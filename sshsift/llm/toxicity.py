"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-coordinate learning rates fit rare words quickly, and L1 regularization leaves
only a few of the millions of weights non-zero. Only those weights are broadcast.

A feature's value is its log-count ratio between toxic and clean texts (Wang and Manning, "Baselines
and Bigrams", 2012). Toxic texts consist mostly of benign words, and with few labels the learner
would otherwise weight those as heavily as the toxic ones.

Each text is split into overlapping passages and scored by the most toxic one. Feature weights are
non-negative, so benign words cannot offset toxic ones, and they do not accumulate over long texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, xxhash64

from sshsift.llm.arrays import count_distinct_pairs, slices_within_budget
from sshsift.llm.fitting import sample_labelled_texts, sigmoid, aggregate_vector
from sshsift.llm.frames import with_struct_fields
from sshsift.llm.hashing import Sequences, hash_words_in_batches
from sshsift.llm.workers import make_text_udf
from sshsift.sources.scratch import materialize

# Words, word pairs and repeated words are hashed into separate index ranges. The bias index
# follows all three.
_RANGE_BITS = 21
_PAIR_OFFSET = 1 << _RANGE_BITS
_REPEAT_OFFSET = 2 * _PAIR_OFFSET
_BIAS_INDEX = 3 * _PAIR_OFFSET
# Word prefixes serve as stems, so inflected and elongated forms share features.
_STEM_LENGTHS = (4, 6)
# Bigrams, and skip-grams that skip one or two words.
_PAIR_PATTERNS = ((0, 1), (0, 2), (0, 3))
# Most pairs occur in only one text, so downweight them to prevent overfitting.
_PAIR_VALUE = 0.3
# Roughly the log-count ratio of the most predictive features, so the bias is learned as quickly.
_BIAS_VALUE = 3.0
# Additive smoothing for the ratios: a class-neutral pseudo-count of texts containing the feature.
_SMOOTHING_TEXTS = 8
# Small floor value for features that do not indicate toxicity on their own.
_MIN_RATIO = 0.25
# A passage has twice this many words. When computing the ratios, only very long texts are split.
PASSAGE_STRIDE = 64
_WORDS_PER_BATCH = 1 << 16
# Texts with many distinct words match toxic features by chance. To compensate, subtract a penalty
# from the log-odds that grows linearly with vocabulary size, up to these limits.
_CHANCE_ALLOWANCE, _LARGE_VOCABULARY = 5.0, 10_000


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. Each weight's learning rate is alpha / (beta + past gradient norm)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    epochs: int = 5


class Ftrl:
    """Online FTRL-proximal learner that derives each weight from two per-coordinate accumulators.

    The weights of the first `non_negative` coordinates are constrained to be non-negative.
    """

    def __init__(
        self, dimensions: int, settings: FtrlSettings, non_negative: int = 0
    ) -> None:
        self._settings = settings
        self._non_negative = non_negative
        self._pulls = np.zeros(dimensions)
        self._squared_gradients = np.zeros(dimensions)

    def weights(self, indices: np.ndarray) -> np.ndarray:
        settings, z = self._settings, self._pulls[indices]
        inverse_lr = (
            settings.beta + np.sqrt(self._squared_gradients[indices])
        ) / settings.alpha
        unconstrained = (np.clip(z, -settings.l1, settings.l1) - z) / (
            inverse_lr + settings.l2
        )
        return np.where(
            indices < self._non_negative, np.maximum(unconstrained, 0), unconstrained
        )

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: int, weight: float
    ) -> None:
        """Run one update step on a single example. `indices` must be distinct."""
        weights = self.weights(indices)
        gradient = weight * (sigmoid(weights @ values) - label) * values
        old_sum_sq = self._squared_gradients[indices]
        new_sum_sq = old_sum_sq + gradient**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._settings.alpha
        self._pulls[indices] += gradient - sigma * weights
        self._squared_gradients[indices] = new_sum_sq

    def support(self) -> np.ndarray:
        """Return the indices of the non-zero weights."""
        candidates = np.flatnonzero(np.abs(self._pulls) > self._settings.l1)
        return candidates[self.weights(candidates) != 0]


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of feature indices, in ascending order, and their log-odds contributions."""

    features: np.ndarray
    log_odds: np.ndarray

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        passages = Passages(texts)
        log_odds = self._of_passages(passages)
        max_log_odds = log_odds[passages.worst(log_odds)]
        penalty = _CHANCE_ALLOWANCE * np.minimum(
            1, passages.vocabularies() / _LARGE_VOCABULARY
        )
        bias = self.log_odds[self.features == _BIAS_INDEX].sum()
        return {"score": sigmoid(np.maximum(max_log_odds - penalty, bias))}

    def worst_passages(self, texts: list[str]) -> dict[str, list[bytes]]:
        """Return the features of each text's highest-scoring passage as packed int32 bytes."""
        passages = Passages(texts)
        text_ids, features = _presence_features(
            *passages.uses(passages.worst(self._of_passages(passages)))
        )
        rows = np.split(
            features.astype(np.int32), np.searchsorted(text_ids, range(1, len(texts)))
        )
        return {"features": [row.tobytes() for row in rows]}

    def _of_passages(self, passages: "Passages") -> np.ndarray:
        sums = []
        for batch in passages.portions():
            passage_ids, features = passages.uses(batch)
            active = np.flatnonzero(self._matters[features])
            passage_ids, features = _presence_features(
                passage_ids[active], features[active]
            )
            indices = np.searchsorted(self.features, features).clip(
                max=len(self.features) - 1
            )
            terms = self.log_odds[indices] * (self.features[indices] == features)
            sums.append(
                np.bincount(passage_ids, terms, minlength=batch.stop - batch.start)
            )
        return np.concatenate(sums)

    def __reduce__(self) -> tuple:
        return type(self), (self.features, self.log_odds)

    @cached_property
    def _matters(self) -> np.ndarray:
        """Boolean mask of the features that can affect a score, directly or when repeated."""
        is_active = np.zeros(_BIAS_INDEX + 1, dtype=bool)
        is_active[self.features] = True
        is_active[:_PAIR_OFFSET] |= is_active[_REPEAT_OFFSET:_BIAS_INDEX]
        return is_active


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 5_000,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on `labels` (doc_id, toxic), using at most `documents_per_class` documents per class.

    Null labels and labels without a matching document are ignored. Executors count features over
    the full texts, then use the counts to select each text's highest-scoring passage. Only these
    passages go to the inherently sequential learner: under 4 KB per document, regardless of length.
    """
    is_toxic = (col("toxic").cast("int") > 0).cast("int")
    sample = sample_labelled_texts(
        docs, labels.select("doc_id", is_toxic), documents_per_class
    )
    sample = materialize(sample, "toxicity-sample")
    labelled_texts = sample.select(concat_ws("", "label", "text").cast("binary"))
    values = _feature_values(
        aggregate_vector(
            labelled_texts,
            _update_document_frequencies,
            2 * (_BIAS_INDEX + 1),
            np.int32,
        )
    )

    predictive_features = np.flatnonzero(values > 2 * _MIN_RATIO).astype(np.int32)
    # Square the odds so that one strongly toxic feature outweighs many weak ones.
    selector = ToxicityModel(
        predictive_features, np.exp(2 * values[predictive_features])
    )
    passage_udf = make_text_udf(
        docs.sparkSession, selector.worst_passages, "features binary"
    )
    hashed = sample.select(
        xxhash64("doc_id").alias("turn"), "label", passage_udf("text").features
    )
    training_df = materialize(
        hashed.toDF("turn", "label", "features"), "suspect-passages"
    )
    rows = sorted(training_df.toLocalIterator(), key=lambda row: (row.turn, row.label))
    examples = [(np.frombuffer(row.features, np.int32), row.label) for row in rows]
    return _fit(examples, values, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1, over the full text) and `predicted` (1 if score >= threshold).

    Null or empty text gets the bias-only score. A model trained without labels always returns 0.5.
    Long texts are processed in batches. Duplicate rows and other columns are preserved, and existing
    `score` and `predicted` columns are overwritten. Empty input returns an empty DataFrame.
    """
    score_udf = make_text_udf(docs.sparkSession, model.score, "score double")
    scored = with_struct_fields(docs, score_udf("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class Passages:
    """Overlapping passages of a batch of texts, and their features."""

    def __init__(self, texts: list[str], stride: int = PASSAGE_STRIDE) -> None:
        self._forms = [
            hash_words_in_batches(texts, stem_length=length)
            for length in (None, *_STEM_LENGTHS)
        ]
        self.texts, self._starts, self._lengths = self._forms[0].passages(stride)

    def portions(self) -> Iterator[slice]:
        return slices_within_budget(self._lengths, _WORDS_PER_BATCH)

    def uses(self, selection: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage index within the selection, feature) for each feature occurrence."""
        starts = self._starts[selection]
        lengths = self._lengths[selection]
        return _feature_occurrences(
            *(form.cut(starts, lengths) for form in self._forms)
        )

    def worst(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring passage, taking the first on ties."""
        text_offsets = np.searchsorted(
            self.texts, np.arange(len(self._forms[0].lengths))
        )
        return np.lexsort((-log_odds, self.texts))[text_offsets]

    def vocabularies(self) -> np.ndarray:
        """Return the number of distinct words in each text."""
        words = self._forms[0]
        sorted_words = (np.sort(words[i]) for i in range(len(words.lengths)))
        return np.array(
            [len(row) - np.count_nonzero(row[1:] == row[:-1]) for row in sorted_words]
        )


def _fit(
    examples: Sequence[tuple[np.ndarray, int]],
    values: np.ndarray,
    settings: FtrlSettings,
) -> ToxicityModel:
    class_sizes = np.maximum(
        np.bincount([label for _, label in examples], minlength=2), 1
    )
    # Use the geometric mean of uniform and class-balanced weights.
    class_weights = np.sqrt(class_sizes.max() / class_sizes)
    learner = Ftrl(_BIAS_INDEX + 1, settings, non_negative=_BIAS_INDEX)
    for _ in range(settings.epochs):
        for features, label in examples:
            active_features = features[values[features] > 0]
            learner.learn(
                active_features, values[active_features], label, class_weights[label]
            )
    support = learner.support()
    return ToxicityModel(support, learner.weights(support) * values[support])


def _update_document_frequencies(
    holders: np.ndarray, marked_texts: list[bytes]
) -> None:
    """Add per-class document frequencies to `holders`. Each text is prefixed with its label."""
    labels = np.array([int(record[:1]) for record in marked_texts])
    texts = [record[1:].decode(errors="replace") for record in marked_texts]
    passages = Passages(texts, _WORDS_PER_BATCH // 2)
    for batch in passages.portions():
        passage_ids, features = _presence_features(*passages.uses(batch))
        classes = labels[passages.texts[batch]][passage_ids]
        np.add.at(holders, classes * (_BIAS_INDEX + 1) + features, np.int32(1))


def _feature_values(holders: np.ndarray) -> np.ndarray:
    """Compute feature values from document frequencies; 0 for features in under two examples."""
    holders = holders.reshape(2, -1)
    totals = holders.sum(axis=1, keepdims=True) + 1
    shared_features = np.flatnonzero(holders[0] + holders[1] > 1)
    scaled = np.multiply(
        holders[:, shared_features], totals.sum() / totals, dtype=np.float32
    )
    log_clean, log_toxic = np.log(scaled + _SMOOTHING_TEXTS)
    values = np.zeros(_BIAS_INDEX + 1, dtype=np.float32)
    values[shared_features] = np.maximum(log_toxic - log_clean, _MIN_RATIO)
    values[_PAIR_OFFSET:_REPEAT_OFFSET] *= _PAIR_VALUE
    values[_BIAS_INDEX] = _BIAS_VALUE
    return values


def _presence_features(
    passage_ids: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (passage, feature) pairs in passage order, plus one per repeated word."""
    passage_ids, features, counts = count_distinct_pairs(passage_ids, occurrences)
    repeated = np.flatnonzero((counts > 1) & (features < _PAIR_OFFSET))
    return (
        np.insert(passage_ids, repeated, passage_ids[repeated]),
        np.insert(features, repeated, features[repeated] + _REPEAT_OFFSET),
    )


def _feature_occurrences(
    words: Sequences, *stem_forms: Sequences
) -> tuple[np.ndarray, np.ndarray]:
    n_passages = len(words.lengths)
    occurrences = [
        (np.arange(n_passages), np.full(n_passages, _BIAS_INDEX, dtype=np.uint64))
    ]
    occurrences.append((words.owners, words.values >> 64 - _RANGE_BITS))
    for stems in stem_forms:
        is_stemmed = stems.values != words.values
        occurrences.append(
            (words.owners[is_stemmed], stems.values[is_stemmed] >> 64 - _RANGE_BITS)
        )
    for pattern in _PAIR_PATTERNS:
        passage_ids, hashes = words.grams(pattern)
        occurrences.append((passage_ids, hashes >> 64 - _RANGE_BITS | _PAIR_OFFSET))
    passage_ids, features = map(np.concatenate, zip(*occurrences))
    return passage_ids, features.view(np.int64)
