"""Grade document quality with ordinal regression on hashed text features.

In the cumulative-link model (McCullagh, "Regression Models for Ordinal Data", 1980), one weight
vector maps a text to a latent score, and ordered thresholds divide the scores into grades:

    P(grade >= k) = sigmoid(weights . features - threshold k)
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lpad, unhex, when

from sshsift.llm.arrays import (
    count_distinct_pairs,
    lengths_to_parent_indices,
    slices_within_budget,
)
from sshsift.llm.fitting import (
    LOCAL_SAMPLE_BYTES,
    Objective,
    sample_labelled_texts,
    minimize,
    with_l2_penalty,
    sigmoid,
    build_total_loss,
)
from sshsift.llm.frames import with_struct_fields
from sshsift.llm.hashing import (
    Sequences,
    all_characters,
    code_points,
    portions,
    mix64,
    word_hashes,
)
from sshsift.llm.workers import make_text_udf
from sshsift.sources.scratch import materialize

# Each of the three feature families hashes into its own index range.
_FAMILY_BITS = 15
DIMENSIONS = 3 << _FAMILY_BITS
_ENTRY_DTYPE = np.dtype([("feature", np.int32), ("value", np.float32)])
_CHARACTERS_PER_BATCH = 1 << 18
_MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, stored as (row, feature, value) entries."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features] * self.values, self.count)

    def transposed_times(self, row_weights: np.ndarray, dimensions: int) -> np.ndarray:
        return np.bincount(
            self.features, row_weights[self.rows] * self.values, dimensions
        )


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with ascending thresholds and grades from 0 to `len(thresholds)`."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, texts: list[str]) -> dict[str, Sequence]:
        tail_probs = sigmoid(
            text_features(texts).times(self.weights)[:, None] - self.thresholds
        )
        return {
            "expected_grade": tail_probs.sum(axis=1),
            "tail_probability": tail_probs.tolist(),
        }


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    documents_per_grade: int = 4_000,
    l2: float = 0.02,
    iterations: int = 60,
    local_bytes: int = LOCAL_SAMPLE_BYTES,
) -> OrdinalModel:
    """Train on `ratings` (doc_id, grade), sampling at most `documents_per_grade` from each grade.

    Ratings that are null, outside 0 to `top_grade` or match no document are skipped. A document
    with several distinct ratings counts once for each. Each grade's sample is reweighted to its
    proportion of all ratings, so that probabilities are calibrated to the corpus. If the sample's
    features exceed `local_bytes`, they stay on the executors; the resulting model is the same.
    """
    labels = ratings.select("doc_id", col("grade").cast("int").alias("grade"))
    labels = labels.filter(col("grade").between(0, top_grade))
    features_udf = make_text_udf(
        docs.sparkSession, _serialize_features, "entries binary"
    )
    grade_bytes = unhex(lpad(F.hex("label"), 2 * _ENTRY_DTYPE.itemsize, "0"))
    examples = sample_labelled_texts(docs, labels, documents_per_grade).select(
        "label", concat(grade_bytes, features_udf("text").entries).alias("example")
    )
    sample = materialize(examples, "quality-sample")
    sample_counts = dict(sample.groupBy("label").count().collect())
    rating_counts = dict(labels.groupBy("grade").count().collect())
    scale = sum(sample_counts.values()) / max(
        1, sum(map(rating_counts.get, sample_counts))
    )
    importance = {
        grade: scale * rating_counts[grade] / count
        for grade, count in sample_counts.items()
    }
    loss = build_total_loss(
        sample.select("example"), partial(_build_objective, importance), local_bytes
    )
    return fit_ordinal(loss, top_grade, DIMENSIONS, l2, iterations)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int = 1, confidence: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep` columns.

    `keep` is true when the probability is at least `confidence`. Null or empty texts are useless as
    training data, so they get a grade and probability of 0 and are not kept. A model trained with
    no ratings gives all other texts the same grade. Long texts are processed in chunks, and
    duplicate rows are each graded. Existing columns with these three names are overwritten; others
    are preserved. Empty input gives empty output. No shuffle is required.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    schema = "expected_grade double, tail_probability array<double>"
    graded = with_struct_fields(
        docs, make_text_udf(docs.sparkSession, model.grade, schema)("text")
    )
    has_text = coalesce(col("text") != "", lit(False))
    tail_prob = col("tail_probability")[min_grade - 1]
    return graded.withColumns(
        {
            "expected_grade": when(has_text, col("expected_grade")).otherwise(0.0),
            "tail_probability": when(has_text, tail_prob).otherwise(0.0),
            "keep": has_text & (tail_prob >= confidence),
        }
    )


def fit_ordinal(
    loss: Objective, top_grade: int, dimensions: int, l2: float, iterations: int
) -> OrdinalModel:
    """Fit by L2-penalized maximum likelihood, where `loss` is a sum of `ordinal_loss` terms."""
    best_params = minimize(
        with_l2_penalty(loss, l2), np.zeros(dimensions + top_grade), iterations
    )
    return _model_from_params(best_params, dimensions)


def ordinal_loss(
    matrix: SparseRows, grades: np.ndarray, importance: np.ndarray, dimensions: int
) -> Objective:
    """Build the weighted negative log-likelihood objective for the grades.

    The parameter vector holds the weights, the first threshold, and the log gaps between successive
    thresholds. This parameterization keeps the thresholds ordered.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = _model_from_params(params, dimensions)
        scores = matrix.times(model.weights)
        cutpoints = np.concatenate(([-np.inf], model.thresholds, [np.inf]))
        p_at_least = sigmoid(scores - cutpoints[grades])
        p_above = sigmoid(scores - cutpoints[grades + 1])
        likelihoods = np.maximum(p_at_least - p_above, _MIN_PROBABILITY)
        grad_lower = importance * p_at_least * (1 - p_at_least) / likelihoods
        grad_upper = -importance * p_above * (1 - p_above) / likelihoods

        grad_weights = matrix.transposed_times(-grad_lower - grad_upper, dimensions)
        grad_cutpoints = np.bincount(grades, grad_lower, len(cutpoints))
        grad_cutpoints = grad_cutpoints + np.bincount(
            grades + 1, grad_upper, len(cutpoints)
        )
        grad_suffix_sums = np.cumsum(grad_cutpoints[-2:0:-1])[::-1]
        grad_threshold_params = grad_suffix_sums * [1.0, *np.diff(model.thresholds)]
        return -importance @ np.log(likelihoods), np.append(
            grad_weights, grad_threshold_params
        )

    return loss_and_gradient


def text_features(texts: list[str]) -> SparseRows:
    """Compute square-root frequencies of words, character shapes and repetition patterns.

    Each feature family is L2-normalized, so text length does not affect the score.
    """
    chunks_by_text = [list(portions(text)) for text in texts]
    text_indices = lengths_to_parent_indices(list(map(len, chunks_by_text)))
    chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
    rows, features, counts = np.empty((3, 0), np.int64)
    for batch_slice in slices_within_budget(
        np.array(list(map(len, chunks))), _CHARACTERS_PER_BATCH
    ):
        batch_counts = _feature_counts(chunks[batch_slice], text_indices[batch_slice])
        rows, features, counts = map(
            np.concatenate, zip((rows, features, counts), *batch_counts)
        )
        if len(chunks) > len(texts):
            flat_indices, inverse = np.unique(
                rows * DIMENSIONS + features, return_inverse=True
            )
            rows, features, counts = *np.divmod(flat_indices, DIMENSIONS), np.bincount(
                inverse, counts
            )
    family_keys = rows * 3 + (features >> _FAMILY_BITS)
    return SparseRows(
        len(texts),
        rows,
        features,
        np.sqrt(counts / np.bincount(family_keys, counts)[family_keys]),
    )


def _model_from_params(params: np.ndarray, dimensions: int) -> OrdinalModel:
    first_threshold = params[dimensions]
    gaps = np.exp(params[dimensions + 1 :])
    return OrdinalModel(params[:dimensions], np.cumsum([first_threshold, *gaps]))


def _feature_counts(
    chunks: list[str], text_indices: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return (text index, feature, count) arrays per feature family for a batch of text chunks."""
    characters = code_points(chunks)
    words = word_hashes(characters)
    shapes = Sequences(_shape_table()[characters.values], characters.offsets)
    families = [
        (words.owners, words.values),
        shapes.grams((0, 1, 2)),
        _repetition_patterns(words),
    ]
    return [
        count_distinct_pairs(
            text_indices[chunk_indices],
            hashes >> 64 - _FAMILY_BITS | family_index << _FAMILY_BITS,
        )
        for family_index, (chunk_indices, hashes) in enumerate(families)
    ]


def _repetition_patterns(words: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """For each word, hash a bitmask of which of the previous three words in its text match it."""
    pattern = np.zeros(len(words.values), dtype=np.uint64)
    for lag in (1, 2, 3):
        is_repeat = words.values[lag:] == words.values[:-lag]
        is_repeat &= words.owners[lag:] == words.owners[:-lag]
        pattern[lag:] |= is_repeat.astype(np.uint64) << lag
    return words.owners, mix64(pattern)


@cache
def _shape_table() -> np.ndarray:
    """Map uppercase letters to A, other letters to a and digits to 0, leaving the rest unchanged."""
    characters = all_characters()
    table = characters.view(np.uint32).copy()
    table[np.strings.isalpha(characters)] = ord("a")
    table[np.strings.isupper(characters)] = ord("A")
    table[np.strings.isdigit(characters)] = ord("0")
    return table


def _serialize_features(texts: list[str]) -> dict[str, list[bytes]]:
    matrix = text_features(texts)
    order = np.argsort(matrix.rows, kind="stable")
    entries = np.rec.fromarrays(
        [matrix.features[order], matrix.values[order]], dtype=_ENTRY_DTYPE
    )
    rows = np.split(entries, np.searchsorted(matrix.rows[order], range(1, len(texts))))
    return {"entries": [row.tobytes() for row in rows]}


def _build_objective(importance: dict[int, float], examples: list[bytes]) -> Objective:
    """Build the ordinal loss from serialized examples.

    Each example is a grade, padded to the size of one entry, followed by its feature entries.
    """
    entry_size = _ENTRY_DTYPE.itemsize
    grades = np.array([int.from_bytes(example[:entry_size]) for example in examples])
    entries = np.frombuffer(
        b"".join(example[entry_size:] for example in examples), _ENTRY_DTYPE
    )
    row_indices = lengths_to_parent_indices(
        [len(example) // entry_size - 1 for example in examples]
    ).astype(np.int32)
    matrix = SparseRows(
        len(examples), row_indices, entries["feature"], entries["value"]
    )
    return ordinal_loss(
        matrix, grades, np.array([*map(importance.get, grades)]), DIMENSIONS
    )
