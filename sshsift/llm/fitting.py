"""What the trained operators share: folds, bounded samples, distributed sums and a minimizer."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    pmod,
    xxhash64,
)

from sshsift.llm.arrays import slices_within_budget
from sshsift.llm.workers import ship_library

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# A packed sample of up to this size is fitted in one process, which saves a job per iteration.
LOCAL_SAMPLE_BYTES = 64 << 20

_EXAMPLE_BYTES_PER_BATCH = 2 << 20
_VALUES_PER_SLICE = 1 << 16
_CURVATURE_PAIRS = 10
_SUFFICIENT_DECREASE = 1e-4
_LEAST_STEP = 1e-10


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document is in the given fold. Any tool that has CRC-32 can repeat the split."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(False))


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most `limit` distinct rows of a narrow table, picked by hash so that reruns agree."""
    lot = xxhash64(*rows.columns)
    thinned = rows.filter(pmod(lot, lit(max(1, rows.count()))) < 2 * limit)
    return thinned.distinct().orderBy(lot, *rows.columns).limit(limit)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """(doc_id, label, text) for at most `per_label` documents of each label in (doc_id, label).

    Labels that are null or point to no document are passed over. Of several texts with one id, the
    least is taken. Only ids are shuffled to choose the sample, whose size bounds its broadcast.
    """
    labels = labels.toDF("doc_id", "label").dropna()
    usable = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = labels.limit(0)
    for (label,) in labels.select("label").distinct().collect():
        sample = sample.union(
            bounded_sample(usable.filter(col("label") == label), per_label)
        )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def aggregate_vector(
    examples: DataFrame,
    add: Callable[[np.ndarray, list[bytes]], None],
    size: int,
    kind: type,
) -> np.ndarray:
    """What `add` puts into a vector of zeros, if it is given all of one binary column bit by bit.

    Each task fills a vector of its own. These are cut into slices, which other tasks add up.
    """

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for chunk in _iter_batches(batch.column(0).to_pylist()):
                add(total, chunk)
        for start in range(0, size, _VALUES_PER_SLICE):
            if (piece := total[start : start + _VALUES_PER_SLICE]).any():
                yield pa.record_batch({"start": [start], "piece": [piece.tobytes()]})

    def added(pieces: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(piece, kind) for piece in sorted(pieces["piece"].to_pylist())
        )
        return pa.table({"start": pieces["start"][:1], "piece": [total.tobytes()]})

    ship_library(examples.sparkSession)
    pieces = examples.mapInArrow(partial_sums, "start long, piece binary")
    result = np.zeros(size, kind)
    for start, piece in (
        pieces.groupBy("start").applyInArrow(added, pieces.schema).collect()
    ):
        result[start : start + _VALUES_PER_SLICE] = np.frombuffer(piece, kind)
    return result


def build_total_loss(
    examples: DataFrame, loss_of: Callable[[list[bytes]], Objective], local_bytes: int
) -> Objective:
    """The loss over a stored table of packed examples, given how to get that of a few of them.

    A table of more than `local_bytes` stays on the executors, which sum each value and gradient.
    """

    def on_executors(point: np.ndarray) -> tuple[float, np.ndarray]:
        def add(total: np.ndarray, chunk: list[bytes]) -> None:
            total += np.append(*loss_of(chunk)(point))

        total = aggregate_vector(examples, add, 1 + len(point), np.float64)
        return total[0], total[1:]

    def locally(point: np.ndarray) -> tuple[float, np.ndarray]:
        total = sum(
            (np.append(*loss(point)) for loss in losses), np.zeros(1 + len(point))
        )
        return total[0], total[1:]

    if (examples.agg(F.sum(length(examples[0]))).first()[0] or 0) > local_bytes:
        return on_executors
    packed = sorted(bytes(example) for (example,) in examples.toLocalIterator())
    losses = list(map(loss_of, _iter_batches(packed)))
    return locally


def with_l2_penalty(loss: Objective, l2: float) -> Objective:
    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(point)
        return value + l2 / 2 * point @ point, gradient + l2 * point

    return objective


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Objective, start: np.ndarray, iterations: int, tolerance: float = 1e-6
) -> np.ndarray:
    """L-BFGS with a backtracking line search. The objective returns its value and gradient."""
    point = start
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_CURVATURE_PAIRS)
    for _ in range(iterations):
        direction = -_inverse_hessian_times(gradient, history)
        step = 1.0
        while True:
            new_value, new_gradient = objective(point + step * direction)
            if new_value <= value + _SUFFICIENT_DECREASE * step * (
                gradient @ direction
            ):
                break
            step /= 2
            if step < _LEAST_STEP:
                return point
        move = step * direction
        change = new_gradient - gradient
        if move @ change > 0:
            history.append((move, change))
        has_settled = value - new_value <= tolerance * max(1.0, abs(value))
        point = point + move
        value = new_value
        gradient = new_gradient
        if has_settled:
            break
    return point


def _iter_batches(examples: list[bytes]) -> Iterator[list[bytes]]:
    sizes = np.array(list(map(len, examples)), np.int64)
    return (
        examples[part] for part in slices_within_budget(sizes, _EXAMPLE_BYTES_PER_BATCH)
    )


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    product, shares = gradient.copy(), []
    for move, change in reversed(history):
        shares.append(move @ product / (move @ change))
        product -= shares[-1] * change
    move, change = history[-1]
    product *= move @ change / (change @ change)
    for (move, change), share in zip(history, reversed(shares)):
        product += (share - change @ product / (move @ change)) * move
    return product
