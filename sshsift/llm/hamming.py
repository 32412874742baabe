"""Link 64-bit fingerprints within a given Hamming distance using a distributed trie self-join.

If the bits are split into d + e blocks, two fingerprints within distance d match on at least e
blocks. Each combination of e blocks defines a trie whose top levels hold those bits and must match
exactly. The subtries below those levels are independent, so Spark distributes them as work units.
The search has no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    xxhash64,
)

from sshsift.llm.arrays import run_starts
from sshsift.llm.bit_trie import find_connected_components
from sshsift.llm.workers import ship_library
from sshsift.operators.joins import skew_join
from sshsift.operators.ordered import with_row_number
from sshsift.sources.scratch import materialize

# Target mean subtrie size. Exact-match blocks are added to meet it, at the cost of more tries.
_MEAN_LEAVES = 256
_MAX_EXACT_BLOCKS = 4
_LEAVES_PER_BATCH = 1 << 15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized, with distinct values in its `fingerprint` column. Each work
    unit holds at most `max_leaves` fingerprints and emits fewer edges than it has fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    subtrie_keys = [
        xxhash64(lit(trie_id), col("fingerprint").bitwiseAND(lit(mask)))
        for trie_id, mask in enumerate(
            top_bit_masks(fingerprints.count(), max_distance)
        )
    ]
    leaves = fingerprints.select(
        explode(array(*subtrie_keys)).alias("unit"), "fingerprint"
    )
    oversized_units = (
        leaves.groupBy("unit").count().filter(col("count") > max_leaves).select("unit")
    )
    oversized_units = materialize(oversized_units, "crowded-subtries")
    if not oversized_units.isEmpty():
        leaves_to_split = skew_join(leaves, oversized_units, ["unit"])
        split_leaves = _split_large_subtries(
            leaves_to_split, max(1, max_leaves // 2), max_distance
        )
        leaves = skew_join(leaves, oversized_units, ["unit"], "left_anti").unionByName(
            split_leaves
        )
    ship_library(fingerprints.sparkSession)
    return (
        leaves.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(
            partial(_find_work_unit_edges, budget=max_distance),
            "fingerprint long, linked long",
        )
    )


def top_bit_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the mask of each trie's exact-match prefix bits as a signed long."""
    for num_exact_blocks in range(1, _MAX_EXACT_BLOCKS + 1):
        num_blocks = max_distance + num_exact_blocks
        if num_fingerprints <= _MEAN_LEAVES * 2 ** (64 * num_exact_blocks / num_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_masks, num_exact_blocks)
    ]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _split_large_subtries(leaves: DataFrame, run_length: int, budget: int) -> DataFrame:
    """Split subtries too large for one task by running the first traversal step in Spark.

    Each subtrie is split into sorted runs of leaves. Each pair of runs becomes a work unit, unless
    the bits that are constant within each run already differ in more than `budget` positions.
    """
    numbered_leaves = with_row_number(
        materialize(leaves, "crowded"), ["unit"], ["fingerprint"], "run"
    )
    runs = materialize(
        numbered_leaves.withColumn("run", expr(f"(run - 1) div {run_length}")), "runs"
    )
    fixed_bits = runs.groupBy("unit", "run").agg(
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
    )
    distance_lower_bound = expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)")
    run_assignments = (
        fixed_bits.alias("a")
        .join(fixed_bits.alias("b"), "unit")
        .filter((col("a.run") <= col("b.run")) & (distance_lower_bound <= budget))
        .select(
            "unit",
            xxhash64("unit", "a.run", "b.run").alias("pair"),
            explode(array_distinct(array("a.run", "b.run"))).alias("run"),
        )
    )
    assigned_leaves = skew_join(runs, run_assignments, ["unit", "run"])
    return assigned_leaves.select(col("pair").alias("unit"), "fingerprint")


def _find_work_unit_edges(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for unit_ids, fingerprints in _rebatch_by_work_unit(batches):
        keys = fingerprints[np.lexsort((fingerprints.view(np.uint64), unit_ids))]
        component_roots = keys[
            find_connected_components(
                keys.view(np.uint64), run_starts(unit_ids), budget
            )
        ]
        is_non_root = component_roots != keys
        yield pa.record_batch(
            {"fingerprint": keys[is_non_root], "linked": component_roots[is_non_root]}
        )


def _rebatch_by_work_unit(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (unit, fingerprint) rows so that no work unit spans multiple batches."""
    buffer = np.empty((2, 0), dtype=np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_unit_start = np.searchsorted(buffer[0], buffer[0, -1])
        if last_unit_start >= _LEAVES_PER_BATCH:
            yield buffer[:, :last_unit_start]
            buffer = buffer[:, last_unit_start:]
    if buffer.size:
        yield buffer
