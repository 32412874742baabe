"""Skew-tolerant running totals, row numbers and lagged values over ordered groups.

A Spark window sorts each group in one task, and in authentication logs one attacker or gateway
can account for a third of all rows. Only regular groups use a plain window here. Hot groups are
range-partitioned into consecutive chunks; each chunk is windowed separately and then merged with
a one-row aggregate of the preceding chunks. Both paths produce the same result.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sshsift.functions.times import floor_div
from sshsift.sources.scratch import materialize

# Session config key: groups with fewer rows than this are never split.
SPLIT_GROUP_ROWS = "spark.sshsift.splitGroupRows"
_DEFAULT_SPLIT_GROUP_ROWS = 250_000
# Expected sample count for a group at the split threshold, giving about 5% estimation error.
_SAMPLES_PER_HOT_GROUP = 400
# Assumed row size. Skew detection is skipped for inputs too small to reach the split threshold.
_BYTES_PER_ROW = 32
# monotonically_increasing_id stores the partition ID above this many row number bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class HotGroups:
    """Groups that are too large for one task, identified by key hash."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    def select(self, df: DataFrame) -> DataFrame:
        return df.filter(xxhash64(*self.keys).isin(*self.hashes))

    def exclude(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(~xxhash64(*self.keys).isin(*self.hashes)) if self.hashes else df
        )


NO_HOT_GROUPS = HotGroups((), ())


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find large groups that exceed the average shuffle partition size.

    There are always fewer hot groups than partitions. Group sizes are estimated from a sample,
    which affects only how work is distributed, never the results.
    """
    conf = df.sparkSession.conf
    min_rows = max(1, int(conf.get(SPLIT_GROUP_ROWS, str(_DEFAULT_SPLIT_GROUP_ROWS))))
    if _estimate_input_bytes(df) < min_rows * _BYTES_PER_ROW:
        return HotGroups(tuple(keys), ())
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / min_rows)
    largest_groups = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("group"))
        .rollup("group")
        .count()
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
    )
    sizes = dict(largest_groups.collect())
    total_samples = sizes.pop(None, 0)
    min_samples = min_rows * fraction
    # Splitting has a fixed cost, so split a group near the minimum size only if it dominates.
    break_even_size = min(4 * min_samples, total_samples / 4)
    cutoff = max(min_samples, break_even_size, total_samples / num_partitions)
    return HotGroups(
        tuple(keys), tuple(group for group, size in sizes.items() if size > cutoff)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a group."""

    value: Column
    # Aggregate function applied over a window frame.
    fold: Callable[[Column], Column]
    # Equivalent aggregate over unsorted rows, given the value and the sort key.
    summarize: Callable[[Column, Column], Column]
    # Combines the result of the preceding chunks, which may be null, with the current chunk's.
    merge: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow


def running_sum(value: Column) -> RunningAggregate:
    """Build a cumulative sum that includes the current row and treats nulls as 0."""
    return RunningAggregate(
        coalesce(value.cast("long"), lit(0)),
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        merge=lambda previous, current: coalesce(previous, lit(0)) + current,
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda values, _: F.max(values), greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, lambda values, _: F.min(values), least)


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value before the current row."""
    return RunningAggregate(
        value,
        fold=partial(last, ignorenulls=True),
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=lambda previous, current: coalesce(current, previous),
        frame_end=-1,
    )


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Mapping[str, RunningAggregate],
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add running aggregates per key, sorted ascending by `order_by`. Tie order is undefined.

    `hot_groups` may be computed on any subset of the keys and any similarly distributed table.
    This lets several steps share one skew detection pass and avoids sampling expensive inputs.
    """
    hot_groups = hot_groups or find_hot_groups(df, keys)
    if not hot_groups.hashes:
        return _apply_running_window(df, keys, order_by, aggs)
    regular_df = _apply_running_window(hot_groups.exclude(df), keys, order_by, aggs)
    hot_df = _with_range_chunks(hot_groups.select(df), keys, order_by)
    return regular_df.unionByName(
        with_running_in_chunks(hot_df, keys, "_chunk", order_by, aggs)
    )


def with_running_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_by: Sequence[Column | str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute `with_running` in chunks. `chunk_col` must ascend with `order_by` and is dropped."""
    # Wrap the keys in a struct for a null-safe join: a struct of nulls equals itself.
    df = df.withColumn("_group", struct(*keys))
    chunk_summaries = df.groupBy(chunk_col, "_group").agg(
        *(
            agg.summarize(agg.value, struct(*order_by)).alias(name)
            for name, agg in aggs.items()
        )
    )
    window = (
        Window.partitionBy("_group")
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_cols = {name: f"_earlier_{name}" for name in aggs}
    carry_df = chunk_summaries.select(
        chunk_col,
        "_group",
        *(
            aggs[name].fold(col(name)).over(window).alias(carry_cols[name])
            for name in aggs
        ),
    )
    merged_cols = {
        name: aggs[name].merge(col(carry_cols[name]), col(name)) for name in aggs
    }
    return (
        _apply_running_window(df, [chunk_col, "_group"], order_by, aggs)
        .join(carry_df, [chunk_col, "_group"])
        .withColumns(merged_cols)
        .drop(chunk_col, "_group", *carry_cols.values())
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, or a global row number if `keys` is empty."""
    if keys:
        return with_running(
            df, keys, order_by, {output_col: running_sum(lit(1))}, hot_groups
        )

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return indexed_df.withColumn(
        output_col, offset + col(output_col) % (1 << _ROW_BITS)
    )


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Return the exact median per key, using the lower middle value for even counts."""
    values = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    median_ranks = values.groupBy(*keys).agg(
        floor_div(F.count("*") + 1, 2).alias("_place")
    )
    return (
        with_row_number(values, keys, [value_col], "_place", hot_groups)
        .join(median_ranks, [*keys, "_place"], "left_semi")
        .select(*keys, col(value_col).alias(output_col))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= count)
        .drop("_place")
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum source table sizes from plan statistics. Unknown sizes default to a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(n).computeStats().sizeInBytes()))
        for n in range(leaves.size())
    )


def _apply_running_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: agg.fold(agg.value).over(
                window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
            )
            for name, agg in aggs.items()
        }
    )


def _with_range_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `_chunk` by range-partitioning the rows into chunks of roughly equal size."""
    # The source partition ID acts as a salt that splits identical rows and is stable on task retry.
    salted_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(*keys, *order_by, "_origin").drop(
        "_origin"
    )
    return materialize(
        partitioned_df.withColumn("_chunk", spark_partition_id()), "hot-chunks"
    )
