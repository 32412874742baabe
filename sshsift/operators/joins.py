"""Skew-tolerant equi-joins and interval joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, sequence, xxhash64

from sshsift.functions.times import floor_div, micros, time_bucket


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed partitions.

    Spark skips skew optimization if a join shares its partitioning with an adjacent aggregation
    on the same keys. Adding the key hash to the join keys forces a separate shuffle for the
    join. Spark can still broadcast a side that is small enough.
    """
    key_hash = xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def shuffled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `skew_join` as a sort-merge join, to avoid broadcasting tables that grow with input."""
    return skew_join(left, right.hint("merge"), keys)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner-join to a lookup table with one row per key, broadcasting hot keys to avoid skew.

    `count_col` is the lookup column holding each key's row count in `rows`, and is dropped from
    the result. A key is hot if its count exceeds the average shuffle partition size, so there are
    fewer hot keys than partitions. Their rows are never shuffled. Both tables are read twice.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ((total_rows,),) = lookup.agg(F.sum(count_col)).collect()
    is_hot = col(count_col) > (total_rows or 0) // num_partitions
    hot, cold = (
        lookup.filter(predicate).drop(count_col) for predicate in (is_hot, ~is_hot)
    )
    cold_rows = rows.join(broadcast(hot.select(*keys)), [*keys], "left_anti")
    return rows.join(broadcast(hot), [*keys]).unionByName(cold_rows.join(cold, [*keys]))


def rows_with_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Semi-join like `skew_join`, with an extra condition on columns unique to either side."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = condition & (xxhash64(*keys) == xxhash64(*key_aliases.values()))
    for key, other_key in key_aliases.items():
        join_condition &= col(key) == col(other_key)
    return rows.join(
        others.withColumnsRenamed(key_aliases), join_condition, "left_semi"
    )


def interval_join(
    events: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    bucket_width: int,
) -> DataFrame:
    """Join each span to the events with the same key between `start` and `end`, inclusive.

    The bounds are in microseconds and computed from the span's columns. Joining on key and time
    bucket distributes hot keys across buckets and avoids comparing spans with distant events.
    Set `bucket_width` close to the typical span duration.
    """
    buckets = sequence(floor_div(start, bucket_width), floor_div(end, bucket_width))
    return (
        skew_join(
            events.withColumn("_bucket", time_bucket(bucket_width)),
            spans.filter(start <= end).withColumn("_bucket", explode(buckets)),
            [*keys, "_bucket"],
        )
        .filter(micros().between(start, end))
        .drop("_bucket")
    )


def filter_nearby_events(
    events: DataFrame, anchors: DataFrame, keys: Sequence[str], margin: int
) -> DataFrame:
    """Keep all events within `margin` of a same-key anchor, and some up to twice as far away."""
    bucket = time_bucket(margin)
    buckets = anchors.select(
        *keys, explode(sequence(bucket - 1, bucket + 1)).alias("_bucket")
    )
    return skew_join(
        events.withColumn("_bucket", bucket),
        buckets.distinct(),
        [*keys, "_bucket"],
        "left_semi",
    ).select(*events.columns)
