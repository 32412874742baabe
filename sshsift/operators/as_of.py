"""As-of and interval joins that avoid generating row pairs.

Probes and facts for each key are sorted into a single timeline, and each probe takes the running
aggregates at its position. The cost is linear in the row count, however many probes and facts share
a key. Both sides must have an `instant` column holding the timestamp in microseconds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from sshsift.operators.ordered import (
    HotGroups,
    RunningAggregate,
    running_sum,
    with_running,
)


def as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add to each probe the running aggregates of its key's facts at or before its `instant`.

    Aggregates are computed from the fact columns, which are null on probe rows. For a
    forward-looking join, negate `instant` on both sides.
    """
    join_cols = [*keys, "instant"]
    payload = [name for name in probes.columns if name not in join_cols]
    timeline = facts.withColumn("_is_probe", lit(False)).unionByName(
        probes.select(
            *join_cols,
            lit(True).alias("_is_probe"),
            *(col(name).alias(f"_probe_{name}") for name in payload),
        ),
        allowMissingColumns=True,
    )
    return (
        with_running(timeline, keys, ["instant", "_is_probe"], columns, hot)
        .filter("_is_probe")
        .select(
            *join_cols,
            *(col(f"_probe_{name}").alias(name) for name in payload),
            *columns,
        )
    )


def span_edges(start: Column, end: Column) -> Column:
    """Generate (instant, step) rows for a closed interval: +1 at `start` and -1 at `end + 1`."""
    return inline(
        array(
            struct(start.alias("instant"), lit(1).alias("step")),
            struct((end + 1).alias("instant"), lit(-1).alias("step")),
        )
    )


def count_covering_spans(
    probes: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    counts: Mapping[str, Column],
    hot: HotGroups | None = None,
) -> DataFrame:
    """For each named condition, count the matching spans that contain the probe's `instant`."""
    flags = (condition.cast("int").alias(name) for name, condition in counts.items())
    boundaries = spans.select(*keys, *flags, span_edges(start, end))
    totals = {name: running_sum(col("step") * col(name)) for name in counts}
    return as_of(probes, boundaries, keys, totals, hot)


def count_within_spans(
    spans: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    name: str,
) -> DataFrame:
    """Count the facts with each span's key between `start` and `end`. Span rows must be distinct."""
    increments = facts.select(*keys, "instant", lit(1).alias("_one"))
    prefix_sums = as_of(
        spans.select("*", span_edges(start - 1, end - 1)),
        increments,
        keys,
        {name: running_sum(col("_one"))},
    )
    return prefix_sums.groupBy(*spans.columns).agg(
        F.sum(-col("step") * col(name)).alias(name)
    )
