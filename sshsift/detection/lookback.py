"""Find the failed logins within a lookback window before each successful login.

Events are ordered by time, with ties broken by input position. A range window frame cannot express
that ordering, so events are expanded into a timeline with an extra expiry row for each failure.
The recent failures for a success are those that have occurred but not yet expired at that point
in the timeline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
    when,
    xxhash64,
)

from sshsift.functions.events import is_failure, is_success
from sshsift.functions.times import floor_div, micros, time_bucket
from sshsift.operators.joins import skew_join
from sshsift.operators.ordered import (
    HotGroups,
    find_hot_groups,
    running_sum,
    with_running,
)
from sshsift.schemas import IDENTITY_COLUMNS, POSITION_COLUMNS
from sshsift.sources.scratch import materialize

# Expiry rows sort before events with the same timestamp.
TIMELINE_ORDER = ("instant", "is_event", *POSITION_COLUMNS)
# Number of consecutive failures per bucket when joining successes to failures.
_PAIRING_BUCKET_SIZE = 256


def filter_keys_with_both_outcomes(
    events: DataFrame, keys: Sequence[str], failures: int
) -> DataFrame:
    """Keep events whose key has at least one success and at least `failures` failures.

    Attackers rarely succeed and staff rarely fail, so this leaves few rows to sort. Keys are
    compared by hash; a collision only retains a few extra events.
    """
    hashed_events = events.withColumn("_key", xxhash64(*keys))
    mixed_outcome_keys = (
        hashed_events.groupBy("_key")
        .agg(
            ((count_if(is_failure()) >= failures) & bool_or(is_success())).alias(
                "mixed"
            )
        )
        .filter("mixed")
        .select("_key")
    )
    return skew_join(
        hashed_events,
        materialize(mixed_outcome_keys, "mixed-keys"),
        ["_key"],
        "left_semi",
    ).drop("_key")


def filter_near_suspect_successes(
    events: DataFrame,
    keys: Sequence[str],
    window_micros: int,
    failures: int,
    weight: str | None = None,
) -> DataFrame:
    """Prefilter to successes that may have at least `failures` recent failures, plus those failures.

    With time buckets of `window_micros`, a success's recent failures fall in its own bucket or the
    previous one, so per-bucket counts identify the candidates. If an attacker succeeds after weeks
    of attempts, only the last few minutes need sorting. Other successes in the retained buckets
    may lose some of their failures, but were already below the threshold.
    `weight` names an optional column holding the number of failures each row represents.
    """
    join_keys = ["_key", "_bucket"]
    bucket = col("_bucket")
    bucketed_events = events.withColumns(
        {"_key": xxhash64(*keys), "_bucket": time_bucket(window_micros)}
    )
    affected_buckets = sequence(bucket, bucket + is_failure().cast("int"))
    failure_count = F.sum(when(is_failure(), col(weight) if weight else 1))
    candidate_buckets = (
        bucketed_events.withColumn("_bucket", explode(affected_buckets))
        .groupBy(*join_keys)
        .agg((bool_or(is_success()) & (failure_count >= failures)).alias("is_suspect"))
        .filter("is_suspect")
        .select("_key", explode(array(bucket - 1, bucket)).alias("_bucket"))
    )
    return skew_join(
        bucketed_events,
        materialize(candidate_buckets, "suspect-times"),
        join_keys,
        "left_semi",
    ).drop(*join_keys)


def build_failure_timeline(
    events: DataFrame, columns: Sequence[str], window_micros: Column | int
) -> DataFrame:
    """Build a timeline where `step` is +1 for a failure, -1 for its expiry and 0 for a success."""
    steps = when(is_failure(), lit([1, -1])).otherwise(lit([0]))
    is_event = col("step") >= 0
    return events.withColumn("step", explode(steps)).select(
        *dict.fromkeys([*columns, *POSITION_COLUMNS]),
        when(is_event, micros())
        .otherwise(micros() + window_micros + 1)
        .alias("instant"),
        is_event.alias("is_event"),
        "step",
    )


def successes_with_recent_failures(
    events: DataFrame,
    keys: Sequence[str],
    window_micros: Column | int,
    hot_groups: HotGroups | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return each success's keys, position and time, with the `recent_failures` count for its key.

    `weight` names an optional column holding the number of failures each row represents.
    """
    step = col("step") * col(weight) if weight else col("step")
    running_counts = with_running(
        build_failure_timeline(
            events, [*keys, weight] if weight else keys, window_micros
        ),
        keys,
        TIMELINE_ORDER,
        {"recent_failures": running_sum(step)},
        hot_groups,
    )
    return (
        running_counts.filter(col("step") == 0)
        .withColumn("event_time", timestamp_micros("instant"))
        .drop("instant", "is_event", "step")
    )


def pair_with_preceding_failures(events: DataFrame, window_micros: int) -> DataFrame:
    """Return one row per (success, recent failure) pair with the same host, address and user.

    An identity's failures expire in arrival order, so each success matches a contiguous range of
    failure sequence numbers. Joining on buckets of sequence numbers keeps the cost proportional
    to the output size.
    """
    step = col("step")
    running_counts = with_running(
        build_failure_timeline(
            filter_keys_with_both_outcomes(events, IDENTITY_COLUMNS, 1),
            IDENTITY_COLUMNS,
            window_micros,
        ),
        IDENTITY_COLUMNS,
        TIMELINE_ORDER,
        {"arrived": running_sum(step > 0), "expired": running_sum(step < 0)},
        find_hot_groups(events, IDENTITY_COLUMNS),
    )
    arrived = col("arrived")
    expired = col("expired")
    running_counts = materialize(
        running_counts.filter(col("is_event") & (arrived > expired)), "lookback"
    )
    failures = running_counts.filter(step > 0).select(
        *IDENTITY_COLUMNS,
        floor_div(arrived, _PAIRING_BUCKET_SIZE).alias("run"),
        arrived.alias("number"),
        col("source_file").alias("failure_file"),
        col("line_number").alias("failure_line"),
        col("instant").alias("failure_instant"),
    )
    buckets = sequence(
        floor_div(expired + 1, _PAIRING_BUCKET_SIZE),
        floor_div(arrived, _PAIRING_BUCKET_SIZE),
    )
    successes = running_counts.filter(step == 0).withColumn("run", explode(buckets))
    return (
        skew_join(successes, failures, [*IDENTITY_COLUMNS, "run"])
        .filter(col("number").between(expired + 1, arrived))
        .select(
            col("source_file").alias("success_file"),
            col("line_number").alias("success_line"),
            "failure_file",
            "failure_line",
            *IDENTITY_COLUMNS,
            timestamp_micros("instant").alias("success_time"),
            (col("instant") - col("failure_instant")).alias("gap_micros"),
        )
    )
