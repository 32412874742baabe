"""Aggregations that summarize login events into one row per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, percentile_approx

from sshsift.functions.events import is_failure, is_success, single_element_or_null


def time_span_aggregates() -> list[Column]:
    """Return the `first_seen` and `last_seen` aggregate expressions."""
    return [
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    ]


def status_counts() -> list[Column]:
    """Return the `failures` and `successes` aggregate expressions."""
    return [
        count_if(is_failure()).alias("failures"),
        count_if(is_success()).alias("successes"),
    ]


def approx_quantiles(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregates that estimate the named quantiles from one sketch, with 0.1% rank error."""
    estimates = percentile_approx(value_col, list(quantiles.values()), accuracy=1000)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def roll_up(
    events: DataFrame,
    keys: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Aggregate status counts, time span, hostnames, usernames and any `extra_aggs` per key.

    The name arrays are distinct and sorted. `username` is set only if there is exactly one user.

    DISTINCT makes Spark deduplicate by key and name across the cluster first, so the task that
    builds a key's arrays receives only the values it outputs. `small_groups` skips this
    pre-aggregation.
    """
    template = (
        "sort_array(collect_set({}))"
        if small_groups
        else "sort_array(array_agg(DISTINCT {}))"
    )
    return (
        events.groupBy(*keys)
        .agg(
            *status_counts(),
            *time_span_aggregates(),
            expr(template.format("hostname")).alias("hostnames"),
            expr(template.format("username")).alias("unique_users"),
            *(agg.alias(name) for name, agg in (extra_aggs or {}).items()),
        )
        .withColumn("username", single_element_or_null("unique_users"))
    )
