"""Checks for log loss, clock drift and forwarding delay, which can all cause missed detections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, when

from sshsift.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_div,
    micros,
    time_bucket,
    utc_date,
)
from sshsift.operators.ordered import lower_median, running_max, with_running
from sshsift.operators.rollup import approx_quantiles, time_span_aggregates
from sshsift.schemas import POSITION_COLUMNS


def find_logging_gaps(events: DataFrame, gap_threshold: int = DAY) -> DataFrame:
    """Find per-host gaps longer than `gap_threshold`. Open gaps run to the table's latest event.

    Such a gap cannot fit inside a time bucket of width `gap_threshold`, so only the first and last
    event of each bucket need to be compared.
    """
    buckets = events.groupBy(
        "hostname", time_bucket(gap_threshold).alias("bucket")
    ).agg(*time_span_aggregates(), count("*").alias("events"))
    host_window = Window.partitionBy("hostname")
    candidate_gaps = buckets.select(
        "hostname",
        col("last_seen").alias("silent_from"),
        lead("first_seen").over(host_window.orderBy("bucket")).alias("silent_until"),
        F.sum("events").over(host_window).alias("host_events"),
    )
    max_event_time = events.agg(F.max(micros())).scalar()
    gap = coalesce(micros("silent_until"), max_event_time) - micros("silent_from")
    return (
        candidate_gaps.withColumn("gap", gap)
        .filter(col("gap") > gap_threshold)
        .select(
            "hostname",
            "silent_from",
            "silent_until",
            floor_div(col("gap"), SECOND).alias("gap_seconds"),
            "host_events",
        )
    )


def detect_clock_drift(events: DataFrame, tolerance: int = MINUTE) -> DataFrame:
    """Classify each host's clock using the delay between event time and arrival time.

    A clock is ahead if the median delay is below `-tolerance`. Slow forwarding resembles a clock
    that is behind, so that state requires even the minimum delay to exceed `tolerance`.
    """
    delays = _with_delay(events)
    delay_stats = delays.groupBy("hostname").agg(
        count("*").alias("measured"),
        F.min("delay").alias("min_delay_micros"),
        F.max("delay").alias("max_delay_micros"),
    )
    medians = lower_median(delays, ["hostname"], "delay", "median_delay_micros")
    clock_state = (
        when(col("median_delay_micros") < -tolerance, "ahead")
        .when(col("min_delay_micros") > tolerance, "behind")
        .otherwise("ok")
    )
    return delay_stats.join(medians, "hostname").select(
        "hostname",
        "measured",
        "min_delay_micros",
        "median_delay_micros",
        "max_delay_micros",
        clock_state.alias("clock_state"),
    )


def find_late_arrivals(
    events: DataFrame, allowed_lateness: int = 10 * MINUTE
) -> DataFrame:
    """Find events that arrived out of order for their host by more than `allowed_lateness`."""
    received_events = events.filter(col("received_at").isNotNull())
    # Break ties by event time so that events received together do not mark each other as late.
    with_max_time = with_running(
        received_events.select(
            *POSITION_COLUMNS, "hostname", "event_time", "received_at"
        ),
        ["hostname"],
        ["received_at", "event_time"],
        {"newest_seen": running_max(col("event_time"))},
    )
    lateness = micros("newest_seen") - micros()
    return (
        with_max_time.filter(lateness > allowed_lateness)
        .withColumn("late_seconds", floor_div(lateness, SECOND))
        .drop("received_at")
    )


def daily_delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate forwarding delay percentiles per UTC arrival date."""
    percentiles = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    return (
        _with_delay(events)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(count("*").alias("measured"), *approx_quantiles("delay", percentiles))
    )


def _with_delay(events: DataFrame) -> DataFrame:
    received_events = events.filter(col("received_at").isNotNull())
    return received_events.withColumn("delay", micros("received_at") - micros())
