"""Measure the impact of duplicate events and clock drift on alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, timestamp_micros

from sshsift.detection.matching import find_hits
from sshsift.functions.times import micros
from sshsift.health.collection import detect_clock_drift
from sshsift.operators.joins import skew_join
from sshsift.schemas import EVENT_CONTENT_FIELDS, POSITION_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return the source IP and position of each duplicate, excluding the first in input order."""
    position = struct(*POSITION_COLUMNS)
    duplicate_groups = (
        events.groupBy(*EVENT_CONTENT_FIELDS)
        .agg(F.min(position).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = (
        skew_join(
            events,
            materialize(duplicate_groups, "repeated-events"),
            EVENT_CONTENT_FIELDS,
        )
        .filter(position != col("original"))
        .select("source_ip", *POSITION_COLUMNS)
    )
    return materialize(duplicates, "copied-events")


def compare_clock_corrected_alerts(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return alerts whose event count changes after clock drift correction, with both counts.

    Events from a drifting host are shifted by its median delay to align them with the collector's
    clock. A null count means the alert does not fire with that set of timestamps.
    """
    drifting_hosts = detect_clock_drift(events).filter(col("clock_state") != "ok")
    clock_offsets = materialize(
        drifting_hosts.select("hostname", "median_delay_micros"), "clock-shifts"
    )
    # Only source IPs with events on a drifting host can produce different alerts.
    affected_sources = (
        skew_join(events, clock_offsets, ["hostname"], "left_semi")
        .select("source_ip")
        .distinct()
    )
    affected_events = skew_join(
        events.drop("raw"), affected_sources, ["source_ip"], "left_semi"
    )
    logged_events = materialize(
        skew_join(affected_events, clock_offsets, ["hostname"], "left"),
        "affected-events",
    )
    corrected_time = timestamp_micros(
        micros() + coalesce("median_delay_micros", lit(0))
    )

    def count_alert_events(df: DataFrame, output_col: str) -> DataFrame:
        return find_hits(df, settings).select(
            "alert_key", col("event_count").alias(output_col)
        )

    corrected_counts = count_alert_events(
        logged_events.withColumn("event_time", corrected_time), "count_corrected"
    )
    return (
        count_alert_events(logged_events, "count_as_logged")
        .join(corrected_counts, "alert_key", "full")
        .filter(~col("count_as_logged").eqNullSafe(col("count_corrected")))
    )
