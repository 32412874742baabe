"""Jobs that monitor log collection and login volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sshsift.health import collection, distortion, volumes
from sshsift.sources.scratch import new_folder
from sshsift.sources.tables import read_table, read_tables, write_table
from sshsift.triage.listings import evaluate_suppressions


def log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-host logging gaps longer than a day, where log loss may hide an attack."""
    return collection.find_logging_gaps(read_table(spark, data_dir, "auth_events"))


def host_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with clock drift, which shifts their events out of detection windows."""
    return collection.detect_clock_drift(read_table(spark, data_dir, "auth_events"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events arriving well after newer ones from their host, to tune streaming watermarks."""
    return collection.find_late_arrivals(read_table(spark, data_dir, "auth_events"))


def forwarding_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily forwarding delay percentiles to measure the freshness of detection input."""
    return collection.daily_delay_quantiles(read_table(spark, data_dir, "auth_events"))


def alerts_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alerts disappear or change after deduplicating events forwarded twice."""
    events = read_table(spark, data_dir, "auth_events")
    return evaluate_suppressions(
        events, distortion.find_duplicate_events(events)
    ).select(
        "alert_key", col("event_count").alias("count_before"), "count_after", "outcome"
    )


def clock_corrected_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alerts appear, disappear or change size after correcting host clock drift."""
    return distortion.compare_clock_corrected_alerts(
        read_table(spark, data_dir, "auth_events")
    )


def auth_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily login volumes per host, with daily and fleet-wide totals."""
    return volumes.activity_rollup(read_table(spark, data_dir, "auth_events"))


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct attackers per day and week."""
    sketches = volumes.build_daily_sketches(read_table(spark, data_dir, "auth_events"))
    path = f"{output or new_folder(spark, 'volumes')}/daily_sketches"
    return volumes.estimate_daily_and_weekly_distinct(write_table(sketches, path))


def frequent_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently guessed usernames, with approximate counts."""
    return volumes.most_guessed_names(read_table(spark, data_dir, "auth_events"))


def peak_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of peak failure counts per network zone for threshold tuning."""
    events, ranges = read_tables(spark, data_dir, "auth_events", "network_ranges")
    return volumes.peak_sizes_by_zone(events, ranges)
