"""Analytics for distributed and low-and-slow guessing, brute force and account enumeration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
    when,
)

from sshsift.detection.catalog import BRUTE_FORCE, peak_thresholds
from sshsift.functions.events import is_failure
from sshsift.functions.log_syntax import INVALID_USER_MARKER
from sshsift.functions.times import MINUTE, WEEK, micros, utc_date
from sshsift.operators.joins import interval_join, skew_join
from sshsift.operators.networks import with_subnet
from sshsift.operators.rollup import time_span_aggregates
from sshsift.operators.windows import (
    Trailing,
    peak_windows,
    spells,
    trailing_counts,
    events_in_windows,
)
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize


def get_unalerted_failures(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return failures from source IPs that never trigger the brute-force rule."""
    failures = events.filter(is_failure())
    keys = ["source_ip"]
    alerted_sources = peak_windows(
        failures, keys, peak_thresholds([BRUTE_FORCE], settings)
    )
    alerted_sources = materialize(alerted_sources.select(*keys), "alerted-sources")
    return skew_join(failures, alerted_sources, keys, "left_anti")


def find_distributed_attacks(
    events: DataFrame, min_sources: int = 5, width: int = 10 * MINUTE
) -> DataFrame:
    """Find accounts attacked by many unalerted source IPs at once, each with its peak window."""
    return _summarize_peaks(
        get_unalerted_failures(events),
        ["username"],
        Trailing(width, distinct="source_ip"),
        min_sources,
        {"source_count": "source_ip", "host_count": "hostname"},
    )


def find_subnet_attacks(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find subnets whose unalerted source IPs collectively reach the brute-force threshold."""
    failures = get_unalerted_failures(events, settings).select(
        "source_ip", "event_time"
    )
    return _summarize_peaks(
        materialize(with_subnet(failures), "subnet-failures"),
        ["subnet"],
        Trailing(BRUTE_FORCE.window(settings)),
        BRUTE_FORCE.threshold(settings),
        {"source_count": "source_ip"},
    )


def find_slow_attacks(
    events: DataFrame, min_failures: int = 20, width: int = WEEK
) -> DataFrame:
    """Find unalerted source IPs that accumulate failures over days, each with its peak window."""
    distinct_counts = {
        "user_count": "username",
        "host_count": "hostname",
        "active_days": utc_date(),
    }
    failures = get_unalerted_failures(events)
    return _summarize_peaks(
        failures, ["source_ip"], Trailing(width), min_failures, distinct_counts
    )


def find_brute_force_episodes(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find every interval in which a source IP was at or above the brute-force threshold.

    Windows that reach the threshold and share a failure are merged into one episode. Each window
    ends on a failure, so two share a failure if and only if their ends are at most one width apart.
    """
    width = BRUTE_FORCE.window(settings)
    keys = ["source_ip"]
    failures = events.filter(is_failure())
    window_ends = (
        trailing_counts(failures, keys, {"peak_count": Trailing(width)})
        .filter(col("peak_count") >= BRUTE_FORCE.threshold(settings))
        .withColumns(dict.fromkeys(("first_seen", "last_seen"), col("event_time")))
    )
    episodes = spells(window_ends, keys, width, {"peak_count": F.max("peak_count")})
    episodes = episodes.withColumnsRenamed(
        {"first_seen": "first_end", "last_seen": "last_end"}
    )
    start = micros("first_end") - width
    end = micros("last_end")
    return (
        interval_join(
            failures, materialize(episodes, "episodes"), keys, start, end, width
        )
        .groupBy("source_ip", "first_end")
        .agg(
            *time_span_aggregates(),
            count("*").alias("event_count"),
            F.max("peak_count").alias("peak_count"),
            count_distinct("username").alias("user_count"),
        )
        .drop("first_end")
    )


def find_brute_force_per_host(
    events: DataFrame,
    host_assets: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    jump_host_threshold: int = 10,
    exposed_host_threshold: int = 3,
) -> DataFrame:
    """Detect brute force per host and source IP, with thresholds by host role and exposure."""
    default_threshold = BRUTE_FORCE.threshold(settings)
    width = BRUTE_FORCE.window(settings)
    keys = ["hostname", "source_ip"]
    threshold = (
        when(col("host_role") == "jump", jump_host_threshold)
        .when(col("internet_facing"), exposed_host_threshold)
        .otherwise(default_threshold)
    )
    failures = events.filter(is_failure())
    min_threshold = min(default_threshold, jump_host_threshold, exposed_host_threshold)
    peaks = peak_windows(failures, keys, {Trailing(width): min_threshold})
    alerting_peaks = (
        skew_join(peaks, host_assets, ["hostname"], "left")
        .filter(col("score") >= threshold)
        .select(*keys, threshold.alias("threshold"), "window_end")
    )
    return (
        events_in_windows(failures, materialize(alerting_peaks, "peaks"), keys, width)
        .groupBy(*keys, "threshold")
        .agg(count("*").alias("event_count"), *time_span_aggregates())
    )


def find_account_enumerators(
    events: DataFrame, min_invalid_usernames: int = 4
) -> DataFrame:
    """Find source IPs that try many invalid usernames, and list the valid accounts they tried."""
    username_counts = (
        events.filter(is_failure())
        .groupBy("source_ip", "username")
        .agg(
            count("*").alias("failures"),
            count_if(col("raw").contains(INVALID_USER_MARKER)).alias("marked"),
        )
    )
    valid_username = when(col("failures") > col("marked"), col("username"))
    return (
        username_counts.groupBy("source_ip")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("marked").alias("invalid_failures"),
            count_if(col("marked") > 0).alias("invalid_names"),
            sort_array(collect_list(valid_username)).alias("real_accounts"),
        )
        .filter(col("invalid_names") >= min_invalid_usernames)
    )


def _summarize_peaks(
    failures: DataFrame,
    keys: Sequence[str],
    trailing_window: Trailing,
    threshold: int,
    distinct_counts: dict[str, Column | str],
) -> DataFrame:
    """Aggregate the failures in the peak window of each key that reaches the threshold."""
    peaks = peak_windows(failures, keys, {trailing_window: threshold})
    peaks = materialize(peaks.select(*keys, "window_end"), "peaks")
    return (
        events_in_windows(failures, peaks, keys, trailing_window.width)
        .groupBy(*keys)
        .agg(
            count("*").alias("event_count"),
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_counts.items()
            ),
            *time_span_aggregates(),
        )
    )
