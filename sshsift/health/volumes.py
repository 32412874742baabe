"""Exact and sketch-based login volume metrics for dashboards and threshold tuning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from sshsift.detection.catalog import BRUTE_FORCE
from sshsift.functions.events import is_failure, is_success
from sshsift.functions.times import utc_date
from sshsift.operators.networks import with_network
from sshsift.operators.rollup import approx_quantiles
from sshsift.operators.windows import Trailing, peak_windows
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize

# HyperLogLog sketches of 2^14 registers: 16 kB at most, with a standard error of 0.8%.
_HLL_PRECISION = 14
# Size of the frequent-items sketch, and its maximum error as a fraction of the total count.
_TRACKED_NAMES = 10_000
_COUNT_ERROR = 3.5 / _TRACKED_NAMES
# Number of groups used to pre-aggregate the per-task sketches before the final merge.
_MERGE_GROUPS = 256


def activity_rollup(events: DataFrame) -> DataFrame:
    """Compute exact login, distinct source and distinct user counts by host-day, day and total."""
    metrics = {"failures": is_failure()} | {
        f"{method}_successes": is_success() & (col("auth_method") == method)
        for method in ("password", "publickey")
    }
    grain_cols = ["event_date", "hostname"]
    entity_cols = ["is_user", "name"]
    is_source = col("is_user") == 0
    grain = (
        when(col("event_date").isNull(), "total")
        .when(col("hostname").isNull(), "day")
        .otherwise("host_day")
    )
    # Pre-aggregate per source and per user so that the rollup runs on counts, not raw events.
    entity_counts = (
        events.select(
            "*", posexplode(array("source_ip", "username")).alias(*entity_cols)
        )
        .groupBy(
            utc_date().cast("string").alias("event_date"), "hostname", *entity_cols
        )
        .agg(
            *(
                count_if(condition).alias(metric)
                for metric, condition in metrics.items()
            )
        )
        .groupingSets(
            [[*grain_cols, *entity_cols], ["event_date", *entity_cols], entity_cols],
            *grain_cols,
            *entity_cols,
        )
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    return (
        entity_counts.groupBy(grain.alias("grain"), *grain_cols)
        .agg(
            *(F.sum(when(is_source, col(metric))).alias(metric) for metric in metrics),
            count_if(is_source).alias("source_count"),
            count_if(~is_source).alias("user_count"),
        )
        .withColumn("failure_share", col("failures") / sum(map(col, metrics)))
        .fillna("")
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Count failures and build HLL sketches of their source IPs and usernames per UTC date."""
    return (
        events.filter(is_failure())
        .groupBy(utc_date().alias("event_date"))
        .agg(
            count("*").alias("failures"),
            hll_sketch_agg("source_ip", _HLL_PRECISION).alias("sources"),
            hll_sketch_agg("username", _HLL_PRECISION).alias("usernames"),
        )
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum failures and estimate distinct sources and usernames over a date range from sketches."""
    return sketches.filter(col("event_date").between(start_date, end_date)).agg(
        coalesce(F.sum("failures"), lit(0)).alias("failures"),
        hll_sketch_estimate(hll_union_agg("sources")).alias("sources"),
        hll_sketch_estimate(hll_union_agg("usernames")).alias("usernames"),
    )


def estimate_daily_and_weekly_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily distinct counts and the rolling seven-day distinct source count."""
    week_end = date_add("event_date", col("days_on")).alias("event_date")
    weekly_estimates = (
        sketches.withColumn("days_on", explode(sequence(lit(0), lit(6))))
        .groupBy(week_end)
        .agg(hll_sketch_estimate(hll_union_agg("sources")).alias("week_sources"))
    )
    return sketches.select(
        "event_date",
        "failures",
        hll_sketch_estimate("sources").alias("day_sources"),
        hll_sketch_estimate("usernames").alias("day_usernames"),
    ).join(weekly_estimates, "event_date")


def most_guessed_names(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all usernames with at least `min_share` of failures, and possibly some just below.

    Only fixed-size sketches are shuffled, regardless of username cardinality.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError(f"min_share must be above {2 * _COUNT_ERROR}")
    failures = events.filter(is_failure())
    sketches = (
        failures.select(
            "username", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(username, {_TRACKED_NAMES})").alias("sketch")
        )
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_TRACKED_NAMES})"
    total_failures = failures.count()
    frequent_usernames = (
        sketches.agg(
            expr(f"approx_top_k_estimate({merged_sketch}, {_TRACKED_NAMES})").alias(
                "top"
            )
        )
        .select(inline("top").alias("username", "estimated_failures"))
        .filter(
            col("estimated_failures") >= total_failures * (min_share - _COUNT_ERROR)
        )
        .withColumn("total_failures", lit(total_failures).cast("long"))
    )
    # Spark cannot combine an empty set of sketches.
    return frequent_usernames if total_failures else frequent_usernames.limit(0)


def peak_sizes_by_zone(
    events: DataFrame,
    network_ranges: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize the distribution of per-source peak failure counts by network zone."""
    trailing_window = Trailing(BRUTE_FORCE.window(settings))
    peaks = peak_windows(
        events.filter(is_failure()), ["source_ip"], {trailing_window: 1}
    )
    peaks = materialize(peaks.select("source_ip", "event_count"), "peaks")
    meets_threshold = col("event_count") >= BRUTE_FORCE.threshold(settings)
    return (
        with_network(peaks, network_ranges)
        .groupBy("net_zone")
        .agg(
            count("*").alias("source_count"),
            count_if(meets_threshold).alias("alerting_sources"),
            *approx_quantiles("event_count", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )
