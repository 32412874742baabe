"""Detect deviations from historical baselines and periodic activity that suggests automation."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    timestamp_micros,
    unix_date,
    when,
)

from sshsift.functions.events import is_failure, is_success
from sshsift.functions.times import HOUR, SECOND, micros, time_bucket, utc_date
from sshsift.operators.joins import skew_join
from sshsift.operators.networks import longest_prefix_match
from sshsift.operators.ordered import (
    find_hot_groups,
    lower_median,
    previous_non_null,
    with_running,
)
from sshsift.operators.rollup import time_span_aggregates
from sshsift.schemas import IDENTITY_COLUMNS
from sshsift.sources.scratch import materialize


def find_failure_spikes(
    events: DataFrame,
    evaluation_start: datetime,
    baseline_hours: int = 168,
    num_stddevs: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Find UTC hours where a host's failure count has a rolling z-score above `num_stddevs`.

    Hours without failures count as 0, so the mean and standard deviation can be derived from two
    sums over non-empty hours. The comparison uses integer arithmetic to be exact at the boundary.
    """
    hourly_counts = (
        events.filter(is_failure())
        .groupBy("hostname", time_bucket(HOUR).alias("hour"))
        .agg(count("*").alias("failures"))
    )
    baseline_window = (
        Window.partitionBy("hostname").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    failure_count = col("failures").cast("decimal(14, 0)")
    rolling_sums = hourly_counts.withColumns(
        {
            "hour_start": timestamp_micros(col("hour") * HOUR),
            "total": coalesce(F.sum(failure_count).over(baseline_window), lit(0)),
            "squares": coalesce(
                F.sum(failure_count * failure_count).over(baseline_window), lit(0)
            ),
        }
    )
    # Scale the excess over the mean by baseline_hours, and the variance by its square.
    scaled_excess = failure_count * baseline_hours - col("total")
    scaled_variance = col("squares") * baseline_hours - col("total") * col("total")
    return (
        rolling_sums.filter(
            (col("hour_start") >= evaluation_start) & (col("failures") >= min_failures)
        )
        .filter(
            (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * num_stddevs**2)
        )
        .select(
            "hostname",
            "hour_start",
            "failures",
            (col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
        )
    )


def admin_subnet_activity(
    events: DataFrame, network_ranges: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Count distinct accounts per jump subnet and UTC date, and compare with a rolling baseline."""
    jump_matches = longest_prefix_match(events, network_ranges).filter(
        col("net_zone") == "jump"
    )
    jump_sources = materialize(jump_matches.select("source_ip", "cidr"), "jump-sources")
    daily_counts = (
        skew_join(events, jump_sources, ["source_ip"])
        .groupBy("cidr", utc_date().alias("event_date"), "username")
        .agg(bool_or(is_failure()).alias("failed"))
        .groupBy("cidr", "event_date")
        .agg(count("*").alias("accounts"), count_if("failed").alias("failed_accounts"))
    )
    subnet_window = Window.partitionBy("cidr").orderBy(unix_date("event_date"))
    baseline_window = subnet_window.rangeBetween(-baseline_days, -1)
    is_above_baseline = coalesce(col("accounts") > col("baseline_max"), lit(False))
    return daily_counts.withColumns(
        {
            "baseline_mean": avg("accounts").over(baseline_window),
            "baseline_max": F.max("accounts").over(baseline_window),
        }
    ).withColumn("above_baseline", is_above_baseline)


def find_periodic_failures(
    events: DataFrame, min_attempts: int = 20, min_period: int = 30 * SECOND
) -> DataFrame:
    """Find identities that fail at regular intervals, such as automation with an expired password.

    The period is the median gap between distinct failure timestamps. At least 90% of the gaps must
    be within 10% of the period.
    """
    candidate_identities = materialize(
        events.groupBy(*IDENTITY_COLUMNS)
        .agg(
            count_if(is_failure()).alias("failures"),
            F.max(when(is_success(), col("event_time"))).alias("last_success"),
        )
        .filter(col("failures") >= min_attempts),
        "persistent-identities",
    )
    failure_times = (
        skew_join(events.filter(is_failure()), candidate_identities, IDENTITY_COLUMNS)
        .select(*IDENTITY_COLUMNS, "event_time", "last_success")
        .distinct()
    )
    hot_groups = find_hot_groups(events, IDENTITY_COLUMNS)
    gaps = with_running(
        failure_times,
        IDENTITY_COLUMNS,
        ["event_time"],
        {"before": previous_non_null(micros())},
        hot_groups,
    )
    gaps = materialize(gaps.withColumn("gap", micros() - col("before")), "gaps")

    period = col("period_micros")
    periods = lower_median(
        gaps, IDENTITY_COLUMNS, "gap", "period_micros", hot_groups
    ).filter(period >= min_period)
    attempts = col("attempts")
    has_recovered = F.max("last_success") > F.max("event_time")
    return (
        skew_join(gaps, periods, IDENTITY_COLUMNS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            count("*").alias("attempts"),
            F.max(period).alias("period_micros"),
            count_if(F.abs(col("gap") - period) * 10 <= period).alias("steady_gaps"),
            *time_span_aggregates(),
            coalesce(has_recovered, lit(False)).alias("recovered"),
        )
        .filter(
            (attempts >= min_attempts) & (col("steady_gaps") * 10 >= (attempts - 1) * 9)
        )
    )
