"""Compare alert volumes across candidate settings profiles."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    lit,
    min_by,
    struct,
    when,
)

from sshsift.detection.catalog import (
    BRUTE_FORCE,
    PASSWORD_SPRAY,
    SUCCESS_AFTER_FAILURES,
    Rule,
    alert_counts,
)
from sshsift.detection.lookback import (
    successes_with_recent_failures,
    filter_keys_with_both_outcomes,
)
from sshsift.functions.events import is_failure
from sshsift.functions.times import MINUTE
from sshsift.operators.joins import skew_join
from sshsift.operators.ordered import HotGroups, find_hot_groups
from sshsift.operators.windows import Trailing, peak_windows
from sshsift.schemas import EVENT_ORDER, IDENTITY_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, SETTING_NAMES


def compare_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count alerts per rule, alerted sources and matched events for each profile.

    Null settings fall back to their defaults. If a profile has a setting below 1, the setting's
    name is reported in `invalid_setting` and the counts are null.

    Scores depend on the window but not on the threshold, so events are scored once per distinct
    window width and each profile's thresholds are applied afterwards.
    """
    first_invalid = coalesce(*(when(col(name) < 1, name) for name in SETTING_NAMES))
    checked_profiles = profiles.fillna(asdict(DEFAULT_SETTINGS)).withColumn(
        "invalid_setting", first_invalid
    )
    is_valid = col("invalid_setting").isNull()
    valid_profiles = checked_profiles.filter(is_valid)

    hot_groups = find_hot_groups(events, ["source_ip"])
    alerts = (
        _peak_alerts(events, valid_profiles, BRUTE_FORCE, hot_groups)
        .unionByName(_peak_alerts(events, valid_profiles, PASSWORD_SPRAY, hot_groups))
        .unionByName(_success_alerts(events, valid_profiles, hot_groups))
    )
    volumes = alerts.groupBy("profile_name").agg(
        *alert_counts(),
        count_distinct("source_ip").alias("alerted_sources"),
        F.sum("event_count").alias("matched_events"),
    )
    return checked_profiles.join(volumes, "profile_name", "left").select(
        "profile_name",
        "invalid_setting",
        *(
            when(is_valid, coalesce(name, lit(0))).alias(name)
            for name in volumes.columns[1:]
        ),
    )


def _get_rule_parameters(
    profiles: DataFrame, rule: Rule
) -> tuple[DataFrame, list[int], int]:
    """Return the rule's per-profile parameters, distinct window widths and minimum threshold."""
    rule_params = profiles.select(
        "profile_name",
        lit(rule.rule_id).alias("rule_id"),
        col(rule.threshold_setting).alias("threshold"),
        (col(rule.window_setting).cast("long") * MINUTE).alias("width"),
    )
    widths, min_threshold = rule_params.agg(
        collect_set("width"), F.min("threshold")
    ).first()
    return rule_params, sorted(widths) or [MINUTE], min_threshold or 1


def _peak_alerts(
    events: DataFrame, profiles: DataFrame, rule: Rule, hot_groups: HotGroups
) -> DataFrame:
    rule_params, widths, min_threshold = _get_rule_parameters(profiles, rule)
    thresholds = {
        Trailing(width, rule.counts_distinct): min_threshold for width in widths
    }
    peaks = peak_windows(
        events.filter(is_failure()), ["source_ip"], thresholds, hot_groups
    )
    return (
        skew_join(
            peaks.withColumn("width", get(_bigint_array(widths), "scoring")),
            rule_params,
            ["width"],
        )
        .filter(col("score") >= col("threshold"))
        .select("profile_name", "rule_id", "source_ip", "event_count")
    )


def _success_alerts(
    events: DataFrame, profiles: DataFrame, hot_groups: HotGroups
) -> DataFrame:
    rule_params, widths, min_threshold = _get_rule_parameters(
        profiles, SUCCESS_AFTER_FAILURES
    )
    candidates = filter_keys_with_both_outcomes(events, IDENTITY_COLUMNS, min_threshold)
    exploded = candidates.withColumn("width", explode(_bigint_array(widths)))
    successes = successes_with_recent_failures(
        exploded, [*IDENTITY_COLUMNS, "width"], col("width"), hot_groups
    )
    return (
        skew_join(successes, rule_params, ["width"])
        .filter(col("recent_failures") >= col("threshold"))
        .groupBy("profile_name", "rule_id", *IDENTITY_COLUMNS)
        .agg((min_by("recent_failures", struct(*EVENT_ORDER)) + 1).alias("event_count"))
        .select("profile_name", "rule_id", "source_ip", "event_count")
    )


def _bigint_array(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")
