"""Match login events against the detection rules.

All three rules are evaluated per source IP. Non-skewed IPs are matched with a single shuffle and
no join (`ordinary_sources`). The few hot IPs with too many events for one task are distributed
across the cluster instead (`hot_sources`). Both paths produce the same rows.

`scope` names event columns, such as a date or a file, that partition the input into independent
runs. All runs still execute as one Spark job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sshsift.detection import hot_sources, ordinary_sources
from sshsift.detection.catalog import (
    RULES,
    SUCCESS_AFTER_FAILURES,
    Rule,
    alert_key,
    common_grouping_keys,
    filter_relevant_events,
)
from sshsift.functions.events import is_success
from sshsift.operators.ordered import NO_HOT_GROUPS, HotGroups, find_hot_groups
from sshsift.operators.rollup import time_span_aggregates
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings

# The columns that identify an alert. `alert_key` determines the other two, but including them lets
# Spark reuse the existing partitioning and avoid a shuffle.
ALERT_KEY_COLUMNS = ("source_ip", "rule_id", "alert_key")


def find_matches(
    events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = RULES,
    scope: Sequence[str] = (),
    then: Callable[
        [DataFrame, HotGroups], DataFrame
    ] = lambda matches, hot_groups: matches,
) -> DataFrame:
    """Return one row per alert and matched event. No rule suppresses another.

    Adds the alert's `alert_key`, `rule_id` and `last_seen` to the event columns, plus two ranking
    tie-breakers: `success`, the time and position of the successful login if the alert has one, and
    otherwise `first_failure`, the position of the source IP's first failure.

    `then` is called separately on the matches for ordinary and hot IPs, along with their hot
    groups, so it can reuse the partitioning from the ordinary path's single shuffle.
    """
    events = filter_relevant_events(events, rules)
    hot_groups = find_hot_groups(events, [*scope, *common_grouping_keys(rules)])
    key = alert_key(rules)
    columns = [
        key.alias("alert_key"),
        "rule_id",
        "last_seen",
        "success",
        "first_failure",
    ]
    columns += events.columns

    ordinary_matches = ordinary_sources.match(
        hot_groups.exclude(events), settings, rules, scope
    )
    result = then(ordinary_matches.select(*columns), NO_HOT_GROUPS)
    if hot_groups.hashes:
        hot_matches = hot_sources.match(
            hot_groups.select(events), settings, rules, scope
        )
        result = result.unionByName(then(hot_matches.select(*columns), hot_groups))
    return result


def find_hits(
    events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return one row per alert, omitting the array and text columns that many jobs do not need."""
    return find_matches(
        events,
        settings,
        rules,
        then=lambda matches, hot_groups: aggregate_matches_to_hits(matches),
    )


def suspect_logins(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the successful logins that trigger success-after-failures alerts."""
    return find_matches(events, settings, [SUCCESS_AFTER_FAILURES]).filter(is_success())


def aggregate_matches_to_hits(matches: DataFrame) -> DataFrame:
    """Aggregate matches to one row per alert. Only success alerts set `hostname` and `username`."""
    return matches.groupBy(*ALERT_KEY_COLUMNS).agg(
        *time_span_aggregates(),
        count("*").alias("event_count"),
        F.max(when(is_success(), col("hostname"))).alias("hostname"),
        F.max(when(is_success(), col("username"))).alias("username"),
        F.max("success").alias("success"),
        F.max("first_failure").alias("first_failure"),
    )
