"""Rule matching for hot (skewed) source IPs that have too many events for one task.

Alert windows are computed first, on a subset of columns partitioned by time. The few resulting
windows are then joined back to the events, so an IP's events never have to fit in one partition.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, struct

from sshsift.detection.catalog import (
    SUCCESS_AFTER_FAILURES,
    Rule,
    peak_thresholds,
    per_rule,
)
from sshsift.detection.lookback import (
    filter_near_suspect_successes,
    successes_with_recent_failures,
)
from sshsift.functions.events import is_failure
from sshsift.functions.times import micros
from sshsift.operators.joins import interval_join
from sshsift.operators.windows import Trailing, peak_windows_in_slices
from sshsift.schemas import (
    EVENT_ORDER,
    EVENT_ORDER_TYPE,
    IDENTITY_COLUMNS,
    POSITION_COLUMNS,
    POSITION_TYPE,
)
from sshsift.settings import DetectionSettings
from sshsift.sources.scratch import materialize

PeakSearch = Callable[[DataFrame, Sequence[str], Mapping[Trailing, int]], DataFrame]


def match(
    events: DataFrame,
    settings: DetectionSettings,
    rules: Sequence[Rule],
    scope: Sequence[str] = (),
    weight: str | None = None,
    find_peaks: PeakSearch = peak_windows_in_slices,
) -> DataFrame:
    """Return matched events with rule_id, last_seen, success and first_failure columns.

    `weight` names a column holding the number of events each row represents. The default
    `find_peaks` treats every source IP as a hot key.
    """
    if scope:
        # Wrap the scope columns in a struct so joins on them are null-safe.
        events = events.withColumn("_run", struct(*scope))
        scope = ["_run"]
    required_cols = filter(
        None, [*scope, *IDENTITY_COLUMNS, *EVENT_ORDER, "status", weight]
    )
    projected = materialize(events.select(*required_cols), "hot-events")
    peak_rules = [rule for rule in rules if rule is not SUCCESS_AFTER_FAILURES]
    window_dfs = []
    if peak_rules:
        failures = projected.filter(is_failure())
        window_dfs.append(
            _find_peak_windows(
                failures, settings, peak_rules, scope, weight, find_peaks
            )
        )
    if SUCCESS_AFTER_FAILURES in rules:
        window_dfs.append(
            _find_first_suspect_successes(projected, settings, scope, weight)
        )
    windows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), window_dfs
    )
    windows = materialize(windows, "hot-windows")
    return _join_window_events(events, windows, settings, rules, scope).drop("_run")


def _find_peak_windows(
    failures: DataFrame,
    settings: DetectionSettings,
    rules: Sequence[Rule],
    scope: Sequence[str],
    weight: str | None,
    find_peaks: PeakSearch,
) -> DataFrame:
    source_keys = [*scope, "source_ip"]
    first_failures = failures.groupBy(*source_keys).agg(
        F.min(struct(*POSITION_COLUMNS)).alias("first_failure")
    )
    return (
        find_peaks(failures, source_keys, peak_thresholds(rules, settings, weight))
        .join(first_failures, source_keys)
        .select(
            *source_keys,
            get(lit([rule.rule_id for rule in rules]), "scoring").alias("rule_id"),
            col("window_end").alias("last_seen"),
            lit(None).cast(EVENT_ORDER_TYPE).alias("success"),
            "first_failure",
        )
    )


def _find_first_suspect_successes(
    events: DataFrame,
    settings: DetectionSettings,
    scope: Sequence[str],
    weight: str | None,
) -> DataFrame:
    rule = SUCCESS_AFTER_FAILURES
    subject_keys = [*scope, *rule.subject]
    threshold = rule.threshold(settings)
    window_micros = rule.window(settings)
    candidates = filter_near_suspect_successes(
        events, subject_keys, window_micros, threshold, weight
    )
    candidates = materialize(candidates, "suspect-events")
    return (
        successes_with_recent_failures(
            candidates, subject_keys, window_micros, weight=weight
        )
        .filter(col("recent_failures") >= threshold)
        .groupBy(*subject_keys)
        .agg(
            lit(rule.rule_id).alias("rule_id"),
            F.min("event_time").alias("last_seen"),
            F.min(struct(*EVENT_ORDER)).alias("success"),
            lit(None).cast(POSITION_TYPE).alias("first_failure"),
        )
    )


def _join_window_events(
    events: DataFrame,
    windows: DataFrame,
    settings: DetectionSettings,
    rules: Sequence[Rule],
    scope: Sequence[str],
) -> DataFrame:
    """Return the matching events in every rule's windows, using one scan and one join."""
    subjects = dict.fromkeys(rule.subject for rule in rules)
    event_subject = explode(array(*(array(*subject) for subject in subjects)))
    window_subject = per_rule(lambda rule: array(*rule.subject), rules).alias(
        "_subject"
    )
    window_end = micros("last_seen")
    window_events = interval_join(
        events.withColumn("_subject", event_subject),
        windows.select(
            *scope, window_subject, "rule_id", "last_seen", "success", "first_failure"
        ),
        [*scope, "_subject"],
        window_end - per_rule(lambda rule: lit(rule.window(settings)), rules),
        window_end,
        max(rule.window(settings) for rule in rules),
    )
    event_order = struct(*EVENT_ORDER)
    success_order = col("success")
    is_matching_failure = is_failure() & (
        success_order.isNull() | (event_order < success_order)
    )
    return window_events.filter(
        is_matching_failure | (event_order == success_order)
    ).drop("_subject")
