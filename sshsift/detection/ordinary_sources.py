"""Rule matching for non-skewed source IPs: a single shuffle followed by window functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from sshsift.detection.catalog import (
    SUCCESS_AFTER_FAILURES,
    Rule,
    common_grouping_keys,
    peak_thresholds,
)
from sshsift.functions.events import is_failure, is_success
from sshsift.functions.times import micros
from sshsift.operators.windows import with_peak_ends
from sshsift.schemas import (
    EVENT_ORDER,
    EVENT_ORDER_TYPE,
    POSITION_COLUMNS,
    POSITION_TYPE,
)
from sshsift.settings import DetectionSettings


def match(
    events: DataFrame,
    settings: DetectionSettings,
    rules: Sequence[Rule],
    scope_keys: Sequence[str],
) -> DataFrame:
    """Return the matched events with rule_id, last_seen, success and first_failure columns."""
    peak_rules = [rule for rule in rules if rule is not SUCCESS_AFTER_FAILURES]
    df = events.repartition(*scope_keys, *common_grouping_keys(rules))

    # End of the matched window for each rule, or null if the row is not eligible for it.
    window_ends: dict[Rule, Column] = {}
    success = lit(None).cast(EVENT_ORDER_TYPE)
    first_failure = lit(None).cast(POSITION_TYPE)
    if SUCCESS_AFTER_FAILURES in rules:
        event_key = struct(*EVENT_ORDER)
        success = col("success")
        df = _with_suspect_success(df, settings, scope_keys).filter(
            is_failure() | (event_key == success)
        )
        window_ends[SUCCESS_AFTER_FAILURES] = when(
            event_key <= success, success["event_time"]
        )
    if peak_rules:
        # Partition by status to exclude the remaining successes from the failure windows.
        partition_keys = [*scope_keys, "source_ip", "status"]
        thresholds = peak_thresholds(peak_rules, settings)
        df = with_peak_ends(
            df,
            partition_keys,
            thresholds,
            first_failure=F.min(struct(*POSITION_COLUMNS)),
        )
        first_failure = col("first_failure")
        for index, rule in enumerate(peak_rules):
            window_ends[rule] = when(is_failure(), col("peak_ends")[index])

    def build_rule_match(rule: Rule, end: Column) -> Column:
        in_window = (micros(end) - micros()).between(0, rule.window(settings))
        return when(
            in_window, struct(lit(rule.rule_id).alias("rule_id"), end.alias("end"))
        )

    rule_matches = array(
        *(build_rule_match(rule, end) for rule, end in window_ends.items())
    )
    is_success_rule = col("rule_id") == SUCCESS_AFTER_FAILURES.rule_id
    return (
        df.select("*", inline(rule_matches).alias("rule_id", "last_seen"))
        .filter(col("rule_id").isNotNull())
        .withColumns(
            {
                "success": when(is_success_rule, success),
                "first_failure": when(~is_success_rule, first_failure),
            }
        )
    )


def _with_suspect_success(
    events: DataFrame, settings: DetectionSettings, scope_keys: Sequence[str]
) -> DataFrame:
    """Add `success`: each identity's first success that meets the failure threshold, or null."""
    rule = SUCCESS_AFTER_FAILURES
    identity_window = Window.partitionBy(*scope_keys, *rule.subject)
    # A threshold of N is met if the Nth previous failure is within the window. Rows are sorted by
    # EVENT_ORDER, so a failure with the same timestamp counts only if it is on an earlier line.
    nth_failure_time = expr(
        f"lag(_failed_at, {min(rule.threshold(settings), 2**31 - 1)}) IGNORE NULLS"
    )
    is_recent = micros() - nth_failure_time.over(
        identity_window.orderBy(*EVENT_ORDER)
    ) <= rule.window(settings)
    return (
        events.withColumn("_failed_at", when(is_failure(), micros()))
        .withColumn("success", when(is_success() & is_recent, struct(*EVENT_ORDER)))
        .withColumn("success", F.min("success").over(identity_window))
    )
