"""Aggregate matched events into alerts with evidence and recommended actions, ranked for triage."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from sshsift.detection.catalog import (
    MAX_EVIDENCE_LINES,
    PASSWORD_SPRAY,
    RULES,
    Rule,
    is_rule,
    per_rule,
    rule_severity,
    severity_order,
)
from sshsift.detection.matching import ALERT_KEY_COLUMNS, find_matches
from sshsift.operators.ordered import HotGroups, top_n_per_key, with_row_number
from sshsift.operators.rollup import roll_up
from sshsift.schemas import ALERT_FIELDS, EVENT_ORDER, POSITION_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize

_POSITION_COLUMN = "evidence_position"
_TIE_BREAKERS = ("first_seen", "rule_id", "success", "first_failure")


def detect(
    events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Run all rules and return the output of `build_alerts` with a per-run `alert_rank`."""
    alerts = materialize(build_alerts(events, settings, scope=scope), "alerts")
    if not scope:
        # Storing ranks with the alerts avoids a join when they are counted, measured or written.
        return with_row_number(alerts, scope, triage_order(), "alert_rank")
    rank_input = alerts.select(*scope, "alert_key", "severity", *_TIE_BREAKERS)
    ranked = with_row_number(rank_input, scope, triage_order(), "alert_rank")
    return _join_alert_column(alerts, ranked, "alert_rank", scope)


def triage_order() -> list[Column | str]:
    """Return the triage sort keys: severity, first_seen and rule, then input order for ties."""
    return [severity_order(), *_TIE_BREAKERS]


def build_alerts(
    events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per alert with its scope columns, `alert_key` and the alert fields.

    Also includes `success` and `first_failure` for ranking, and `first_offset` and `last_offset` so
    reports can print first_seen and last_seen in the UTC offsets they were logged with.
    """
    alert_keys = [*scope, *ALERT_KEY_COLUMNS]
    position = col(_POSITION_COLUMN)

    def summarize(matches: DataFrame, hot: HotGroups) -> DataFrame:
        if hot.hashes:
            return _summarize_hot(materialize(matches, "hot-matches"), scope, hot)
        evidence_line = when(position <= MAX_EVIDENCE_LINES, struct(position, "raw"))
        aggregates = {
            "evidence": _collect_sorted_lines(evidence_line),
            **_auxiliary_aggregates(position),
        }
        return _summarize(
            _with_positions(matches, alert_keys, hot), alert_keys, aggregates, hot
        )

    text_fields = per_rule(lambda rule: _rule_text_fields(rule, settings), rules)
    return (
        find_matches(events, settings, rules, scope, then=summarize)
        .select("*", inline(array(text_fields)))
        .select(*scope, "alert_key", *ALERT_FIELDS, *_auxiliary_aggregates(position))
    )


def outline_alerts(
    events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return alerts without text fields or evidence, for jobs that do not need raw log lines."""

    def summarize(matches: DataFrame, hot: HotGroups) -> DataFrame:
        return _summarize(
            matches, ALERT_KEY_COLUMNS, {"success": F.max("success")}, hot
        )

    return find_matches(events, settings, rules, then=summarize)


def get_full_evidence(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all log lines for each alert, numbered in event order, with their source position."""
    lines = find_matches(
        events,
        settings,
        then=lambda matches, hot: _with_positions(matches, ALERT_KEY_COLUMNS, hot),
    )
    return lines.select(
        "alert_key",
        _POSITION_COLUMN,
        *POSITION_COLUMNS,
        "event_time",
        "raw",
        (col(_POSITION_COLUMN) <= MAX_EVIDENCE_LINES).alias("shown_in_alert"),
    )


def _with_positions(
    matches: DataFrame, alert_keys: Sequence[str], hot: HotGroups
) -> DataFrame:
    if hot.hashes:
        # An alert covers only one window of a hot IP's events, so it is often not a hot key itself.
        return with_row_number(
            materialize(matches, "hot-matches"),
            alert_keys,
            EVENT_ORDER,
            _POSITION_COLUMN,
        )
    return with_row_number(matches, alert_keys, EVENT_ORDER, _POSITION_COLUMN, hot)


def _summarize(
    matches: DataFrame,
    alert_keys: Sequence[str],
    aggregates: dict[str, Column],
    hot: HotGroups,
) -> DataFrame:
    return roll_up(
        matches, alert_keys, aggregates, small_groups=not hot.hashes
    ).withColumns(
        {
            "severity": rule_severity(),
            "event_count": col("failures") + col("successes"),
            "username": when(~is_rule(PASSWORD_SPRAY), col("username")),
        }
    )


def _summarize_hot(
    matches: DataFrame, scope: Sequence[str], hot: HotGroups
) -> DataFrame:
    """Aggregate hot keys without row numbering. Each task emits only candidate evidence lines."""
    alert_keys = [*scope, *ALERT_KEY_COLUMNS]
    evidence = (
        top_n_per_key(matches, alert_keys, EVENT_ORDER, MAX_EVIDENCE_LINES)
        .groupBy(*alert_keys)
        .agg(_collect_sorted_lines(struct(*EVENT_ORDER, "raw")).alias("evidence"))
    )
    summaries = _summarize(
        matches, alert_keys, _auxiliary_aggregates(struct(*EVENT_ORDER)), hot
    )
    return _join_alert_column(summaries, evidence, "evidence", scope)


def _auxiliary_aggregates(event_order: Column) -> dict[str, Column]:
    return {
        "success": F.max("success"),
        "first_failure": F.max("first_failure"),
        "first_offset": min_by("utc_offset_minutes", event_order),
        "last_offset": max_by("utc_offset_minutes", event_order),
    }


def _collect_sorted_lines(evidence_line: Column) -> Column:
    return sort_array(collect_list(evidence_line))["raw"]


def _join_alert_column(
    alerts: DataFrame, lookup: DataFrame, column: str, scope: Sequence[str]
) -> DataFrame:
    """Add `column` from a lookup table that has one row per alert."""
    # Wrap the keys in a struct so the join is null-safe on the scope columns.
    join_key = struct(*scope, "alert_key").alias("_alert")
    return (
        alerts.select("*", join_key)
        .join(lookup.select(join_key, column), "_alert")
        .drop("_alert")
    )


def _rule_text_fields(rule: Rule, settings: DetectionSettings) -> Column:
    template_values = {
        "accounts": size("unique_users"),
        "minutes": lit(str(rule.window_minutes(settings))),
    }
    description = []
    for text, field, _, _ in Formatter().parse(rule.description):
        description += (
            [lit(text), template_values.get(field, field)] if field else [lit(text)]
        )
    return struct(
        lit(rule.title).alias("title"),
        lit(list(rule.mitre_techniques)).alias("mitre_techniques"),
        concat(*description).alias("description"),
        lit(list(rule.recommended_actions)).alias("recommended_actions"),
    )
