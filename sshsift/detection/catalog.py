"""Detection rule definitions: ids, severities and alert text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    when,
)

from sshsift.functions.events import is_failure
from sshsift.functions.times import FOREVER, MINUTE
from sshsift.operators.windows import Trailing
from sshsift.settings import DetectionSettings

# Most urgent first.
SEVERITIES = ("critical", "high", "medium", "low")
# Maximum log lines included in an alert; `detection.alerts.get_full_evidence` returns all of them.
MAX_EVIDENCE_LINES = 10


@dataclass(frozen=True)
class Rule:
    rule_id: str
    title: str
    severity: str
    mitre_techniques: tuple[str, ...]
    # Template that supports {source_ip}, {username}, {failures}, {accounts} and {minutes}.
    description: str
    recommended_actions: tuple[str, ...]
    # The event columns to group by. A run raises one alert per rule and subject.
    subject: tuple[str, ...]
    threshold_setting: str
    window_setting: str
    # The column whose distinct count must reach the threshold. If None, failures are counted.
    counts_distinct: str | None = None

    def threshold(self, settings: DetectionSettings) -> int:
        return min(getattr(settings, self.threshold_setting), 2**63 - 1)

    def window_minutes(self, settings: DetectionSettings) -> int:
        return getattr(settings, self.window_setting)

    def window(self, settings: DetectionSettings) -> int:
        """Return the window duration in microseconds."""
        return min(self.window_minutes(settings) * MINUTE, FOREVER)


# Downstream systems match on ids, titles, severities, ATT&CK techniques and descriptions, so these
# must not change.
BRUTE_FORCE = Rule(
    rule_id="SSH-BF-001",
    title="Repeated SSH authentication failures",
    severity="high",
    mitre_techniques=("T1110", "T1110.001"),
    description="{failures} failed SSH logins from {source_ip} occurred within {minutes} minutes.",
    recommended_actions=(
        "Find out who owns the address and whether it should connect at all.",
        "Look at the accounts it tried and at their logins before and after the burst.",
        "If nobody vouches for the traffic, throttle or block it.",
    ),
    subject=("source_ip",),
    threshold_setting="brute_force_threshold",
    window_setting="brute_force_window_minutes",
)
PASSWORD_SPRAY = Rule(
    rule_id="SSH-PS-002",
    title="Possible SSH password spraying",
    severity="high",
    mitre_techniques=("T1110.003",),
    description=(
        "{source_ip} failed authentication against {accounts} distinct accounts"
        " within {minutes} minutes."
    ),
    recommended_actions=(
        "Rule out sanctioned scans and shared administration hosts.",
        "See whether any of these accounts got in afterwards.",
        "Make sure that second factors and lockouts protect them.",
    ),
    subject=("source_ip",),
    threshold_setting="spray_user_threshold",
    window_setting="spray_window_minutes",
    counts_distinct="username",
)
SUCCESS_AFTER_FAILURES = Rule(
    rule_id="SSH-SAF-003",
    title="Successful SSH login after repeated failures",
    severity="critical",
    mitre_techniques=("T1110", "T1078"),
    description=(
        "User '{username}' successfully authenticated from {source_ip} after {failures} failures"
        " within {minutes} minutes. This is a correlation signal, not proof of compromise."
    ),
    recommended_actions=(
        "Ask the owner of the account whether the login was theirs.",
        "Go through what the session did, above all with raised privileges.",
        "If the owner does not recognize it, end the session and replace the credentials.",
    ),
    subject=("source_ip", "hostname", "username"),
    threshold_setting="success_failure_threshold",
    window_setting="success_window_minutes",
)
RULES = (BRUTE_FORCE, PASSWORD_SPRAY, SUCCESS_AFTER_FAILURES)


def common_grouping_keys(rules: Sequence[Rule]) -> tuple[str, ...]:
    """Return the grouping columns shared by all the given rules."""
    return min((rule.subject for rule in rules), key=len)


def filter_relevant_events(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only failures, unless `rules` includes SUCCESS_AFTER_FAILURES, which needs successes."""
    return events if SUCCESS_AFTER_FAILURES in rules else events.filter(is_failure())


def peak_thresholds(
    rules: Sequence[Rule], settings: DetectionSettings, weight: str | None = None
) -> dict[Trailing, int]:
    """Map the trailing window spec of each peak-window rule to its alert threshold."""
    return {
        Trailing(rule.window(settings), rule.counts_distinct, weight): rule.threshold(
            settings
        )
        for rule in rules
    }


def is_rule(rule: Rule) -> Column:
    return col("rule_id") == rule.rule_id


def per_rule(
    build_expr: Callable[[Rule], Column], rules: Sequence[Rule] = RULES
) -> Column:
    """Return `build_expr(rule)` for the rule matching the row's `rule_id`, or null if none does."""
    return coalesce(*(when(is_rule(rule), build_expr(rule)) for rule in rules))


def alert_key(rules: Sequence[Rule] = RULES) -> Column:
    """Build the alert key from the row's `rule_id` and that rule's subject columns."""
    return per_rule(lambda rule: concat_ws(" ", "rule_id", *rule.subject), rules)


def alert_counts() -> list[Column]:
    """Return the brute_force_alerts, spray_alerts and success_alerts count aggregates."""
    names = ("brute_force_alerts", "spray_alerts", "success_alerts")
    return [count_if(is_rule(rule)).alias(name) for rule, name in zip(RULES, names)]


def rule_severity() -> Column:
    return per_rule(lambda rule: lit(rule.severity))


def severity_order() -> Column:
    """Return a sort key with 'critical' first and null or unknown severities tied for last."""
    rank = array_position(lit(list(SEVERITIES)), col("severity"))
    return when(rank > 0, rank).otherwise(len(SEVERITIES) + 1)
