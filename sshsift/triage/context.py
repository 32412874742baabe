"""Enrich alerts with asset inventory, account history and identity events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from sshsift.detection.catalog import (
    BRUTE_FORCE,
    PASSWORD_SPRAY,
    RULES,
    SUCCESS_AFTER_FAILURES,
    Rule,
    rule_severity,
)
from sshsift.detection.lookback import (
    successes_with_recent_failures,
    filter_keys_with_both_outcomes,
)
from sshsift.detection.matching import ALERT_KEY_COLUMNS, find_matches, suspect_logins
from sshsift.functions.events import is_success
from sshsift.functions.times import DAY, MINUTE, micros
from sshsift.operators.as_of import as_of, count_covering_spans, count_within_spans
from sshsift.operators.joins import skew_join
from sshsift.operators.ordered import running_max, running_min
from sshsift.schemas import EVENT_ORDER, IDENTITY_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize

HIGHEST_CRITICALITY = 4
# An MFA approval matches a login if it occurs within this interval before or after it.
MFA_TOLERANCE = 2 * MINUTE
ACCOUNT_FIELDS = ("account_kind", "privileged", "account_state")


def alert_targets(
    events: DataFrame,
    target_col: str,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return one row per alert and distinct hostname or username, without collecting arrays."""
    return (
        find_matches(events, settings, rules)
        .select(*ALERT_KEY_COLUMNS, "last_seen", target_col)
        .distinct()
    )


def prioritize_alerts_by_asset(
    events: DataFrame,
    host_assets: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize each alert's hosts, escalating to critical if any has the highest criticality."""
    hosts = alert_targets(events, "hostname", settings)
    criticality = col("criticality")
    most_critical_first = when(
        criticality.isNotNull(), struct(-criticality, "hostname")
    )
    is_critical = col("max_criticality") >= HIGHEST_CRITICALITY
    return (
        skew_join(
            hosts, host_assets.withColumn("listed", lit(True)), ["hostname"], "left"
        )
        .groupBy("alert_key", rule_severity().alias("severity"))
        .agg(
            count("*").alias("host_count"),
            count_if(col("listed").isNull()).alias("unlisted_hosts"),
            count_if("internet_facing").alias("exposed_hosts"),
            F.max(criticality).alias("max_criticality"),
            min_by("hostname", most_critical_first).alias("top_host"),
        )
        .withColumn(
            "adjusted_severity",
            when(is_critical, "critical").otherwise(col("severity")),
        )
    )


def with_account_state(
    df: DataFrame, account_history: DataFrame, time_col: str
) -> DataFrame:
    """Add `in_directory` and the account's attributes as of `time_col`."""
    changes = account_history.select(
        "username",
        micros("valid_from").alias("instant"),
        struct("valid_from", "change_id", *ACCOUNT_FIELDS).alias("change"),
    )
    probes = df.withColumn("instant", micros(time_col))
    return as_of(
        probes, changes, ["username"], {"entry": running_max(col("change"))}
    ).select(
        *df.columns,
        col("entry").isNotNull().alias("in_directory"),
        *(f"entry.{name}" for name in ACCOUNT_FIELDS),
    )


def targeted_accounts(
    events: DataFrame,
    account_history: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each alert's accounts with their state as of `last_seen` and a `needs_review` flag."""
    targets = alert_targets(events, "username", settings)
    targets = materialize(
        targets.select("alert_key", "username", "last_seen"), "targets"
    )
    is_sensitive = (
        col("privileged")
        | col("account_kind").isin("shared", "service")
        | col("account_state").isin("dormant", "disabled")
    )
    return (
        with_account_state(targets, account_history, "last_seen")
        .withColumn("needs_review", coalesce(is_sensitive, lit(False)))
        .drop("last_seen")
    )


def count_success_alerts_by_threshold(
    events: DataFrame,
    account_history: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    thresholds: Sequence[int] = range(1, 11),
) -> DataFrame:
    """Count the success-after-failures alerts and affected accounts at each threshold.

    Results are grouped by whether the account was privileged at login time.
    """
    candidates = filter_keys_with_both_outcomes(
        events, IDENTITY_COLUMNS, min(thresholds)
    )
    window_size = SUCCESS_AFTER_FAILURES.window(settings)
    recent_failures = col("recent_failures")
    logins = successes_with_recent_failures(candidates, IDENTITY_COLUMNS, window_size)
    logins = materialize(logins.filter(recent_failures >= min(thresholds)), "retries")
    return (
        with_account_state(logins, account_history, "event_time")
        .fillna({"privileged": False})
        .groupBy("privileged", *IDENTITY_COLUMNS)
        .agg(F.max(recent_failures).alias("recent_failures"))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .withColumn(
            "alerted", when(recent_failures >= col("threshold"), col("username"))
        )
        .groupBy("privileged", "threshold")
        .agg(
            count("alerted").alias("alerts"),
            count_distinct("alerted").alias("accounts"),
        )
    )


def identity_context(
    events: DataFrame,
    identity_events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    lookback: int = DAY,
) -> DataFrame:
    """Summarize password resets, lockouts and MFA events near each success-after-failures alert."""
    logins = suspect_logins(events, settings).select(
        *IDENTITY_COLUMNS,
        col("event_time").alias("login_time"),
        micros().alias("instant"),
    )
    event_kinds = {
        "password_resets": "password_reset",
        "lockouts": "lockout",
        "mfa_denials": "mfa_denied",
        "mfa_approved": "mfa_approved",
    }
    # Treat each identity event as the interval of login times it applies to.
    is_approval = col("event_kind") == "mfa_approved"
    with_counts = count_covering_spans(
        materialize(logins, "suspect-logins"),
        identity_events.filter(col("username").isNotNull()).distinct(),
        ["username"],
        start=micros() - when(is_approval, MFA_TOLERANCE).otherwise(0),
        end=micros() + when(is_approval, MFA_TOLERANCE).otherwise(lookback),
        counts={name: col("event_kind") == kind for name, kind in event_kinds.items()},
    )
    return with_counts.select(*IDENTITY_COLUMNS, "login_time", *event_kinds).withColumn(
        "mfa_approved", col("mfa_approved") > 0
    )


def find_post_alert_logins(
    events: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    lookahead: int = DAY,
) -> DataFrame:
    """Find accounts that logged in from any IP soon after a brute-force or spray alert on them."""
    target_keys = ["rule_id", "source_ip", "username"]
    targets = alert_targets(events, "username", settings, [BRUTE_FORCE, PASSWORD_SPRAY])
    targets = materialize(targets.select(*target_keys, "last_seen"), "targets")
    successes = events.filter(is_success()).select(*EVENT_ORDER, *IDENTITY_COLUMNS)
    start = micros("last_seen") + 1
    end = micros("last_seen") + lookahead

    login = struct(*EVENT_ORDER, "hostname", "source_ip")
    with_next_login = as_of(
        targets.withColumn("instant", -start),
        successes.select(
            "username", (-micros()).alias("instant"), login.alias("login")
        ),
        ["username"],
        {"first": running_min(col("login"))},
    )
    matched_targets = with_next_login.filter(micros("first.event_time") <= end).select(
        *target_keys,
        "last_seen",
        col("first.event_time").alias("first_success"),
        col("first.hostname").alias("first_host"),
        col("first.source_ip").alias("first_source"),
    )
    matched_targets = materialize(matched_targets, "reached-targets")

    logins = successes.withColumn("instant", micros())
    with_counts = count_within_spans(
        matched_targets, logins, ["username"], start, end, "successes"
    )
    # Join fan-out is bounded: an IP has one alert per rule, so a login matches at most two rows.
    same_source_counts = (
        skew_join(successes, matched_targets, ["source_ip", "username"])
        .filter(micros().between(start, end))
        .groupBy(*target_keys)
        .count()
    )
    return with_counts.join(same_source_counts, target_keys, "left").select(
        *target_keys,
        "successes",
        coalesce("count", lit(0)).alias("same_source_successes"),
        "first_success",
        "first_host",
        "first_source",
    )
