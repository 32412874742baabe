"""Jobs that run the three detection rules or expose their intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from sshsift.detection.alerts import (
    detect,
    get_full_evidence,
    outline_alerts,
    build_alerts,
)
from sshsift.detection.catalog import (
    BRUTE_FORCE,
    PASSWORD_SPRAY,
    SUCCESS_AFTER_FAILURES,
)
from sshsift.detection.lookback import pair_with_preceding_failures
from sshsift.detection.tuning import compare_profiles
from sshsift.functions.events import is_failure, single_element_or_null
from sshsift.operators.rollup import roll_up
from sshsift.operators.windows import Trailing, peak_window_events, with_trailing_counts
from sshsift.schemas import ALERT_FIELDS, EVENT_ORDER, POSITION_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import new_folder
from sshsift.sources.tables import read_table, write_table

_ADDRESS_KEYS = ["source_ip"]
_FAILURE_COLUMNS = (*POSITION_COLUMNS, "source_ip", "event_time")


def detect_all(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return alerts from all three rules in triage order, with recommendations and evidence."""
    alerts = detect(read_table(spark, data_dir, "auth_events"), settings)
    return alerts.select("alert_key", "alert_rank", *ALERT_FIELDS)


def brute_force(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert on each source IP whose peak window reaches the failed login threshold."""
    events = read_table(spark, data_dir, "auth_events")
    return build_alerts(events, settings, [BRUTE_FORCE]).select(*ALERT_FIELDS)


def password_spray(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert on each source IP with failed logins for too many accounts within one window."""
    events = read_table(spark, data_dir, "auth_events")
    return build_alerts(events, settings, [PASSWORD_SPRAY]).select(*ALERT_FIELDS)


def success_after_failures(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Alert on each (host, source IP, user) that logs in shortly after repeated failures."""
    events = read_table(spark, data_dir, "auth_events")
    alerts = build_alerts(events, settings, [SUCCESS_AFTER_FAILURES])
    return alerts.select(
        single_element_or_null("hostnames").alias("hostname"), *ALERT_FIELDS
    )


def detect_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert volumes across all detection profiles to help select one."""
    events = read_table(spark, data_dir, "auth_events")
    return compare_profiles(events, read_table(spark, data_dir, "detection_profiles"))


def alert_evidence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all supporting log lines for each alert, not just the ten shown in the alert."""
    evidence = get_full_evidence(read_table(spark, data_dir, "auth_events"), settings)
    return write_table(evidence, f"{output or new_folder(spark, 'alerts')}/evidence")


def window_rollup(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each alert's event count, time range, hosts and users without reading raw lines."""
    return outline_alerts(read_table(spark, data_dir, "auth_events"), settings).select(
        "alert_key",
        "event_count",
        "first_seen",
        "last_seen",
        "hostnames",
        "unique_users",
        "username",
    )


def source_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per source IP, with its time range, hosts and users."""
    return roll_up(read_table(spark, data_dir, "auth_events"), _ADDRESS_KEYS)


def preceding_failures(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pair each successful login with recent failures for the same host, source IP and user."""
    events = read_table(spark, data_dir, "auth_events")
    return pair_with_preceding_failures(events, SUCCESS_AFTER_FAILURES.window(settings))


def trailing_count(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each failed login, count its source IP's failures in the trailing brute-force window."""
    failures = _read_failures(spark, data_dir).select(*_FAILURE_COLUMNS)
    spec = Trailing(BRUTE_FORCE.window(settings))
    return with_trailing_counts(failures, _ADDRESS_KEYS, {"failures_in_window": spec})


def trailing_distinct(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each failed login, count the distinct users its source IP tried in the spray window."""
    failures = _read_failures(spark, data_dir).select(*_FAILURE_COLUMNS, "username")
    spec = Trailing(PASSWORD_SPRAY.window(settings), distinct="username")
    return with_trailing_counts(
        failures, _ADDRESS_KEYS, {"users_in_window": spec}
    ).drop("username")


def peak_window(
    spark: SparkSession, data_dir: str, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return failures in each source IP's peak brute-force window, whether or not it alerts."""
    failures = _read_failures(spark, data_dir).select(*_FAILURE_COLUMNS)
    return peak_window_events(
        failures, _ADDRESS_KEYS, BRUTE_FORCE.window(settings), EVENT_ORDER
    )


def _read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auth_events").filter(is_failure())
