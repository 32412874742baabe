"""Streaming job backtests that replay stored tables as streams and return the final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from sshsift.detection.catalog import (
    BRUTE_FORCE,
    PASSWORD_SPRAY,
    SUCCESS_AFTER_FAILURES,
    Rule,
)
from sshsift.functions.events import single_element_or_null
from sshsift.plans import LOG_YEAR
from sshsift.sources.replay import replay_table
from sshsift.sources.scratch import new_folder, scratch_scope
from sshsift.streaming.activity import LiveHostRates, LiveSourceSessions
from sshsift.streaming.alerts import LiveAlerts, LiveLogAlerts
from sshsift.streaming.ingest import LiveDistinctEvents, LiveIngest
from sshsift.streaming.job import LiveJob
from sshsift.streaming.second_factor import LiveLoginsWithoutMfa

_ALERT_EXTENT = ("first_seen", "last_seen", "event_count")


def stream_ingest(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Parse incoming log lines into the event table and quarantine skipped lines."""
    job = LiveIngest(spark, new_folder(spark, "live-ingest"), year)
    _replay(job, spark, data_dir, "log_lines")
    return job.events()


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events redelivered by log forwarders so they do not inflate counts."""
    job = LiveDistinctEvents(spark, new_folder(spark, "live-distinct"))
    _replay(job, spark, data_dir, "auth_events")
    return job.events()


def stream_logs_to_alerts(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Run end-to-end streaming detection, updating the alert table as log lines arrive."""
    job = LiveLogAlerts(spark, new_folder(spark, "live-alerts"), assumed_year=year)
    _replay(job, spark, data_dir, "log_lines")
    return job.alerts().select(
        "alert_key", "rule_id", "severity", "source_ip", "username", *_ALERT_EXTENT
    )


def stream_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each source IP's brute-force alert as login events arrive."""
    return _run_alert_stream(spark, data_dir, BRUTE_FORCE).select(
        "source_ip", "username", *_ALERT_EXTENT
    )


def stream_password_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each source IP's password-spray alert as login events arrive."""
    alerts = _run_alert_stream(spark, data_dir, PASSWORD_SPRAY)
    return alerts.select(
        "source_ip",
        *_ALERT_EXTENT,
        size("unique_users").cast("long").alias("user_count")
    )


def stream_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise critical success-after-failures alerts, even when the events arrive out of order."""
    alerts = _run_alert_stream(spark, data_dir, SUCCESS_AFTER_FAILURES)
    return alerts.select(
        single_element_or_null("hostnames").alias("hostname"),
        "source_ip",
        "username",
        *_ALERT_EXTENT
    )


def stream_host_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and successful logins per host in five-minute windows for a dashboard."""
    job = LiveHostRates(spark, new_folder(spark, "live-rates"))
    _replay(job, spark, data_dir, "auth_events")
    return job.rates()


def stream_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity by source IP to show when an attack starts, ends and succeeds."""
    job = LiveSourceSessions(spark, new_folder(spark, "live-spells"))
    _replay(job, spark, data_dir, "auth_events")
    return job.spells()


def stream_logins_without_mfa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find password logins with no matching MFA event in the identity provider's stream."""
    job = LiveLoginsWithoutMfa(spark, new_folder(spark, "live-mfa"))
    _replay(job, spark, data_dir, "auth_events", "identity_events")
    return job.logins()


def _run_alert_stream(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    job = LiveAlerts(spark, new_folder(spark, "live-alerts"), rules=[rule])
    _replay(job, spark, data_dir, "auth_events")
    return job.alerts()


def _replay(job: LiveJob, spark: SparkSession, data_dir: str, *tables: str) -> None:
    with scratch_scope(spark):
        job.drain(*(replay_table(spark, data_dir, table) for table in tables))
