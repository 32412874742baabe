"""Jobs that investigate the scope of an intrusion."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from sshsift.detection.catalog import SUCCESS_AFTER_FAILURES
from sshsift.detection.matching import find_matches
from sshsift.functions.times import HOUR
from sshsift.investigation import activity, movement
from sshsift.investigation.dossier import FleetRecords, write_dossiers
from sshsift.investigation.host_activity import parse_activity_records
from sshsift.investigation.host_logs import parse_host_logs
from sshsift.investigation.timeline import build_case_timelines
from sshsift.plans import LOG_YEAR
from sshsift.sources.scratch import (
    materialize,
    new_folder,
    scratch_folder,
    scratch_scope,
)
from sshsift.sources.spool import spool_whole_logs
from sshsift.sources.tables import read_host_lines, read_lines, read_table, read_tables
from sshsift.stores.evidence import EvidenceStore


def investigation_dossier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = LOG_YEAR,
    hours_after_session: int = 0,
) -> DataFrame:
    """Write a case file per critical alert: ownership, related alerts and post-login activity.

    The result has one row per case and timeline entry. A timeline extends `hours_after_session`
    past the end of the login's session, or covers one day if no session close was logged.
    """
    table_names = (field.name for field in fields(FleetRecords))
    return write_dossiers(
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "admin_lines"),
        FleetRecords(*read_tables(spark, data_dir, *table_names)),
        output or new_folder(spark, "dossiers"),
        assumed_year=year,
        after_session=hours_after_session * HOUR,
    )


def host_activity(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Parse post-login activity: sessions, sudo, su, account changes, keys, cron jobs, services."""
    return parse_activity_records(read_host_lines(spark, data_dir), year)


def preserve_case_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = LOG_YEAR,
    hours_after_session: int = 0,
) -> DataFrame:
    """Copy the log files referenced by case files, with a checksum manifest of all log files."""
    admin_lines = read_table(spark, data_dir, "admin_lines")
    evidence_store = EvidenceStore(
        spark, f"{output or new_folder(spark, 'cases')}/evidence"
    )
    with scratch_scope(spark):
        host_logs = parse_host_logs(read_lines(spark, data_dir), admin_lines, year)
        matches = materialize(
            find_matches(host_logs.logins, rules=[SUCCESS_AFTER_FAILURES]), "matches"
        )
        timeline_entries = build_case_timelines(
            host_logs.activity, matches, hours_after_session * HOUR
        ).entries
        staging_dir = scratch_folder(spark, "logs")
        spool_whole_logs(read_host_lines(spark, data_dir), staging_dir)
        return evidence_store.preserve(staging_dir, timeline_entries).drop("copy_path")


def ssh_sessions(spark: SparkSession, data_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Reconstruct SSH sessions, with start and end times, from the raw logs."""
    return activity.build_sessions(read_lines(spark, data_dir), year)


def sudo_after_suspicious_login(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Find privileged commands attempted by an account in the hour after its critical alert."""
    lines = read_lines(spark, data_dir)
    return activity.find_commands_after_suspicious_logins(lines, assumed_year=year)


def exposed_ssh_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List public keys in use, flagging shared keys and those of possibly compromised accounts."""
    return activity.build_key_inventory(read_table(spark, data_dir, "auth_events"))


def lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace suspicious logins across hosts to assess the extent of possible lateral movement."""
    return movement.find_reachable_logins(
        *read_tables(spark, data_dir, "auth_events", "host_assets")
    )


def host_pivot_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by PageRank over the host-to-host login graph to prioritize hardening."""
    return movement.compute_host_pagerank(
        *read_tables(spark, data_dir, "auth_events", "host_assets")
    )
