"""Parse a fleet's logins and post-login activity in a single pass over its logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from sshsift.ingest.logins import PARSED, records_with_attempts, validate_attempts
from sshsift.investigation.host_activity import (
    activity_program_pattern,
    parse_activity_records,
    to_activity_table,
    with_record_format,
)
from sshsift.schemas import EVENT_FIELDS
from sshsift.sources.scratch import materialize


@dataclass(frozen=True)
class HostLogs:
    # Same rows as `parse_events`, plus the `pid` of the process that logged each one.
    logins: DataFrame
    # Same rows as `parse_activity_records`.
    activity: DataFrame


def parse_host_logs(
    auth_lines: DataFrame, admin_lines: DataFrame, assumed_year: int | None = None
) -> HostLogs:
    """Parse logins from the auth logs, and activity from both the auth and admin logs.

    Each auth line is scanned and matched once, without a shuffle. Its login and activity records
    are materialized so that downstream steps can reuse them without reparsing.
    """
    records = with_record_format(
        records_with_attempts(auth_lines, activity_program_pattern())
    )
    is_activity = isnotnull("form")
    classified = validate_attempts(
        records.filter(isnotnull("action") | is_activity), assumed_year
    )
    logins_and_activity = classified.filter(
        (col("disposition") == PARSED) | is_activity
    )
    materialized = materialize(
        logins_and_activity.select(*EVENT_FIELDS, "pid", "form"), "host-logs"
    )
    return HostLogs(
        materialized.filter(~is_activity).drop("form"),
        to_activity_table(materialized).unionByName(
            parse_activity_records(admin_lines, assumed_year)
        ),
    )
