"""Output schemas and record formatting for events and alerts.

Timestamps are formatted as ISO 8601 strings using the UTC offset of the source log line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    rpad,
    rtrim,
    size,
    upper,
)

from sshsift.functions.events import single_element_or_null
from sshsift.functions.times import format_iso_timestamp
from sshsift.schemas import ALERT_FIELDS, POSITION_COLUMNS

EVENT_RECORD_SCHEMA = """
    source_file string, line_number bigint, timestamp string, hostname string, username string,
    source_ip string, source_port int, status string, auth_method string
"""
ALERT_RECORD_SCHEMA = """
    alert_rank bigint, rule_id string, title string, severity string,
    mitre_techniques array<string>, source_ip string, hostnames array<string>, username string,
    first_seen string, last_seen string, event_count bigint, unique_users array<string>,
    description string, recommended_actions array<string>, evidence array<string>
"""
FLAT_RECORD_SCHEMA = """
    rule_id string, title string, severity string, mitre_techniques string, source_ip string,
    hostnames string, username string, first_seen string, last_seen string, event_count bigint,
    unique_users string, description string
"""
CSV_FIELDS = tuple(
    name for name in ALERT_FIELDS if name not in ("recommended_actions", "evidence")
)

# Column headers for the text summary, and the message shown when there are no alerts.
SUMMARY_HEADINGS = {
    "rule_id": "RULE",
    "severity": "SEVERITY",
    "host_label": "HOST",
    "source_ip": "SOURCE IP",
    "user_label": "USER",
    "event_count": "EVENTS",
    "title": "TITLE",
}
NO_ALERTS_TEXT = "No alerts matched the configured thresholds."


def event_records(events: DataFrame) -> DataFrame:
    """Format events for export to other security tools, omitting the raw log line."""
    return events.select(
        *POSITION_COLUMNS,
        format_iso_timestamp("event_time", col("utc_offset_minutes")).alias(
            "timestamp"
        ),
        "hostname",
        "username",
        "source_ip",
        "source_port",
        "status",
        "auth_method",
    )


def alert_records(alerts: DataFrame) -> DataFrame:
    """Select the rank and all alert fields, with timestamps formatted for export."""
    iso_timestamps = {
        "first_seen": format_iso_timestamp("first_seen", col("first_offset")),
        "last_seen": format_iso_timestamp("last_seen", col("last_offset")),
    }
    return alerts.withColumns(iso_timestamps).select("alert_rank", *ALERT_FIELDS)


def flat_alert_records(alerts: DataFrame) -> DataFrame:
    """Select the rank and CSV fields, flattening arrays into semicolon-delimited strings."""
    array_cols = ("mitre_techniques", "hostnames", "unique_users")
    flattened_cols = {name: array_join(name, ";") for name in array_cols}
    return (
        alert_records(alerts)
        .withColumns(flattened_cols)
        .select("alert_rank", *CSV_FIELDS)
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Return one summary row per alert for initial triage."""
    host_count_label = concat(size("hostnames").cast("string"), lit(" hosts"))
    labels = {
        "severity": upper("severity"),
        "host_label": coalesce(single_element_or_null("hostnames"), host_count_label),
        "user_label": coalesce("username", lit("-")),
    }
    return alerts.withColumns(labels).select("alert_rank", *SUMMARY_HEADINGS)


def summary_lines(alerts: DataFrame) -> DataFrame:
    """Format the summary as aligned (alert_rank, line) rows; header rows have ranks less than 1."""
    summary = alert_summary(alerts).withColumn(
        "event_count", col("event_count").cast("string")
    )
    max_len = summary.agg(
        *(F.max(length(name)).alias(name) for name in SUMMARY_HEADINGS)
    ).first()
    one_row = alerts.sparkSession.range(1, numPartitions=1)
    if max_len["rule_id"] is None:
        return one_row.select(
            col("id").alias("alert_rank"), lit(NO_ALERTS_TEXT).alias("line")
        )

    widths = {
        name: max(max_len[name], len(text)) for name, text in SUMMARY_HEADINGS.items()
    }
    header = one_row.select(lit(-1), *map(lit, SUMMARY_HEADINGS.values()))
    separator = one_row.select(lit(0), *(lit("-" * width) for width in widths.values()))
    line = rtrim(
        concat_ws("  ", *(rpad(name, width, " ") for name, width in widths.items()))
    )
    return (
        summary.union(header).union(separator).select("alert_rank", line.alias("line"))
    )
