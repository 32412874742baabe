"""Post-login account activity: sessions, privileged commands and SSH key usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    instr,
    isnotnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from sshsift.detection.matching import suspect_logins
from sshsift.functions.events import is_success, key_fingerprint
from sshsift.functions.log_syntax import COMMAND_MARKER, SESSION_MESSAGE, SESSION_PREFIX
from sshsift.functions.times import HOUR, micros
from sshsift.ingest.logins import parse_events
from sshsift.ingest.records import parse_syslog_records, with_event_time
from sshsift.operators.joins import interval_join, skew_join
from sshsift.operators.ordered import find_hot_groups, previous_non_null, with_running
from sshsift.operators.projection import compute_once
from sshsift.schemas import IDENTITY_COLUMNS, POSITION_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize


def build_sessions(lines: DataFrame, assumed_year: int | None = None) -> DataFrame:
    """Return one row per opened session, with its close time if one was logged.

    `closed_at` is set only if the next session event for the same file, host, pid and user is a
    close. A reused pid therefore starts a new session, and sessions never span files.
    """
    records = parse_syslog_records(lines.filter(col("raw").contains(SESSION_PREFIX)))
    session_fields = {
        "opens": col("message").startswith(f"{SESSION_PREFIX}opened"),
        "username": regexp_extract("message", SESSION_MESSAGE, 2),
    }
    session_keys = ["source_file", "hostname", "pid", "username"]
    session_events = (
        with_event_time(compute_once(records, session_fields), assumed_year)
        .filter(col("username") != "")
        .select(*session_keys, "line_number", "opens", "event_time")
        .dropna()
    )
    with_next_event = with_running(
        session_events,
        session_keys,
        [-col("line_number")],
        {"next": previous_non_null(struct("opens", "event_time"))},
        find_hot_groups(lines, ["source_file"]),
    )
    return with_next_event.filter("opens").select(
        *POSITION_COLUMNS,
        "hostname",
        "pid",
        "username",
        col("event_time").alias("opened_at"),
        when(~col("next.opens"), col("next.event_time")).alias("closed_at"),
    )


def parse_sudo_commands(lines: DataFrame, assumed_year: int | None = None) -> DataFrame:
    """Parse the commands that accounts ran or attempted to run through sudo."""
    message = col("message")
    records = parse_syslog_records(
        lines.filter(col("raw").contains(COMMAND_MARKER)), "sudo"
    )
    return (
        with_event_time(records, assumed_year)
        .filter(col("event_time").isNotNull())
        .filter(message.contains(" : ") & message.contains(COMMAND_MARKER))
        .select(
            *POSITION_COLUMNS,
            "hostname",
            substring_index(message, " : ", 1).alias("username"),
            "event_time",
            substr(message, instr(message, COMMAND_MARKER) + len(COMMAND_MARKER)).alias(
                "command"
            ),
        )
    )


def find_commands_after_suspicious_logins(
    lines: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    assumed_year: int | None = None,
    lookahead: int = HOUR,
) -> DataFrame:
    """Join each success-after-failures login to the sudo commands that follow it.

    Commands must have the same host and account as the login and occur within `lookahead`.
    """
    events = materialize(parse_events(lines, assumed_year).drop("raw"), "events")
    logins = suspect_logins(events, settings).withColumnRenamed(
        "event_time", "login_time"
    )
    logins = logins.select(*IDENTITY_COLUMNS, "login_time")
    join_keys = ["hostname", "username"]
    start = micros("login_time")
    commands = parse_sudo_commands(lines, assumed_year)
    return interval_join(
        commands, logins, join_keys, start, start + lookahead, lookahead
    ).select(
        "source_ip",
        *POSITION_COLUMNS,
        *join_keys,
        "login_time",
        col("event_time").alias("command_time"),
        "command",
    )


def build_key_inventory(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize usage per public key; `exposed` is true if any of its accounts has a critical alert."""
    key_logins = events.filter(is_success() & (col("auth_method") == "publickey"))
    alerted_accounts = (
        suspect_logins(events, settings)
        .select("username", lit(True).alias("alerted"))
        .distinct()
    )
    usage_per_identity = (
        compute_once(key_logins, {"fingerprint": key_fingerprint()})
        .filter(isnotnull("fingerprint"))
        .groupBy("fingerprint", *IDENTITY_COLUMNS)
        .agg(
            count("*").alias("logins"),
            F.min("event_time").alias("first_used"),
            F.max("event_time").alias("last_used"),
        )
    )
    return (
        skew_join(usage_per_identity, alerted_accounts, ["username"], "left")
        .groupBy("fingerprint")
        .agg(
            F.sum("logins").alias("logins"),
            sort_array(expr("collect_list(DISTINCT username)")).alias("accounts"),
            count_distinct("hostname").alias("host_count"),
            count_distinct("source_ip").alias("source_count"),
            F.min("first_used").alias("first_used"),
            F.max("last_used").alias("last_used"),
            (count("alerted") > 0).alias("exposed"),
        )
    )
