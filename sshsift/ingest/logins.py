"""Parse login events from log lines.

Parsing needs no shuffles or Python UDFs, and works on both batch and streaming DataFrames. The
input must have a `raw` column; other columns pass through. Malformed lines never fail a job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from sshsift.functions.log_syntax import (
    GAP,
    LOGIN_ACTIONS,
    LOGIN_DETAILS,
    SPACE,
    WORD,
    header_pattern,
)
from sshsift.ingest.records import with_captures, with_event_time
from sshsift.operators.networks import with_canonical_address
from sshsift.schemas import EVENT_FIELDS, POSITION_COLUMNS
from sshsift.sources.tables import write_table

PARSED = "parsed"
BLANK = "blank"

_LOGIN = f"(?<action>{'|'.join(LOGIN_ACTIONS)}){LOGIN_DETAILS}"
# Matches any sshd record; the login capture groups are only populated for login messages.
_SSHD_LINE = f"{header_pattern('sshd')}{SPACE}(?=.){SPACE}*+(?:{_LOGIN})?"
_EXTENDED_LOGIN_LINE = (
    f"{header_pattern('sshd(?:-session)?')}{GAP}"
    r"(?:message repeated (?<repeats>\d{1,9}) times: \[ )?"
    f"(?<action>(?:Failed|Accepted) {WORD}){LOGIN_DETAILS}"
)
_LOGIN_GROUPS = {
    "time_text": "time",
    "hostname": "hostname",
    "action": "action",
    "username": "username",
    "address_text": "address",
    "port_text": "port",
}


@dataclass(frozen=True)
class LineCounts:
    """Line counts from a parsing run. Empty lines count only towards the total."""

    total_lines: int
    parsed_events: int
    skipped_lines: int


def extract_login_attempts(lines: DataFrame) -> DataFrame:
    """Extract login attempts, leaving the timestamp, address and port as unvalidated strings."""
    attempts = with_captures(lines, _SSHD_LINE, _LOGIN_GROUPS)
    return _with_outcome(attempts.filter(col("action").isNotNull()))


def records_with_attempts(lines: DataFrame, program_pattern: str) -> DataFrame:
    """Like `parse_syslog_records`, but also extract login fields in the same regex match.

    Covers sshd and any program matching `program_pattern`. `action` is null unless the record is
    an sshd login attempt. Use `validate_attempts` to validate the extracted values.
    """
    pattern = f"{header_pattern(f'sshd|{program_pattern}')}{SPACE}+(?=(?<message>.+))(?:{_LOGIN})?"
    groups = _LOGIN_GROUPS | {name: name for name in ("program", "pid", "message")}
    records = with_captures(_strip_line_endings(lines), pattern, groups).filter(
        isnotnull("message")
    )
    return records.withColumn("action", when(col("program") == "sshd", col("action")))


def classify_lines(lines: DataFrame, assumed_year: int | None = None) -> DataFrame:
    """Add a `disposition` to every line, and populate the event fields of 'parsed' lines.

    The other dispositions are 'blank' and the skip reasons: 'not_sshd',
    'unsupported_message', 'bad_address', 'bad_timestamp' and 'bad_port'.
    """
    records = with_captures(_strip_line_endings(lines), _SSHD_LINE, _LOGIN_GROUPS)
    # Skip timestamp parsing for lines that are not login attempts.
    records = records.withColumn("time_text", expr("nvl2(action, time_text, NULL)"))
    return validate_attempts(records, assumed_year)


def parse_events(lines: DataFrame, assumed_year: int | None = None) -> DataFrame:
    """Parse numbered log lines into typed login events. Identical lines are not deduplicated."""
    return parsed_events(classify_lines(lines, assumed_year))


def write_events(
    lines: DataFrame, path: str, assumed_year: int | None = None
) -> tuple[DataFrame, LineCounts]:
    """Overwrite the event table at `path`, collecting line counts in the same pass."""
    observation = Observation()
    classified = classify_lines(lines, assumed_year).observe(
        observation, *line_counts()
    )
    events = write_table(parsed_events(classified), path)
    return events, LineCounts(**observation.get)


def parsed_events(classified: DataFrame) -> DataFrame:
    return classified.filter(col("disposition") == PARSED).select(*EVENT_FIELDS)


def skipped_lines(classified: DataFrame) -> DataFrame:
    """Return quarantine rows: the position, text and skip reason of each unparsed, non-empty line."""
    return classified.filter(_is_skipped()).select(
        *POSITION_COLUMNS, "raw", col("disposition").alias("reason")
    )


def line_counts() -> list[Column]:
    """Return the total_lines, parsed_events and skipped_lines aggregates for classified lines."""
    return [
        count("*").alias("total_lines"),
        count_if(col("disposition") == PARSED).alias("parsed_events"),
        count_if(_is_skipped()).alias("skipped_lines"),
    ]


def file_statistics(classified: DataFrame) -> DataFrame:
    """Compute line counts and the first and last login event times for each file."""
    login_time = when(col("disposition") == PARSED, col("event_time"))
    return classified.groupBy("source_file").agg(
        *line_counts(),
        count_if(col("disposition") == BLANK).alias("blank_lines"),
        F.min(login_time).alias("first_event"),
        F.max(login_time).alias("last_event"),
    )


def parse_extended_events(
    lines: DataFrame, assumed_year: int | None = None
) -> DataFrame:
    """Like `parse_events`, but also parse `sshd-session`, any auth method and "message repeated".

    `attempts` is the number of login attempts that a line represents, and `newly_parsed` is true
    if `parse_events` would have skipped it.
    """
    groups = {**_LOGIN_GROUPS, "program": "program", "repeats": "repeats"}
    is_basic_format = (
        (col("program") == "sshd")
        & col("repeats").isNull()
        & col("action").isin(*LOGIN_ACTIONS)
    )
    attempts = (
        with_captures(lines, _EXTENDED_LOGIN_LINE, groups)
        .withColumn("attempts", coalesce(col("repeats").try_cast("long"), lit(1)))
        .withColumn("newly_parsed", ~is_basic_format)
        .filter(col("action").isNotNull() & (col("attempts") > 0))
    )
    return (
        validate_attempts(attempts, assumed_year)
        .filter(col("disposition") == PARSED)
        .select(*EVENT_FIELDS, "attempts", "newly_parsed")
    )


def validate_attempts(records: DataFrame, assumed_year: int | None = None) -> DataFrame:
    """Parse the raw timestamp, address and port into event fields, and add the `disposition`."""
    typed = with_canonical_address(_with_outcome(records), "address_text")
    typed = with_event_time(typed, assumed_year)
    disposition_sql = f"""
        CASE WHEN raw = '' THEN '{BLANK}'
        WHEN hostname IS NULL THEN 'not_sshd'
        WHEN action IS NULL THEN 'unsupported_message'
        WHEN source_ip IS NULL THEN 'bad_address'
        WHEN event_time IS NULL THEN 'bad_timestamp'
        WHEN source_port BETWEEN 1 AND 65535 THEN '{PARSED}'
        ELSE 'bad_port' END
    """
    return (
        typed.withColumn("source_port", col("port_text").try_cast("int"))
        .withColumn("disposition", expr(disposition_sql))
        .drop("time_text", "action", "address_text", "port_text")
    )


def _is_skipped() -> Column:
    return ~col("disposition").isin(PARSED, BLANK)


def _with_outcome(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr(
        "*",
        "CASE left(action, 1) WHEN 'F' THEN 'failure' WHEN 'A' THEN 'success' END AS status",
        "substring_index(action, ' ', -1) AS auth_method",
    )


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    return lines.withColumn("raw", expr(r"trim(TRAILING '\r\n' FROM raw)"))
