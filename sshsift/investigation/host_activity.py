"""Parse post-login host activity into a single typed table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    when,
)

from sshsift.functions.log_syntax import NON_SPACE, SESSION_PREFIX
from sshsift.ingest.records import parse_syslog_records, with_event_time
from sshsift.operators.projection import compute_once
from sshsift.schemas import POSITION_COLUMNS


@dataclass(frozen=True)
class RecordFormat:
    """A record type, defined by the programs that log it and a regex for its message prefix."""

    kind: str
    programs: tuple[str, ...]
    start: str


_NAME = f"[{NON_SPACE}&&[^()]]++"
_USER = f"({_NAME})"
_SSH_DAEMONS = ("sshd", "sshd-session")

# Log formats for PAM, sudo, su, account management tools, cron, systemd and keywatch.
RECORD_FORMATS = (
    RecordFormat(
        "session_opened", _SSH_DAEMONS, rf"\Q{SESSION_PREFIX}\Eopened for user {_USER}"
    ),
    RecordFormat(
        "session_closed", _SSH_DAEMONS, rf"\Q{SESSION_PREFIX}\Eclosed for user {_USER}"
    ),
    RecordFormat(
        "cron_run",
        ("CRON",),
        rf"pam_unix\(cron:session\): session opened for user {_USER}",
    ),
    RecordFormat("sudo", ("sudo",), f"{_USER} : "),
    RecordFormat("su", ("su",), rf"(?:FAILED SU )?\(to {_NAME}\) {_USER}"),
    RecordFormat("new_key", ("keywatch",), rf"\({_USER}\) added key"),
    RecordFormat("cron_change", ("crontab",), rf"\({_USER}\) REPLACE"),
    RecordFormat("new_service", ("systemctl",), rf"\({_USER}\) enabled"),
    RecordFormat("new_user", ("useradd",), "new user:"),
    RecordFormat("new_group", ("useradd", "groupadd"), "new group:"),
    RecordFormat("account_change", ("usermod",), ""),
)


def parse_activity_records(
    lines: DataFrame,
    assumed_year: int | None = None,
    formats: Sequence[RecordFormat] = RECORD_FORMATS,
) -> DataFrame:
    """Parse lines that match one of `formats` and have a valid timestamp, adding their `kind`.

    `username` is the acting user, or null if the record has none. Requires no shuffle.
    """
    records = with_record_format(
        parse_syslog_records(lines, activity_program_pattern(formats)), formats
    )
    return to_activity_table(
        with_event_time(records.dropna(subset="form"), assumed_year)
    )


def activity_program_pattern(formats: Sequence[RecordFormat] = RECORD_FORMATS) -> str:
    """Return a regex that matches any program listed in `formats`."""
    return "|".join(
        dict.fromkeys(program for fmt in formats for program in fmt.programs)
    )


def with_record_format(
    records: DataFrame, formats: Sequence[RecordFormat] = RECORD_FORMATS
) -> DataFrame:
    """Add a `form` struct (kind, username) from the first matching format, or null if none match."""
    message = col("message")

    def match_format(fmt: RecordFormat) -> Column:
        pattern = f"^{fmt.start}"
        user = regexp_extract(message, pattern, 1) if _USER in pattern else lit(None)
        fields = struct(
            lit(fmt.kind).alias("kind"), user.cast("string").alias("username")
        )
        return when(col("program").isin(*fmt.programs) & message.rlike(pattern), fields)

    return compute_once(records, {"form": coalesce(*map(match_format, formats))})


def to_activity_table(records: DataFrame) -> DataFrame:
    """Project records with a non-null `form` and `event_time` to the activity table schema."""
    valid_records = records.filter(isnotnull("form") & isnotnull("event_time"))
    return valid_records.select(
        *POSITION_COLUMNS, "event_time", "hostname", "pid", "form.*", "raw"
    )
