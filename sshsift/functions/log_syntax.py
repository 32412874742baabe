"""Java regular expressions and timestamp parsing for auth.log lines.

The timestamp functions take and return Spark SQL strings.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split

from sshsift.functions.times import MINUTE

# Unicode whitespace plus the separators U+001C to U+001F. Java matches the named property
# about four times faster than an explicit list of the same characters.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
GAP = f"{SPACE}++"
WORD = f"{NON_SPACE}++"

# The two timestamp formats written by syslog daemons, and the month names used in SYSLOG_TIME.
ISO_TIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d++)?(?:Z|[+-]\d{2}:\d{2})?"
SYSLOG_TIME = rf"[A-Z][a-z]{{2}}{GAP}\d{{1,2}}{GAP}\d{{2}}:\d{{2}}:\d{{2}}"
MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

# OpenSSH login messages: an action followed by the username, client address and port.
LOGIN_ACTIONS = ("Failed password", "Accepted password", "Accepted publickey")
LOGIN_DETAILS = rf" for (?:invalid user )?(?<username>{WORD}) from (?<address>{WORD}) port (?<port>\d++)"
INVALID_USER_MARKER = "Failed password for invalid user "

# PAM messages for SSH session open and close, and the marker that precedes a sudo command.
SESSION_PREFIX = "pam_unix(sshd:session): session "
SESSION_MESSAGE = (
    rf"^\Q{SESSION_PREFIX}\E(opened|closed) for user ([{NON_SPACE}&&[^(]]++)"
)
COMMAND_MARKER = "COMMAND="


def header_pattern(program_pattern: str) -> str:
    """Build a regex for the `<time> <host> <program>[<pid>]:` header of matching programs."""
    return (
        rf"(?<time>{ISO_TIME}|{SYSLOG_TIME}){GAP}(?<hostname>{WORD}){GAP}"
        rf"(?<program>{program_pattern})(?:\[(?<pid>\d++)\])?:"
    )


def extract_named_groups(line: Column | str, pattern: str, groups: list[str]) -> Column:
    """Match at the start of the line and return the named groups as an array ('' if unmatched).

    regexp_extract would run the pattern once per group. Replacing the line with its
    newline-separated groups runs it only once. All capturing groups in the pattern must be named.
    """
    pattern_groups = re.findall(r"\(\?<(\w+)>", pattern)
    replacement = "\n".join(f"${pattern_groups.index(group) + 1}" for group in groups)
    return split(
        regexp_replace(line, rf"(?s)^(?:{pattern})?.*", replacement), "\n", len(groups)
    )


def is_iso_time(text: str) -> str:
    return f"left({text}, 1) BETWEEN '0' AND '9'"


def syslog_month(text: str) -> str:
    """Return the month number (1-12), or 0 if the timestamp does not start with a month name."""
    return f"find_in_set(left({text}, 3), '{MONTHS}')"


def parse_offset_minutes(text: str) -> str:
    """Parse a timestamp's trailing UTC offset as minutes; null for `Z` or a missing offset."""
    hours, minutes = (
        f"try_cast(substring({text}, {start}, 2) AS INT)" for start in (-5, -2)
    )
    abs_offset = f"({hours} * 60 + {minutes})"
    return f"CASE substring({text}, -6, 1) WHEN '+' THEN {abs_offset} WHEN '-' THEN -{abs_offset} END"


def parse_log_time(text: str, offset_minutes: str, year: str) -> str:
    """Parse an ISO or syslog timestamp, returning null for an invalid date or time.

    Fractional seconds are truncated to microseconds. Syslog timestamps are read as UTC in `year`.
    """
    local_time = rf"""
        CASE WHEN {offset_minutes} IS NOT NULL THEN left({text}, length({text}) - 6)
        WHEN {is_iso_time(text)} THEN substring_index({text}, 'Z', 1)
        WHEN {year} BETWEEN 1 AND 9999 THEN concat(
            lpad({year}, 4, '0'), '-', {syslog_month(text)}, '-',
            regexp_extract({text}, r'\d++', 0), 'T', substring({text}, -8)
        ) END
    """
    return f"""
        CASE WHEN NOT startswith({text}, '0000') AND abs(coalesce({offset_minutes}, 0)) < 24 * 60
        THEN timestamp_micros(
            unix_micros(try_cast({local_time} || 'Z' AS TIMESTAMP))
            - coalesce({offset_minutes}, 0) * {MINUTE}L
        ) END
    """
