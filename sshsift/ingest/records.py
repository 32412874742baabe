"""Parse syslog records of the form `<time> <host> <program>[<pid>]: <message>`."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from sshsift.functions import log_syntax
from sshsift.operators.ordered import (
    find_hot_groups,
    previous_non_null,
    running_sum,
    with_running,
)
from sshsift.operators.projection import compute_once
from sshsift.schemas import POSITION_COLUMNS

ANY_PROGRAM = r"[\w./-]++"


def resolve_year(assumed_year: int | None) -> int:
    """Return the year to use for yearless syslog timestamps, defaulting to the current UTC year."""
    return assumed_year or datetime.now(UTC).year


def with_captures(
    lines: DataFrame, pattern: str, column_to_group: Mapping[str, str]
) -> DataFrame:
    """Match `raw` once and add named capture groups as columns, null if unmatched or empty."""
    captures = log_syntax.extract_named_groups(
        "raw", pattern, list(column_to_group.values())
    )
    select_exprs = (
        f"nullif(_found[{index}], '') AS {name}"
        for index, name in enumerate(column_to_group)
    )
    return compute_once(lines, {"_found": captures}).selectExpr(
        "* EXCEPT (_found)", *select_exprs
    )


def parse_syslog_records(lines: DataFrame, program_pattern: str = "sshd") -> DataFrame:
    """Parse the syslog lines written by programs matching `program_pattern`.

    Adds time_text, hostname, program, pid and message. Timestamps are not validated.
    """
    pattern = (
        f"{log_syntax.header_pattern(program_pattern)}{log_syntax.SPACE}+(?<message>.+)"
    )
    groups = {name: name for name in ("hostname", "program", "pid", "message")}
    records = with_captures(lines, pattern, {"time_text": "time", **groups})
    return records.filter(col("message").isNotNull())


def with_event_time(records: DataFrame, year: int | str | None = None) -> DataFrame:
    """Parse `time_text` into event_time and utc_offset_minutes, both null for invalid timestamps.

    `year` is the year to use for syslog timestamps, or the name of a column that holds it.
    """
    year = year if isinstance(year, str) else str(resolve_year(year))
    offset = expr(log_syntax.parse_offset_minutes("time_text"))
    event_time = expr(log_syntax.parse_log_time("time_text", "_offset", year))
    return compute_once(
        records.withColumn("_offset", offset), {"event_time": event_time}
    ).selectExpr(
        "* EXCEPT (_offset)",
        "nvl2(event_time, coalesce(_offset, 0), NULL) AS utc_offset_minutes",
    )


def infer_syslog_years(lines: DataFrame, first_year: int | None = None) -> DataFrame:
    """Infer the year of yearless sshd records, handling year rollover within each file.

    The year increments when the month decreases by more than six between consecutive records, and
    decrements when it increases by more than six. An out-of-order December line among January
    lines therefore keeps the previous year.
    """
    records = (
        parse_syslog_records(lines)
        .select(
            *POSITION_COLUMNS,
            "time_text",
            expr(log_syntax.syslog_month("time_text")).alias("month"),
        )
        .filter(col("month") > 0)
    )
    partition_by = ["source_file"]
    order_by = ["line_number"]
    hot_groups = find_hot_groups(lines, partition_by)
    with_prev_month = with_running(
        records,
        partition_by,
        order_by,
        {"month_before": previous_non_null(col("month"))},
        hot_groups,
    )
    month_delta = col("month") - col("month_before")
    year_delta = when(month_delta < -6, 1).when(month_delta > 6, -1)
    with_year_offset = with_running(
        with_prev_month,
        partition_by,
        order_by,
        {"years_on": running_sum(year_delta)},
        hot_groups,
    )
    year = (col("years_on") + resolve_year(first_year)).cast("int")
    timestamped = with_event_time(
        with_year_offset.withColumn("inferred_year", year), "inferred_year"
    )
    return timestamped.select(*POSITION_COLUMNS, "inferred_year", "event_time")
