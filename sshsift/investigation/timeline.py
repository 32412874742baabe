"""Timelines for critical alerts: the triggering login attempts and all post-login activity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
)

from sshsift.functions.events import is_success
from sshsift.functions.times import DAY, HOUR, WEEK, micros
from sshsift.operators.as_of import as_of
from sshsift.operators.joins import interval_join, skew_join
from sshsift.operators.ordered import running_min
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.scratch import materialize

# Timeline duration to use when no session close event is logged.
DEFAULT_SESSION_DURATION = DAY

_ACCOUNT = ["hostname", "username"]
_HOST_WIDE_KEY = ""


@dataclass(frozen=True)
class Timelines:
    # (alert_key, hostname, username, login_time, timeline_end, close_logged) for each case.
    spans: DataFrame
    # (alert_key, source_file, line_number, event_time, kind, raw) for each case and entry.
    entries: DataFrame


def build_case_timelines(
    activity: DataFrame, matches: DataFrame, after_session_micros: int = 0
) -> Timelines:
    """Build timelines for the success-after-failures `matches` among the `HostLogs` logins.

    A timeline contains the matched logins, the account's activity on the host, and host records
    with no username. It runs from the login until `after_session_micros` after the next session
    close with the same pid. If no such close is logged, it lasts DEFAULT_SESSION_DURATION.
    """
    logins = matches.filter(is_success()).select(
        "alert_key", *_ACCOUNT, "pid", "event_time"
    )
    alerted_host_activity = skew_join(
        activity, logins.select("hostname").distinct(), ["hostname"]
    )
    activity = materialize(alerted_host_activity, "host-activity")
    spans = materialize(
        _build_case_spans(logins, activity, after_session_micros), "timeline-spans"
    )

    columns = "alert_key", *POSITION_COLUMNS, "event_time", "kind", "raw"
    attempts = matches.withColumn("kind", col("status")).select(*columns)
    return Timelines(
        spans,
        attempts.union(_get_post_login_activity(activity, spans).select(*columns)),
    )


def _build_case_spans(
    logins: DataFrame, activity: DataFrame, after_session_micros: int
) -> DataFrame:
    session_keys = [*_ACCOUNT, "pid"]
    close_events = (
        activity.filter("kind = 'session_closed'")
        .select(*session_keys, "event_time")
        .dropna()
    )
    time_reversed = (
        df.withColumn("instant", -micros()) for df in (logins, close_events)
    )
    end = coalesce(
        col("close") + after_session_micros, micros() + DEFAULT_SESSION_DURATION
    )
    return as_of(*time_reversed, session_keys, {"close": running_min(micros())}).select(
        "alert_key",
        *_ACCOUNT,
        col("event_time").alias("login_time"),
        timestamp_micros(end).alias("timeline_end"),
        isnotnull("close").alias("close_logged"),
    )


def _get_post_login_activity(activity: DataFrame, spans: DataFrame) -> DataFrame:
    start = micros("login_time")
    end = micros("timeline_end")
    intervals = spans.withColumn(
        "username", explode(array("username", lit(_HOST_WIDE_KEY)))
    )
    activity = activity.fillna({"username": _HOST_WIDE_KEY})
    # Time bucketing prunes distant records for short intervals; long ones span too many buckets.
    is_short = end - start <= WEEK
    short_matches = interval_join(
        activity, intervals.filter(is_short), _ACCOUNT, start, end, 6 * HOUR
    )
    long_candidates = skew_join(activity, intervals.filter(~is_short), _ACCOUNT)
    return short_matches.unionByName(
        long_candidates.filter(micros().between(start, end))
    )
