"""Test log collection and alert archive jobs against hand-computed results on synthetic rows."""

from dataclasses import asdict
from datetime import date

from sshsift.settings import DEFAULT_SETTINGS
from tests.builders import (
    MICROSECOND_IN_MINUTES,
    at,
    failure,
    failures,
    make_log_rows,
    record,
    success,
)

DAY = 1440


def test_flags_line_with_multiple_address_clauses_as_forged(run_job):
    suffixes = [
        "",
        " from 10.0.0.2 port 2 from 10.0.0.3 port 3",
        " from 10.0.0.2 port x",
    ]
    message = "sshd: Failed password for a from 10.0.0.1 port 1"
    result = run_job(
        "forged_address_lines",
        log_lines=make_log_rows(*(record(0, message + suffix) for suffix in suffixes)),
    )
    assert result == [("auth.log", 2, "node-1", "10.0.0.1", "10.0.0.3", 3)]


def test_flags_record_as_replayed_only_if_duplicated_across_files(run_job):
    cross_file, single_file, non_sshd = (
        record(0, text) for text in ("sshd: a", "sshd: b", "cron: c")
    )
    lines = [
        *make_log_rows(single_file, single_file, cross_file, cross_file, non_sshd),
        *make_log_rows(cross_file, non_sshd, name="auth.log.1"),
    ]
    assert run_job("replayed_lines", log_lines=lines) == [
        (cross_file, 2, 3, "auth.log", 3)
    ]


def test_reports_log_gaps_longer_than_one_day(run_job):
    events = [*failures(0, DAY, 2 * DAY + 1), success(DAY, hostname="gone")]
    assert run_job(
        "log_silences", auth_events=[*events, success(DAY + 1, hostname="recent")]
    ) == [
        ("gone", at(DAY), None, 86_460, 1),
        ("node-1", at(DAY), at(2 * DAY + 1), 86_460, 3),
    ]


def test_flags_clock_drift_over_one_minute(run_job):
    delays = {
        "a": [-1 - MICROSECOND_IN_MINUTES, 9],
        "b": [1 + MICROSECOND_IN_MINUTES, 9],
        "c": [-5, -1, 0],
        "d": [1, 9, 9],
    }
    events = [
        failure(0, hostname=h, received_at=at(d))
        for h, host_delays in delays.items()
        for d in host_delays
    ]
    result = run_job(
        "host_clock_drift", "hostname", "clock_state", auth_events=[*events, failure(0)]
    )
    assert result == [("a", "ahead"), ("b", "behind"), ("c", "ok"), ("d", "ok")]


def test_event_is_late_if_behind_watermark_of_strictly_earlier_arrivals(run_job):
    arrivals = [(20, 30), (0, 30), (10, 31), (9, 32)]
    events = [failure(time, received_at=at(arrival)) for time, arrival in arrivals]
    columns = "event_time", "newest_seen", "late_seconds"
    assert run_job("late_arrival_audit", *columns, auth_events=events) == [
        (at(9), at(20), 660)
    ]


def test_duplicate_events_can_trigger_or_inflate_alerts(run_job):
    bursts = {
        "10.1.0.1": [0, 1, 2, 3, 3],
        "10.1.0.2": [0, 1, 2, 3, 4, 4],
        "10.1.0.3": range(5),
    }
    events = [
        event
        for ip, times in bursts.items()
        for event in failures(*times, source_ip=ip)
    ]
    result = run_job("alerts_without_copies", auth_events=events)
    assert [row[1:] for row in result] == [
        (5, None, "suppressed"),
        (6, 5, "changed"),
        (5, 5, "kept"),
    ]


def test_clock_drift_can_mask_alerts(run_job):
    events = [
        *failures(0, 0, 0, received_at=at(0)),
        *failures(60, 60, hostname="fast", received_at=at(0)),
    ]
    events += failures(*[60] * 5, hostname="fast", source_ip="10.1.0.1")
    assert run_job("clock_corrected_alerts", auth_events=events) == [
        ("SSH-BF-001 10.0.0.7", None, 5)
    ]


def test_rollup_event_counts_are_additive_but_distinct_counts_are_not(run_job):
    events = [*failures(0, 0), success(0, hostname="db", username="lee")]
    events.append(success(900, auth_method="publickey", source_ip="10.1.0.1"))
    assert run_job("auth_activity_rollup", auth_events=events) == [
        ("day", "2025-12-10", "", 2, 1, 0, 1, 2, 2 / 3),
        ("day", "2025-12-11", "", 0, 0, 1, 1, 1, 0),
        ("host_day", "2025-12-10", "db", 0, 1, 0, 1, 1, 0),
        ("host_day", "2025-12-10", "node-1", 2, 0, 0, 1, 1, 1),
        ("host_day", "2025-12-11", "node-1", 0, 0, 1, 1, 1, 0),
        ("total", "", "", 2, 1, 1, 2, 2, 0.5),
    ]


def test_technique_trends_compare_with_previous_calendar_week(run_job):
    monday = 5 * DAY - 540
    alerts = [
        {"alert_id": n, "first_seen": at(time), "mitre_techniques": ["T1", "T1", None]}
        for n, time in enumerate([0, monday - 1, monday, monday + 14 * DAY])
    ]
    columns = "week_start", "alerts", "alert_change"
    assert run_job("technique_trends", *columns, alert_archive=alerts * 2) == [
        (date(2025, 12, 8), 2, 2),
        (date(2025, 12, 15), 1, -1),
        (date(2025, 12, 29), 1, 1),
    ]


def test_groups_alerts_transitively_by_source_or_account_on_same_host(run_job):
    alert_attrs = [("x", None, "a"), ("x", "kim", "ab"), ("y", "kim", "b")]
    alert_attrs += [(None, "kim", "c"), (None, None, "a")]
    alerts = [
        {"alert_id": n, "source_ip": source, "username": user, "hostnames": list(hosts)}
        for n, (source, user, hosts) in enumerate(alert_attrs)
    ]
    result = run_job("related_alert_groups", alert_archive=alerts * 2)
    assert result == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)]


def test_rule_precision_uses_latest_verdict_per_alert(run_job):
    benign = "benign_positive"
    verdicts = [
        (0, benign, "a"),
        (0, "suspicious", None),
        (1, benign, "c"),
        (2, benign, "b"),
    ]
    closures = [
        {"closure_id": n, "alert_id": alert_id, "recorded_at": at(0)}
        | {"classification": verdict, "false_positive_cause": cause}
        for n, (alert_id, verdict, cause) in enumerate(
            [*verdicts, (3, None, "a"), (9, benign, "a")]
        )
    ]
    alerts = [{"alert_id": n, "rule_id": "SSH-BF-001"} for n in range(5)]
    result = run_job("rule_precision", alert_archive=alerts, case_closures=closures)
    assert result == [("SSH-BF-001", "unknown", 5, 3, 2, 1 / 3, "b")]


def test_ranks_archived_alerts_by_severity_then_time(run_job):
    alert_attrs = [
        ("High", at(0)),
        ("low", at(1)),
        ("critical", None),
        ("critical", at(9)),
        (None, at(-1)),
    ]
    alerts = [
        {"alert_id": n, "run_id": 1, "severity": severity, "first_seen": time}
        for n, (severity, time) in enumerate(alert_attrs)
    ]
    result = run_job(
        "ranked_alerts", "alert_rank", "alert_id", alert_archive=alerts * 2
    )
    assert result == [(1, 3), (2, 2), (3, 1), (4, 4), (5, 0)]


def test_reports_each_validation_error_in_archived_alerts(run_job):
    valid_alert = {
        "rule_id": "SSH-BF-001",
        "severity": "low",
        "hostnames": ["a"],
        "source_ip": "::1",
    }
    valid_alert |= {
        "username": "kim",
        "first_seen": at(0),
        "last_seen": at(5),
        "event_count": 11,
    }
    valid_alert |= {"evidence": ["line"] * 10, "run_settings": asdict(DEFAULT_SETTINGS)}
    invalid_cases = {
        "severity": {"severity": "Low"},
        "hosts": {"hostnames": []},
        "source": {"source_ip": None},
        "users": {"username": None, "unique_users": []},
        "times": {"last_seen": at(-MICROSECOND_IN_MINUTES)},
        "count": {"event_count": None},
        "evidence": {"event_count": 9},
        "settings": {
            "run_settings": valid_alert["run_settings"] | {"spray_user_threshold": 0}
        },
        "window": {"last_seen": at(5 + MICROSECOND_IN_MINUTES)},
    }
    alerts = [
        {"alert_id": n, **valid_alert, **overrides}
        for n, overrides in enumerate([{}, *invalid_cases.values()])
    ]
    result = run_job("validate_archived_alerts", alert_archive=alerts * 2)
    assert [row[1:] for row in result] == [
        (True, []),
        *((False, [name]) for name in invalid_cases),
    ]


def test_year_rolls_over_only_when_month_jumps_by_more_than_six(run_job):
    lines = make_log_rows(
        *(
            f"{month} 1 00:00:00 db sshd: a"
            for month in "Jul Jan Jul Dec Jan Dec Jan".split()
        )
    )
    result = run_job(
        "syslog_year_rollover", "line_number", "inferred_year", log_lines=lines
    )
    assert [year for _, year in result] == [2025, 2025, 2025, 2025, 2026, 2025, 2026]
