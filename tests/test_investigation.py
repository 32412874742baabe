"""Tests for the session, command, SSH key and lateral movement investigation jobs.

Expected results are hand-computed. All log lines and keys are synthetic.
"""

import pytest

from tests.builders import (
    MICROSECOND_IN_MINUTES,
    at,
    failures,
    make_log_rows,
    record,
    make_session_message,
    success,
)


def test_session_closes_only_if_next_event_for_its_pid_is_a_close(run_job):
    events = [
        (0, "closed", 1),
        (1, "opened", 1),
        (2, "opened", 2),
        (3, "opened", 1),
        (4, "closed", 1),
    ]
    lines = make_log_rows(
        *(
            record(minute, make_session_message(action, pid=pid))
            for minute, action, pid in events
        )
    )
    assert run_job(
        "ssh_sessions", "opened_at", "pid", "closed_at", log_lines=lines
    ) == [
        (at(1), "1", None),
        (at(2), "2", None),
        (at(3), "1", at(4)),
    ]


def test_sudo_commands_match_alert_host_and_account_within_one_hour(run_job):
    def make_sudo_line(
        minute: float, command: str, user: str = "kim", host: str = "node-1"
    ) -> str:
        return record(minute, f"sudo: {user} : TTY=pts/0 ; COMMAND={command}", host)

    lines = make_log_rows(
        *(event["raw"] for event in [*failures(0, 0, 0), success(1)]),
        *[
            make_sudo_line(1 - MICROSECOND_IN_MINUTES, "early"),
            make_sudo_line(1, "first"),
        ],
        *[
            make_sudo_line(61, "a COMMAND=b"),
            make_sudo_line(61 + MICROSECOND_IN_MINUTES, "late"),
        ],
        *[
            make_sudo_line(2, "other user", user="lee"),
            make_sudo_line(2, "other host", host="db"),
        ],
    )
    result = run_job(
        "sudo_after_suspicious_login", "command_time", "command", log_lines=lines
    )
    assert result == [(at(1), "first"), (at(61), "a COMMAND=b")]


def test_ssh_key_is_exposed_if_any_of_its_accounts_is_compromised(run_job):
    def make_key_login(minute: float, user: str, fingerprint: str) -> dict:
        return success(
            minute,
            username=user,
            auth_method="publickey",
            raw=f"ssh2: RSA {fingerprint}",
        )

    events = [*failures(0, 0, 0), success(1), make_key_login(60, "kim", "SHA256:a")]
    events += [
        make_key_login(70, "lee", key)
        for key in ("SHA256:a", "SHA256:A", "SHA256:", "SHA256:b c")
    ]
    assert run_job("exposed_ssh_keys", auth_events=events) == [
        ("SHA256:A", 1, ["lee"], 1, 1, at(70), at(70), False),
        ("SHA256:a", 2, ["kim", "lee"], 1, 1, at(60), at(70), True),
    ]


def test_lateral_movement_requires_later_login_to_another_host_within_one_hour(run_job):
    hosts = [{"hostname": f"node-{n}", "host_ip": f"10.9.0.{n}"} for n in range(1, 9)]

    def make_hop(minute: float, source: int, target: int) -> dict:
        return success(minute, source_ip=f"10.9.0.{source}", hostname=f"node-{target}")

    valid_hops = [make_hop(60 * n, n, n + 1) for n in range(1, 8)]
    invalid_hops = [
        make_hop(0, 1, 5),
        make_hop(5, 1, 1),
        make_hop(60 + MICROSECOND_IN_MINUTES, 1, 5),
    ]
    events = [*failures(0, 0, 0), success(0), *valid_hops, *invalid_hops]
    result = run_job(
        "lateral_movement", "hops", "event_time", auth_events=events, host_assets=hosts
    )
    assert result == [(n, at(60 * n)) for n in range(8)]


def test_host_with_inbound_edges_has_highest_pivot_rank(run_job):
    hosts = [{"hostname": "a", "host_ip": "10.0.0.7"}, {"hostname": "b"}]
    events = [success(0, hostname=host) for host in "abbx"]
    # At PageRank convergence, a = 0.075 + 0.425 * b and a + b = 1.
    assert run_job("host_pivot_rank", auth_events=events, host_assets=hosts) == [
        ("a", 0, 1, pytest.approx(0.5 / 1.425)),
        ("b", 1, 0, pytest.approx(0.925 / 1.425)),
    ]


def test_host_activity_parses_each_format_and_ignores_near_misses(run_job):
    cases = {
        "sshd-session: pam_unix(sshd:session): session opened for user a(1)": "session_opened a",
        "sshd: pam_unix(sshd:session): session closed for user b": "session_closed b",
        "CRON[5]: pam_unix(cron:session): session opened for user c by (uid=0)": "cron_run c",
        "sudo:   d : user NOT in sudoers": "sudo d",
        "su[5]: FAILED SU (to root) e on pts/0": "su e",
        "keywatch: (f) added key RSA": "new_key f",
        "crontab[5]: (g) REPLACE (root)": "cron_change g",
        "systemctl: (h) enabled x.service": "new_service h",
        "useradd: new user: name=i": "new_user None",
        "groupadd: new group: name=j": "new_group None",
        "usermod: anything": "account_change None",
    }
    near_misses = [
        "SU: (to root) e",
        "sudo: d(1) : x",
        "crontab: (g) LIST",
        "logger: usermod: anything",
    ]
    lines = make_log_rows(
        *(record(0, text) for text in [*cases, *near_misses]),
        "Feb 30 01:00:00 db usermod: x",
    )
    result = run_job(
        "host_activity", "line_number", "kind", "username", admin_lines=lines
    )
    assert [f"{kind} {user}" for _, kind, user in result] == list(cases.values())
