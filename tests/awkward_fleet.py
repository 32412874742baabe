"""Generate a small fleet dataset of edge cases: ties, boundary values, duplicates and nulls.

Timestamps are aligned to whole minutes, plus or minus a microsecond, and the data is skewed toward
one IP, one host and one account. All of it, including the malformed lines, is synthetic.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from sshsift.settings import SETTING_NAMES
from tests.builders import make_arrow_table, make_log_rows

HOT_ADDRESS = "203.0.113.9"
HOSTS = ["gate", "gate", "gate", "Gate", "api-1", "db-1", "db-2", "étoile"]
USERS = ["root"] * 5 + [
    "Root",
    "null",
    "o'neil",
    'a"b,c;d',
    "x\\y",
    "zoë",
    "zoe\u0308",
    "😀",
]
FLEET_ADDRESSES = ["10.0.0.1", "10.0.0.2", "10.0.0.130"]
ADDRESSES = [HOT_ADDRESS] * 7 + FLEET_ADDRESSES
ADDRESSES += [
    "198.51.100.4",
    "::ffff:198.51.100.4",
    "2001:db8::5",
    "fe80::1%eth0",
    "192.0.2.1",
]
CIDRS = [
    "10.0.0.0/8",
    "10.0.0.0/25",
    "203.0.113.9/32",
    "203.0.112.0/23",
    "198.51.100.0/22",
]
CIDRS += ["2001:db8::/53", "fe80::/10", "::/0"]
MALFORMED_LINES = [
    "",
    "   ",
    "# rotated",
    "\ufeffDec  9 01:00:00 gate sshd[1]: Failed password for root from 10.0.0.1 port 22",
    "Dec  9 01:00:00 gate sshd: ",
    "Dec  9 01:00:00 gate sshd: \t",
    "Dec\u00a09\x1c01:00:00\u2003gate\tsshd:  Failed password for a from 10.0.0.1 port 022x\u2028",
    "Feb 29 01:00:00 gate sshd[1]: Failed password for root from 10.0.0.1 port 22",
    "Foo  9 24:00:00 gate sshd[1]: Failed password for root from host.example port 22",
    "Jan  1 00:00:60 gate sshd[1]: Accepted password for root from 0:0:0:0:0:FFFF:A00:1 port 1",
    "0000-01-01T00:00:00Z gate sshd[1]: Failed password for root from 10.0.0.1 port 22",
    "2025-12-09T01:00:00+24:00 gate sshd[1]: Failed password for root from 10.0.0.1 port 22",
    "2025-12-09T01:00:00.1234569 gate sshd[1]: Failed password for a from 2001:DB8:0::05 port 7",
    "2025-12-09T01:00:00Z gate sshd[1]: Failed password for root from 10.0.0.1 port "
    + "9" * 30,
    "2025-12-09T01:00:00Z gate sshd[1]: Failed password for a from ::1 port 1 from ::2 port 2",
    "2025-12-09T01:00:00Z gate sshd-session: Failed none for root from 10.0.0.1 port 22",
    "Dec  9 01:00:00 gate sshd: message repeated 3 times: [ Failed password for a from ::1 port 2]",
    "Dec  9 01:00:00 gate sshd: message repeated 0 times: [ Failed password for a from ::1 port 2]",
]


class _RandomDataGenerator(random.Random):
    def time(self, days=(8, 15, 22, 23, 32)) -> datetime:
        """Return a random timestamp near midnight on one of `days`, where day 1 is December 1."""
        jitter = timedelta(
            minutes=self.randint(-12, 12), microseconds=self.choice([0] * 8 + [-1, 1])
        )
        return (
            datetime(2025, 11, 30, tzinfo=UTC)
            + timedelta(days=self.choice(days))
            + jitter
        )

    def maybe(self, *choices):
        return None if self.random() < 0.15 else self.choice(choices)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)


def write(output_dir: Path, seed: int) -> None:
    rng = _RandomDataGenerator(seed)
    lines = _generate_log_lines(rng)
    tables = {
        "auth_events": _generate_auth_events(rng),
        "log_lines": lines,
        "log_files": _generate_log_files(rng, lines),
        **_generate_archive_tables(rng),
        **_generate_fleet_tables(rng),
        "admin_lines": _generate_admin_lines(_RandomDataGenerator(seed)),
    }
    tables["login_reviews"] = _generate_login_reviews(
        _RandomDataGenerator(seed), tables["auth_events"]
    )
    tables["alert_archive"] += _generate_alerts_with_evidence(
        _RandomDataGenerator(seed)
    )
    tables["log_lines"] += _generate_recoverable_lines(_RandomDataGenerator(seed))
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _generate_admin_lines(rng: _RandomDataGenerator) -> list[dict]:
    templates = [
        "su[3]: (to root) {}",
        "su: FAILED SU (to a) {} on tty",
        "keywatch: ({}) added key",
    ]
    templates += [
        "crontab[4]:\t({}) REPLACE (a)",
        "systemctl: ({}) enabled",
        "Usermod: {}",
        "usermod: {}",
    ]
    templates += [
        "useradd: new user: {}",
        "useradd: new group: {}",
        "sudo: {}\u00a0: COMMAND=a",
    ]
    messages = (rng.choice(templates).format(rng.choice(USERS)) for _ in range(120))
    lines = [
        f"{rng.time().isoformat()} {rng.choice(HOSTS)} {message}"
        for message in messages
    ]
    return [
        *make_log_rows(*lines[:80], "", name="_old/admin[1].log"),
        *make_log_rows(*lines[70:], name=".admin:1.log"),
    ]


def _generate_login_reviews(
    rng: _RandomDataGenerator, events: list[dict]
) -> list[dict]:
    reviewed_events = rng.sample(
        [event for event in events if event["username"] in USERS[:7]], 60
    )
    reviews = [
        {
            **{name: event[name] for name in ("source_file", "line_number")},
            "review_id": review_id,
            "reviewed_at": rng.time([40]).replace(minute=0, microsecond=0),
            "verdict": rng.maybe("owner", "takeover", "takeover", "Takeover"),
        }
        for review_id, event in enumerate(rng.choices(reviewed_events, k=150))
    ]
    return rng.with_copies(reviews)


def _generate_alerts_with_evidence(rng: _RandomDataGenerator) -> list[dict]:
    alerts = []
    for alert_id in range(2000, 2200):
        usernames = rng.choice([["root"], USERS[4:8]])
        logins = [
            _generate_event(
                rng,
                event_time=rng.time([8]),
                username=rng.choice(usernames),
                hostname=rng.choice(["gate"] * 12 + ["Gate"]),
                source_ip=rng.choice([HOT_ADDRESS] * 30 + ["10.0.0.1"]),
            )
            for _ in range(rng.randint(1, 12))
        ]
        times = sorted(login["event_time"] for login in logins)
        setting_values = [1, 2, 2, 3, 3, 4, 5, 0, None, 2**31 - 1]
        alerts.append(
            {
                "alert_id": alert_id,
                "run_id": 3,
                "generated_at": rng.time([-10]),
                "rule_id": rng.choice(["SSH-BF-001", "SSH-PS-002", "SSH-SAF-003"]),
                "source_ip": rng.maybe(HOT_ADDRESS),
                "hostnames": rng.maybe([], ["gate", None], ["gate", "Gate"]),
                "unique_users": rng.maybe([], usernames, usernames, ["root"]),
                "first_seen": rng.maybe(*times[:1] * 9, times[-1]),
                "last_seen": rng.maybe(times[-1]),
                "event_count": rng.maybe(len(logins), len(logins), 11),
                "evidence": [
                    login["raw"] + rng.choice(["", "\r\n"]) for login in logins
                ],
                "run_settings": {
                    name: rng.choice(setting_values) for name in SETTING_NAMES
                },
            }
        )
    return rng.with_copies(alerts)


def _generate_recoverable_lines(rng: _RandomDataGenerator) -> list[dict]:
    """Generate logins that only the extended parser accepts, with matching session-close lines."""
    tags = [
        "sshd-session:",
        *(f"sshd: message repeated {n} times: [" for n in (1, 2, 3, 40)),
    ]
    lines = []
    for event in (_generate_event(rng) for _ in range(60)):
        lines.append(event["raw"].replace("sshd[7]:", rng.choice(tags)))
        close_message = (
            f"pam_unix(sshd:session): session closed for user {event['username']}"
        )
        lines.append(
            f"{rng.time().isoformat()} {event['hostname']} sshd[7]: {close_message}"
        )
    return make_log_rows(*lines, name="new/auth.log")


def _generate_event(rng: _RandomDataGenerator, **overrides) -> dict:
    event = {
        "source_file": rng.choice(
            ["a/auth.log", "a/auth.log", "a/auth.log.1", "_b: c%+.gz"]
        ),
        "event_time": rng.time(),
        "utc_offset_minutes": rng.choice([0, 0, 120, -210]),
        "hostname": rng.choice(HOSTS),
        "username": rng.choice(USERS),
        "source_ip": rng.choice(ADDRESSES),
        "source_port": rng.choice([22, 65535]),
        "status": rng.choice(["failure", "failure", "success"]),
        **overrides,
    }
    failed = event["status"] == "failure"
    method = "password" if failed else rng.choice(["password", "publickey"])
    tz = timezone(timedelta(minutes=event["utc_offset_minutes"]))
    timestamp = event["event_time"].astimezone(tz).isoformat()
    if timestamp.endswith(":00+00:00") and rng.random() < 0.5:
        timestamp = f"{event['event_time']:%b %e %H:%M:%S}"
    user_prefix = "invalid user " if failed and rng.random() < 0.4 else ""
    key_suffix = f": RSA SHA256:{rng.choice('kKq')}" if method == "publickey" else ""
    clock_skew = {"db-1": -7, "db-2": 9}.get(event["hostname"], 0)
    delay = timedelta(minutes=clock_skew + rng.choice([-2, 0, 0, 1, 2, 11, 2000]))
    return {
        **event,
        "auth_method": method,
        "received_at": rng.maybe(event["event_time"] + delay),
        "raw": (
            f"{timestamp} {event['hostname']} sshd[7]: {'Failed' if failed else 'Accepted'} {method} for"
            f" {user_prefix}{event['username']} from {event['source_ip']} port {event['source_port']}{key_suffix}"
        ),
    }


def _generate_auth_events(rng: _RandomDataGenerator) -> list[dict]:
    events = [_generate_event(rng) for _ in range(900)]
    for i in range(240):
        ip_template = rng.choice(
            ["172.16.1.{}", "::ffff:172.16.1.{}", "2001:db8:0:1::{}", "::{}"]
        )
        events.append(
            _generate_event(
                rng, source_ip=ip_template.format(i % 40 + 1), status="failure"
            )
        )
    for bot in range(12):
        user_ids = range(bot, bot + 8) if bot < 9 else range(30, 52)
        for step, user_id in enumerate(user_ids):
            time = rng.time([8]) + timedelta(hours=8 * step)
            attempt = {
                "source_ip": f"100.64.{bot}.1",
                "username": f"n{user_id}",
                "event_time": time,
            }
            events.append(_generate_event(rng, status="failure", **attempt))
    for num_runs, host in ((19, "api-1"), (20, "db-1"), (31, "db-2")):
        job = {"hostname": host, "username": "svc", "source_ip": "10.9.9.9"}
        start = rng.time()
        for run in range(num_runs):
            time = start + timedelta(seconds=60 * run + 6 * (run == 4) + 7 * (run > 9))
            events.append(
                _generate_event(rng, status="failure", event_time=time, **job)
            )
        events.append(_generate_event(rng, status="success", **job))
    events = rng.with_copies(events)
    rng.shuffle(events)
    return [{**event, "line_number": 3 * i + 1} for i, event in enumerate(events)]


def _generate_log_lines(rng: _RandomDataGenerator) -> list[dict]:
    files: dict[str, list[str]] = {
        "broken/" + "é" * 150: MALFORMED_LINES[3:] + MALFORMED_LINES
    }
    for event in rng.with_copies([_generate_event(rng) for _ in range(600)]):
        header = f"{rng.time().isoformat()} {event['hostname']}"
        pam_prefix = (
            f"{header} sshd[{rng.randint(1, 2)}]: pam_unix(sshd:session): session"
        )
        extra_line = rng.choice(
            [
                f"{pam_prefix} opened for user {event['username']}(uid=0) by (uid=0)",
                f"{pam_prefix} closed for user {event['username']}",
                f"{header} sudo:  {event['username']} : USER=root ; COMMAND=/bin/make COMMAND=x ",
                f"{header} useradd[5]: new user: name=helper",
                rng.choice(MALFORMED_LINES),
            ]
        )
        files.setdefault(event["source_file"], []).extend([event["raw"], extra_line])
    return [
        {"source_file": name, "line_number": line_number, "raw": raw}
        for name, lines in files.items()
        for line_number, raw in enumerate(lines, start=1)
    ]


def _generate_log_files(rng: _RandomDataGenerator, lines: list[dict]) -> list[dict]:
    contents = {
        "empty": b"",
        "unreadable": None,
        "../blank": b"\n",
        ".cut": b"a\xe2\x82\r\r\nb",
    }
    for line in lines:
        line_ending = rng.choice([b"\n", b"\n", b"\r\n", b"\r", b" \xff\xed\xa0\x80\n"])
        name = line["source_file"]
        contents[name] = contents.get(name, b"#\n") + line["raw"].encode() + line_ending
    return [
        {"source_file": name, "collected_at": rng.time([23, 25]), "file_bytes": content}
        for name, content in contents.items()
    ]


def _generate_archive_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    alerts = []
    for alert_id in rng.sample(range(1000), 150):
        first_seen = rng.time([-34, -27, -20, 1])
        event_count = rng.choice([0, 3, 10, 12])
        settings = {
            name: rng.choice([5] * 20 + [0, None, 2**31 - 1]) for name in SETTING_NAMES
        }
        alerts.append(
            {
                "alert_id": alert_id,
                "run_id": rng.choice([1, 1, 1, 2]),
                "generated_at": rng.time([-40, -10]),
                "rule_id": rng.choice(
                    ["SSH-BF-001", "SSH-PS-002", "SSH-SAF-003", "OTHER"]
                ),
                "severity": rng.maybe("critical", "high", "medium", "low", "HIGH"),
                "mitre_techniques": rng.maybe(
                    [], ["T1110", "T1110", None], ["T1110.001"]
                ),
                "source_ip": rng.maybe(
                    rng.choice(ADDRESSES), f"172.16.1.{rng.randint(1, 60)}"
                ),
                "hostnames": rng.maybe([], [None], rng.sample(HOSTS, 2)),
                "username": rng.maybe(None, f"n{rng.randint(1, 15)}"),
                "first_seen": rng.maybe(first_seen),
                "last_seen": rng.maybe(
                    first_seen + timedelta(minutes=rng.choice([-1, 0, 5, 5, 6]))
                ),
                "event_count": rng.maybe(event_count),
                "unique_users": rng.maybe([], ["root"]),
                "evidence": rng.maybe(["line"] * min(event_count, 10), ["line", None]),
                "run_settings": rng.maybe(settings),
            }
        )
    closures = [
        {
            "closure_id": closure_id,
            "alert_id": rng.choice([rng.choice(alerts)["alert_id"]] * 3 + [1001]),
            "recorded_at": rng.time([-35, -5]).replace(minute=0, microsecond=0),
            "classification": rng.maybe("benign_positive", "suspicious"),
            "false_positive_cause": rng.maybe("user_error", "approved_scanner"),
            "notes": rng.maybe('said "no"\ntwice'),
        }
        for closure_id in range(300)
    ]
    return {
        "alert_archive": rng.with_copies(alerts),
        "case_closures": rng.with_copies(closures),
    }


def _generate_fleet_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    event_kinds = ["mfa_approved", "mfa_denied", "lockout", "password_reset"]
    zones = [
        "internal",
        "jump",
        "external",
        "scanner",
        "cloud",
        "jump",
        "vpn",
        "external",
    ]
    identity_events = [
        {
            "identity_event_id": event_id,
            "event_time": rng.time(),
            "username": rng.maybe(*USERS),
            "event_kind": rng.choice(event_kinds),
        }
        for event_id in range(200)
    ]
    indicators = [
        {
            "indicator_id": indicator_id,
            "cidr": rng.choice(CIDRS),
            "feed": rng.choice(["alpha", "Beta"]),
            "confidence": rng.maybe(10, 90),
            "listed_at": rng.time(),
            "expires_at": rng.maybe(rng.time()),
        }
        for indicator_id in range(30)
    ]
    return {
        "identity_events": rng.with_copies(identity_events),
        "threat_indicators": rng.with_copies(indicators),
        "host_assets": [
            {
                "hostname": hostname,
                "host_ip": rng.maybe(*FLEET_ADDRESSES),
                "host_role": rng.maybe("jump", "api", "store"),
                "criticality": rng.maybe(1, 4, 4),
                "internet_facing": rng.maybe(True, False),
            }
            for hostname in ("gate", "api-1", "db-1", "db-2", "étoile", "retired")
        ],
        "account_history": [
            {
                "change_id": change_id,
                "username": rng.choice(USERS[:-2]),
                "valid_from": rng.time(),
                "account_kind": rng.maybe("person", "person", "service", "shared"),
                "privileged": rng.maybe(True, False, False),
                "account_state": rng.maybe("active", "active", "dormant", "disabled"),
            }
            for change_id in range(80)
        ],
        "approved_tests": [
            {
                "ticket_id": ticket_id,
                "cidr": rng.choice(CIDRS),
                "hostname": rng.maybe(None, "gate", "db-1", ""),
                "starts_at": rng.time(),
                "ends_at": rng.maybe(rng.time()),
                "ticket_state": rng.maybe(
                    "approved", "approved", "Approved", "cancelled"
                ),
            }
            for ticket_id in range(60)
        ],
        "network_ranges": [
            {
                "cidr": cidr,
                "net_zone": zone,
                "country": rng.maybe("XA", "XB"),
                "latitude": rng.maybe(rng.uniform(-80, 80)),
                "longitude": rng.uniform(-180, 180),
            }
            for cidr, zone in zip(CIDRS, zones)
        ],
        "detection_profiles": [
            {"profile_name": name, **dict(zip(SETTING_NAMES, settings))}
            for name, settings in {
                "unset": [None] * 6,
                "least": [1] * 6,
                "most": [2**31 - 1] * 6,
                "endless": [50, 2**31 - 1, 9, 2**31 - 1, 20, 2**31 - 1],
                "broken": [5, None, 0, -1, 3, 10],
            }.items()
        ],
    }
