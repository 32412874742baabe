"""Boundary tests for the triage jobs, with hand-computed expected results."""

from tests.builders import MICROSECOND_IN_MINUTES, at, failure, failures, success

DAY = 1440


def make_failure_burst(source_ip: str = "10.0.0.7", minute: float = 0) -> list[dict]:
    return failures(*[minute] * 5, source_ip=source_ip)


def make_network_ranges(**cidrs: str) -> list[dict]:
    return [{"cidr": cidr, "net_zone": zone} for zone, cidr in cidrs.items()]


def make_ticket(ticket_id: int, start: float, end: float, **overrides) -> dict:
    defaults = {"starts_at": at(start), "ends_at": at(end), "ticket_state": "approved"}
    return {
        "ticket_id": ticket_id,
        "cidr": f"10.1.0.{ticket_id}/32",
        **defaults,
        **overrides,
    }


def test_zone_uses_longest_prefix_match_even_with_null_country(run_job):
    ranges = [
        {"cidr": "10.0.0.0/8", "net_zone": "internal", "country": "XA"},
        *make_network_ranges(vpn="10.0.0.0/29"),
    ]
    events = [
        *make_failure_burst("::ffff:10.0.0.7"),
        *make_failure_burst("10.0.0.8"),
        *make_failure_burst("11.0.0.0"),
    ]
    result = run_job("alert_source_zones", auth_events=events, network_ranges=ranges)
    assert [row[1:] for row in result] == [
        ("10.0.0.8", "10.0.0.0/8", "internal", "XA"),
        ("11.0.0.0", None, "unknown", None),
        ("::ffff:10.0.0.7", "10.0.0.0/29", "vpn", None),
    ]


def test_host_with_criticality_four_escalates_alert_to_critical(run_job):
    criticality_by_host = {"a": 3, "b": 4, "c": 4, "d": None}
    hosts = [
        {"hostname": h, "criticality": n, "internet_facing": h == "a"}
        for h, n in criticality_by_host.items()
    ]
    targets_by_ip = {"10.1.0.1": "abcdx", "10.1.0.2": "aaaaa", "10.1.0.3": "ddddx"}
    events = [
        failure(0, source_ip=ip, hostname=h)
        for ip, hostnames in targets_by_ip.items()
        for h in hostnames
    ]
    result = run_job("alert_asset_priority", auth_events=events, host_assets=hosts)
    assert [row[2:] for row in result] == [
        (5, 1, 1, 4, "b", "critical"),
        (1, 0, 1, 3, "a", "high"),
        (2, 1, 0, None, None, "high"),
    ]


def test_accounts_are_evaluated_as_of_alert_end(run_job):
    changes = [
        ("a", 0, False),
        ("a", 0, True),
        ("b", -1, True),
        ("b", 0, None),
        ("c", MICROSECOND_IN_MINUTES, True),
    ]
    history = [
        {
            "change_id": n,
            "username": name,
            "valid_from": at(minute),
            "privileged": privileged,
        }
        for n, (name, minute, privileged) in enumerate(changes)
    ]
    history.append(
        {
            "change_id": 9,
            "username": "d",
            "valid_from": at(0),
            "account_state": "dormant",
        }
    )
    events = [failure(0, username=name) for name in "abcd"]
    result = run_job(
        "targeted_account_review", auth_events=events, account_history=history
    )
    assert [row[1:] for row in result] == [
        ("a", True, None, True, None, True),
        ("b", True, None, None, None, False),
        ("c", False, None, None, None, False),
        ("d", True, None, None, "dormant", True),
    ]


def test_threshold_without_alerts_is_reported_with_zero_counts(run_job):
    result = run_job(
        "privileged_success_thresholds", auth_events=[*failures(0, 1), success(2)]
    )
    assert result == [(False, n, int(n <= 2), int(n <= 2)) for n in range(1, 11)]


def test_identity_context_uses_one_day_lookback_and_two_minute_approval_window(run_job):
    event_specs = [
        *[("kim", "password_reset", -DAY), ("kim", "password_reset", -DAY - 1)],
        ("kim", "lockout", 0),
        *[
            ("kim", "mfa_denied", MICROSECOND_IN_MINUTES),
            ("Kim", "mfa_denied", -1),
            ("kim", "mfa_approved", 2),
        ],
        ("lee", "mfa_approved", -2 - MICROSECOND_IN_MINUTES),
    ]
    identity_events = [
        {
            "identity_event_id": n,
            "username": name,
            "event_kind": kind,
            "event_time": at(minute),
        }
        for n, (name, kind, minute) in enumerate(event_specs)
    ]
    events = [*failures(0, 0, 0), success(0)]
    events += [{**event, "username": "lee"} for event in events]
    result = run_job(
        "alert_identity_context",
        auth_events=events,
        identity_events=identity_events * 2,
    )
    assert [row[4:] for row in result] == [(1, 1, 0, True), (0, 0, 0, False)]


def test_counts_successes_strictly_after_alert_and_within_one_day(run_job):
    events = [
        *make_failure_burst(),
        success(0),
        success(MICROSECOND_IN_MINUTES, source_ip="10.1.0.1", hostname="db"),
    ]
    events += [success(DAY), success(DAY + 1), success(5, username="lee")]
    assert run_job("successes_after_alert", auth_events=events) == [
        (
            "SSH-BF-001",
            "10.0.0.7",
            "kim",
            2,
            1,
            at(MICROSECOND_IN_MINUTES),
            "db",
            "10.1.0.1",
        )
    ]


def test_indicator_validity_is_start_inclusive_and_end_exclusive(run_job):
    periods = {"first": (0, 10), "between": (11, 20), "last": (3 * DAY, 4 * DAY)}
    indicators = [
        {
            "indicator_id": n,
            "cidr": "10.0.0.0/24",
            "feed": feed,
            "confidence": 50 + n % 2,
        }
        | {"listed_at": at(start), "expires_at": at(end)}
        for n, (feed, (start, end)) in enumerate(periods.items())
    ]
    events = [
        *failures(-MICROSECOND_IN_MINUTES, 0, 10, 20),
        success(3 * DAY),
        failure(5, source_ip="10.0.1.0"),
    ]
    assert run_job(
        "reputation_matches", auth_events=events, threat_indicators=indicators * 2
    ) == [("10.0.0.7", 1, 1, at(0), at(3 * DAY), 2, ["first", "last"], 50)]


def test_suppression_requires_approved_ticket_matching_host_and_time(run_job):
    tickets = [
        make_ticket(1, 0, 1),
        make_ticket(2, 1, 2),
        make_ticket(3, -1, 0),
        make_ticket(4, 0, 1, hostname="db"),
    ]
    tickets.append(make_ticket(5, 0, 1, ticket_state="requested"))
    events = [event for n in range(1, 6) for event in make_failure_burst(f"10.1.0.{n}")]
    events.append(failure(1, source_ip="10.1.0.2"))
    result = run_job(
        "approved_test_suppression", auth_events=events, approved_tests=tickets
    )
    assert [row[1:] for row in result] == [
        (5, None, "suppressed"),
        (6, 5, "changed"),
        *[(5, 5, "kept")] * 3,
    ]


def test_triage_queue_ranks_post_alert_successes_first_and_approved_tests_last(run_job):
    events = [
        event
        for n in (1, 2, 3)
        for event in make_failure_burst(f"10.1.0.{n}", minute=n)
    ]
    events += [
        success(minute, source_ip=f"10.1.0.{n}")
        for n, minute in [(1, 60), (2, DAY + 3), (3, DAY + 3)]
    ]
    assert run_job(
        "alert_triage_queue", auth_events=events, approved_tests=[make_ticket(1, 0, 2)]
    ) == [
        ("SSH-BF-001 10.1.0.1", "benign_positive", 1, 3),
        ("SSH-BF-001 10.1.0.2", "attempted_intrusion", 0, 2),
        ("SSH-BF-001 10.1.0.3", "suspicious", 1, 1),
    ]


def test_internal_and_shared_ips_are_never_blocked(run_job):
    events = [event for n in range(1, 5) for event in make_failure_burst(f"10.{n}.0.1")]
    events += [success(60, source_ip=f"10.{n}.0.1", username="lee") for n in (1, 3)]
    events.append(success(60, source_ip="10.4.0.1"))
    ranges = make_network_ranges(scanner="10.1.0.0/16", nat="10.2.0.0/16")
    result = run_job("block_candidates", auth_events=events, network_ranges=ranges)
    assert [row[3:] for row in result] == [
        ("scanner", 1, "review"),
        ("nat", 0, "rate_limit"),
        ("unknown", 1, "rate_limit"),
        ("unknown", 0, "block"),
    ]
