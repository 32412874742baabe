"""Boundary tests for each threat hunting job, with hand-computed expected results."""

import math

import pytest

from tests.builders import MICROSECOND_IN_MINUTES, at, failure, failures, success

DAY = 1440


def make_failures_from_addresses(addresses, minutes, **overrides):
    return [
        failure(time, source_ip=ip, **overrides) for ip, time in zip(addresses, minutes)
    ]


def test_distributed_brute_force_requires_five_low_volume_sources_in_ten_minutes(
    run_job,
):
    ips = [f"10.1.{n}.1" for n in range(5)]
    events = [
        *make_failures_from_addresses(ips, [0, 0, 3, 7, 10], username="hit"),
        *make_failures_from_addresses(
            ips, [60, 60, 63, 67, 70 + MICROSECOND_IN_MINUTES], username="too-slow"
        ),
        *make_failures_from_addresses(ips[:4], [120] * 4, username="one-is-loud"),
        *failures(*[120] * 5, username="one-is-loud"),
    ]
    assert run_job("distributed_brute_force", auth_events=events) == [
        ("hit", 5, 1, 5, at(0), at(10))
    ]


def test_subnet_brute_force_groups_by_subnet_across_address_formats(run_job):
    same_subnet_ips = [
        "10.1.1.1",
        "10.1.1.1",
        "10.1.1.255",
        "::ffff:10.1.1.1",
        "10.1.1.9",
    ]
    events = [
        *make_failures_from_addresses(same_subnet_ips, [0, 1, 2, 3, 5]),
        *make_failures_from_addresses(
            ["10.1.2.0", "10.1.2.1"] * 3, [0, 1, 2, 3, 5 + MICROSECOND_IN_MINUTES]
        ),
        *make_failures_from_addresses(
            [f"2001:db8:0:1:{n}::1" for n in range(1, 6)], [9] * 5
        ),
    ]
    assert run_job("subnet_brute_force", auth_events=events) == [
        ("10.1.1.0/24", 5, 4, at(0), at(5)),
        ("2001:db8:0:1::/64", 5, 5, at(9), at(9)),
    ]


def test_low_and_slow_requires_twenty_failures_in_a_week_without_a_burst(run_job):
    hourly = [60 * hour for hour in range(19)]
    events = [
        *failures(*hourly, 7 * DAY, source_ip="10.1.0.1"),
        *failures(*hourly, 7 * DAY + 1, source_ip="10.1.0.2"),
        *failures(*hourly, 1, 2, 3, 4, source_ip="10.1.0.3"),
    ]
    result = run_job("low_and_slow_guessing", auth_events=events)
    assert result == [("10.1.0.1", 20, 1, 1, 3, at(0), at(7 * DAY))]


def test_windows_sharing_a_failure_merge_into_one_episode(run_job):
    events = failures(
        0, 0, 0, 0, 5, 10, 10, 10, 10, 10, *[15 + MICROSECOND_IN_MINUTES] * 5, *[60] * 4
    )
    assert run_job("attack_episodes", auth_events=events) == [
        ("10.0.0.7", at(0), at(10), 10, 6, 1),
        (
            "10.0.0.7",
            at(15 + MICROSECOND_IN_MINUTES),
            at(15 + MICROSECOND_IN_MINUTES),
            5,
            5,
            1,
        ),
    ]


def test_each_host_class_has_its_own_threshold(run_job):
    hosts = [
        {"hostname": "jump", "host_role": "jump", "internet_facing": True},
        {"hostname": "web", "internet_facing": True},
    ]
    events = [
        failure(0, hostname=host, source_ip=address)
        for host, threshold in {"jump": 10, "web": 3, "unlisted": 5}.items()
        for address in ["10.1.0.1"] * threshold + ["10.1.0.2"] * (threshold - 1)
    ]
    columns = "hostname", "source_ip", "threshold"
    assert run_job(
        "host_class_thresholds", *columns, auth_events=events, host_assets=hosts
    ) == [
        ("jump", "10.1.0.1", 10),
        ("unlisted", "10.1.0.1", 5),
        ("web", "10.1.0.1", 3),
    ]


def test_account_enumeration_requires_four_distinct_invalid_usernames(run_job):
    def make_probes(usernames: str, address: str):
        overrides = {
            "raw": "sshd: Failed password for invalid user x",
            "source_ip": address,
        }
        return [failure(0, username=name, **overrides) for name in usernames]

    events = [
        *make_probes("aAbcc", "10.0.0.7"),
        *failures(1, 2),
        success(3, username="lee"),
    ]
    events += [*make_probes("abcc", "10.1.0.2"), failure(0, source_ip="10.1.0.2")]
    assert run_job("account_enumeration", auth_events=events) == [
        ("10.0.0.7", 7, 5, 4, ["kim"])
    ]


def test_success_is_matched_only_to_recent_failures_from_other_addresses(run_job):
    events = [
        *make_failures_from_addresses(
            ["10.1.0.1", "10.1.0.1", "10.1.0.2", "10.0.0.7"], [0, 1, 2, 3]
        ),
        success(5, source_ip="10.1.0.1"),
        success(10),
        success(10 + MICROSECOND_IN_MINUTES),
    ]
    columns = "event_time", "other_failures", "other_sources", "first_failure"
    assert run_job("success_from_other_address", *columns, auth_events=events) == [
        (at(10), 3, 2, at(0))
    ]


def test_new_source_login_requires_a_week_of_account_history(run_job):
    new_source = {"source_ip": "10.1.0.3"}
    events = [success(0), success(7 * DAY - 1, source_ip="10.1.0.2"), success(8 * DAY)]
    events += [
        *failures(5, 7 * DAY, **new_source),
        success(7 * DAY, **new_source),
        success(9 * DAY, **new_source),
    ]
    result = run_job("new_source_logins", auth_events=events)
    assert result == [("kim", "10.1.0.3", at(7 * DAY), "node-1", 2, 1)]


def test_impossible_travel_requires_both_distance_and_speed_thresholds(run_job):
    # At the equator, 10 degrees is 1,112 km (66.7 minutes at the speed threshold); 4 is 445 km.
    ranges = [
        {
            "cidr": f"10.{lon}.0.0/16",
            "net_zone": "external",
            "latitude": 0,
            "longitude": lon,
        }
        for lon in (0, 4, 10)
    ]
    logins = [(0, 4), (0, 0), (30, 99), (66, 10), (133, 0)]
    events = [success(minute, source_ip=f"10.{lon}.0.1") for minute, lon in logins]
    columns = "previous_ip", "source_ip", "distance_km", "gap_seconds"
    assert run_job(
        "impossible_travel", *columns, auth_events=events, network_ranges=ranges
    ) == [("10.0.0.1", "10.10.0.1", pytest.approx(6371 * math.pi / 18), 3960)]


def test_failure_spike_requires_five_failures_and_three_standard_deviations(run_job):
    spike_time = 6 * DAY
    events = [
        *failures(*[spike_time] * 5, hostname="calm"),
        *failures(*[spike_time] * 4, spike_time + 60, hostname="few"),
        *failures(*[0] * 21, *[spike_time] * 5, hostname="just-over"),
        *failures(*[0] * 22, *[spike_time] * 5, hostname="just-under"),
    ]
    assert run_job("host_failure_spikes", auth_events=events) == [
        ("calm", at(spike_time), 5, 0, 0),
        ("just-over", at(spike_time), 5, 0.125, pytest.approx(math.sqrt(167) / 8)),
    ]


def test_admin_subnet_baseline_uses_previous_seven_days(run_job):
    ranges = [
        {"cidr": "10.0.0.0/24", "net_zone": "jump"},
        {"cidr": "10.0.0.8/29", "net_zone": "vpn"},
    ]
    users_by_day = {0: "ab", 1: "ab", 8: "abc", 16: "abcd"}
    events = [
        success(day * DAY, username=name)
        for day, names in users_by_day.items()
        for name in names
    ]
    events += [
        failure(DAY, username="a"),
        success(DAY, username="z", source_ip="10.0.0.8"),
    ]
    result = run_job("admin_subnet_baseline", auth_events=events, network_ranges=ranges)
    assert [row[2:] for row in result] == [
        (2, 0, None, None, False),
        (2, 1, 2.0, 2, False),
        (3, 0, 2.0, 2, True),
        (4, 0, None, None, False),
    ]


def test_stale_credential_job_requires_twenty_failures_at_regular_intervals(run_job):
    events = [
        *failures(0, *range(19), 30, username="one-pause"),
        *failures(*range(18), 30, 40, username="two-pauses"),
        *failures(*range(19), username="too-few"),
        *failures(*(n / 4 for n in range(30)), username="too-fast"),
        success(30, username="one-pause"),
    ]
    result = run_job("stale_credential_jobs", auth_events=events)
    assert [row[2:] for row in result] == [
        ("one-pause", 20, 60_000_000, 18, at(0), at(30), False)
    ]


def test_wordlists_match_at_jaccard_threshold_and_group_transitively_into_campaigns(
    run_job,
):
    wordlists = ["abcdefgh", "cdefghij", "efghijkl", "hijklmno", "abcdefg"]
    events = [
        failure(0, source_ip=f"10.1.0.{n}", username=name)
        for n, names in enumerate(wordlists)
        for name in names
    ]
    assert run_job("similar_wordlist_sources", auth_events=events) == [
        ("10.1.0.0", "10.1.0.1", 6, 0.6),
        ("10.1.0.1", "10.1.0.2", 6, 0.6),
    ]
    campaigns = run_job("botnet_campaigns", auth_events=events)
    assert campaigns == [(f"10.1.0.{n}", "10.1.0.0", 3, 8) for n in range(3)]


def test_profiles_are_compared_on_the_same_events(run_job):
    events = [*failures(0, 1, 2, 3, 5), success(10)]
    profiles = [
        {"profile_name": "default"},
        {
            "profile_name": "eager",
            "spray_user_threshold": 1,
            "success_window_minutes": 8,
        },
        {
            "profile_name": "invalid",
            "spray_window_minutes": 0,
            "success_failure_threshold": -1,
        },
        {
            "profile_name": "quiet",
            "brute_force_window_minutes": 4,
            "success_failure_threshold": 6,
        },
    ]
    assert run_job("detect_tuned", auth_events=events, detection_profiles=profiles) == [
        ("default", None, 1, 0, 1, 1, 11),
        ("eager", None, 1, 1, 1, 1, 14),
        ("invalid", "spray_window_minutes", *[None] * 5),
        ("quiet", None, 0, 0, 0, 0, 0),
    ]


def test_backtest_uses_latest_verdict_per_successful_login(run_job):
    events = [
        *failures(0, 0, 0),
        success(1),
        success(2, source_ip="10.1.0.1"),
        success(30, hostname="db", source_ip="10.9.0.1"),
        success(8 * DAY, source_ip="10.2.0.1"),
        success(9 * DAY),
    ]
    verdicts = [
        (4, "owner"),
        (4, "takeover"),
        (5, "owner"),
        (6, "takeover"),
        (7, "takeover"),
    ]
    verdicts += [(7, None), (8, "takeover"), (1, "takeover"), (99, "takeover")]
    common_fields = {"source_file": "auth.log", "reviewed_at": at(0)}
    reviews = [
        {"review_id": n, "line_number": line, "verdict": verdict, **common_fields}
        for n, (line, verdict) in enumerate(verdicts)
    ]
    tables = {
        "login_reviews": reviews,
        "host_assets": [{"hostname": "node-1", "host_ip": "10.9.0.1"}],
    }
    assert run_job("detection_gap_backtest", auth_events=events, **tables) == [
        ("any", 4, 2, 1, 1, 1, 2 / 3),
        ("impossible_travel", 0, 0, 0, 3, 0, 0),
        ("lateral_movement", 1, 1, 0, 2, 1, 1 / 3),
        ("new_source_logins", 1, 0, 0, 3, 0, 0),
        ("success_after_failures", 1, 1, 0, 2, 0, 1 / 3),
        ("success_from_other_address", 1, 0, 1, 3, 0, 0),
    ]
