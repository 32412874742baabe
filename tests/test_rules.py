"""Tests the three detection rules on handcrafted scenarios and against a reference implementation."""

import random

import pytest
from pyspark.sql.functions import col, when, xxhash64

from sshsift import DetectionSettings, detect
from sshsift.detection import matching
from sshsift.detection.alerts import build_alerts
from sshsift.detection.catalog import (
    BRUTE_FORCE,
    PASSWORD_SPRAY,
    SUCCESS_AFTER_FAILURES,
)
from sshsift.operators.ordered import HotGroups
from sshsift.schemas import IDENTITY_COLUMNS
from sshsift.settings import SETTING_NAMES
from tests.builders import (
    MICROSECOND_IN_MINUTES,
    at,
    make_events_df,
    failure,
    failures,
    login,
    with_line_numbers,
    collect_records,
    success,
    values,
)

BF = BRUTE_FORCE.rule_id
SPRAY = PASSWORD_SPRAY.rule_id
SUCCESS = SUCCESS_AFTER_FAILURES.rule_id


def make_password_spray(*minutes: float, names: str = "abcd") -> list[dict]:
    return [
        failure(minute, username=name)
        for minute, name in zip(minutes, names, strict=True)
    ]


# Each scenario holds events in input order and the expected alerts in rank order.
# Alerts are (rule ID, first minute, last minute, event count).
SCENARIOS = {
    "a burst": (failures(0, 1, 2, 3, 4), [(BF, 0, 4, 5)]),
    "spaced failures": (failures(0, 10, 20, 30, 40), []),
    "a burst that fills its window": (failures(0, 1, 2, 3, 5), [(BF, 0, 5, 5)]),
    "a burst a microsecond too long": (
        failures(0, 1, 2, 3, 5 + MICROSECOND_IN_MINUTES),
        [],
    ),
    "identical lines": (failures(0, 0, 0, 0, 0), [(BF, 0, 0, 5)]),
    "equal bursts": (failures(*range(5), *range(60, 65)), [(BF, 0, 4, 5)]),
    "a larger later burst": (failures(*range(5), *range(60, 66)), [(BF, 60, 65, 6)]),
    "lines in reverse": (failures(4, 3, 2, 1, 0), [(BF, 0, 4, 5)]),
    "a success inside a burst": (
        [*failures(0, 1), success(2), *failures(2, 3, 4)],
        [(BF, 0, 4, 5)],
    ),
    "a spray": (make_password_spray(0, 1, 2, 10), [(SPRAY, 0, 10, 4)]),
    "a spray a microsecond too long": (
        make_password_spray(0, 1, 2, 10 + MICROSECOND_IN_MINUTES),
        [],
    ),
    "names that differ in case": (
        make_password_spray(0, 1, 2, 3, names="aAbB"),
        [(SPRAY, 0, 3, 4)],
    ),
    "equal sprays": (
        make_password_spray(0, 1, 2, 3)
        + make_password_spray(60, 62, 64, 66, 68, 70, names="abcdab"),
        [(SPRAY, 60, 70, 6)],
    ),
    "more accounts beat more failures": (
        make_password_spray(0, 2, 4, 6, 8, 10, names="abcdab")
        + make_password_spray(60, 62, 64, 66, 68, names="abcde"),
        [(SPRAY, 60, 68, 5)],
    ),
    "a success after failures": (
        [*failures(0, 1, 2), success(3)],
        [(SUCCESS, 0, 3, 4)],
    ),
    "a success from elsewhere": (
        [*failures(0, 1, 2), success(3, source_ip="10.0.0.8")],
        [],
    ),
    "a success on another host": (
        [*failures(0, 1, 2), success(3, hostname="node-2")],
        [],
    ),
    "a success as someone else": ([*failures(0, 1, 2), success(3, username="Kim")], []),
    "a tie with the failure first": (
        [*failures(0, 1, 2), success(2)],
        [(SUCCESS, 0, 2, 4)],
    ),
    "a tie with the success first": ([*failures(0, 1), success(2), failure(2)], []),
    "an early success clears nothing": (
        [*failures(0, 1), success(2), failure(3), success(4)],
        [(SUCCESS, 0, 4, 4)],
    ),
    "two suspect successes": (
        [*failures(0, 1, 2), success(4), success(3)],
        [(SUCCESS, 0, 3, 4)],
    ),
    "a key login at the window's end": (
        [
            *failures(-MICROSECOND_IN_MINUTES, 0, 1, 2),
            success(10, auth_method="publickey"),
        ],
        [(SUCCESS, 0, 10, 4)],
    ),
    "all rules at once": (
        [*make_password_spray(0, 0, 0, 0), *failures(1, 1, 1), success(2)],
        [(SUCCESS, 1, 2, 4), (BF, 0, 1, 7), (SPRAY, 0, 1, 7)],
    ),
}


@pytest.mark.parametrize("hot", [False, True])
def test_scenarios_produce_expected_alerts(spark, monkeypatch, hot):
    rows = [
        {**event, "source_file": name}
        for name, case in SCENARIOS.items()
        for event in case[0]
    ]
    events_df = make_events_df(spark, rows)
    if hot:
        keys = ("source_file", "source_ip")
        hashes = tuple(
            key_hash
            for (key_hash,) in events_df.select(xxhash64(*keys)).distinct().collect()
        )
        monkeypatch.setattr(
            matching, "find_hot_groups", lambda *_: HotGroups(keys, hashes)
        )

    actual = {name: [] for name in SCENARIOS}
    for alert in collect_records(
        detect(events_df, scope=["source_file"]), "alert_rank"
    ):
        window_stats = (alert["first_seen"], alert["last_seen"], alert["event_count"])
        actual[alert["source_file"]].append((alert["rule_id"], *window_stats))
    assert actual == {
        name: [
            (rule_id, at(first), at(last), count)
            for rule_id, first, last, count in expected
        ]
        for name, (_, expected) in SCENARIOS.items()
    }


def test_alerts_summarize_events_and_include_first_ten_as_evidence(spark, either_way):
    kim_failures = [failure(i / 20) for i in range(12, 0, -1)]
    other_failures = [
        failure(0.9, username=name, hostname="Node-2") for name in ("zed", "Zed", "éva")
    ]
    alerts_df = detect(
        make_events_df(spark, [*kim_failures, *other_failures, success(1)])
    )
    success_alert, brute_force_alert, spray_alert = collect_records(
        alerts_df, "alert_rank"
    )

    expected_evidence = [event["raw"] for event in reversed(kim_failures)][:10]
    assert (
        success_alert["evidence"]
        == brute_force_alert["evidence"]
        == spray_alert["evidence"]
        == expected_evidence
    )
    assert success_alert["alert_key"] == "SSH-SAF-003 10.0.0.7 node-1 kim"
    assert (success_alert["severity"], success_alert["username"]) == ("critical", "kim")
    assert "User 'kim' " in success_alert["description"]
    assert " after 12 failures within 10 minutes." in success_alert["description"]
    assert (brute_force_alert["hostnames"], brute_force_alert["username"]) == (
        ["Node-2", "node-1"],
        None,
    )
    assert brute_force_alert["description"].startswith(
        "15 failed SSH logins from 10.0.0.7 "
    )
    assert spray_alert["unique_users"] == ["Zed", "kim", "zed", "éva"]
    assert spray_alert["mitre_techniques"] == ["T1110.003"]


def test_rank_ties_are_broken_by_input_order(spark, either_way):
    later_ip, earlier_ip = "10.0.0.1", "10.0.0.2"
    events = [
        failure(500, source_ip=earlier_ip),
        *failures(0, 0, 0, 0, 0, source_ip=later_ip),
        *failures(0, 0, 0, 0, 0, source_ip=earlier_ip),
        success(1, source_ip=later_ip),
        success(1, source_ip=earlier_ip),
    ]
    assert values(
        detect(make_events_df(spark, events)), "alert_rank", "rule_id", "source_ip"
    ) == [
        (1, SUCCESS, later_ip),
        (2, SUCCESS, earlier_ip),
        (3, BF, earlier_ip),
        (4, BF, later_ip),
    ]


def test_events_with_null_scope_form_a_separate_group(spark, either_way):
    events_df = make_events_df(
        spark, [*failures(0, 1, 2, 3, 4), success(5), failure(4, hostname="leased")]
    )
    tenant_col = when(col("hostname") == "leased", "guest")
    alerts_df = detect(events_df.withColumn("tenant", tenant_col), scope=["tenant"])
    assert values(alerts_df, "tenant", "alert_rank", "rule_id", "event_count") == [
        (None, 1, SUCCESS, 6),
        (None, 2, BF, 5),
    ]


def test_settings_change_thresholds_and_windows(spark, either_way):
    settings = DetectionSettings(2, 10**30, 1, 1, 10**30, 1)
    alerts_df = detect(
        make_events_df(spark, [*failures(0, 100_000), success(100_000)]), settings
    )
    actual = values(alerts_df, "rule_id", "event_count", "username")
    assert actual == [(BF, 2, "kim"), (SPRAY, 1, None)]


@pytest.mark.parametrize("name", SETTING_NAMES)
@pytest.mark.parametrize("value", [0, -1])
def test_non_positive_setting_raises_error_with_setting_name(name, value):
    with pytest.raises(ValueError, match=name):
        DetectionSettings(**{name: value})


def test_empty_input_produces_no_alerts(spark):
    assert detect(make_events_df(spark, [])).isEmpty()


def brute_force_expected_alerts(
    events: list[dict], settings: DetectionSettings
) -> list[tuple]:
    """Evaluate every event's lookback window and return the top-ranked candidate per alert key."""

    def get_sort_key(event: dict) -> tuple:
        return event["event_time"], event["line_number"]

    def get_window_failures(
        end_event: dict, minutes: int, *key_columns: str
    ) -> list[dict]:
        return [
            event
            for event in events
            if event["status"] == "failure"
            and all(event[column] == end_event[column] for column in key_columns)
            and 0
            <= (end_event["event_time"] - event["event_time"]).total_seconds()
            <= 60 * minutes
        ]

    candidates = []
    for end_event in events:
        source_ip, end_time = end_event["source_ip"], end_event["event_time"]
        if end_event["status"] == "success":
            window_failures = get_window_failures(
                end_event, settings.success_window_minutes, *IDENTITY_COLUMNS
            )
            count = sum(
                get_sort_key(event) < get_sort_key(end_event)
                for event in window_failures
            )
            if count >= settings.success_failure_threshold:
                key = f"{SUCCESS} {source_ip} {end_event['hostname']} {end_event['username']}"
                candidates.append((key, get_sort_key(end_event), end_time, count + 1))
            continue
        count = len(
            get_window_failures(
                end_event, settings.brute_force_window_minutes, "source_ip"
            )
        )
        if count >= settings.brute_force_threshold:
            candidates.append((f"{BF} {source_ip}", -count, end_time, count))
        window_failures = get_window_failures(
            end_event, settings.spray_window_minutes, "source_ip"
        )
        user_count = len({event["username"] for event in window_failures})
        if user_count >= settings.spray_user_threshold:
            candidates.append(
                (
                    f"{SPRAY} {source_ip}",
                    (-user_count, -len(window_failures)),
                    end_time,
                    len(window_failures),
                )
            )
    best_by_key = {
        key: (key, end_time, count)
        for key, _, end_time, count in sorted(candidates, reverse=True)
    }
    return sorted(best_by_key.values())


@pytest.mark.parametrize("numbers", [(1, 1, 1, 1, 1, 1), (9, 4, 3, 2, 7, 9)])
def test_alerts_for_random_events_match_reference(spark, either_way, numbers):
    rng = random.Random(sum(numbers))
    settings = DetectionSettings(*numbers)
    events = with_line_numbers(
        login(
            rng.randint(0, 25) + rng.choice([0, 0, 0, MICROSECOND_IN_MINUTES]),
            rng.choice(["failure", "failure", "success"]),
            source_ip=f"10.0.0.{rng.choice([0, rng.randint(1, 12)])}",
            hostname=rng.choice("aab"),
            username=rng.choice("xxxxyzw"),
        )
        for _ in range(700)
    )
    alerts_df = build_alerts(make_events_df(spark, events), settings)
    actual = values(alerts_df, "alert_key", "last_seen", "event_count")
    assert {key.split()[0] for key, _, _ in actual} == {BF, SPRAY, SUCCESS}
    assert actual == brute_force_expected_alerts(events, settings)
