"""Tests for quarantine replay, archived evidence checks and containment plans on handcrafted data."""

import pytest

from sshsift.settings import SETTING_NAMES
from sshsift.stores.quarantine import QuarantineStore, ReplayResult
from tests.builders import (
    SMALL_DATA_CONF,
    MICROSECOND_IN_MINUTES,
    at,
    failure,
    failures,
    make_lines_df,
    session_settings,
    success,
    values,
)
from tests.stops import SimulatedCrash, stopping_at


def make_repeated_message_line(event: dict, repeat_count: int) -> str:
    return (
        event["raw"].replace(
            "sshd[71]:", f"sshd[71]: message repeated {repeat_count} times: ["
        )
        + "]"
    )


def test_replay_recovers_each_line_exactly_once_across_crashes_and_reruns(
    spark, tmp_path
):
    def open_store() -> QuarantineStore:
        return QuarantineStore(spark, f"{tmp_path}/store{{a}}[1]")

    def read_line_numbers() -> list[list[int]]:
        dfs = open_store().events(), open_store().quarantine()
        return [
            [line_number for (line_number,) in values(df, "line_number")] for df in dfs
        ]

    lines = [
        failure(0)["raw"],
        make_repeated_message_line(failure(1), 4),
        "noise",
        "",
        make_repeated_message_line(failure(2), 0),
    ]
    with session_settings(spark, SMALL_DATA_CONF):
        with stopping_at("ledger/commit_id=1"), pytest.raises(SimulatedCrash):
            open_store().ingest(make_lines_df(spark, lines))
        assert read_line_numbers() == [[], []]
        open_store().ingest(make_lines_df(spark, lines))
        with stopping_at("ledger/commit_id=2"), pytest.raises(SimulatedCrash):
            open_store().replay()
        assert read_line_numbers() == [[1], [2, 3, 5]]

        assert open_store().replay() == ReplayResult(recovered_lines=1, still_skipped=2)
        paths_before = set(tmp_path.rglob("*"))
        open_store().ingest(make_lines_df(spark, lines))
        assert (
            open_store().replay() == ReplayResult(0, 2)
            and set(tmp_path.rglob("*")) == paths_before
        )
        open_store().ingest(make_lines_df(spark, [*lines, lines[1]]))
        assert read_line_numbers() == [[1, 2], [3, 5, 6]]
        assert open_store().replay() == ReplayResult(1, 2) and read_line_numbers() == [
            [1, 2, 6],
            [3, 5],
        ]


def test_repeat_counts_are_applied_as_weights_without_exploding_rows(
    spark, either_way, tmp_path
):
    lines = [event["raw"] for event in failures(*[0] * 5)]
    lines += [make_repeated_message_line(failure(5), 999_999_999)] * 3 + [
        make_repeated_message_line(failure(5 + MICROSECOND_IN_MINUTES), 2)
    ]
    lines += [
        make_repeated_message_line(failure(0, source_ip="::1"), 3),
        make_repeated_message_line(success(0, source_ip="::1"), 7),
    ]
    lines += [
        make_repeated_message_line(failure(0, source_ip="::2"), 2),
        success(1, source_ip="::2")["raw"],
    ]
    store = QuarantineStore(spark, str(tmp_path))
    store.ingest(make_lines_df(spark, lines))
    store.replay()
    count_columns = "event_count", "recovered_events", "count_before"
    assert values(store.revised_alerts(), "alert_key", "last_seen", *count_columns) == [
        ("SSH-BF-001 10.0.0.7", at(5), 3_000_000_002, 2_999_999_997, 5),
        ("SSH-SAF-003 ::1 node-1 kim", at(0), 4, 4, None),
    ]


def test_archived_evidence_is_validated_with_original_run_settings(run_job):
    def make_alert(
        rule_id: str, events: list[dict], setting: int | None = 3, **overrides
    ) -> dict:
        evidence = [event["raw"] for event in events]
        defaults = {
            "rule_id": rule_id,
            "event_count": len(events),
            "evidence": evidence,
        }
        return {
            **defaults,
            "run_settings": dict.fromkeys(SETTING_NAMES, setting),
            **overrides,
        }

    spray_events = [failure(0, username=name) for name in "aab"]
    cases = [
        (make_alert("SSH-BF-001", failures(3, 0, 0)), True, "supported"),
        (
            make_alert("SSH-BF-001", failures(0, 0, 3 + MICROSECOND_IN_MINUTES)),
            False,
            "unsupported",
        ),
        (
            make_alert("SSH-BF-001", failures(0, 0), event_count=12),
            False,
            "inconclusive",
        ),
        (
            make_alert("SSH-BF-001", failures(0, 0, 0), hostnames=["other"]),
            True,
            "contradicted",
        ),
        (make_alert("SSH-BF-001", failures(0, 0, 0), setting=0), None, "inconclusive"),
        (make_alert("SSH-BF-001", [], evidence=[None]), False, "contradicted"),
        (make_alert("SSH-BF-001", [], evidence=None), False, "unsupported"),
        (make_alert("SSH-PS-002", spray_events), False, "unsupported"),
        (make_alert("SSH-PS-002", [*spray_events, failure(3)]), True, "supported"),
        (
            make_alert("SSH-SAF-003", [*failures(0, 0, 0), success(0)]),
            True,
            "supported",
        ),
        (
            make_alert("SSH-SAF-003", [*failures(0, 0), success(0), failure(0)]),
            False,
            "unsupported",
        ),
        (make_alert("OTHER", failures(0, 0, 0)), None, "inconclusive"),
    ]
    archive = [
        {"alert_id": alert_id, **fields} for alert_id, (fields, *_) in enumerate(cases)
    ]
    columns = "alert_id", "reproduced", "outcome"
    assert run_job("archived_evidence_check", *columns, alert_archive=archive * 2) == [
        (alert_id, *expected) for alert_id, (_, *expected) in enumerate(cases)
    ]


def test_containment_plan_uses_latest_review_and_counts_other_affected_users(run_job):
    def make_publickey_login(fingerprint: str, **overrides) -> dict:
        event = success(50, auth_method="publickey", hostname="db", **overrides)
        return {**event, "raw": f"{event['raw']}: RSA SHA256:{fingerprint}"}

    # The key fingerprints are synthetic test data.
    events = [
        success(1),
        success(2, source_ip="::1"),
        success(3, username="lee"),
        failure(4),
    ]
    events += [
        make_publickey_login("own"),
        make_publickey_login("team"),
        make_publickey_login("team", username="max", source_ip="::9"),
    ]
    verdicts = [
        (1, "takeover"),
        (2, "takeover"),
        (3, "takeover"),
        (3, None),
        (4, "takeover"),
    ]
    reviews = [
        {
            "review_id": review_id,
            "source_file": "auth.log",
            "line_number": line_number,
            "verdict": verdict,
        }
        | {"reviewed_at": at(99)}
        for review_id, (line_number, verdict) in enumerate(verdicts)
    ]
    assert run_job(
        "containment_plan", auth_events=events, login_reviews=reviews * 2
    ) == [
        ("block_source", "::1", 1, at(2), 0),
        ("isolate_host", "node-1", 2, at(1), 1),
        ("rate_limit_source", "10.0.0.7", 1, at(1), 1),
        ("replace_key", "SHA256:own", 2, at(1), 0),
        ("replace_key", "SHA256:team", 2, at(1), 1),
        ("reset_account", "kim", 2, at(1), 0),
    ]
