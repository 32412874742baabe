"""Test dossiers against a synthetic intrusion and the alerts raised on edge-case logs."""

from hashlib import sha256
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql.functions import col, count_distinct

from sshsift.functions.times import HOUR
from sshsift.investigation.dossier import FleetRecords, write_dossiers
from sshsift.plans.investigation import investigation_dossier, preserve_case_logs
from sshsift.sources.tables import read_host_lines
from sshsift.stores.evidence import EvidenceStore
from tests.builders import (
    at,
    failures,
    make_lines_df,
    make_log_rows,
    record,
    collect_records,
    make_session_message,
    success,
    make_table_df,
    values,
)
from tests.comparison import expected_result


def test_dossier_includes_login_context_timeline_and_related_alerts(spark, tmp_path):
    other_host_events = [
        *failures(50, 50, 50, hostname="db"),
        success(50, hostname="db"),
    ]
    raw_lines = [
        *(
            event["raw"]
            for event in [*failures(*[0, 1, 2] * 40), success(3), *other_host_events]
        ),
        record(2, "sudo: kim : COMMAND=/bin/before"),
        record(3, make_session_message("opened", "kim(uid=7)")),
        record(4, make_session_message("opened", "lee")),
        record(5, "useradd[3]: new user: name=helper"),
        record(5, "useradd[3]: new user: name=other", host="node-2"),
        record(6, "usermod[4]: add 'helper' to group 'sudo'"),
        *[record(8, "sudo:  kim : USER=root ; COMMAND=/bin/id")] * 100,
        record(300, "su[5]: (to root) kim on pts/0"),
        record(301, "keywatch: (kim) added key RSA"),
        record(301, "keywatch: (root) added key RSA"),
        record(302, "crontab: (kim) REPLACE (kim)"),
        record(302, "crontab: (lee) REPLACE (lee)"),
        record(363, make_session_message("closed")),
        record(603, "systemctl: (kim) enabled helper.service"),
        record(604, "sudo: kim : COMMAND=/bin/much-later"),
    ]
    host_asset = {"hostname": "node-1", "criticality": 4}
    account_changes = [
        {"change_id": 1, "username": "kim", "valid_from": at(0), "privileged": True},
        {"change_id": 2, "username": "kim", "valid_from": at(9), "privileged": False},
    ]
    indicator = {
        "indicator_id": 1,
        "cidr": "10.0.0.0/24",
        "listed_at": at(0),
        "expires_at": at(50),
    }
    ticket = {
        "ticket_id": 8,
        "cidr": "10.0.0.7/32",
        "starts_at": at(9),
        "ticket_state": "approved",
    }
    fleet = FleetRecords(
        make_table_df(
            spark,
            "host_assets",
            [host_asset, {"hostname": "jump-1", "host_ip": "10.0.0.7"}],
        ),
        make_table_df(spark, "account_history", account_changes),
        make_table_df(
            spark, "network_ranges", [{"cidr": "10.0.0.0/8", "net_zone": "internal"}]
        ),
        make_table_df(spark, "threat_indicators", [indicator, indicator]),
        make_table_df(spark, "approved_tests", [ticket]),
    )
    log_dfs = make_lines_df(spark, raw_lines), make_lines_df(spark, [])
    entries = write_dossiers(*log_dfs, fleet, str(tmp_path), after_session=4 * HOUR)
    cases, timeline, related = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("cases", "timeline", "related")
    )
    case, later_case = collect_records(cases, "login_time")

    expected = {
        "failures": 120,
        "criticality": 4,
        "privileged": True,
        "net_zone": "internal",
        "source_host": "jump-1",
        "reputation_listings": 1,
        "test_ticket_id": None,
        "related_alerts": 2,
        "timeline_end": at(603),
        "sessions": 1,
        "privileged_commands": 101,
        "new_accounts": 1,
        "new_keys": 1,
        "new_jobs_and_services": 2,
        "timeline_entries": 229,
    }
    assert {name: case[name] for name in expected} == expected
    matches_case = col("alert_key") == case["alert_key"]
    expected_related = [("SSH-BF-001 10.0.0.7",), (later_case["alert_key"],)]
    assert values(related.filter(matches_case), "related_alert") == expected_related
    assert [
        kind
        for _, kind in values(timeline.filter(matches_case), "entry_number", "kind")
    ] == [
        *["failure"] * 120,
        *["success", "session_opened", "new_user", "account_change"],
        *["sudo"] * 100,
        *["su", "new_key", "cron_change", "session_closed", "new_service"],
    ]
    context_columns = (
        "criticality",
        "privileged",
        "reputation_listings",
        "test_ticket_id",
    )
    assert [later_case[name] for name in context_columns] == [None, False, 0, 8]
    assert timeline.count() == entries.count() == 233


def test_timeline_ends_at_matching_session_close_or_after_one_day(run_job):
    month_minutes = 30 * 1440
    times = (1441, 1442, month_minutes, 2 * month_minutes)
    raw_lines = [
        record(2, make_session_message(state, pid=5), "closed")
        for state in ("opened", "closed")
    ]
    for host in ("closed", "open"):
        logins = [*failures(0, 0, 0, hostname=host), success(1, hostname=host)]
        raw_lines += [event["raw"] for event in logins]
        raw_lines += [record(time, "sudo: kim : COMMAND=id", host) for time in times]
    raw_lines.append(record(month_minutes, make_session_message("closed"), "closed"))
    columns = "kind", "hostname", "timeline_end", "close_logged"
    result = run_job(
        "investigation_dossier", *columns, log_lines=make_log_rows(*raw_lines)
    )
    assert [row[1:] for row in result if row[0] == "sudo"] == [
        *[("closed", at(month_minutes), True)] * 3,
        ("open", at(1441), False),
    ]


def test_every_critical_alert_has_exactly_one_dossier(spark, awkward_tables, tmp_path):
    alerts = expected_result("stream_logs_to_alerts", awkward_tables).to_pylist()
    investigation_dossier(spark, awkward_tables, str(tmp_path))
    cases = spark.read.parquet(f"{tmp_path}/cases")
    assert values(cases, "alert_key", "login_time", "failures") == sorted(
        (alert["alert_key"], alert["last_seen"], alert["event_count"] - 1)
        for alert in alerts
        if alert["severity"] == "critical"
    )


def test_preserves_only_logs_cited_by_dossiers(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    by_file = investigation_dossier(spark, data_dir).groupBy("source_file")
    case_counts = dict(values(by_file.agg(count_distinct("alert_key"))))
    contents: dict[str, bytes] = {}
    for name, _, raw in values(read_host_lines(spark, data_dir)):
        contents[name] = contents.get(name, b"") + f"{raw}\n".encode()
    assert 0 < len(case_counts) < len(contents)
    assert values(preserve_case_logs(spark, data_dir)) == [
        (name, data.count(b"\n"), len(data), sha256(data).hexdigest())
        + (case_counts.get(name, 0), name in case_counts)
        for name, data in sorted(contents.items())
    ]


def test_evidence_copies_are_byte_identical_and_reruns_are_append_only(spark, tmp_path):
    def preserve(*cited_files: str) -> dict[str, dict]:
        citations = spark.createDataFrame(
            [("case", name) for name in cited_files], ["alert_key", "source_file"]
        )
        manifest = EvidenceStore(spark, f"{tmp_path}/evidence").preserve(
            str(log_dir), citations
        )
        return {entry["source_file"]: entry for entry in collect_records(manifest)}

    def read_copy(entry: dict) -> bytes:
        return Path(urlsplit(entry["copy_path"]).path).read_bytes()

    log_dir = tmp_path / "logs[1]"
    (log_dir / "_old").mkdir(parents=True)
    # The corrupt bytes are synthetic test data.
    contents = {
        "_old/.a:1.log": b"a\r\n\xff",
        "b.gz": b"\xef\xbb\xbfb\n",
        "c": b"c\n",
        "empty": b"",
    }
    for name, data in contents.items():
        (log_dir / name).write_bytes(data)
    first_run = preserve("_old/.a:1.log", "b.gz")
    assert [first_run[name]["total_lines"] for name in contents] == [2, 1, 1, 0]
    assert [first_run[name]["preserved"] for name in contents] == [
        True,
        True,
        False,
        False,
    ]

    (log_dir / "b.gz").write_bytes(b"rotated")
    second_run = preserve("_old/.a:1.log", "b.gz")
    assert second_run["_old/.a:1.log"] == first_run["_old/.a:1.log"]
    assert [
        read_copy(first_run["_old/.a:1.log"]),
        read_copy(first_run["b.gz"]),
    ] == list(contents.values())[:2]
    assert read_copy(second_run["b.gz"]) == b"rotated"
