"""Check that reports, exports, stores and streaming jobs treat paths literally, not as globs.

Each name with special characters has a sibling decoy directory that it would match as a glob.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaMember

from sshsift import cli, detect, read_log_lines, read_report, scratch_scope
from sshsift.plans.catalog import JOBS
from sshsift.reporting import exports
from sshsift.reporting.run import RunError, read_run_record
from sshsift.sources.log_files import WholeLogFiles
from sshsift.sources.replay import read_parquet_stream
from sshsift.streaming.alerts import LiveAlerts
from tests.builders import (
    SMALL_DATA_CONF,
    make_arrow_table,
    at,
    make_events_df,
    failures,
    make_log_rows,
    with_line_numbers,
    session_settings,
    success,
    values,
    write_tables,
)

DECOYS = {
    "case[1]": "case1",
    "a{b}": "ab",
    "any*thing?": "anything2",
    "back\\slash {open [09:00] 100%41 day=1": "backslash",
    "_hidden": "hidden",
}
WRITING_JOBS = [
    "logs_to_json_report",
    "logs_to_csv_report",
    "per_file_runs",
    "export_events_json",
    "export_alerts_json",
    "export_alerts_csv",
    "ingest_auth_events",
    "incremental_ingest",
    "daily_detection_backfill",
    "alert_store_upsert",
    "alert_version_history",
    "case_store_merge",
    "event_retention",
    "preserve_case_logs",
    "alert_triage_model",
    "containment_plan",
    "quarantine_replay",
]


@pytest.fixture(autouse=True)
def few_rows(spark):
    with session_settings(spark, SMALL_DATA_CONF):
        yield


def make_attack_events(address: str) -> list[dict]:
    return [*failures(*[0] * 9, source_ip=address), success(1, source_ip=address)]


def write_log_file(path: Path, address: str) -> str:
    path.write_text("\n".join(event["raw"] for event in make_attack_events(address)))
    return str(path)


def write_fleet_tables(directory: Path, dataset_id: int) -> str:
    events = make_attack_events(f"10.0.0.{dataset_id}")
    raw_lines = [event["raw"] for event in events]
    upload = {
        "source_file": f"{dataset_id}.log",
        "file_bytes": "\n".join(raw_lines).encode(),
    }
    alerts = [
        {
            "alert_id": 10 * dataset_id + n,
            "rule_id": "SSH-BF-001",
            "generated_at": at(minutes),
        }
        for n, minutes in enumerate([-100 * 1440, -100 * 1440, 0])
    ]
    closures = [
        {
            "closure_id": n,
            "alert_id": 10 * dataset_id + n,
            "recorded_at": at(0),
            "classification": kind,
        }
        for n, kind in enumerate(["benign_positive", "suspicious"])
    ]
    review = {"review_id": 1, "source_file": "auth.log", "line_number": len(events)}
    return write_tables(
        directory,
        auth_events=events,
        log_lines=make_log_rows(*raw_lines),
        log_files=[{**upload, "collected_at": at(0)}],
        alert_archive=alerts,
        case_closures=closures,
        login_reviews=[{**review, "reviewed_at": at(9), "verdict": "takeover"}],
    )


def contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


@pytest.mark.parametrize("name", DECOYS)
def test_report_write_read_and_fail_on_alert_use_literal_path(spark, tmp_path, name):
    output = tmp_path / "new" / name
    decoy = tmp_path / "new" / DECOYS[name]
    cli.main(
        [
            write_log_file(tmp_path / "other", "10.9.9.9"),
            "--format=json",
            f"--output={decoy}",
        ]
    )
    before = contents(decoy)
    for fmt, address in (("json", "10.0.0.1"), ("csv", "10.0.0.2")):
        log_path = write_log_file(tmp_path / fmt, address)
        assert (
            cli.main(
                [log_path, f"--format={fmt}", f"--output={output}", "--fail-on-alert"]
            )
            == 1
        )
        assert values(read_report(spark, str(output)), "source_ip") == [(address,)] * 2
        assert values(read_run_record(spark, str(output)), "input_path", "alerts") == [
            (log_path, 2)
        ]
    assert contents(decoy) == before
    assert {entry.name for entry in output.parent.iterdir()} == {name, DECOYS[name]}


def test_colon_in_relative_path_is_not_parsed_as_uri_scheme(spark, tmp_path):
    working_dir = spark._jvm.java.lang.System.getProperty("user.dir")
    relative_path = f"run:1/../{tmp_path.relative_to(working_dir, walk_up=True)}/report"
    assert (
        cli.main(
            [
                write_log_file(tmp_path / "log", "::1"),
                "--format=csv",
                "--output",
                relative_path,
            ]
        )
        == 0
    )
    assert read_report(spark, f"{tmp_path}/report").count() == 2


@pytest.fixture(scope="module")
def reruns(session, tmp_path_factory):
    """Run the rerun checks concurrently, since small jobs are mostly idle."""

    def check_rerun(job: str) -> None:
        decoy = base_dir / job / "case1b"
        output = base_dir / job / "case[1]{b}"
        with scratch_scope(session):
            expected = values(JOBS[job](session, data_dir))
            assert expected != values(JOBS[job](session, decoy_data_dir, str(decoy)))
            before = contents(decoy)
            for _ in range(2):
                assert (
                    values(JOBS[job](session, data_dir, str(output))) == expected != []
                )
            assert contents(decoy) == before

    base_dir = tmp_path_factory.mktemp("reruns")
    data_dir = write_fleet_tables(base_dir / "in[1]", 1)
    decoy_data_dir = write_fleet_tables(base_dir / "in1", 2)
    with session_settings(session, SMALL_DATA_CONF), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(check_rerun, job) for job in WRITING_JOBS}


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_job_uses_literal_paths_and_is_idempotent(reruns, job):
    reruns[job].result()


def test_streaming_job_uses_literal_input_and_output_paths(spark, tmp_path):
    def ingest_attack(dir_name: str, address: str) -> list[tuple]:
        input_dir = tmp_path / dir_name / "feed"
        input_dir.mkdir(parents=True, exist_ok=True)
        events = with_line_numbers(
            {**event, "source_file": address} for event in make_attack_events(address)
        )
        pq.write_table(
            make_arrow_table("auth_events", events), input_dir / f"{address}.parquet"
        )
        job = LiveAlerts(spark, f"{tmp_path}/{dir_name}/live")
        job.drain(read_parquet_stream(spark, str(input_dir), "auth_events"))
        return values(job.alerts().select("source_ip").distinct())

    assert ingest_attack("case1b", "10.9.9.9") == [("10.9.9.9",)]
    assert ingest_attack("case[1]{b}", "10.0.0.1") == [("10.0.0.1",)]
    assert ingest_attack("case[1]{b}", "10.0.0.2") == [("10.0.0.1",), ("10.0.0.2",)]


def test_empty_exports_read_back_as_empty(spark, tmp_path):
    empty_df = make_events_df(spark, [])
    assert exports.write_events_json(empty_df, f"{tmp_path}/[e]").count() == 0
    for fmt in exports.ALERT_READERS:
        assert (
            exports.ALERT_WRITERS[fmt](detect(empty_df), f"{tmp_path}/[{fmt}]").count()
            == 0
        )


def test_reading_missing_or_corrupt_report_raises(spark, tmp_path):
    def write_report(name: str, fmt: str = "json") -> Path:
        cli.main([log_path, f"--format={fmt}", f"--output={tmp_path / name}"])
        return tmp_path / name

    def assert_read_fails(report_dir: Path, error_pattern: str) -> None:
        with pytest.raises(RunError, match=error_pattern):
            read_report(spark, str(report_dir))

    log_path = write_log_file(tmp_path / "log", "10.0.0.1")
    assert_read_fails(tmp_path / "missing[1]", "no finished export")
    assert_read_fails(write_report("text", "table"), "holds no records")
    corrupt_dir = write_report("damaged")
    with pytest.raises(FileNotFoundError, match="a json export, not csv"):
        exports.read_alerts_csv(spark, f"{corrupt_dir}/alerts")

    part_file = max(
        corrupt_dir.glob("alerts/part-*"), key=lambda file: file.stat().st_size
    )
    part_file.write_text("".join(part_file.read_text().splitlines(keepends=True)[1:]))
    part_file.with_name(f".{part_file.name}.crc").unlink()
    assert_read_fails(corrupt_dir, "holds 1 alerts, but its run raised 2")
    (corrupt_dir / "alerts" / "_SUCCESS").unlink()
    assert_read_fails(corrupt_dir, "no finished export")
    with patch.dict(
        exports.ALERT_WRITERS, json=lambda *_: open(tmp_path / "full disk")
    ):
        assert_read_fails(write_report("damaged"), "did not finish")


def test_rejected_rerun_leaves_existing_report_unchanged(spark, tmp_path):
    output = tmp_path / "case[1]"
    cli.main(
        [
            write_log_file(tmp_path / "a", "10.0.0.1"),
            "--format=json",
            f"--output={output}",
        ]
    )
    (output / "alerts" / "notes.json").write_text(json.dumps("an analyst's own file"))
    before = contents(output)
    assert (
        cli.main([write_log_file(tmp_path / "b", "10.0.0.2"), f"--output={output}"])
        == 2
    )
    assert contents(output) == before


def test_marker_files_do_not_trigger_per_file_jvm_calls(spark, tmp_path):
    for number in range(600):
        rack_dir = tmp_path / f"rack-{number % 2}"
        rack_dir.mkdir(exist_ok=True)
        (rack_dir / f"{number}.log").write_text("line")
    for marker in ("_SUCCESS", "rack-1/.marker"):
        (tmp_path / marker).write_text("line")
    original_call = JavaMember.__call__
    with patch.object(
        JavaMember, "__call__", autospec=True, side_effect=original_call
    ) as jvm_spy:
        WholeLogFiles(spark, str(tmp_path))
    assert jvm_spy.call_count < 300
    assert read_log_lines(spark, str(tmp_path)).count() == 602


def test_reading_selected_logs_does_not_open_other_files(spark, tmp_path):
    selected = ["a[1]'ж.log", "_a.log"]
    unselected = ["a1.log", "_b.log"]
    for name in (*selected, *unselected):
        (tmp_path / name).write_text(name)
    logs = WholeLogFiles(spark, str(tmp_path))
    for name in unselected:
        (tmp_path / name).unlink()
    assert values(logs.contents(selected)) == sorted(
        (name, name.encode()) for name in selected
    )
    assert values(logs.contents([])) == []
