"""Tests that many small log files do not each require a separate task, directory or JVM call."""

import uuid
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest
from py4j.java_gateway import GatewayClient

from sshsift.ingest.logins import LineCounts
from sshsift.reporting.run import run_detection
from sshsift.sources import log_files
from sshsift.sources.files import many_small_files
from sshsift.sources.filesystem import NO_CHECKSUM_OPTIONS
from sshsift.sources.log_files import WholeLogFiles
from sshsift.sources.scratch import materialize
from sshsift.sources.spool import spool_whole_logs
from sshsift.stores.evidence import EvidenceStore
from tests.builders import (
    failure,
    make_log_rows,
    session_settings,
    make_table_df,
    values,
)


def write_host_logs(log_dir: Path, count: int) -> list[str]:
    log_dir.mkdir(exist_ok=True)
    file_names = [f"node-{i}.log" for i in range(count)]
    for name in file_names:
        (log_dir / name).write_text(name)
    return file_names


def test_spooling_writes_one_plain_file_per_log_across_arrow_batches(spark, tmp_path):
    lines_by_file = {
        f"node-{n}/auth.log": ["", *(f"é {line}" for line in range(n))]
        for n in range(12)
    }
    log_rows = [
        row
        for name in lines_by_file
        for row in make_log_rows(*lines_by_file[name], name=name)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        spool_whole_logs(
            make_table_df(spark, "log_lines", reversed(log_rows)), str(tmp_path)
        )
    actual = sorted(path.read_bytes() for path in (tmp_path / "logs").iterdir())
    assert actual == sorted(
        "\n".join([*lines, ""]).encode() for lines in lines_by_file.values()
    )


def test_listing_calls_and_selection_plan_size_do_not_grow_with_file_count(
    spark, tmp_path
):
    file_names = write_host_logs(tmp_path, 2000)
    original_send = GatewayClient.send_command
    with patch.object(
        GatewayClient, "send_command", autospec=True, side_effect=original_send
    ) as send_spy:
        logs = WholeLogFiles(spark, str(tmp_path))
    # Ignore Py4J memory commands ("m"): they only release objects, including those from earlier tests.
    assert (
        sum(not call.args[1].startswith("m") for call in send_spy.call_args_list) < 1000
    )
    selected_df = logs.contents(file_names[:500])
    assert len(selected_df._jdf.queryExecution().optimizedPlan().toString()) < 3000
    with many_small_files(spark):
        assert values(selected_df) == sorted(
            (name, name.encode()) for name in file_names[:500]
        )


def test_evidence_copies_on_non_local_filesystem_are_byte_identical(spark, tmp_path):
    # The corrupt bytes are synthetic test data.
    contents = {"_a.log": b"a\r\n\xff", "b [1].log": "é\n".encode()}
    write_host_logs(tmp_path / "logs", 1)
    for name, content in contents.items():
        (tmp_path / "logs" / name).write_bytes(content)
    alert_files_df = spark.createDataFrame(
        [("c", name) for name in contents], ["alert_key", "source_file"]
    )
    cluster = f"cluster{uuid.uuid4().hex}"
    viewfs_conf = {f"fs.viewfs.mounttable.{cluster}.link./data": tmp_path.as_uri()}
    with session_settings(spark, viewfs_conf | NO_CHECKSUM_OPTIONS):
        store = EvidenceStore(spark, f"viewfs://{cluster}/data/evidence")
        manifest_df = store.preserve(f"viewfs://{cluster}/data/logs", alert_files_df)
        copy_uris = values(manifest_df.filter("preserved"), "source_file", "copy_path")
    copy_paths = {
        name: tmp_path / urlsplit(uri).path.removeprefix("/data/")
        for name, uri in copy_uris
    }
    assert {name: path.read_bytes() for name, path in copy_paths.items()} == contents


@pytest.mark.parametrize(
    ("job", "events_column"),
    [
        ("logs_to_csv_report", "event_count"),
        ("run_report", "parsed_events"),
        ("logs_to_json_report", "event_count"),
        ("tuned_run_with_gate", "parsed_events"),
        ("logs_to_alert_summary", "event_count"),
    ],
)
def test_small_logs_are_read_in_one_task_with_default_open_cost(
    spark, run_job, job, events_column
):
    file_counts = {}

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        file_counts[label] = len(materialized_df.inputFiles())
        return materialized_df

    log_rows = [
        row
        for n in range(200)
        for row in make_log_rows(failure(0)["raw"], name=f"{n}/auth.log")
    ]
    open_cost_key = "spark.sql.files.openCostInBytes"
    with session_settings(
        spark, {open_cost_key: "4m", "spark.sql.files.minPartitionNum": "1"}
    ):
        spark.conf.unset(open_cost_key)
        with patch.object(log_files, "materialize", materialize_spy):
            assert run_job(job, events_column, log_lines=log_rows) == [(200,)]
        assert spark.conf.get(open_cost_key, None) is None
    assert file_counts["scanned-lines"] == 1


def test_run_counts_skipped_lines_in_small_logs_without_materializing_them(
    spark, tmp_path
):
    materialized_dfs = {}

    def materialize_spy(df, label):
        materialized_dfs[label] = materialize(df, label)
        return materialized_dfs[label]

    for i in range(6):
        (tmp_path / f"{i}.log").write_text("noise\n" * 50 + "\n" + failure(0)["raw"])
    with patch.object(log_files, "materialize", materialize_spy):
        run = run_detection(spark, str(tmp_path), assumed_year=2025)
    assert (run.lines, run.alert_count) == (LineCounts(312, 6, 300), 1)
    assert values(materialized_dfs["scanned-lines"], "line_number") == [(52,)] * 6
