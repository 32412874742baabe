"""Streaming tests for crashes and late data. test_jobs_match_sql.py covers the happy path."""

import shutil
from contextlib import contextmanager
from functools import partial
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from sshsift.detection.catalog import (
    BRUTE_FORCE,
    PASSWORD_SPRAY,
    SUCCESS_AFTER_FAILURES,
)
from sshsift.plans import LOG_YEAR
from sshsift.sources.commits import UpsertTable
from sshsift.sources.replay import read_parquet_stream
from sshsift.streaming import __main__ as live_cli
from sshsift.streaming.activity import LiveHostRates, LiveSourceSessions
from sshsift.streaming.alerts import LiveAlerts, LiveLogAlerts
from sshsift.streaming.history import EventHistory
from sshsift.streaming.ingest import LiveDistinctEvents, LiveIngest
from sshsift.streaming.second_factor import LiveLoginsWithoutMfa
from tests.builders import (
    MICROSECOND_IN_MINUTES,
    make_arrow_table,
    at,
    make_events_df,
    failure,
    failures,
    success,
    values,
)
from tests.stops import SimulatedCrash, stopping_at

# Maps each backtest to its job factory, result reader method and source tables.
LIVE_JOBS = {
    "stream_ingest": (
        partial(LiveIngest, assumed_year=LOG_YEAR),
        "events",
        "log_lines",
    ),
    "stream_logs_to_alerts": (
        partial(LiveLogAlerts, assumed_year=LOG_YEAR),
        "alerts",
        "log_lines",
    ),
    **{
        f"stream_{name}": (partial(LiveAlerts, rules=[rule]), "alerts", "auth_events")
        for name, rule in [
            ("brute_force", BRUTE_FORCE),
            ("password_spray", PASSWORD_SPRAY),
            ("success_after_failures", SUCCESS_AFTER_FAILURES),
        ]
    },
    "stream_distinct_events": (LiveDistinctEvents, "events", "auth_events"),
    "stream_host_failure_rates": (LiveHostRates, "rates", "auth_events"),
    "stream_source_activity": (LiveSourceSessions, "spells", "auth_events"),
    "stream_logins_without_mfa": (
        LiveLoginsWithoutMfa,
        "logins",
        "auth_events",
        "identity_events",
    ),
}


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet batches to."""

    def __init__(self, spark, base_dir, table="auth_events"):
        self._folder = base_dir / table
        self._table = table
        self._serial = count(1)
        self._folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self._folder), table)

    def send(self, *rows: dict):
        batch = make_arrow_table(
            self._table, ({"line_number": next(self._serial), **r} for r in rows)
        )
        pq.write_table(batch, self._folder / f"{next(self._serial)}.parquet")
        return self.stream


def test_late_failures_raise_then_update_critical_alert(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = LiveAlerts(spark, str(tmp_path / "job"))
    columns = ("first_seen", "last_seen", "event_count")
    # Minute 900 is midnight, so the alert with the earlier event time spans two days.
    job.drain(
        source.send(success(901), success(3000), *failures(2995, 2996, 2997, 2998))
    )
    assert values(job.alerts(), *columns) == [(at(2995), at(3000), 5)]
    job.drain(source.send(*failures(891, 895, 899)))
    assert values(job.alerts(), *columns) == [(at(891), at(901), 4)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    job = LiveSourceSessions(spark, str(tmp_path / "job"))
    job.drain(source.send(*failures(0, 20, 30 + MICROSECOND_IN_MINUTES)))
    assert job.spells().count() == 3
    job.drain(source.send(success(10)))
    assert values(job.spells().drop("source_ip")) == [
        (at(0), at(20), 2, 1),
        (at(30 + MICROSECOND_IN_MINUTES), at(30 + MICROSECOND_IN_MINUTES), 1, 0),
    ]


def test_late_mfa_approval_retracts_matching_logins(spark, tmp_path):
    login_source = FileStreamSource(spark, tmp_path)
    approval_source = FileStreamSource(spark, tmp_path, "identity_events")
    job = LiveLoginsWithoutMfa(spark, str(tmp_path / "job"))
    job.drain(
        login_source.send(success(-2), success(2), success(2 + MICROSECOND_IN_MINUTES)),
        approval_source.stream,
    )
    assert job.logins().count() == 3
    approval = {"event_time": at(0), "username": "kim", "event_kind": "mfa_approved"}
    job.drain(login_source.stream, approval_source.send(approval))
    assert values(job.logins(), "event_time") == [(at(2 + MICROSECOND_IN_MINUTES),)]


def hourly_batches(spark, hours: int):
    """Yield hourly batches of five failures, plus one late failure from the third batch onward."""
    for hour in range(hours):
        late_events = [failure(0, source_port=hour)] if hour > 1 else []
        yield make_events_df(
            spark, [*failures(*range(60 * hour, 60 * hour + 5)), *late_events]
        )


@contextmanager
def sizes_read(table: type, method: str):
    """Patch a table's read method to record the row count and input file count of each result."""
    original_read = getattr(table, method)
    read_sizes = []

    def read_and_record(*args):
        df = original_read(*args)
        read_sizes.append((df.count(), len(df.inputFiles())))
        return df

    with patch.object(table, method, read_and_record):
        yield read_sizes


def test_history_read_per_batch_does_not_grow_with_stream_age(spark, tmp_path):
    job = LiveDistinctEvents(spark, str(tmp_path))
    with sizes_read(EventHistory, "read") as read_sizes:
        for batch_id, batch_df in enumerate(hourly_batches(spark, 18)):
            job.merge(job.plan(batch_df), batch_id)
    # Each batch reads only its own hour and the single timestamp shared by the late rows.
    assert [row_count for row_count, _ in read_sizes[2:]] == [
        5 + hour for hour in range(2, 18)
    ]
    # The first date partition ends after 15 hours, and its files are then compacted.
    assert [file_count for _, file_count in read_sizes[14:]] == [15, 3, 5, 7]
    assert job.events().count() == 18 * 5 + 16


def test_uncommitted_files_from_crashed_write_are_ignored(spark, tmp_path):
    batch_df = make_events_df(spark, failures(0, 1))
    rows_dir = tmp_path / "rates" / "rows"
    with stopping_at("commit_id=0"), pytest.raises(SimulatedCrash):
        LiveHostRates(spark, str(tmp_path)).merge(batch_df, 0)
    (partition_dir,) = rows_dir.glob("day=*")
    shutil.copytree(
        partition_dir,
        rows_dir / "_temporary" / "0" / "task_1_0001_m_000000" / partition_dir.name,
    )

    job = LiveHostRates(spark, str(tmp_path))
    job.merge(batch_df, 0)
    assert values(job.rates(), "failures") == [(2,)]


def test_batch_loads_only_sessions_it_can_update(spark, tmp_path):
    job = LiveSourceSessions(spark, str(tmp_path))
    with sizes_read(UpsertTable, "current") as read_sizes:
        for batch_id, batch_df in enumerate(hourly_batches(spark, 6)):
            job.merge(batch_df, batch_id)
    assert [row_count for row_count, _ in read_sizes] == [0, 0, 1, 1, 1, 1]
    assert values(job.spells(), "first_seen", "failures")[:2] == [
        (at(0), 9),
        (at(60), 5),
    ]


def test_rates_count_arbitrarily_late_events_without_state(spark, tmp_path):
    job = LiveHostRates(spark, str(tmp_path))
    for batch_id in range(11):
        job.merge(
            make_events_df(spark, failures(0, 1, 1440 * (batch_id + 1))), batch_id
        )
    assert values(job.rates(), "window_start", "failures")[:2] == [
        (at(0), 22),
        (at(1440), 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/rates/rows/day={at(0).date()}").count() == 3


def test_invalid_lines_are_quarantined_and_counted(spark, tmp_path):
    raw_lines = [failure(0)["raw"], "", "noise", failure(0, source_port=0)["raw"]]
    stream_df = FileStreamSource(spark, tmp_path, "log_lines").send(
        *({"raw": line} for line in raw_lines)
    )
    ingest_job = LiveIngest(spark, f"{tmp_path}/a")
    detection_job = LiveLogAlerts(spark, f"{tmp_path}/b")
    ingest_job.drain(stream_df)
    detection_job.drain(stream_df)
    reasons = values(ingest_job.quarantine(), "line_number", "reason")
    assert reasons == [(3, "not_sshd"), (4, "bad_port")]
    assert values(detection_job.line_counts().drop("commit_id")) == [(4, 1, 2)]


def test_cli_processes_new_files_on_each_run(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    state_dir = str(tmp_path / "job")
    settings_arg = '--settings={"brute_force_threshold": 2}'
    for minute in (0, 1):
        source.send(failure(minute))
        live_cli.main(
            ["event_alerts", f"{tmp_path}/auth_events", state_dir, settings_arg]
        )
    assert values(LiveAlerts(spark, state_dir).alerts(), "event_count") == [(2,)]
