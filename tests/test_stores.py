"""Tests for idempotency and crash recovery of the persistent stores."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from sshsift import DetectionSettings, scratch_scope
from sshsift.archive.verdicts import get_latest_closures
from sshsift.detection.alerts import build_alerts
from sshsift.plans.archive import validate_archived_alerts
from sshsift.plans.detection import detect_all
from sshsift.plans.ingest import incremental_ingest
from sshsift.plans.stores import (
    alert_store_upsert,
    alert_version_history,
    daily_detection_backfill,
)
from sshsift.sources.commits import UpsertTable
from sshsift.sources.filesystem import exists
from sshsift.sources.scratch import materialize, shared_folder
from sshsift.sources.tables import read_table
from sshsift.stores.alerts import AlertStore
from sshsift.stores.cases import CaseStore
from sshsift.stores.daily_alerts import DailyAlertStore
from sshsift.stores.ingested import IngestedEventStore
from sshsift.stores.retention import EventRetentionStore
from tests.builders import (
    at,
    make_events_df,
    failure,
    failures,
    make_table_df,
    values,
    write_tables,
)
from tests.stops import SimulatedCrash, stopping_at


def test_upsert_table_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key string, value int"
    store = UpsertTable(spark, str(tmp_path), ["key"], schema, rewrite_every=3)
    assert values(store.current()) == []

    def rows(**values_by_key):
        return spark.createDataFrame(list(values_by_key.items()), schema)

    store.upsert(rows(a=1, b=1, c=1, d=1), 1)
    store.upsert(rows(b=None), 2, removed=rows(c=0))
    store.upsert(rows(b=9), 2)
    assert values(store.current()) == [("a", 1), ("b", None), ("d", 1)]
    store.upsert(rows(c=3), 3, removed=rows(d=0))
    store.upsert(rows(e=4), 4)
    assert values(store.current()) == [("a", 1), ("b", None), ("c", 3), ("e", 4)]
    assert not any("commit_id=1" in file for file in store.current().inputFiles())


def test_files_are_ingested_exactly_once_after_crash(spark, tmp_path):
    def uploads(**file_contents):
        rows = [
            {"source_file": name, "file_bytes": data}
            for name, data in file_contents.items()
        ]
        return make_table_df(spark, "log_files", rows)

    log = f"{failure(0)['raw']}\nnoise\n".encode()
    assert (
        IngestedEventStore(spark, str(tmp_path)).take(uploads(a=log, b=None, c=None))
        == 3
    )
    next_batch = uploads(a=log, b=log, c=None, d=b"")
    with stopping_at("files/commit_id=2"), pytest.raises(SimulatedCrash):
        IngestedEventStore(spark, str(tmp_path)).take(uploads(never_again=log))

    store = IngestedEventStore(spark, str(tmp_path))
    assert values(store.events(), "source_file") == [("a",)]
    assert [store.take(next_batch), store.take(next_batch)] == [2, 0]
    assert values(store.events(), "source_file", "delivery") == [("a", 1), ("b", 2)]
    assert values(store.unreadable_files()) == [("c",)]
    assert values(store.files().filter("readable")) == [
        ("a", True, 2, 1, 1, 1),
        ("b", True, 2, 1, 1, 2),
        ("d", True, 0, 0, 0, 2),
    ]


def test_delivery_number_is_preserved_after_empty_delivery(spark, awkward_tables):
    events = incremental_ingest(spark, awkward_tables, run_times=[at(-99_999), None])
    assert values(events.select("delivery").distinct()) == [(2,)]


def test_backfill_resumes_and_rerun_overwrites_only_its_dates(spark, tmp_path):
    dates = [at(1440 * day).date() for day in range(3)]
    events = make_events_df(spark, failures(*[0] * 5, *[1440] * 6, *[2880] * 7))
    store = DailyAlertStore(spark, str(tmp_path))
    with stopping_at("finished/commit_id=2"), pytest.raises(SimulatedCrash):
        store.backfill(events, dates_per_job=2)
    assert [store.backfill(events), store.backfill(events)] == [dates[2:], []]
    assert values(store.alerts(), "run_date", "event_count") == list(
        zip(dates, [5, 6, 7])
    )

    store.run(events, dates[1:], DetectionSettings(brute_force_threshold=7))
    assert values(store.alerts(), "run_date", "event_count") == [
        (dates[0], 5),
        (dates[2], 7),
    ]


def test_alert_store_merge_is_atomic_and_idempotent(spark, tmp_path):
    def run(**failure_counts):
        events = [
            failure(0, source_ip=ip)
            for ip, count in failure_counts.items()
            for _ in range(count)
        ]
        return build_alerts(make_events_df(spark, events))

    def collect_alerts():
        return values(
            store.alerts(), "source_ip", "event_count", "merge_action", "previous_count"
        )

    store = AlertStore(spark, str(tmp_path))
    store.merge(run(a=5, b=5), 1)
    second_batch = run(a=5, b=6, c=7)
    with stopping_at("commit_id=3"), pytest.raises(SimulatedCrash):
        store.merge(second_batch, 3)
    assert collect_alerts() == [("a", 5, "inserted", None), ("b", 5, "inserted", None)]
    store.merge(second_batch, 3)
    store.merge(second_batch, 3)
    assert collect_alerts() == [
        ("a", 5, "unchanged", 5),
        ("b", 6, "updated", 5),
        ("c", 7, "inserted", None),
    ]
    with pytest.raises(ValueError, match="older"):
        store.merge(second_batch, 2)


def test_case_store_handles_out_of_order_deliveries(spark, awkward_tables, tmp_path):
    closures = read_table(spark, awkward_tables, "case_closures")
    is_recent = col("recorded_at") > at(-30 * 1440)
    store = CaseStore(spark, str(tmp_path))
    store.merge(closures.filter(is_recent))
    cases_before_crash = values(store.cases())
    with stopping_at("cases/commit_id=2"), pytest.raises(SimulatedCrash):
        store.merge(closures.filter(~is_recent))
    assert values(store.cases()) == cases_before_crash

    store.merge(closures.filter(~is_recent))
    files_before_replay = set(tmp_path.rglob("*"))
    store.merge(closures)
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert values(store.cases()) == values(
        get_latest_closures(closures), *store.cases().columns
    )


def test_retention_deletes_expired_events_from_disk_but_keeps_evidence(spark, tmp_path):
    def open_store() -> EventRetentionStore:
        return EventRetentionStore(spark, str(tmp_path))

    def read_line_numbers_from_disk() -> list[int]:
        rows = (
            row
            for file in tmp_path.rglob("*.parquet")
            for row in pq.read_table(file).to_pylist()
        )
        return sorted(row["line_number"] for row in rows if "line_number" in row)

    events = make_events_df(
        spark, [*failures(*[0] * 12), *failures(-1440, 60, 120, 2880)]
    )
    open_store().add(events.filter("line_number > 3"))
    open_store().add(events)
    recent_files = set(tmp_path.glob(f"rows/event_date={at(2880).date()}/*"))
    with stopping_at("changes/commit_id=1"), pytest.raises(SimulatedCrash):
        open_store().expire(at(120))
    assert open_store().events().count() == 16

    expiry_result = open_store().expire(at(120))
    assert (expiry_result.kept, expiry_result.removed) == (14, 2)
    assert read_line_numbers_from_disk() == [*range(1, 13), 15, 16]
    assert values(open_store().events(), *events.columns) == values(
        events.filter("line_number NOT IN (13, 14)")
    )

    strict_settings = DetectionSettings(brute_force_threshold=99)
    with stopping_at("changes/commit_id=3", finished=True), pytest.raises(
        SimulatedCrash
    ):
        open_store().expire(at(999), strict_settings)
    # Worst-case crash: the partition's old files are deleted before the new ones are in place.
    for file in tmp_path.glob(f"rows/event_date={at(0).date()}/*"):
        file.unlink()
    assert (
        open_store().events().count()
        == open_store().expire(at(999), strict_settings).kept
        == 13
    )
    assert read_line_numbers_from_disk() == [*range(1, 13), 16]
    assert recent_files and all(file.exists() for file in recent_files)


@pytest.fixture
def growing_fleet(tmp_path) -> tuple[str, str]:
    """Write snapshots before and after late events update one alert and add an old and a new one."""
    two_weeks_minutes = 14 * 1440
    events = [
        *failures(*[0] * 5),
        *failures(*[two_weeks_minutes] * 8, source_ip="10.1.0.1"),
    ]
    events = [{**event, "received_at": event["event_time"]} for event in events]
    late_events = [failure(1), *failures(*[5] * 5, source_ip="10.1.0.2")]
    late_events += failures(*[1440] * 9, source_ip="::1")
    before_dir = write_tables(tmp_path / "before", auth_events=events)
    return before_dir, write_tables(
        tmp_path / "after", auth_events=[*events, *late_events]
    )


def test_incremental_alert_upserts_match_full_recompute(spark, growing_fleet, tmp_path):
    before_dir, after_dir = growing_fleet
    alert_store_upsert(spark, before_dir, f"{tmp_path}/store")
    stored_alerts = alert_store_upsert(spark, after_dir, f"{tmp_path}/store")
    columns = stored_alerts.columns[:6]
    assert values(stored_alerts, *columns) == values(
        detect_all(spark, after_dir), *columns
    )
    assert [row[-2] for row in values(stored_alerts)] == [
        "updated",
        "unchanged",
        "inserted",
        "inserted",
    ]
    assert values(stored_alerts) == values(
        alert_store_upsert(spark, after_dir, f"{tmp_path}/store")
    )
    alerts = AlertStore(spark, f"{tmp_path}/store/alerts").alerts()
    assert set(values(alerts, "run_settings.*")) == {(5, 5, 4, 10, 3, 10)}


def test_backfill_reprocesses_dates_with_changed_events_or_settings(
    spark, growing_fleet, tmp_path
):
    before_dir, after_dir = growing_fleet
    output_dir = f"{tmp_path}/daily"
    daily_detection_backfill(spark, before_dir, output_dir)
    store = DailyAlertStore(spark, output_dir)
    events = read_table(spark, after_dir, "auth_events")
    assert store.backfill(events) == [at(0).date(), at(1440).date()]
    assert values(daily_detection_backfill(spark, after_dir, output_dir)) == values(
        daily_detection_backfill(spark, after_dir)
    )
    daily_detection_backfill(
        spark, after_dir, output_dir, DetectionSettings(brute_force_threshold=9)
    )
    assert values(
        store.alerts(), "source_ip", "run_settings.brute_force_threshold"
    ) == [("::1", 9)]


def test_version_history_persists_across_crashes_and_runs(
    spark, growing_fleet, tmp_path
):
    def run(tables_dir: str, **options) -> list[tuple]:
        versions = alert_version_history(
            spark, tables_dir, f"{tmp_path}/history", **options
        )
        return values(
            versions, "source_ip", "from_run", "ended_run", "end_reason", "event_count"
        )

    before_dir, after_dir = growing_fleet
    with stopping_at("commit_id=2"), pytest.raises(SimulatedCrash):
        run(before_dir)
    closed_versions = [
        ("10.0.0.7", 1, 3, "withdrawn", 5),
        ("10.1.0.1", 2, 3, "retuned", 8),
    ]
    assert (
        run(before_dir)
        == run(before_dir)
        == [*closed_versions, ("10.1.0.1", 3, None, None, 8)]
    )
    assert run(
        after_dir, settings=DetectionSettings(brute_force_threshold=6)
    ) == sorted(
        [
            *closed_versions,
            ("10.0.0.7", 4, None, None, 6),
            ("10.1.0.1", 3, 4, "retuned", 8),
            ("10.1.0.1", 4, None, None, 8),
            ("::1", 4, None, None, 9),
        ]
    )


def test_archived_alerts_are_routed_to_clean_or_quarantine_table(
    spark, data_root, tmp_path
):
    validation_results = validate_archived_alerts(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    )
    clean_df = spark.read.parquet(f"{tmp_path}/clean")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert values(clean_df, "alert_id") == values(
        validation_results.filter("is_valid"), "alert_id"
    )
    columns = ("alert_id", "problems")
    assert values(quarantine_df, *columns) == values(
        validation_results.filter("NOT is_valid"), *columns
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        inner_file = materialize(spark.range(3), "inner").inputFiles()[0]
        assert shared_folder(spark).removeprefix("file:") in inner_file
    assert not exists(spark, inner_file)
    assert outer_df.count() == 3


def test_cluster_session_never_falls_back_to_local_directory():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = "hdfs:///scratch/"
    assert shared_folder(cluster_session) == "hdfs:///scratch"
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
