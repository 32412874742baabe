"""Jobs that maintain persistent tables across runs."""

import logging
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sshsift.detection.alerts import build_alerts
from sshsift.plans import LOG_YEAR
from sshsift.plans.reports import GATE_SETTINGS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import new_folder, scratch_scope
from sshsift.sources.tables import read_lines, read_table
from sshsift.stores.alert_versions import AlertVersionStore
from sshsift.stores.alerts import AlertStore
from sshsift.stores.cases import CaseStore
from sshsift.stores.daily_alerts import DailyAlertStore
from sshsift.stores.quarantine import QuarantineStore
from sshsift.stores.retention import EventRetentionStore

logger = logging.getLogger(__name__)

_ALERT_EXTENT = ("rule_id", "source_ip", "first_seen", "last_seen", "event_count")
_FIRST_RUN_TIME = datetime(2025, 12, 22, tzinfo=UTC)


def daily_detection_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill the daily alert table, running detection independently for each UTC date.

    A date is reprocessed if its events or the settings have changed, or if it is in `dates`.
    """
    store = DailyAlertStore(spark, output or new_folder(spark, "daily-alerts"))
    run_dates = store.backfill(
        read_table(spark, data_dir, "auth_events"), settings, rerun=dates
    )
    logger.info("Backfilled %d dates", len(run_dates))
    return store.alerts().select("run_date", "alert_key", "alert_rank", *_ALERT_EXTENT)


def alert_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    run_times: Sequence[datetime | None] = (_FIRST_RUN_TIME, None),
) -> DataFrame:
    """Upsert alerts from successive runs so late events update them without creating duplicates.

    Each run processes events received before its run time, or all events if that is None. If the
    store has already completed every run, the last one is repeated against the current events.
    """
    events = read_table(spark, data_dir, "auth_events")
    store = AlertStore(spark, f"{output or new_folder(spark, 'alert-store')}/alerts")
    for run_number, run_time in _pending_runs(run_times, store.latest_run()):
        with scratch_scope(spark):
            store.merge(
                build_alerts(_filter_received_before(events, run_time), settings),
                run_number,
                settings,
            )
    return store.alerts().select(
        "alert_key", *_ALERT_EXTENT, "merge_action", "previous_count"
    )


def alert_version_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = GATE_SETTINGS,
    earlier_runs: Sequence[tuple[datetime | None, DetectionSettings]] = (
        (_FIRST_RUN_TIME, DEFAULT_SETTINGS),
        (None, DEFAULT_SETTINGS),
    ),
) -> DataFrame:
    """Record every alert version with its settings to distinguish new evidence from rule tuning.

    Each call runs detection on all events. A new history is first seeded with `earlier_runs`, each
    of which processes events received before its run time, or all events if that is None.
    """
    events = read_table(spark, data_dir, "auth_events")
    history = AlertVersionStore(
        spark, f"{output or new_folder(spark, 'alert-history')}/versions"
    )
    schedule = [*earlier_runs, (None, settings)]
    for run_number, (run_time, run_settings) in _pending_runs(
        schedule, history.latest_run()
    ):
        with scratch_scope(spark):
            alerts = build_alerts(
                _filter_received_before(events, run_time), run_settings
            )
            history.record(alerts, run_settings, run_number)
    return history.versions().select(
        "alert_key",
        "from_run",
        "ended_run",
        "end_reason",
        *_ALERT_EXTENT,
        "run_settings.*",
    )


def case_store_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime | None] = (datetime(2025, 11, 1, tzinfo=UTC), None),
) -> DataFrame:
    """Merge overlapping batches of case closures into one current record per alert.

    Each batch contains closures recorded before its run time, or all closures if that is None.
    """
    closures = read_table(spark, data_dir, "case_closures")
    store = CaseStore(spark, output or new_folder(spark, "case-store"))
    for run_time in run_times:
        store.merge(
            closures.filter(col("recorded_at") < run_time) if run_time else closures
        )
    cases = store.cases()
    return cases.select("alert_id", *cases.drop("alert_id").columns)


def event_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 12, 22, tzinfo=UTC),
) -> DataFrame:
    """Store new events and expire those older than the cutoff, retaining alert evidence."""
    store = EventRetentionStore(
        spark, f"{output or new_folder(spark, 'retention')}/events"
    )
    store.add(read_table(spark, data_dir, "auth_events"))
    logger.info("%s", store.expire(cutoff))
    return store.events().select(
        "source_file",
        "line_number",
        "event_time",
        "hostname",
        "source_ip",
        "raw",
        "kept_because",
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Recover logins from quarantined lines and report missed or undercounted attacks.

    New lines are first ingested with the basic parser. Quarantined lines are then replayed with
    the extended parser until no more can be recovered.
    """
    store = QuarantineStore(
        spark, output or f"{new_folder(spark, 'replay')}/store{{a}}[1]"
    )
    store.ingest(read_lines(spark, data_dir), year)
    while (replay := store.replay(year)).recovered_lines:
        logger.info("Recovered %d lines", replay.recovered_lines)
    logger.info(
        "Nothing more to recover; %d lines are still skipped", replay.still_skipped
    )
    return store.revised_alerts(settings)


def _filter_received_before(events: DataFrame, before: datetime | None) -> DataFrame:
    return events.filter(col("received_at") < before) if before else events


def _pending_runs(
    schedule: Sequence, num_completed: int
) -> Iterator[tuple[int | None, object]]:
    """Yield (run number, entry) for each pending run, or (None, last entry) if none are pending."""
    if num_completed < len(schedule):
        yield from enumerate(schedule[num_completed:], start=num_completed + 1)
    else:
        yield None, schedule[-1]
