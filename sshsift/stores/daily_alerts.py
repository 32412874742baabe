"""An alert table with one detection run per UTC date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from sshsift.detection.alerts import detect
from sshsift.functions.times import on_dates, utc_date
from sshsift.schemas import ALERT_SCHEMA, EVENT_ORDER, SETTINGS_SCHEMA
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.commits import UpsertTable
from sshsift.sources.dated import DatePartitionedTable
from sshsift.sources.scratch import materialize, scratch_scope

_SETTINGS_FIELD = f"run_settings struct<{SETTINGS_SCHEMA}>"
_SCHEMA = f"alert_key string, alert_rank bigint, {ALERT_SCHEMA}, {_SETTINGS_FIELD}, run_date date"
_LEDGER_SCHEMA = f"run_date date, events bigint, digest bigint, {_SETTINGS_FIELD}"


class DailyAlertStore:
    """Alerts partitioned by `run_date`, with a ledger of each date's input summary and settings."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._alerts = DatePartitionedTable(
            spark, f"{path}/alerts", _SCHEMA, order=["alert_rank"]
        )
        self._ledger = UpsertTable(
            spark, f"{path}/finished", ["run_date"], _LEDGER_SCHEMA
        )

    def backfill(
        self,
        events: DataFrame,
        settings: DetectionSettings = DEFAULT_SETTINGS,
        dates_per_job: int = 31,
        rerun: Sequence[date] = (),
    ) -> list[date]:
        """Process and return dates with new or changed events or settings, plus those in `rerun`.

        A date that no longer has events (e.g. after expiry) keeps its alerts unless it is rerun.
        """
        with scratch_scope(self._spark):
            input_summary = materialize(
                _summarize_inputs_by_date(events, settings), "inputs-per-date"
            )
            stale_dates = input_summary.subtract(self._ledger.current()).select(
                "run_date"
            )
            pending_dates = sorted(
                {run_date for (run_date,) in stale_dates.collect()}.union(rerun)
            )
            for start in range(0, len(pending_dates), dates_per_job):
                self._run(
                    events,
                    pending_dates[start : start + dates_per_job],
                    settings,
                    input_summary,
                )
        return pending_dates

    def run(
        self,
        events: DataFrame,
        dates: Sequence[date],
        settings: DetectionSettings = DEFAULT_SETTINGS,
    ) -> None:
        """Run detection independently for each date and overwrite only those partitions."""
        self.backfill(events.filter(on_dates(dates)), settings, rerun=dates)

    def alerts(self) -> DataFrame:
        return self._alerts.read()

    def _run(
        self,
        events: DataFrame,
        dates: list[date],
        settings: DetectionSettings,
        input_summary: DataFrame,
    ) -> None:
        dated_events = events.filter(on_dates(dates)).withColumn("run_date", utc_date())
        with scratch_scope(self._spark):
            alerts = detect(dated_events, settings, ["run_date"]).select(
                "*", settings.as_column()
            )
            self._alerts.rewrite(dates, lambda _: alerts)
        ledger_entries = input_summary.filter(col("run_date").isin(dates))
        self._ledger.upsert(ledger_entries, self._ledger.next_commit_id())


def _summarize_inputs_by_date(
    events: DataFrame, settings: DetectionSettings
) -> DataFrame:
    return events.groupBy(utc_date().alias("run_date")).agg(
        count("*").alias("events"),
        bit_xor(xxhash64(*EVENT_ORDER)).alias("digest"),
        settings.as_column(),
    )
