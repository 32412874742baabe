"""The current alert for each alert key, upserted by successive detection runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from sshsift.schemas import ALERT_FIELDS, ALERT_SCHEMA, SETTINGS_SCHEMA
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.commits import UpsertTable
from sshsift.sources.scratch import materialize, scratch_scope

_SCHEMA = f"""
    alert_key string, {ALERT_SCHEMA}, run_settings struct<{SETTINGS_SCHEMA}>,
    changed_in_run int, previous_count bigint
"""


class AlertStore:
    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, ["alert_key"], _SCHEMA)

    def merge(
        self,
        alerts: DataFrame,
        run_number: int | None = None,
        settings: DetectionSettings = DEFAULT_SETTINGS,
    ) -> None:
        """Upsert alerts that are new or whose time span or event count has changed.

        Only those alerts are written, along with their detection settings. Without `run_number`,
        the run gets the next number, or is skipped as a retry if nothing changed. Explicit run
        numbers must increase from 1, and an already committed run is skipped.
        """
        commit_id = run_number or self.latest_run() + 1
        if self._table.has_commit(commit_id):
            return
        if commit_id < self.latest_run():
            raise ValueError(
                f"run {commit_id} is older than the latest run in the store"
            )
        alert_state = struct("first_seen", "last_seen", "event_count")
        stored_states = self._table.current().select(
            "alert_key", alert_state.alias("stored")
        )
        changed_alerts = (
            alerts.join(stored_states, "alert_key", "left")
            .filter(~alert_state.eqNullSafe(col("stored")))
            .select(
                "alert_key",
                *ALERT_FIELDS,
                settings.as_column(),
                lit(commit_id).alias("changed_in_run"),
                col("stored.event_count").alias("previous_count"),
            )
        )
        with scratch_scope(alerts.sparkSession):
            changed_alerts = materialize(changed_alerts, "changed-alerts")
            if run_number or not changed_alerts.isEmpty():
                self._table.upsert(changed_alerts, commit_id)

    def latest_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return self._table.next_commit_id() - 1

    def alerts(self) -> DataFrame:
        """Return all alerts with the latest run's merge action and the event count before it."""
        is_unchanged = col("changed_in_run") < self.latest_run()
        merge_action = (
            when(is_unchanged, "unchanged")
            .when(col("previous_count").isNull(), "inserted")
            .otherwise("updated")
        )
        previous_count = when(is_unchanged, col("event_count")).otherwise(
            col("previous_count")
        )
        return self._table.current().withColumns(
            {"merge_action": merge_action, "previous_count": previous_count}
        )
