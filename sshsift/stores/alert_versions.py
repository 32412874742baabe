"""Alert version history, including the detection settings that produced each version."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, lead, max_by, struct, when

from sshsift.detection.catalog import per_rule
from sshsift.schemas import ALERT_FIELDS, ALERT_SCHEMA, SETTINGS_SCHEMA
from sshsift.settings import DetectionSettings
from sshsift.sources.commits import CommitLog
from sshsift.sources.scratch import materialize, scratch_scope

_SCHEMA = f"alert_key string, {ALERT_SCHEMA}, run_settings struct<{SETTINGS_SCHEMA}>"


class AlertVersionStore:
    """Alert change log. Each run appends changed alerts and a tombstone for each withdrawn alert.

    Changes are detected on the time span, the event count, and the threshold and window of the
    alert's own rule.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._changes = CommitLog(spark, path, _SCHEMA)

    def record(
        self,
        alerts: DataFrame,
        settings: DetectionSettings,
        run_number: int | None = None,
    ) -> None:
        """Commit a run. Without `run_number`, use the next number, or skip if nothing changed."""
        changes_by_key = self._changes.read().groupBy("alert_key")
        stored_states = changes_by_key.agg(
            max_by(_alert_state(), "commit_id").alias("stored")
        )
        changes = (
            alerts.select("alert_key", *ALERT_FIELDS, settings.as_column())
            .join(stored_states, "alert_key", "full")
            .filter(~_alert_state().eqNullSafe(col("stored")))
        )
        with scratch_scope(alerts.sparkSession):
            changes = materialize(changes.drop("stored"), "alert-changes")
            if run_number or not changes.isEmpty():
                self._changes.commit(changes, run_number or self.latest_run() + 1)

    def latest_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return self._changes.next_commit_id() - 1

    def versions(self) -> DataFrame:
        """Return alert versions with `from_run` and, if closed, `ended_run` and `end_reason`."""
        version_window = Window.partitionBy("alert_key").orderBy("from_run")
        next_state = lead(_alert_state()).over(version_window)
        ended_run = lead("from_run").over(version_window)
        end_reason = (
            when(next_state["tuning"] != _alert_state()["tuning"], "retuned")
            .when(next_state.isNotNull(), "revised")
            .when(ended_run.isNotNull(), "withdrawn")
        )
        return (
            self._changes.read()
            .withColumnRenamed("commit_id", "from_run")
            .withColumns({"ended_run": ended_run, "end_reason": end_reason})
            .filter(col("rule_id").isNotNull())
        )


def _alert_state() -> Column:
    """Build the struct used for change detection. It is null for a withdrawn alert."""
    settings = col("run_settings")
    rule_settings = per_rule(
        lambda rule: array(
            settings[rule.threshold_setting], settings[rule.window_setting]
        )
    )
    state = struct(
        "first_seen", "last_seen", "event_count", rule_settings.alias("tuning")
    )
    return when(col("rule_id").isNotNull(), state)
