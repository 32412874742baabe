"""Streaming detection: maintain an alert table from a stream of events or log lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, when

from sshsift.detection.alerts import outline_alerts
from sshsift.detection.catalog import (
    PASSWORD_SPRAY,
    RULES,
    SUCCESS_AFTER_FAILURES,
    Rule,
    common_grouping_keys,
    is_rule,
    filter_relevant_events,
)
from sshsift.detection.lookback import filter_near_suspect_successes
from sshsift.detection.matching import ALERT_KEY_COLUMNS
from sshsift.ingest.logins import classify_lines, line_counts, parsed_events
from sshsift.operators.joins import filter_nearby_events
from sshsift.operators.spans import find_spans_near_rows
from sshsift.schemas import EVENT_ORDER_TYPE, SETTINGS_SCHEMA
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.commits import CommitLog, UpsertTable
from sshsift.sources.scratch import materialize
from sshsift.streaming.history import EventHistory
from sshsift.streaming.job import LiveJob

_HISTORY_SCHEMA = """
    source_file string, line_number bigint, event_time timestamp,
    hostname string, username string, source_ip string, status string
"""
_ALERT_SCHEMA = f"""
    alert_key string, rule_id string, severity string, source_ip string, hostnames array<string>,
    username string, first_seen timestamp, last_seen timestamp, event_count bigint,
    unique_users array<string>, success {EVENT_ORDER_TYPE}, run_settings struct<{SETTINGS_SCHEMA}>
"""
_COUNTS_SCHEMA = "total_lines bigint, parsed_events bigint, skipped_lines bigint"


class LiveAlerts(LiveJob):
    """Maintain one current alert per alert key as login events arrive.

    A new event can only add to the windows that contain it, so each batch evaluates the rules on
    stored events close in time to its own. A candidate alert replaces the stored one if it ranks
    higher. Windows truncated by this time range are undercounted, so they cannot wrongly outrank
    another. Stored alerts are looked up only for source IPs that trigger a rule in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DetectionSettings = DEFAULT_SETTINGS,
        rules: Sequence[Rule] = RULES,
    ):
        table = UpsertTable(
            spark,
            f"{path}/alerts",
            ALERT_KEY_COLUMNS,
            _ALERT_SCHEMA,
            order=["source_ip"],
            indexed="source_ip",
        )
        super().__init__(path, table)
        self._settings = settings
        self._rules = rules
        self._history = EventHistory(spark, f"{path}/history", _HISTORY_SCHEMA)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        max_window = max(rule.window(self._settings) for rule in self._rules)
        grouping_keys = common_grouping_keys(self._rules)
        batch = filter_relevant_events(batch, self._rules)
        spans = find_spans_near_rows(batch, max_window)
        self._history.add(batch, batch_id, spans)
        history = self._history.read(spans)
        if all(rule is SUCCESS_AFTER_FAILURES for rule in self._rules):
            # Few successes follow failures. Pre-filter by count to shuffle only the relevant events.
            failure_threshold = SUCCESS_AFTER_FAILURES.threshold(self._settings)
            suspect_events = filter_near_suspect_successes(
                history, grouping_keys, max_window, failure_threshold
            )
            history = materialize(suspect_events, "suspect-history")
        batch_events = history.filter(col("batch_id") == batch_id)
        nearby_events = materialize(
            filter_nearby_events(history, batch_events, grouping_keys, max_window),
            "nearby-events",
        )
        candidates = outline_alerts(nearby_events, self._settings, self._rules)
        candidates = materialize(
            candidates.select("*", self._settings.as_column()), "nearby-alerts"
        )
        stored_alerts = self.result.before(batch_id).current(
            candidates.select("source_ip")
        )
        stored_sort_keys = stored_alerts.select(
            *ALERT_KEY_COLUMNS, _alert_version_sort_key().alias("stored")
        )
        upserts = candidates.join(
            stored_sort_keys, list(ALERT_KEY_COLUMNS), "left"
        ).filter(col("stored").isNull() | (_alert_version_sort_key() < col("stored")))
        self.result.upsert(upserts.select(*self.result.schema.names), batch_id)

    def alerts(self) -> DataFrame:
        return self.result.current()


class LiveLogAlerts(LiveAlerts):
    """Maintain alerts as numbered log lines arrive. Unparseable lines are counted and skipped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: DetectionSettings = DEFAULT_SETTINGS,
        assumed_year: int | None = None,
    ):
        super().__init__(spark, path, settings)
        self._assumed_year = assumed_year
        self._counts = CommitLog(spark, f"{path}/line_counts", _COUNTS_SCHEMA)

    def plan(self, lines: DataFrame) -> DataFrame:
        return classify_lines(lines, self._assumed_year)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch, "classified-lines")
        self._counts.commit(lines.agg(*line_counts()), batch_id)
        super().merge(parsed_events(lines), batch_id)

    def line_counts(self) -> DataFrame:
        """Return the counts of total lines, parsed events and skipped lines for each batch."""
        return self._counts.read()


def _alert_version_sort_key() -> Column:
    """Build a sort key for an alert's versions. The version a batch run would raise sorts first.

    That is the earliest success with the most failures, or the highest-count window that ends first.
    """
    return struct(
        "success",
        when(is_rule(PASSWORD_SPRAY), -size("unique_users")).alias("fewer_accounts"),
        (-col("event_count")).alias("fewer_events"),
        "last_seen",
    )
