"""An event store that quarantines skipped lines so the extended parser can recover logins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sshsift.detection.matching import find_hits
from sshsift.detection.repeats import find_weighted_matches
from sshsift.ingest import logins
from sshsift.operators.rollup import time_span_aggregates
from sshsift.schemas import EVENT_SCHEMA, POSITION_COLUMNS, TABLE_SCHEMAS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.commits import CommitLog
from sshsift.sources.filesystem import overwrite_output
from sshsift.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class ReplayResult:
    recovered_lines: int
    still_skipped: int


class QuarantineStore:
    """Event and quarantine tables, committed atomically by a ledger entry written after both.

    A line is therefore always in exactly one table. Uncommitted output from an interrupted run is
    never read, and the next commit overwrites it. Events are append-only. A replay writes a full
    snapshot of the remaining quarantine, superseding its earlier commits. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        event_schema = f"{EVENT_SCHEMA}, attempts bigint, newly_parsed boolean"
        quarantine_schema = f"{TABLE_SCHEMAS['log_lines']}, reason string"
        self._events = CommitLog(spark, f"{path}/events", event_schema)
        self._quarantine = CommitLog(spark, f"{path}/quarantine", quarantine_schema)
        self._ledger = CommitLog(spark, f"{path}/ledger", "is_replay boolean")

    def ingest(self, lines: DataFrame, assumed_year: int | None = None) -> None:
        """Ingest lines with the basic parser, ignoring positions that are already stored."""
        stored_positions = (
            self.events()
            .select(*POSITION_COLUMNS)
            .union(self.quarantine().select(*POSITION_COLUMNS))
        )
        classified = logins.classify_lines(
            lines.join(stored_positions, [*POSITION_COLUMNS], "left_anti"), assumed_year
        )
        with scratch_scope(self._spark):
            new_lines = materialize(
                classified.filter(col("disposition") != logins.BLANK), "new-lines"
            )
            if not new_lines.isEmpty():
                default_columns = {
                    "attempts": lit(1).cast("long"),
                    "newly_parsed": lit(False),
                }
                events = logins.parsed_events(new_lines).withColumns(default_columns)
                self._step(events, logins.skipped_lines(new_lines), is_replay=False)

    def replay(self, assumed_year: int | None = None) -> ReplayResult:
        """Move quarantined lines the extended parser accepts to events. Reads only the store."""
        skipped = self.quarantine()
        with scratch_scope(self._spark):
            events = materialize(
                logins.parse_extended_events(skipped, assumed_year), "recovered"
            )
            if recovered_count := events.count():
                self._step(
                    events,
                    skipped.join(events, [*POSITION_COLUMNS], "left_anti"),
                    is_replay=True,
                )
        return ReplayResult(recovered_count, self.quarantine().count())

    def events(self) -> DataFrame:
        """Return one row per login line with its `attempts`; `newly_parsed` flags recovered rows."""
        return self._events.read(self._ledger.commit_ids()).drop("commit_id")

    def quarantine(self) -> DataFrame:
        """Return the lines still in quarantine, with the reason the basic parser skipped them."""
        ((last_replay_id,),) = (
            self._ledger.read().filter("is_replay").agg(F.max("commit_id")).collect()
        )
        commit_ids = [
            commit_id
            for commit_id in self._ledger.commit_ids()
            if commit_id >= (last_replay_id or 0)
        ]
        return self._quarantine.read(commit_ids).drop("commit_id")

    def revised_alerts(
        self, settings: DetectionSettings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Compute alerts over all events, with the number of recovered events in each.

        `count_before` is the event count without recovered events, or null if the alert would not
        have fired without them.
        """
        events = self.events().drop("raw")
        is_recovered = col("newly_parsed")
        baseline_hits = find_hits(events.filter(~is_recovered), settings)
        baseline_hits = baseline_hits.select(
            "alert_key", col("event_count").alias("count_before")
        )
        return (
            find_weighted_matches(events, settings)
            .groupBy("alert_key", "rule_id", "source_ip")
            .agg(
                *time_span_aggregates(),
                F.sum("matched").alias("event_count"),
                F.sum(col("matched") * is_recovered.cast("int")).alias(
                    "recovered_events"
                ),
            )
            .join(baseline_hits, "alert_key", "left")
        )

    def _step(self, events: DataFrame, skipped: DataFrame, is_replay: bool) -> None:
        commit_id = self._ledger.next_commit_id()
        overwrite_output(events, self._events.folder(commit_id))
        overwrite_output(skipped, self._quarantine.folder(commit_id))
        single_row = self._spark.range(1, numPartitions=1)
        self._ledger.commit(
            single_row.select(lit(is_replay).alias("is_replay")), commit_id
        )
