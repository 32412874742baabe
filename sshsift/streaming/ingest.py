"""Streaming log parsing and event deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, unix_micros

from sshsift.ingest.logins import BLANK, classify_lines, parsed_events, skipped_lines
from sshsift.operators.spans import find_spans_near_rows
from sshsift.schemas import EVENT_CONTENT_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA
from sshsift.sources.commits import CommitLog
from sshsift.sources.scratch import materialize
from sshsift.streaming.history import EventHistory
from sshsift.streaming.job import LiveJob


class LiveIngest(LiveJob):
    """Parse a stream of numbered log lines into events and quarantined lines.

    Both outputs are partitions of one table, so each line is parsed once and both commit atomically.
    """

    def __init__(self, spark: SparkSession, path: str, assumed_year: int | None = None):
        schema = f"{EVENT_SCHEMA}, disposition string"
        super().__init__(path, CommitLog(spark, f"{path}/lines", schema))
        self._assumed_year = assumed_year

    def plan(self, lines: DataFrame) -> DataFrame:
        classified = classify_lines(lines, self._assumed_year)
        return classified.filter(col("disposition") != BLANK).select(
            *EVENT_FIELDS, "disposition"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.result.commit(batch, batch_id, partition_by=["disposition"])

    def events(self) -> DataFrame:
        return parsed_events(self.result.read())

    def quarantine(self) -> DataFrame:
        return skipped_lines(self.result.read())


class LiveDistinctEvents(LiveJob):
    """Deduplicate a stream of events, no matter how far apart the duplicates arrive.

    Duplicates share an event time, so each batch is checked only against digests from the hours it
    covers. Unlike `dropDuplicates`, this avoids unbounded streaming state and removes large bursts
    of duplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path, CommitLog(spark, f"{path}/events", EVENT_CONTENT_SCHEMA))
        self._digests = EventHistory(
            spark, f"{path}/digests", "event_time timestamp, digest binary"
        )

    def plan(self, events: DataFrame) -> DataFrame:
        return events.select(*self.result.schema.names)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        event_json = to_json(struct(unix_micros("event_time"), *batch.columns[1:]))
        distinct_events = batch.distinct().withColumn(
            "digest", unhex(sha2(event_json, 256))
        )
        batch_events = materialize(distinct_events, "distinct-events")
        spans = find_spans_near_rows(batch_events)
        self._digests.add(batch_events, batch_id, spans)
        seen_digests = self._digests.read(spans).filter(col("batch_id") < batch_id)
        new_events = batch_events.join(
            seen_digests.select("digest").distinct(), "digest", "left_anti"
        )
        self.result.commit(new_events.drop("digest"), batch_id)

    def events(self) -> DataFrame:
        return self.result.read().drop("commit_id")
