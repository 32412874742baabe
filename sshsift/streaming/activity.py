"""Streaming counts for dashboards. Both jobs pre-aggregate by key and time before any shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from sshsift.functions.times import MINUTE, time_bucket, overlaps_spans
from sshsift.operators.rollup import status_counts, time_span_aggregates
from sshsift.operators.spans import find_spans_near_rows
from sshsift.operators.windows import spells
from sshsift.sources.commits import CommitLog, UpsertTable
from sshsift.sources.scratch import materialize
from sshsift.streaming.history import EventHistory
from sshsift.streaming.job import LiveJob

_COUNTS_SCHEMA = "failures bigint, successes bigint"


class LiveHostRates(LiveJob):
    """Count failures and successes per host and tumbling window, however late events arrive.

    The job is stateless. Each batch appends partial counts to a date-partitioned table. The counts
    for each window are summed on read, and merged permanently when their partition is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, interval: str = "5 minutes"):
        super().__init__(path, CommitLog(spark, f"{path}/batch_totals", _COUNTS_SCHEMA))
        schema = f"hostname string, event_time timestamp, {_COUNTS_SCHEMA}"
        self._counts = EventHistory(
            spark, f"{path}/rates", schema, condense=_sum_by_interval
        )
        self._interval = interval

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hostname", window("event_time", self._interval))
        counts = counts.agg(*status_counts()).withColumn(
            "event_time", col("window.start")
        )
        counts = materialize(counts.drop("window"), "batch-counts")
        self._counts.add(counts, batch_id, find_spans_near_rows(counts))
        self.result.commit(counts.agg(*_count_aggregations()), batch_id)

    def rates(self) -> DataFrame:
        is_committed = col("batch_id") <= max(self.result.commit_ids(), default=-1)
        return _sum_by_interval(self._counts.read().filter(is_committed)).select(
            "hostname", col("event_time").alias("window_start"), "failures", "successes"
        )


class LiveSourceSessions(LiveJob):
    """Sessionize events by source IP, splitting on gaps over `max_gap`. Includes open sessions.

    The session table is the job's only state. Each batch is merged with the stored sessions that
    share a source IP and are close in time, so a late event can extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap: int = 10 * MINUTE):
        keys = ["source_ip", "first_seen"]
        schema = f"source_ip string, first_seen timestamp, last_seen timestamp, {_COUNTS_SCHEMA}"
        table = UpsertTable(spark, f"{path}/spells", keys, schema, order=["last_seen"])
        super().__init__(path, table)
        self._max_gap = max_gap

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        grouping_keys = ["source_ip"]
        batch_activity = materialize(
            batch.groupBy("source_ip", time_bucket(self._max_gap))
            .agg(*time_span_aggregates(), *status_counts())
            .select(*self.result.schema.names),
            "arrived-activity",
        )
        # Each row spans less than max_gap, so 2 * max_gap from its start covers a gap past its end.
        spans = find_spans_near_rows(batch_activity, 2 * self._max_gap, "first_seen")
        is_near = overlaps_spans(col("first_seen"), spans, until=col("last_seen"))
        stored_sessions = self.result.before(batch_id).current(
            batch_activity.select(*grouping_keys), is_near
        )
        old_sessions = materialize(stored_sessions, "old-spells")
        aggregations = {name: F.sum(name) for name in ("failures", "successes")}
        new_sessions = spells(
            old_sessions.unionByName(batch_activity),
            grouping_keys,
            self._max_gap,
            aggregations,
        )
        new_sessions = materialize(new_sessions, "new-spells")
        deletes = old_sessions.join(new_sessions, self.result.keys, "left_anti")
        self.result.upsert(
            new_sessions.join(old_sessions, new_sessions.columns, "left_anti"),
            batch_id,
            deletes,
        )

    def spells(self) -> DataFrame:
        return self.result.current()


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("failures", "successes")]


def _sum_by_interval(counts: DataFrame) -> DataFrame:
    by_interval = counts.groupBy("hostname", "event_time", "day")
    return by_interval.agg(*_count_aggregations(), F.max("batch_id").alias("batch_id"))
