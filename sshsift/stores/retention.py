"""An event table that expires old rows unless they are evidence for an alert."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sshsift.detection.matching import find_matches
from sshsift.functions.times import utc_date
from sshsift.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.dated import DatePartitionedTable
from sshsift.sources.scratch import scratch_scope


@dataclass(frozen=True)
class ExpiryResult:
    kept: int
    removed: int


class EventRetentionStore:
    """Events with the given schema, partitioned by UTC date."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = TABLE_SCHEMAS["auth_events"]
    ):
        self._spark = spark
        schema = f"{schema}, kept_because string, event_date date"
        self._table = DatePartitionedTable(spark, path, schema, order=["event_time"])

    def add(self, events: DataFrame) -> None:
        """Append events that are not already stored, reading only their date partitions."""
        self._table.settle()
        dated_events = events.withColumns(
            {"kept_because": lit("recent"), "event_date": utc_date()}
        )
        stored_events = self._table.read(_collect_event_dates(dated_events))
        self._table.append(
            dated_events.join(stored_events, list(POSITION_COLUMNS), "left_anti")
        )

    def expire(
        self, cutoff: datetime, settings: DetectionSettings = DEFAULT_SETTINGS
    ) -> ExpiryResult:
        """Delete events older than the cutoff, except those matched by an alert.

        Only partitions with expiring events are rewritten. Events marked as evidence are retained
        in later runs, even under settings that would no longer raise their alert.
        """
        self._table.settle()
        events = self._table.read()
        initial_count = events.count()
        is_expiring = (col("event_time") < cutoff) & (col("kept_because") == "recent")

        def apply_retention(df: DataFrame) -> DataFrame:
            matched_events = find_matches(events.drop("raw"), settings).filter(
                is_expiring
            )
            evidence = df.filter(is_expiring).join(
                matched_events, list(POSITION_COLUMNS), "left_semi"
            )
            evidence = evidence.withColumn("kept_because", lit("evidence"))
            return df.filter(~is_expiring).unionByName(evidence)

        with scratch_scope(self._spark):
            self._table.rewrite(
                _collect_event_dates(events.filter(is_expiring)), apply_retention
            )
        retained_count = self.events().count()
        return ExpiryResult(retained_count, initial_count - retained_count)

    def events(self) -> DataFrame:
        """Return the stored events with their original columns plus `kept_because`."""
        return self._table.read().drop("event_date")


def _collect_event_dates(events: DataFrame) -> list[date]:
    return [day for (day,) in events.select("event_date").distinct().collect()]
