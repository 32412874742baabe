"""Stream history, persisted as a table so late rows can be processed with earlier data."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sshsift.functions.times import dates_in_spans, utc_date, overlaps_spans
from sshsift.operators.spans import Spans
from sshsift.sources.dated import DatePartitionedTable


class EventHistory:
    """Rows tagged with their `batch_id`, partitioned by UTC date and sorted by `event_time`.

    This replaces per-key streaming state, which would grow unbounded and put a hot key's entire
    history in one task. Once the stream advances past a date, that partition's small files are
    compacted; `condense` can aggregate its rows during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        schema = f"{schema}, batch_id bigint, day date"
        self._table = DatePartitionedTable(spark, path, schema, order=["event_time"])
        self._condense = condense
        self._next_batch_id: int | None = None

    def add(self, batch: DataFrame, batch_id: int, spans: Spans) -> None:
        """Append a batch that lies within `spans`, replacing rows from any interrupted attempt."""
        dates = dates_in_spans(spans)
        is_known_first_attempt, self._next_batch_id = (
            batch_id == self._next_batch_id,
            None,
        )
        if not is_known_first_attempt:
            self._withdraw(batch_id, dates)
        if dates:
            compactable_dates = {
                *dates[:-1],
                *(day - timedelta(days=1) for day in dates if day > date.min),
            }
            self._table.rewrite(
                self._table.fragmented(compactable_dates), self._condense
            )
        metadata_columns = {"batch_id": lit(batch_id).cast("long"), "day": utc_date()}
        self._table.append(batch.withColumns(metadata_columns))
        self._next_batch_id = batch_id + 1

    def read(self, spans: Spans | None = None) -> DataFrame:
        """Read the rows within `spans` (default: all), listing only the matching partitions."""
        if spans is None:
            return self._table.read()
        return self._table.read(dates_in_spans(spans)).filter(
            overlaps_spans(col("event_time"), spans)
        )

    def _withdraw(self, batch_id: int, dates: Sequence[date]) -> None:
        is_from_batch = col("batch_id") == batch_id
        affected_dates = (
            self._table.read(dates)
            .filter(is_from_batch)
            .select("day")
            .distinct()
            .collect()
        )
        self._table.rewrite(
            [day for (day,) in affected_dates], lambda df: df.filter(~is_from_batch)
        )
