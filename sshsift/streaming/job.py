"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sshsift.sources.commits import CommitLog
from sshsift.sources.filesystem import to_absolute_path
from sshsift.sources.scratch import scratch_scope


class LiveJob(ABC):
    """A streaming job that merges each micro-batch into a `result` table."""

    def __init__(self, path: str, result: CommitLog):
        self.path = to_absolute_path(result.spark, path)
        self.result = result

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, committing to `result` under `batch_id` as the last step.

        If the job stops before that commit, the batch is replayed with the same rows and ID.
        """

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.plan(*streams)
            .writeStream.option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._merge_once)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _merge_once(self, batch: DataFrame, batch_id: int) -> None:
        if not self.result.has_commit(batch_id):
            with scratch_scope(self.result.spark):
                self.merge(batch, batch_id)
