"""A Parquet table partitioned by UTC date, whose partitions can be rewritten individually."""

import secrets
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from sshsift.sources.commits import CommitLog
from sshsift.sources.filesystem import (
    exists,
    resolve_hadoop_path,
    make_folder,
    read_exact_paths,
)
from sshsift.sources.tables import empty_table, write_table

# A partition needs compaction if it has more files than this and they are small on average.
_COMPACTION_FILE_THRESHOLD = 8
_SMALL_FILE_BYTES = 4 << 20


class DatePartitionedTable:
    """A single-writer table partitioned by its last column, a date. Files are sorted by `order`.

    Spark's partition overwrite is not atomic: it deletes the old partition, then moves the new one
    in. New rows are therefore staged in a write-ahead journal, which serves reads for the affected
    dates until all of their partitions have been replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._order = order
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._date = self.schema.names[-1]
        self._rows = make_folder(spark, f"{path}/rows")
        self._journal = f"{path}/journal"
        # An odd commit lists the dates being rewritten; the next one marks the rewrite complete.
        self._changes = CommitLog(spark, f"{path}/changes", "day date")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing files in other partitions."""
        paths = [self._rows] if dates is None else map(self._folder, dates)
        if paths := list(filter(self._exists, paths)):
            df = read_exact_paths(
                self._spark, *paths, schema=self.schema, basePath=self._rows
            )
        else:
            df = empty_table(self._spark, self.schema)
        if pending := [
            day for day in self._unsettled_dates() if dates is None or day in dates
        ]:
            is_pending = col(self._date).isin(pending)
            return df.filter(~is_pending).union(self._journal_rows().filter(is_pending))
        return df

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. Not atomic: an interrupted job may leave a partial write."""
        self.settle()
        # With the default attempt ID, files left behind by a killed job would be committed too.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").parquet(self._rows)

    def rewrite(
        self, dates: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically replace the rows for `dates` with the result of applying `transform`."""
        self.settle()
        if dates:
            write_table(
                transform(self.read(dates)).select(*self.schema.names), self._journal
            )
            self._note_change(dates)
            self.settle()

    def settle(self) -> None:
        """Apply the journal to the table, completing any pending or interrupted rewrite."""
        dates = self._unsettled_dates()
        if not dates:
            return
        journal_df = self._journal_rows()
        empty_df = empty_table(self._spark, self.schema)
        writer = self._writer(journal_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self._rows)
        # Dynamic partition overwrite skips dates with no new rows, so clear those explicitly.
        written_dates = {
            day for (day,) in journal_df.select(self._date).distinct().collect()
        }
        for partition_path in filter(
            self._exists, map(self._folder, set(dates) - written_dates)
        ):
            write_table(empty_df.drop(self._date), partition_path)
        self._note_change([])
        write_table(empty_df, self._journal)

    def fragmented(self, dates: Collection[date]) -> list[date]:
        """Return the subset of `dates` whose partitions consist of many small files."""

        def is_fragmented(day: date) -> bool:
            fs, partition_path = resolve_hadoop_path(self._spark, self._folder(day))
            summary = fs.getContentSummary(partition_path)
            max_files_for_size = summary.getLength() / _SMALL_FILE_BYTES
            return summary.getFileCount() > max(
                _COMPACTION_FILE_THRESHOLD, max_files_for_size
            )

        return [
            day
            for day in dates
            if self._exists(self._folder(day)) and is_fragmented(day)
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        by_date = df.select(*self.schema.names).hint("rebalance", self._date)
        return by_date.sortWithinPartitions(self._date, *self._order).write.partitionBy(
            self._date
        )

    def _note_change(self, dates: Collection[date]) -> None:
        day_col = explode(lit(list(dates)).cast("array<date>")).alias("day")
        single_row_df = self._spark.range(1, numPartitions=1)
        self._changes.commit(
            single_row_df.select(day_col), self._changes.next_commit_id()
        )

    def _unsettled_dates(self) -> list[date]:
        last_id = self._changes.next_commit_id() - 1
        return (
            [row.day for row in self._changes.read([last_id]).collect()]
            if last_id % 2
            else []
        )

    def _journal_rows(self) -> DataFrame:
        return read_exact_paths(self._spark, self._journal, schema=self.schema)

    def _folder(self, day: date) -> str:
        return f"{self._rows}/{self._date}={day}"

    def _exists(self, path: str) -> bool:
        return exists(self._spark, path)
