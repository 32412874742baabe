"""An event table that ingests each uploaded log file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by

from sshsift.functions.times import micros, overlaps_spans
from sshsift.ingest.logins import classify_lines, line_counts, parsed_events
from sshsift.schemas import EVENT_SCHEMA
from sshsift.sources.commits import CommitLog
from sshsift.sources.log_files import split_uploads
from sshsift.sources.scratch import materialize, scratch_scope
from sshsift.sources.tables import repartition_if_underpartitioned

_LEDGER_SCHEMA = """
    source_file string, readable boolean,
    total_lines bigint, parsed_events bigint, skipped_lines bigint, collected_at timestamp
"""


class IngestedEventStore:
    """Parsed events, with a ledger of their source files.

    Each delivery writes its events first and is committed only once its ledger entries are
    written. Uncommitted events from an interrupted run are never read, and the next run rewrites
    that delivery.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._events = CommitLog(spark, f"{path}/events", EVENT_SCHEMA)
        self._ledger = CommitLog(spark, f"{path}/files", _LEDGER_SCHEMA)

    def take(
        self, uploads: DataFrame, assumed_year: int | None = None, delivery_id: int = 1
    ) -> int:
        """Ingest the uploads that are not yet in the ledger and return their count.

        Unreadable files are flagged in the ledger and can be ingested if uploaded again. The
        commit uses `delivery_id`, or the next available ID if the ledger is already past it.
        File content is read only for the `collected_at` range that contains new files.
        """
        with scratch_scope(self._spark):
            new_uploads = materialize(self._not_taken(uploads), "new-uploads")
            file_count = new_uploads.count()
            if file_count:
                lines = split_uploads(
                    repartition_if_underpartitioned(new_uploads, "source_file")
                )
                lines = classify_lines(lines, assumed_year)
                files = new_uploads.select("source_file", "readable", "collected_at")
                self._deliver(
                    files, materialize(lines, "classified-lines"), delivery_id
                )
        return file_count

    def events(self) -> DataFrame:
        """Return all committed events, each with its `delivery` ID."""
        committed_events = self._events.read(self._ledger.commit_ids())
        return committed_events.withColumnRenamed("commit_id", "delivery")

    def files(self) -> DataFrame:
        """Return every file in the ledger with its line counts and `delivery` ID."""
        return (
            self._ledger.read()
            .drop("collected_at")
            .withColumnRenamed("commit_id", "delivery")
        )

    def unreadable_files(self) -> DataFrame:
        return self._known_files().filter(~col("was_read")).select("source_file")

    def _known_files(self) -> DataFrame:
        by_file = self._ledger.read().groupBy("source_file")
        return by_file.agg(
            bool_or("readable").alias("was_read"),
            max_by("collected_at", "commit_id").alias("last_collected"),
        )

    def _not_taken(self, uploads: DataFrame) -> DataFrame:
        was_read = col("was_read")
        collected_at = col("collected_at")
        is_known = coalesce(
            was_read | (collected_at == col("last_collected")), lit(False)
        )
        upload_metadata = uploads.select("source_file", collected_at)
        upload_status = upload_metadata.join(self._known_files(), "source_file", "left")
        pending_files = materialize(upload_status.filter(~is_known), "unknown-files")
        start, end = pending_files.agg(
            F.min(micros(collected_at)), F.max(micros(collected_at))
        ).first()
        return (
            uploads.filter(
                collected_at.isNull()
                | overlaps_spans(collected_at, [] if start is None else [(start, end)])
            )
            .join(pending_files.select("source_file", was_read), "source_file")
            .withColumn("readable", col("file_bytes").isNotNull())
            .filter(was_read.isNull() | col("readable"))
        )

    def _deliver(self, files: DataFrame, lines: DataFrame, delivery_id: int) -> None:
        delivery_id = max(delivery_id, self._ledger.next_commit_id())
        parsed_events(lines).write.mode("overwrite").parquet(
            self._events.folder(delivery_id)
        )
        counts = lines.groupBy("source_file").agg(*line_counts())
        self._ledger.commit(
            files.join(counts, "source_file", "left").fillna(0), delivery_id
        )
