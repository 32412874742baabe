"""Jobs that read and parse logs."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from sshsift.functions.log_syntax import is_iso_time
from sshsift.ingest import audits, logins, records
from sshsift.plans import LOG_YEAR
from sshsift.schemas import POSITION_COLUMNS
from sshsift.sources.log_files import read_log_lines
from sshsift.sources.scratch import materialize, new_folder, scratch_folder
from sshsift.sources.spool import spool_uploads
from sshsift.sources.tables import read_lines, read_table, read_uploads, write_table
from sshsift.stores.ingested import IngestedEventStore

logger = logging.getLogger(__name__)


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uploaded logs to a staging directory and read them back as numbered lines."""
    staging_dir = scratch_folder(spark, "uploaded-logs")
    spool_uploads(read_uploads(spark, data_dir), staging_dir)
    return read_log_lines(spark, staging_dir)


def sshd_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sshd lines from mixed logs into timestamp text, hostname and message."""
    parsed_records = records.parse_syslog_records(read_lines(spark, data_dir))
    return parsed_records.select(*POSITION_COLUMNS, "time_text", "hostname", "message")


def login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify login attempts without validating their field values."""
    return logins.extract_login_attempts(read_lines(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "status",
        "auth_method",
        "username",
        "address_text",
        "port_text",
    )


def normalize_event_time(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Normalize the ISO and syslog timestamps of all sshd records, preserving UTC offsets."""
    parsed_records = records.parse_syslog_records(read_lines(spark, data_dir))
    time_format = when(expr(is_iso_time("time_text")), "iso").otherwise("syslog")
    return records.with_event_time(parsed_records, year).select(
        *POSITION_COLUMNS,
        time_format.alias("time_form"),
        "event_time",
        "utc_offset_minutes",
    )


def normalize_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct source IP string in the logs, with its canonical form if valid."""
    return audits.count_address_variants(read_lines(spark, data_dir))


def ingest_auth_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int | None = LOG_YEAR,
) -> DataFrame:
    """Write the typed login events table and log the parsed and skipped line counts."""
    lines = read_lines(spark, data_dir)
    output = output or new_folder(spark, "ingest")
    events, counts = logins.write_events(lines, f"{output}/auth_events.parquet", year)
    logger.info("Ingested %s", counts)
    return events


def line_dispositions(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = LOG_YEAR
) -> DataFrame:
    """Classify each line as parsed, blank or skipped, and quarantine the skipped lines."""
    classified_lines = logins.classify_lines(read_lines(spark, data_dir), year)
    classified_lines = materialize(
        classified_lines.select(*POSITION_COLUMNS, "raw", "disposition"), "dispositions"
    )
    output = output or new_folder(spark, "ingest")
    write_table(logins.skipped_lines(classified_lines), f"{output}/quarantine")
    return classified_lines.drop("raw")


def ingest_stats(spark: SparkSession, data_dir: str, year: int = LOG_YEAR) -> DataFrame:
    """Compute line counts per file to identify hosts whose logs are not being parsed."""
    lines = read_lines(spark, data_dir)
    return logins.file_statistics(logins.classify_lines(lines, year))


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = LOG_YEAR,
    run_times: Sequence[datetime | None] = (
        datetime(2025, 12, 24, tzinfo=UTC),
        None,
        None,
    ),
) -> DataFrame:
    """Incrementally load an event table, ingesting each uploaded file exactly once.

    Each run sees the files collected before its run time, or all files if that is None. The
    default `run_times` ends with a rerun, which finds no new files.
    """
    uploads = read_table(spark, data_dir, "log_files")
    store = IngestedEventStore(spark, output or new_folder(spark, "ingested-events"))
    for batch_id, run_time in enumerate(run_times, start=1):
        available_files = (
            uploads.filter(col("collected_at") < run_time) if run_time else uploads
        )
        logger.info("Took %d new files", store.take(available_files, year, batch_id))
    return store.events()


def syslog_year_rollover(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Infer syslog timestamp years in files that start in `year` and cross a year boundary."""
    return records.infer_syslog_years(read_lines(spark, data_dir), year)


def extended_login_formats(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Parse logins, including newer daemon tags, extra auth methods and repeated-message lines."""
    events = logins.parse_extended_events(read_lines(spark, data_dir), year)
    return events.drop("utc_offset_minutes", "source_port", "raw")


def forged_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login lines where a crafted username spoofs the source IP (log injection)."""
    return audits.find_forged_addresses(read_lines(spark, data_dir))


def replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SSH records duplicated across files by log rotation or forwarding, inflating counts."""
    return audits.find_replayed_records(read_lines(spark, data_dir))
