"""End-to-end reporting jobs and exports for downstream tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sshsift.cli import run_job
from sshsift.detection.alerts import detect
from sshsift.plans import LOG_YEAR
from sshsift.reporting import exports, records
from sshsift.reporting.console import format_banner
from sshsift.reporting.per_file import run_per_file
from sshsift.reporting.run import read_run_record, run_detection
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import new_folder, scratch_folder, scratch_scope
from sshsift.sources.spool import spool_lines
from sshsift.sources.tables import read_table, read_uploads

logger = logging.getLogger(__name__)

# Less noisy than the defaults, for runs whose exit code pages the on-call engineer.
GATE_SETTINGS = DetectionSettings(
    brute_force_threshold=8, spray_user_threshold=6, spray_window_minutes=15
)


def logs_to_json_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Run detection on log files, write the ranked alerts as JSON and return them."""
    with scratch_scope(spark):
        return _write_report(spark, data_dir, "json", output, settings, year)


def logs_to_csv_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Run detection and write one flat CSV row per alert for spreadsheets and ticket systems."""
    with scratch_scope(spark):
        return _write_report(spark, data_dir, "csv", output, settings, year)


def logs_to_alert_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Run detection on log files and write a ranked alert summary for initial triage."""
    return _write_report(spark, data_dir, "table", output, settings, year)


def run_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Write a JSON report and return its metadata: version, time, input, counts and settings."""
    output = output or new_folder(spark, "report")
    logs_to_json_report(spark, data_dir, output, settings, year)
    return read_run_record(spark, output)


def tuned_run_with_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = GATE_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Run the scheduled job with `fail_on_alert` and return its metadata and exit code."""
    output = output or new_folder(spark, "report")
    with scratch_scope(spark):
        exit_code = run_job(
            spark,
            _restore_logs(spark, data_dir),
            settings,
            output_format="json",
            output=output,
            assumed_year=year,
            fail_on_alert=True,
        )
    return read_run_record(spark, output).withColumn("exit_code", lit(exit_code.value))


def per_file_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    year: int = LOG_YEAR,
) -> DataFrame:
    """Run detection separately on each uploaded log file and return its counts and exit code."""
    alerts_path = f"{output or new_folder(spark, 'per-file')}/alerts"
    return run_per_file(read_uploads(spark, data_dir), alerts_path, settings, year)


def export_events_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export login events as JSON records for other security tools."""
    path = f"{output or new_folder(spark, 'export')}/events"
    return exports.write_events_json(read_table(spark, data_dir, "auth_events"), path)


def export_alerts_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run detection on parsed events and export the ranked alerts as JSON with all fields."""
    path = f"{output or new_folder(spark, 'export')}/alerts"
    return exports.write_alerts_json(
        detect(read_table(spark, data_dir, "auth_events")), path
    )


def export_alerts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run detection on parsed events and export the ranked alerts as flat CSV records."""
    path = f"{output or new_folder(spark, 'export')}/alerts"
    return exports.write_alerts_csv(
        detect(read_table(spark, data_dir, "auth_events")), path
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on parsed events and return the ranked alert summary."""
    return records.alert_summary(detect(read_table(spark, data_dir, "auth_events")))


def _restore_logs(spark: SparkSession, data_dir: str) -> str:
    """Restore archived lines to text files in a scratch directory, since a run reads raw logs."""
    log_dir = scratch_folder(spark, "logs")
    spool_lines(read_table(spark, data_dir, "log_lines"), log_dir)
    return log_dir


def _write_report(
    spark: SparkSession,
    data_dir: str,
    output_format: str,
    output: str | None,
    settings: DetectionSettings,
    year: int,
) -> DataFrame:
    run = run_detection(spark, _restore_logs(spark, data_dir), settings, year)
    logger.info("%s", format_banner(run))
    return run.write(output or new_folder(spark, "report"), output_format)
