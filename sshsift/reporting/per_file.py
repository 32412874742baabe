"""Independent detection and exit codes for each uploaded log file, in a single Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sshsift.detection.alerts import detect
from sshsift.detection.catalog import alert_counts
from sshsift.ingest.logins import classify_lines, line_counts, parsed_events
from sshsift.reporting.run import ExitCode
from sshsift.schemas import ALERT_FIELDS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.log_files import split_uploads
from sshsift.sources.scratch import materialize
from sshsift.sources.tables import write_table


def run_per_file(
    uploads: DataFrame,
    alerts_path: str,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    assumed_year: int | None = None,
) -> DataFrame:
    """Write each file's ranked alerts and return its counts and exit code.

    Detection windows never span files. Unreadable files (null `file_bytes`) get exit code 2 and
    null counts. The alert table is sorted rather than partitioned by `source_file`, so one file's
    alerts can be read without a full scan and without creating a directory per upload.
    """
    lines = materialize(
        classify_lines(split_uploads(uploads), assumed_year), "classified-lines"
    )
    alerts = detect(parsed_events(lines), settings, scope=["source_file"])
    sort_cols = ["source_file", "alert_rank"]
    stored = write_table(
        alerts.select(*sort_cols, *ALERT_FIELDS).orderBy(*sort_cols), alerts_path
    )

    per_file_lines = lines.groupBy("source_file").agg(*line_counts())
    per_file_alerts = stored.groupBy("source_file").agg(*alert_counts())
    count_cols = [*per_file_lines.columns[1:], *per_file_alerts.columns[1:]]
    is_readable = col("readable")
    exit_code = (
        when(~is_readable, ExitCode.FAILED.value)
        .when(col("has_alerts"), ExitCode.ALERTED.value)
        .otherwise(ExitCode.CLEAN.value)
    )
    return (
        uploads.select("source_file", col("file_bytes").isNotNull().alias("readable"))
        .join(per_file_lines, "source_file", "left")
        .join(
            per_file_alerts.withColumn("has_alerts", lit(True)), "source_file", "left"
        )
        .select(
            "source_file",
            *(
                when(is_readable, coalesce(name, lit(0))).alias(name)
                for name in count_cols
            ),
            exit_code.alias("exit_code"),
        )
    )
