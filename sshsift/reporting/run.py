"""A single detection run: read log files, parse logins, apply the rules and write the report."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from enum import IntEnum

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from sshsift.detection.alerts import detect
from sshsift.ingest.logins import (
    PARSED,
    LineCounts,
    classify_lines,
    line_counts,
    parsed_events,
)
from sshsift.reporting.exports import (
    ALERT_READERS,
    ALERT_WRITERS,
    detect_export_format,
    read_export,
)
from sshsift.settings import DEFAULT_SETTINGS, SETTING_NAMES, DetectionSettings
from sshsift.sources.filesystem import overwrite_output, require_replaceable
from sshsift.sources.log_files import read_log_lines

SCHEMA_VERSION = "1.0"
# Read settings as strings because their values may overflow Spark's numeric types.
_RECORD_SCHEMA = """
    schema_version string, generated_at string, input string,
    summary struct<total_lines: long, parsed_events: long, skipped_lines: long, alerts: long>,
    configuration map<string, string>
"""


class ExitCode(IntEnum):
    CLEAN = 0
    ALERTED = 1
    FAILED = 2


class RunError(Exception):
    """A run did not finish. This must never be mistaken for a run that alerted."""


@dataclass(frozen=True)
class Run:
    input_path: str
    generated_at: datetime
    settings: DetectionSettings
    lines: LineCounts
    alert_count: int
    alerts: DataFrame

    def exit_code(self, fail_on_alert: bool) -> ExitCode:
        return (
            ExitCode.ALERTED if fail_on_alert and self.alert_count else ExitCode.CLEAN
        )

    def record(self) -> dict:
        """Return the run metadata included in a report."""
        return {
            "schema_version": SCHEMA_VERSION,
            "generated_at": self.generated_at.isoformat(),
            "input": self.input_path,
            "summary": {**asdict(self.lines), "alerts": self.alert_count},
            "configuration": asdict(self.settings),
        }

    def write(self, output: str, output_format: str) -> DataFrame:
        """Write `<output>/alerts` in the given format, then JSON metadata to `<output>/run`.

        `output` is a literal path, and missing parents are created. Both directories are
        overwritten unless either contains unrelated files; nothing else is modified. The metadata
        stays empty until the alerts are fully written, so it never describes another run's alerts.
        Returns the alerts in the output format's schema.
        """
        write_alerts = ALERT_WRITERS[output_format]
        spark = self.alerts.sparkSession
        one_row = spark.range(1, numPartitions=1)
        metadata = one_row.select(_literal(self.record()).alias("run")).select("run.*")
        with _reraise_as_run_error(f"cannot write {output}"):
            require_replaceable(spark, f"{output}/alerts")
            overwrite_output(metadata.limit(0), f"{output}/run", "json")
            written_alerts = write_alerts(self.alerts, f"{output}/alerts")
            overwrite_output(metadata, f"{output}/run", "json")
        return written_alerts


def run_detection(
    spark: SparkSession,
    input_path: str,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    assumed_year: int | None = None,
) -> Run:
    """Run detection on a log file, glob or directory tree, reading and parsing the input once."""
    observation = Observation()
    is_parsed = col("disposition") == PARSED

    def classify(lines: DataFrame) -> DataFrame:
        classified = classify_lines(lines, assumed_year).observe(
            observation, *line_counts()
        )
        # Skipped lines are only counted, so their raw text does not need to be stored.
        return classified.withColumn("raw", when(is_parsed, col("raw")))

    with _reraise_as_run_error(f"cannot read {input_path}"):
        lines = read_log_lines(spark, input_path, per_line=classify, keep=is_parsed)
    with _reraise_as_run_error("detection failed"):
        alerts = detect(parsed_events(lines), settings)
        counts = LineCounts(**observation.get)
        alert_count = alerts.count()
    return Run(input_path, datetime.now(UTC), settings, counts, alert_count, alerts)


def read_run_record(spark: SparkSession, output: str) -> DataFrame:
    """Read the run metadata from `output` as a single flattened row.

    Raises `RunError` if the report is missing or its run did not complete.
    """
    with _reraise_as_run_error(f"cannot read {output}"):
        metadata = read_export(spark, f"{output}/run", "json", _RECORD_SCHEMA)
        if metadata.isEmpty():
            raise FileNotFoundError("the run that wrote it did not finish")
    return metadata.select(
        "schema_version",
        col("generated_at").cast("timestamp"),
        col("input").alias("input_path"),
        "summary.*",
        *(
            col("configuration")[name].try_cast("int").alias(name)
            for name in SETTING_NAMES
        ),
    )


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts from a JSON or CSV report for downstream processing.

    Raises `RunError` if the alert count does not match the run metadata, so a missing part file
    cannot silently drop alerts.
    """
    expected_count = read_run_record(spark, output).first()["alerts"]
    with _reraise_as_run_error(f"cannot read {output}"):
        export_format = detect_export_format(spark, f"{output}/alerts")
        if export_format not in ALERT_READERS:
            raise OSError(f"a {export_format} report holds no records")
        alerts = ALERT_READERS[export_format](spark, f"{output}/alerts")
        if (actual_count := alerts.count()) != expected_count:
            raise OSError(
                f"it holds {actual_count} alerts, but its run raised {expected_count}"
            )
    return alerts


def _literal(value: object) -> Column:
    if isinstance(value, dict):
        return struct(*(_literal(item).alias(name) for name, item in value.items()))
    return lit(value)


@contextmanager
def _reraise_as_run_error(problem: str) -> Iterator[None]:
    try:
        yield
    except (OSError, PySparkException, Py4JError) as error:
        cause = str(getattr(error, "java_exception", error)).partition("\n")[0]
        raise RunError(f"{problem}: {cause}") from error
