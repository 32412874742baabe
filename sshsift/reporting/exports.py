"""Readers and writers for the export formats.

Each export is a directory of UTF-8 part files, written in parallel and overwriting any previous
export. Alerts are in rank order when the part files are read in filename order.

Paths are literal (no glob expansion) for both reads and writes. Readers raise if an export is
missing, incomplete or in the wrong format, so an empty result always means an empty export.
"""

from pyspark.sql import DataFrame, SparkSession

from sshsift.reporting import records
from sshsift.sources.filesystem import (
    SUCCESS_MARKER,
    names_in,
    read_exact_paths,
    overwrite_output,
)

JSON_OPTIONS = {"ignoreNullFields": "false"}
# Use RFC 4180 quoting instead of Spark's backslash escaping, and preserve whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Maps part file extensions to export formats.
_FORMATS_BY_EXTENSION = {"json": "json", "csv": "csv", "txt": "table"}


def write_events_json(events: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per event and return the stored records."""
    overwrite_output(records.event_records(events), path, "json", **JSON_OPTIONS)
    return read_events_json(events.sparkSession, path)


def read_events_json(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, "json", records.EVENT_RECORD_SCHEMA)


def write_alerts_json(alerts: DataFrame, path: str) -> DataFrame:
    """Write ranked alerts as JSON, including null fields, and return the stored records."""
    sorted_alerts = records.alert_records(alerts).orderBy("alert_rank")
    overwrite_output(sorted_alerts, path, "json", **JSON_OPTIONS)
    return read_alerts_json(alerts.sparkSession, path)


def read_alerts_json(spark: SparkSession, path: str) -> DataFrame:
    return read_export(spark, path, "json", records.ALERT_RECORD_SCHEMA)


def write_alerts_csv(alerts: DataFrame, path: str) -> DataFrame:
    """Write ranked alerts as CSV, with a header even if empty, and return the stored records."""
    flat_alerts = (
        records.flat_alert_records(alerts).orderBy("alert_rank").drop("alert_rank")
    )
    overwrite_output(flat_alerts, path, "csv", header=True, **CSV_OPTIONS)
    return read_alerts_csv(alerts.sparkSession, path)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV alerts, keeping empty text fields as empty strings. Fail on a header mismatch."""
    options = {"header": True, "enforceSchema": False, **CSV_OPTIONS}
    return read_export(
        spark, path, "csv", records.FLAT_RECORD_SCHEMA, **options
    ).fillna("")


def write_alerts_text(alerts: DataFrame, path: str) -> DataFrame:
    """Write the alert summary as an aligned text table and return it as a DataFrame."""
    lines = records.summary_lines(alerts).orderBy("alert_rank").select("line")
    overwrite_output(lines, path, "text")
    return records.alert_summary(alerts)


ALERT_WRITERS = {
    "table": write_alerts_text,
    "json": write_alerts_json,
    "csv": write_alerts_csv,
}
ALERT_READERS = {"json": read_alerts_json, "csv": read_alerts_csv}


def detect_export_format(spark: SparkSession, path: str) -> str:
    """Return the format of the completed export at `path`: 'json', 'csv' or 'table' (text)."""
    file_names = names_in(spark, path)
    if SUCCESS_MARKER not in file_names:
        raise FileNotFoundError(f"{path} holds no finished export")
    split_names = (name.split(".") for name in file_names if name.startswith("part-"))
    formats = {
        _FORMATS_BY_EXTENSION[token]
        for tokens in split_names
        for token in tokens
        if token in _FORMATS_BY_EXTENSION
    }
    if len(formats) != 1:
        raise FileNotFoundError(f"{path} holds no export of one known format")
    return formats.pop()


def read_export(
    spark: SparkSession, path: str, form: str, schema: str, **options
) -> DataFrame:
    """Read a completed export. A malformed record fails the Spark job that reads it."""
    if (actual_format := detect_export_format(spark, path)) != form:
        raise FileNotFoundError(f"{path} holds a {actual_format} export, not {form}")
    return read_exact_paths(
        spark, path, schema=schema, form=form, mode="FAILFAST", **options
    )
