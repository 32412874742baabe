"""Line-by-line report output for a terminal or pipe.

Alerts are formatted in Spark and fetched to the driver one partition at a time. Write large
reports to an output directory instead.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, struct, to_csv, to_json, when

from sshsift.reporting import records
from sshsift.reporting.exports import CSV_OPTIONS, JSON_OPTIONS
from sshsift.reporting.run import Run
from sshsift.schemas import ALERT_FIELDS

# Header of the text report.
_BANNER_TEMPLATE = (
    "Input: {input}\n"
    "Parsed: {parsed_events} events from {total_lines} lines ({skipped_lines} skipped)\n"
    "Alerts: {alerts}"
)


def format_banner(run: Run) -> str:
    return _BANNER_TEMPLATE.format(input=run.input_path, **run.record()["summary"])


def text_report(run: Run) -> Iterator[str]:
    yield format_banner(run) + "\n"
    yield from _iter_lines_by_rank(records.summary_lines(run.alerts), col("line"))


def csv_report(run: Run) -> Iterator[str]:
    yield ",".join(records.CSV_FIELDS)
    line = to_csv(struct(*records.CSV_FIELDS), CSV_OPTIONS)
    yield from _iter_lines_by_rank(records.flat_alert_records(run.alerts), line)


def json_report(run: Run) -> Iterator[str]:
    """Yield one JSON document with the run metadata and an `alerts` array, one alert per line."""
    yield json.dumps({**run.record(), "alerts": []}).removesuffix("]}")
    comma = when(col("alert_rank") < run.alert_count, ",").otherwise("")
    line = concat(to_json(struct(*ALERT_FIELDS), JSON_OPTIONS), comma)
    yield from _iter_lines_by_rank(records.alert_records(run.alerts), line)
    yield "]}"


CONSOLE_REPORTS = {"table": text_report, "json": json_report, "csv": csv_report}


def _iter_lines_by_rank(df: DataFrame, line: Column) -> Iterator[str]:
    for (text,) in df.orderBy("alert_rank").select(line).toLocalIterator():
        yield text
